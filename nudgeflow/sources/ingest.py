"""Idempotent ingestion of delivered telemetry and of the nudge logs.

Accepted readings are appended to a Parquet table partitioned by sample date.
A reading's re-deliveries carry its sample time, so checking whether a reading
id is already stored only needs the date partitions the new rows touch; the
anti-join reads just those partitions' ``reading_id`` column. Re-running on the
same input, or on a later delivery that repeats old readings, appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import distinct_readings
from ..operators.nudges import distinct_rewards, normalise_interactions
from .tables import INTERACTIONS, REWARDS, TELEMETRY, check_schema

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def accept_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered telemetry into accepted readings and quarantine.

    One row per reading id (earliest delivery, NaN as NULL); rows without a
    sample time go to quarantine. Values are otherwise untouched.
    """
    readings = distinct_readings(check_schema(raw, TELEMETRY, "telemetry"))
    accepted = readings.where(F.col("timestamp").isNotNull())
    quarantine = readings.where(F.col("timestamp").isNull())
    return accepted, quarantine


def append_new_readings(spark: SparkSession, readings: DataFrame, path: str) -> None:
    """Append readings whose id is not stored yet, partitioned by sample date."""
    dated = readings.withColumn("sample_date", F.to_date("timestamp"))
    stored = _try_read(spark, path)
    if stored is not None:
        dates = [r[0] for r in dated.select("sample_date").distinct().collect()]
        seen = stored.where(F.col("sample_date").isin(dates) if dates else F.lit(False))
        dated = dated.join(seen.select("sample_date", "reading_id"), ["sample_date", "reading_id"], "left_anti")
    dated.select(*TELEMETRY_COLUMNS, "sample_date").write.mode("append").partitionBy("sample_date").parquet(path)


def append_new_quarantine(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append quarantined readings whose id is not stored yet."""
    stored = _try_read(spark, path)
    if stored is not None:
        rows = rows.join(stored.select("reading_id"), "reading_id", "left_anti")
    rows.select(*TELEMETRY_COLUMNS).write.mode("append").parquet(path)


def ingest_telemetry_batch(spark: SparkSession, raw: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Validate, deduplicate and append one delivery of telemetry."""
    accepted, quarantine = accept_readings(raw)
    append_new_readings(spark, accepted, accepted_path)
    append_new_quarantine(spark, quarantine, quarantine_path)


def ingest_telemetry(spark: SparkSession, raw: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Validate, deduplicate and store delivered telemetry; returns the accepted table."""
    ingest_telemetry_batch(spark, raw, accepted_path, quarantine_path)
    return read_accepted(spark, accepted_path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TELEMETRY_COLUMNS)


def ingest_interactions(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Normalise the interaction log, drop repeats, append rows not stored yet."""
    rows = normalise_interactions(check_schema(log, INTERACTIONS, "nudge interactions"))
    stored = _try_read(spark, path)
    if stored is not None:
        rows = rows.exceptAll(stored.select(*rows.columns)).dropDuplicates()
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_rewards(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Drop repeated reward rows and append rows not stored yet."""
    rows = distinct_rewards(check_schema(log, REWARDS, "nudge rewards"))
    stored = _try_read(spark, path)
    if stored is not None:
        rows = rows.exceptAll(stored.select(*rows.columns)).dropDuplicates()
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
