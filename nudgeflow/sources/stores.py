"""Readers and writers for the tables the jobs produce.

Parquet for everything a later job reads (columnar, typed, bit-exact floats),
headed CSV for human-facing reports and telemetry exports. Writers take an
explicit ``mode``; the default refuses to overwrite, so only a caller that
asks for replacement replaces a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from ..operators.scaling import CHANNELS
from .telemetry_files import read_telemetry_files
from .tables import FEATURE_NAMES, INTERACTIONS, Q_TABLE, REWARDS, TELEMETRY, WINDOWS

# Timestamps in text files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# -- windows ---------------------------------------------------------------


def write_windows(windows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store window tensors, labels and channel order as one Parquet table."""
    write_parquet(windows.select(*[f.name for f in WINDOWS.fields]), path, mode)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Load stored windows, checking schema and shape.

    A missing store raises. Without a ``channels`` column the four standard
    channels are assumed. Adds ``n_steps`` and ``n_channels``; a window whose
    steps do not all have ``n_channels`` values fails the job.
    """
    df = spark.read.parquet(path)
    cols = {f.name: f.dataType for f in df.schema.fields}
    for need in ("user_id", "window_id", "tensor", "label"):
        if need not in cols:
            raise ValueError(f"stored windows lack column {need}")
    if cols["tensor"] != ArrayType(ArrayType(FloatType())) and not (
        isinstance(cols["tensor"], ArrayType) and isinstance(cols["tensor"].elementType, ArrayType)
    ):
        raise ValueError(f"stored tensor has type {cols['tensor'].simpleString()}, expected array<array<float>>")
    if "channels" not in cols:
        df = df.withColumn("channels", F.array(*[F.lit(c) for c in CHANNELS]))
    n_channels = F.size("channels")
    ragged = F.exists("tensor", lambda step: F.size(step) != n_channels)
    msg = F.concat(
        F.lit("window "), F.col("user_id").cast("string"), F.lit("/"), F.col("window_id").cast("string"),
        F.lit(" has steps that do not match its channel list"),
    )
    out = df.select(
        "user_id",
        "window_id",
        F.col("tensor").cast(ArrayType(ArrayType(FloatType()))).alias("tensor"),
        "channels",
        F.col("label").cast("long"),
        F.size("tensor").cast("int").alias("n_steps"),
        F.when(ragged, F.raise_error(msg).cast("int")).otherwise(n_channels).cast("int").alias("n_channels"),
    )
    return out


def write_features(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the window key and the six features, in order."""
    write_parquet(features.select("user_id", "window_id", *FEATURE_NAMES), path, mode)


# -- telemetry as text -----------------------------------------------------


def write_telemetry_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed delimited text, no index column, microsecond timestamps.

    Quotes are escaped by doubling and surrounding white space is kept, so
    commas, quotes, tabs, line breaks and padding in text survive; NULL is
    written as an empty field and an empty string as ``""``, so the two stay
    apart.
    """
    (
        df.select(*[f.name for f in TELEMETRY.fields])
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed telemetry text files, such as :func:`write_telemetry_csv` writes.

    Columns are known by name and may come in any order, also from file to file.
    Missing ones are NULL; others are kept as text behind the known ones. Only
    unquoted empty fields are NULL, so an export comes back as it was; for files
    from elsewhere see :func:`telemetry_files.read_telemetry_files`.
    """
    return read_telemetry_files(spark, path, null_texts=(), extra_types={})


# -- logs ------------------------------------------------------------------


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The interaction log as text: the documented five columns, ``#`` comment lines allowed.

    Times may be written with a space or a ``T`` between date and time, with
    or without fractional seconds; an empty feedback field is NULL.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in INTERACTIONS.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("comment", "#")
        .option("ignoreLeadingWhiteSpace", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    return raw.select(
        F.col("user_id").cast("long"),
        F.to_timestamp_ntz(F.trim(F.col("timestamp"))).alias("timestamp"),
        "nudge_type",
        "action_taken",
        "feedback",
    )


def read_rewards_csv(spark: SparkSession, path: str, header: bool | None = None) -> DataFrame:
    """The reward log as text: white space after separators and an optional header.

    With ``header=None`` a header row is recognised by its first field being
    the literal column name ``user_id`` and dropped.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in REWARDS.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", bool(header))
        .option("comment", "#")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    if header is None:
        raw = raw.where(F.col("user_id").isNull() | (F.col("user_id") != "user_id"))
    return raw.select(
        F.col("user_id").cast("long"),
        F.col("reward_amount").cast("double"),
        F.to_timestamp_ntz(F.col("timestamp")).alias("timestamp"),
    )


# -- reports ---------------------------------------------------------------


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """A headed CSV report; ``single_file`` only for reports of a few rows."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


# -- Q-tables --------------------------------------------------------------


def save_q_tables(q: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store Q-tables, one Parquet row per policy, state and action."""
    write_parquet(q.select(*[f.name for f in Q_TABLE.fields]), path, mode)


def load_q_tables(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(Q_TABLE).parquet(path)
