"""Running reward totals per user, kept current as reward files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.nudges import distinct_rewards, reward_summary
from ..sources.tables import REWARDS
from .common import file_stream, run_batches, try_read


def stream_reward_totals(spark: SparkSession, source: str, log: str, deltas: str, checkpoint: str, files_per_batch: int | None = None):
    """Maintain per-user reward totals.

    Each micro-batch drops rows already in the stored reward log (exact
    repeats, checked only against the reward dates it touches), stores the new
    rows under its own batch folder of the log, and writes the batch's per-user
    aggregates to ``deltas/batch=N``. The current totals are the sum of the
    deltas (:func:`current_totals`), so every batch writes only what it
    changed. A replayed batch compares against earlier batches only and
    rewrites its own folders, so it changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        keys = ["user_id", "reward_amount", "timestamp", "reward_date"]
        rows = distinct_rewards(batch).withColumn("reward_date", F.to_date("timestamp"))
        stored = try_read(spark, log)
        if stored is not None:
            dates = [r[0] for r in rows.select("reward_date").distinct().collect()]
            seen = stored.where((F.col("batch") < batch_id) & (F.col("reward_date").isin(dates) if dates else F.lit(False)))
            cond = [rows[c].eqNullSafe(seen[c]) for c in keys]
            rows = rows.join(seen.select(*keys), cond, "left_anti")
        rows.write.mode("overwrite").partitionBy("reward_date").parquet(f"{log}/batch={batch_id}")
        new = spark.read.parquet(f"{log}/batch={batch_id}")
        reward_summary(new.drop("reward_date")).write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")

    return run_batches(file_stream(spark, source, REWARDS, files_per_batch), handle, checkpoint)


def current_totals(spark: SparkSession, deltas: str) -> DataFrame:
    """Per-user totals over every committed batch delta."""
    d = spark.read.parquet(f"{deltas}/batch=*")
    return d.groupBy("user_id").agg(
        F.sum("rewards").cast("long").alias("rewards"),
        F.sum("total").alias("total"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
