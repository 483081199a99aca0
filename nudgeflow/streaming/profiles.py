"""Current-profile upserts as profile versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.nudges import upsert_profiles
from ..sources.tables import USER_PROFILES
from .common import file_stream, latest_batch, run_batches


def stream_profile_upserts(spark: SparkSession, source: str, current: str, seen: str, checkpoint: str, files_per_batch: int | None = None):
    """Upsert each micro-batch of profile versions into the current-profile table.

    The table and the set of applied ``(user_id, updated_at)`` versions are
    written as whole snapshots ``batch=N``; each batch reads the newest
    snapshot before its own, so a replayed batch recomputes the same snapshot
    and an older version never replaces a newer one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cur = latest_batch(spark, current, before=batch_id)
        done = latest_batch(spark, seen, before=batch_id)
        new_cur, new_seen = upsert_profiles(cur, batch, done)
        new_cur.write.mode("overwrite").parquet(f"{current}/batch={batch_id}")
        new_seen.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")

    return run_batches(file_stream(spark, source, USER_PROFILES, files_per_batch), handle, checkpoint)


def current_profiles(spark: SparkSession, current: str) -> DataFrame:
    return latest_batch(spark, current)
