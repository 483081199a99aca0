"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeflow.session import new_run_dir

#: Most rows of a few numbers each that a job broadcasts (a few tens of MB).
BROADCAST_ROWS = 500_000


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once and read it back: later uses neither recompute it nor depend on one executor."""
    spark = frame.sparkSession
    path = new_run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(stored_frame: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table of at most ``most`` narrow rows; a larger one joins by shuffle."""
    return F.broadcast(stored_frame) if stored_frame.count() <= most else stored_frame


def spread(stored_frame: DataFrame, rows_per_task: int) -> DataFrame:
    """Deal out small rows that stand for much work, which Spark would pack into few tasks by their size."""
    return stored_frame.repartition(max(1, -(-stored_frame.count() // rows_per_task)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, label)`` of up to ``per_class`` labelled documents of each class 0 and 1.

    The choice follows a hash of the id, so it is repeatable and even over the
    corpus. At most ``2 * per_class`` ids are broadcast; documents are read
    once and never shuffled.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    chosen = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    return documents.select("doc_id", "text").join(sample, "doc_id")
