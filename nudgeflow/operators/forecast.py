"""Foresee compulsive activity: from a window that looks normal, tell whether the next one will.

The next window is the first that shares no reading with it. Models are fitted on
windows whose outcome was known at a cut in time, and judge those that start later.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros
from ..functions.quantiles import covering_value
from .models import SEED, feature_stages

KEY = ["user_id", "window_id", "start_ts"]
#: The cut lies where this share of the normal-looking windows has started.
EARLIER_PERCENT = 80


def mark_reported(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add ``reported``, one bit for each of ``channels`` that a reading with a known time holds; cleaning keeps it."""
    bits = [F.when(F.col(c).isNotNull() & F.col("timestamp").isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(channels)]
    return readings.withColumn("reported", reduce(add, bits))


def reported_values(series: DataFrame, channels: Sequence[str]) -> DataFrame:
    """``user_id``, ``timestamp`` and ``channels`` of a cleaned series, without the values that cleaning filled in."""
    values = [F.when(F.col("reported").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(channels)]
    return series.select("user_id", "timestamp", *values)


def hide_later_values(windows: DataFrame, readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Empty the channels of ``tensor`` that a user had not reported before the window's end.

    Cleaning fills such gaps from the first value that comes, which a forecast
    made at that time could not know.
    """
    since = readings.groupBy("user_id").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(f"_since_{i}") for i, c in enumerate(channels)]
    )
    known = F.array(*[F.coalesce(F.col(f"_since_{i}") < F.col("end_ts"), F.lit(False)) for i in range(len(channels))])
    seen = F.transform("tensor", lambda step: F.zip_with(step, known, lambda value, told: F.when(told, value)))
    return windows.join(since, "user_id").withColumn("tensor", seen).select(windows.columns)


def normal_windows(windows: DataFrame, size_rows: int, step_rows: int) -> DataFrame:
    """Windows with label 0 and a start time whose user has a next window.

    That one's label is ``y_true`` and its end ``known_at``.
    """
    ahead = -(-size_rows // step_rows)
    following = windows.select(
        "user_id",
        (F.col("window_id") - ahead).alias("window_id"),
        F.col("label").cast("int").alias("y_true"),
        F.col("end_ts").alias("known_at"),
    )
    normal = windows.where("label = 0 and start_ts is not null")
    return normal.join(following, ["user_id", "window_id"]).select(*KEY, "tensor", "y_true", "known_at")


def earlier_and_later(normal: DataFrame, percent: int = EARLIER_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Windows whose outcome was known at the cut, and those that start after it."""
    timed = normal.withColumns({"_start": epoch_micros("start_ts"), "_known": epoch_micros("known_at")})
    cut = F.lit(covering_value(timed.select("_start"), "_start", percent)).cast("long")
    return tuple(timed.where(rows).drop("_start", "_known") for rows in (F.col("_known") <= cut, F.col("_start") > cut))


def fit_forecast(training: DataFrame, seed: int = SEED) -> PipelineModel:
    """Boosted trees on the steps of ``tensor``. Rows count alike, so that scores are frequencies."""
    trees = GBTClassifier(labelCol="y_true", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.2, seed=seed)
    return Pipeline(stages=[*feature_stages(), trees]).fit(training)
