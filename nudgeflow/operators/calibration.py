"""Turn a classifier's scores into honest probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate_scores(validation: DataFrame, scored: DataFrame, label: str = "y_true", prob: str = "y_prob") -> DataFrame:
    """Add ``calibrated``: the label frequency that ``validation`` shows at each row's score.

    The frequency never falls as the score grows (isotonic regression, every
    validation row counting once). Between validation scores it is linear,
    beyond them it stays. Rows whose score is NULL or NaN are left out on both
    sides; without validation rows ``calibrated`` is NULL.

    Equal scores are merged first. The curve has one step per distinct label
    frequency: with 0/1 labels at most about n^(2/3) steps for n rows.
    """
    known = F.col(prob).isNotNull() & ~F.isnan(prob)
    scored = scored.where(known)
    points = validation.where(known & F.col(label).isNotNull()).groupBy(F.col(prob).cast("double").alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("frequency"), F.count(F.lit(1)).cast("double").alias("rows")
    )
    if points.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="score", labelCol="frequency", weightCol="rows").fit(points)
    return curve.setFeaturesCol(prob).setPredictionCol("calibrated").transform(scored)
