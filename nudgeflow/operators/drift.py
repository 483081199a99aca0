"""Compare how channel values are spread over the weeks.

The distance of two samples is the largest gap between their cumulative shares
(the Kolmogorov-Smirnov statistic). Finding it by sorting all values for every
week would repeat old data once per week. Here values are first counted in
narrow blocks. The counts give the gap at every block border and a limit for
the gap inside, and only blocks that could hold a larger gap are read value by
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scans import segmented_scan
from .scaling import CHANNELS

#: Blocks per e-fold of a value: each spans a thousandth of the values in it.
BLOCKS = 1_000
#: Parts of a block that are put in order by separate tasks.
PARTS = 1_000

_WEEK = ["channel", "week_start"]


def _block(value: Column, per_fold: int) -> Column:
    """A number that never falls as ``value`` grows, whatever its scale or sign."""
    # Logarithms of doubles lie between -745 and 710, so 1,000 more keeps the sides of zero apart.
    size = F.floor((F.least(F.ln(F.abs(value)), F.lit(999.0)) + F.lit(1000.0)) * F.lit(float(per_fold))).cast("long")
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0).cast("long"))


def _gap(own: Column, before: Column) -> Column:
    return own / F.col("n") - before / F.col("n_before")


def channel_drift(readings: DataFrame, channels: Sequence[str] = CHANNELS, blocks: int = BLOCKS) -> DataFrame:
    """How far each week's channel values lie from those of all earlier weeks, from 0 (alike) to 1.

    Weeks start on Monday. NULL and NaN values and readings without a time are
    left out; a week without values, or without any before it, has no row.
    ``readings`` is read more than once, so pass a stored table. ``blocks``
    changes the work, not the result.
    Columns: ``channel, week_start, n, n_before, distance``.
    """
    value = F.col("value")
    pairs = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in channels])
    values = (
        readings.where(F.col("timestamp").isNotNull())
        .select(F.trunc(F.to_date("timestamp"), "week").alias("week_start"), F.inline(pairs))
        .where(value.isNotNull() & ~F.isnan(value))
        .withColumn("block", _block(value, blocks))
    )

    # Counts of every block in every week, of that week and of all earlier ones.
    counts = values.groupBy(*_WEEK, "block").agg(F.count(F.lit(1)).alias("own"))
    grid = counts.select("channel", "block").distinct().join(counts.select(*_WEEK).distinct(), "channel")
    earlier = Window.partitionBy("channel", "block").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    filled = grid.join(counts, [*_WEEK, "block"], "left").fillna(0, ["own"])
    filled = filled.withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    week = Window.partitionBy(*_WEEK)
    up_to = week.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    borders = filled.select(
        *_WEEK,
        "block",
        F.sum("own").over(up_to).alias("own_to"),
        F.sum("before").over(up_to).alias("before_to"),
        (F.sum("own").over(up_to) - F.col("own")).alias("own_from"),
        (F.sum("before").over(up_to) - F.col("before")).alias("before_from"),
        F.sum("own").over(week).alias("n"),
        F.sum("before").over(week).alias("n_before"),
    ).where("n_before > 0")
    borders = borders.withColumn("distance", F.abs(_gap(F.col("own_to"), F.col("before_to"))))

    # Inside a block, one side can at most have all its values there before the other has any.
    limit = F.greatest(_gap(F.col("own_to"), F.col("before_from")), -_gap(F.col("own_from"), F.col("before_to")))
    unsettled = borders.withColumn("best", F.max("distance").over(week)).where(limit > F.col("best"))
    known = ["own_from", "before_from", "n", "n_before"]
    inside = (
        values.withColumnRenamed("week_start", "seen")
        .join(unsettled.select(*_WEEK, "block", *known), ["channel", "block"])
        .where(F.col("seen") <= F.col("week_start"))
        .groupBy(*_WEEK, "block", *known, "value")
        .agg(
            F.count_if(F.col("seen") == F.col("week_start")).alias("own"),
            F.count_if(F.col("seen") < F.col("week_start")).alias("before"),
        )
        .withColumn("part", _block(value, blocks * PARTS))
    )
    runs = segmented_scan(inside, [*_WEEK, "block"], "part", ["value"], total={"own_run": "own", "before_run": "before"})
    gap = _gap(F.col("own_from") + F.col("own_run"), F.col("before_from") + F.col("before_run"))
    columns = [*_WEEK, "n", "n_before", "distance"]
    found = borders.select(*columns).unionByName(runs.withColumn("distance", F.abs(gap)).select(*columns))
    return found.groupBy(*_WEEK, "n", "n_before").agg(F.max("distance").alias("distance"))
