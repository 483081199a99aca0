"""Compare users' behaviour before and after nudges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..functions.scans import segmented_scan, time_segments
from .cleaning import KEYS, ROWS_PER_SEGMENT

EFFECT_HOURS = 24

#: Counts of windows that ended and began so far, all and flagged ones.
_COUNTS = ("ended", "ended_flagged", "begun", "begun_flagged")


def nudge_effect(
    interactions: DataFrame, windows: DataFrame, hours: int = EFFECT_HOURS, rows_per_segment: int = ROWS_PER_SEGMENT
) -> DataFrame:
    """Windows and their flagged share in the ``hours`` before and after nudges, per type and user response.

    ``windows`` has ``user_id, start_ts, end_ts, label``. A window lies before a
    nudge if it ended in the hours up to it, and after it if it began at the
    nudge or in the hours behind it; one that spans the nudge is neither. It
    counts once for every nudge that it lies near. Nudges without a time are left
    out, and so are windows without one.

    Nudges and windows never meet pair by pair. Both are put in time order, the
    windows are counted along it, and a nudge takes the difference of the counts
    at the two ends of its span.
    Columns: ``nudge_type, action_taken, nudges, windows_before, flagged_before,
    share_before, windows_after, flagged_after, share_after``.
    """
    group = ["nudge_type", "action_taken"]
    nudges = interactions.where(F.col("timestamp").isNotNull())
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    t = F.col("timestamp")

    def event(at: Column, **weights) -> Column:
        names = ("before", "after", *_COUNTS)
        return F.struct(at.alias("at"), *[F.lit(weights.get(name, 0)).cast("long").alias(name) for name in names])

    # How a nudge weighs the counts at three moments: +1 where its span ends, -1 where it begins.
    moments = F.array(event(t - span, before=-1), event(t, before=1, after=-1), event(t + span, after=1))
    asked = nudges.select(*KEYS, F.lit(0).alias("kind"), *group, F.inline(moments))
    label = F.col("label").cast("long")
    ends = windows.select(*KEYS, F.col("end_ts").alias("at"), F.lit(1).alias("ended"), label.alias("ended_flagged"))
    begins = windows.select(*KEYS, F.col("start_ts").alias("at"), F.lit(1).alias("begun"), label.alias("begun_flagged"))
    counted = ends.unionByName(begins, allowMissingColumns=True).where(F.col("at").isNotNull()).fillna(0, list(_COUNTS))
    counted = counted.groupBy(*KEYS, "at").agg(*[F.sum(c).alias(c) for c in _COUNTS]).withColumn("kind", F.lit(1))

    # At equal times nudges come first: a window that ends or begins then isn't counted yet.
    events = asked.unionByName(counted, allowMissingColumns=True)
    staged = time_segments(events, KEYS, "at", rows_per_segment)
    so_far = {f"n_{c}": c for c in _COUNTS}
    known = segmented_scan(staged, KEYS, "_segment", ["at", "kind"], total=so_far).where("kind = 0")
    sums = known.groupBy(*group).agg(
        F.sum(F.col("before") * F.col("n_ended")).alias("windows_before"),
        F.sum(F.col("before") * F.col("n_ended_flagged")).alias("flagged_before"),
        F.sum(F.col("after") * F.col("n_begun")).alias("windows_after"),
        F.sum(F.col("after") * F.col("n_begun_flagged")).alias("flagged_after"),
        F.sum(F.greatest("before", F.lit(0))).alias("nudges"),
    )

    def share(when: str) -> Column:
        n = F.col(f"windows_{when}")
        return F.when(n > 0, safe_ratio(f"flagged_{when}", n)).alias(f"share_{when}")

    return sums.select(
        *group, "nudges", "windows_before", "flagged_before", share("before"), "windows_after", "flagged_after", share("after")
    )
