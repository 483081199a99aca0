"""Tell whether users tire of nudges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..functions.scans import segmented_scan, time_segments
from .cleaning import KEYS, ROWS_PER_SEGMENT
from .nudges import ACCEPTED_ACTIONS

FATIGUE_HOURS = 24


def nudge_fatigue(
    interactions: DataFrame,
    hours: int = FATIGUE_HOURS,
    accepted: Sequence[str] = ACCEPTED_ACTIONS,
    rows_per_segment: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Acceptance of nudges by how many the user had been shown in the ``hours`` before.

    Nudges of the same moment don't count each other, and nudges without a time
    are left out. Each user's nudges are counted along their time order; the
    recent ones are the difference of two such counts, so no nudge is compared
    with another and a user with very many takes linear work in many tasks.
    Columns: ``recent, nudges, users, accepted, rate``.
    """
    t = F.col("timestamp")
    took = F.coalesce(F.col("action_taken").isin(*accepted), F.lit(False))
    shown = (
        interactions.where(t.isNotNull())
        .groupBy(*KEYS, "timestamp")
        .agg(F.count(F.lit(1)).alias("nudges"), F.count_if(took).alias("accepted"))
    )

    def event(at, kind: int, weight: int, added):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(weight).alias("weight"), added.alias("added"))

    # At equal times the count is read (kind 0) before that moment's nudges are added (kind 1).
    none = F.lit(0).cast("long")
    begin = t - F.expr(f"INTERVAL {int(hours)} HOURS")
    moments = F.array(event(begin, 0, -1, none), event(t, 0, 1, none), event(t, 1, 0, F.col("nudges")))
    events = shown.select(*KEYS, "timestamp", "nudges", "accepted", F.inline(moments))
    staged = time_segments(events, KEYS, "at", rows_per_segment)
    counted = segmented_scan(staged, KEYS, "_segment", ["at", "kind"], total={"so_far": "added"}).where("kind = 0")
    recent = counted.groupBy(*KEYS, "timestamp", "nudges", "accepted").agg(
        F.sum(F.col("weight") * F.col("so_far")).alias("recent")
    )
    per_user = recent.groupBy("recent", *KEYS).agg(F.sum("nudges").alias("nudges"), F.sum("accepted").alias("accepted"))
    totals = per_user.groupBy("recent").agg(
        F.sum("nudges").alias("nudges"), F.count(F.lit(1)).alias("users"), F.sum("accepted").alias("accepted")
    )
    return totals.select("recent", "nudges", "users", "accepted", safe_ratio("accepted", "nudges").alias("rate"))
