"""Tie rewards to the nudges that earned them, by user and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scans import segmented_scan, time_segments
from .cleaning import KEYS, ROWS_PER_SEGMENT

EARNING_HOURS = 24


def nudge_rewards(
    interactions: DataFrame, rewards: DataFrame, hours: int = EARNING_HOURS, rows_per_segment: int = ROWS_PER_SEGMENT
) -> DataFrame:
    """Nudges shown and rewards earned per nudge type and user response.

    A reward belongs to the user's latest nudge at or before it, if that was at
    most ``hours`` earlier. Of nudges shown at one moment, the one lowest by
    type and then by response earns. Both logs are merged in time order and the
    last nudge is carried forward, so no reward meets more than one nudge, and a
    user with very many events is scanned in several tasks.
    Columns: ``nudge_type, action_taken, nudges, rewards, reward_total``.
    """
    group = ["nudge_type", "action_taken"]
    # Sorting missing responses last, as a struct compares its fields in turn.
    label = F.struct("nudge_type", F.col("action_taken").isNull().alias("silent"), "action_taken")
    shown = interactions.where(F.col("timestamp").isNotNull()).groupBy(*KEYS, "timestamp").agg(F.min(label).alias("label"))
    events = shown.select(
        *KEYS, "timestamp", F.lit(0).alias("kind"), F.struct("timestamp", "label").alias("nudge"), F.lit(None).cast("double").alias("amount")
    ).unionByName(
        rewards.where(F.col("timestamp").isNotNull()).select(
            *KEYS, "timestamp", F.lit(1).alias("kind"), F.col("reward_amount").alias("amount")
        ),
        allowMissingColumns=True,
    )
    staged = time_segments(events, KEYS, "timestamp", rows_per_segment)
    carried = segmented_scan(staged, KEYS, "_segment", ["timestamp", "kind"], ffill=["nudge"])
    age = F.timestamp_diff("MICROSECOND", F.col("nudge.timestamp"), F.col("timestamp"))
    earned = carried.where((F.col("kind") == 1) & (age <= F.lit(hours * 3_600_000_000)))
    earned = earned.select("nudge.label.nudge_type", "nudge.label.action_taken", F.lit(0).alias("nudge"), F.lit(1).alias("reward"), "amount")
    counted = interactions.select(*group, F.lit(1).alias("nudge"), F.lit(0).alias("reward"), F.lit(None).cast("double").alias("amount"))
    return counted.unionByName(earned).groupBy(*group).agg(
        F.sum("nudge").alias("nudges"), F.sum("reward").alias("rewards"), F.sum("amount").alias("reward_total")
    )
