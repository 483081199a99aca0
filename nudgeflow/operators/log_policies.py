"""Turn what users did into policy steps: activity, nudges shown and rewards earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scans import segmented_scan, time_segments
from .cleaning import KEYS, ROWS_PER_SEGMENT
from .nudge_rewards import EARNING_HOURS

#: What a user was doing when a nudge came, by state number.
STATES = ("idle", "normal", "compulsive")
#: After this many minutes without a finished window a user counts as idle.
ACTIVE_MINUTES = 30
#: Learning rate, discount and exploration rate of policies learned from logs.
ALPHA, GAMMA, EPSILON = 0.1, 0.9, 0.1


def nudge_types(interactions: DataFrame) -> DataFrame:
    """One row with the sorted array ``types``; an action is a position in it."""
    return interactions.agg(F.array_sort(F.collect_set("nudge_type")).alias("types"))


def logged_steps(
    windows: DataFrame, interactions: DataFrame, rewards: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT
) -> DataFrame:
    """Policy steps of every user: ``policy_id, seq, state, action, reward, next_state``.

    Each nudge is a step, and the user is the policy. The state is what the last
    window to end before the nudge says (``user_id, end_ts, label``), the reward
    what was granted in the day behind it and before the next nudge, and the next
    state the one found at the next nudge. A user's last nudge therefore only ends
    the step before it. Of nudges shown at one moment the one lowest by type
    counts; events without a time are left out.

    The three logs are merged in time order and the last window and nudge carried
    forward, so no two logs are joined row by row, and a user with very many events
    is scanned by several tasks.
    """
    ended = windows.groupBy(*KEYS, F.col("end_ts").alias("at")).agg(F.max("label").alias("label"))
    ended = ended.select(*KEYS, "at", F.lit(2).alias("kind"), F.struct("at", "label").alias("window"))
    shown = interactions.groupBy(*KEYS, F.col("timestamp").alias("at")).agg(F.min("nudge_type").alias("nudge_type"))
    shown = shown.select(*KEYS, "at", F.lit(0).alias("kind"), F.col("at").alias("nudged_at"), "nudge_type")
    earned = rewards.groupBy(*KEYS, F.col("timestamp").alias("at")).agg(F.sum("reward_amount").alias("amount"))
    earned = earned.select(*KEYS, "at", F.lit(1).alias("kind"), "amount")
    events = shown.unionByName(ended, allowMissingColumns=True).unionByName(earned, allowMissingColumns=True)
    staged = time_segments(events.where(F.col("at").isNotNull()), KEYS, "at", rows_per_segment)
    known = segmented_scan(staged, KEYS, "_segment", ["at", "kind"], ffill=["window", "nudged_at"]).drop("_segment")

    recent = F.timestamp_diff("MICROSECOND", F.col("window.at"), F.col("at")) <= ACTIVE_MINUTES * 60_000_000
    state = F.when(recent, F.col("window.label") + 1).otherwise(0).cast("int")
    in_time = F.timestamp_diff("MICROSECOND", F.col("nudged_at"), F.col("at")) <= EARNING_HOURS * 3_600_000_000
    nudges = (
        known.where((F.col("kind") == 0) | ((F.col("kind") == 1) & in_time))
        .groupBy(*KEYS, "nudged_at")
        .agg(
            F.max("nudge_type").alias("nudge_type"),
            F.max(F.when(F.col("kind") == 0, state)).alias("state"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("reward"),
        )
    )
    actions = nudges.crossJoin(F.broadcast(nudge_types(interactions)))  # one row
    action = (F.array_position("types", F.col("nudge_type")) - 1).cast("int")
    actions = actions.select(*KEYS, "nudged_at", "state", F.struct("state", action.alias("action"), "reward").alias("step"))
    staged = time_segments(actions, KEYS, "nudged_at", rows_per_segment)
    ordered = segmented_scan(staged, KEYS, "_segment", ["nudged_at"], index="seq", prev={"before": "step"})
    return ordered.where(F.col("before").isNotNull()).select(
        F.col("user_id").alias("policy_id"), "seq", "before.state", "before.action", "before.reward", F.col("state").alias("next_state")
    )


def policies_of(steps: DataFrame, interactions: DataFrame) -> DataFrame:
    """Settings of one policy per user with steps, as ``qlearning`` takes them."""
    users = steps.select("policy_id").distinct().crossJoin(F.broadcast(nudge_types(interactions)))
    return users.select(
        "policy_id",
        F.lit(len(STATES)).alias("n_states"),
        F.size("types").alias("n_actions"),
        *[F.lit(x).alias(name) for name, x in (("alpha", ALPHA), ("gamma", GAMMA), ("epsilon", EPSILON))],
    )


def named_values(tables: DataFrame, interactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Q-tables in words: ``user_id, profile, state, nudge_type, q``."""
    named = tables.crossJoin(F.broadcast(nudge_types(interactions))).select(
        F.col("policy_id").alias("user_id"),
        F.get(F.array(*[F.lit(s) for s in STATES]), F.col("state")).alias("state"),
        F.get("types", F.col("action")).alias("nudge_type"),
        "q",
    )
    return named.join(profiles.select("user_id", "profile"), "user_id", "left").select("user_id", "profile", "state", "nudge_type", "q")
