"""Profiles, age cohorts, interaction logs and nudge selection.

Aggregations are pre-aggregated per user before any join with profiles, so a
single very active account shrinks to a handful of rows before it meets the
profile table; joins are left to adaptive execution, which broadcasts a side
whose measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalise_label, safe_ratio

# Age bands (lower bound inclusive) and the nudge strategy of each.
AGE_BANDS = [
    (18.0, "Teenager", "Engagement through gamification"),
    (35.0, "Young Adult", "Social sharing and competition"),
    (60.0, "Adult", "Goal setting and reminders"),
    (None, "Senior", "Health-focused nudges"),
]

ACCEPTED_ACTIONS = ("accepted",)
TOP_K = 3
SMOOTHING = 5.0
# Cohort key used in joins for users without a profile (NULL never equals NULL).
_NO_COHORT = "\u0000none"


def merge_profiles(versions: DataFrame) -> DataFrame:
    """One current profile per user: the version with the latest ``updated_at``.

    Exact repeats count once; ``versions`` counts distinct versions. NaN ages
    become NULL. Merging any subset of versions again, in any order, gives the
    same table. Columns: ``user_id, age, preferences, updated_at, versions``.
    """
    v = versions.select("user_id", nan_to_null("age").alias("age"), "preferences", "updated_at")
    merged = v.groupBy("user_id").agg(
        F.max_by(F.struct("age", "preferences"), "updated_at").alias("_latest"),
        F.max("updated_at").alias("updated_at"),
        F.count_distinct("updated_at").alias("versions"),
    )
    return merged.select(
        "user_id",
        F.col("_latest.age").alias("age"),
        F.col("_latest.preferences").alias("preferences"),
        "updated_at",
        F.col("versions").cast("long"),
    )


def upsert_profiles(current: DataFrame | None, batch: DataFrame, seen_versions: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of profile versions to a current-profile table.

    ``seen_versions`` holds ``(user_id, updated_at)`` of every version applied
    so far, so a version delivered again is not counted twice and an older
    version never replaces a newer one. Returns the new current table and the
    new set of seen versions.
    """
    b = batch.select("user_id", nan_to_null("age").alias("age"), "preferences", "updated_at")
    keys = b.select("user_id", "updated_at").distinct()
    fresh = keys if seen_versions is None else keys.join(seen_versions, ["user_id", "updated_at"], "left_anti")
    new_counts = fresh.groupBy("user_id").agg(F.count(F.lit(1)).alias("_new"))
    latest = merge_profiles(b).drop("versions")
    if current is None:
        cand = latest.join(new_counts, "user_id", "left").select(
            "user_id", "age", "preferences", "updated_at", F.coalesce("_new", F.lit(0)).cast("long").alias("versions")
        )
        seen = fresh
        return cand, seen
    both = current.select(
        "user_id", "age", "preferences", "updated_at", F.col("versions").alias("_old")
    ).unionByName(latest.withColumn("_old", F.lit(None).cast("long")))
    merged = both.groupBy("user_id").agg(
        F.max_by(F.struct("age", "preferences"), "updated_at").alias("_latest"),
        F.max("updated_at").alias("updated_at"),
        F.max("_old").alias("_old"),
    )
    out = merged.join(new_counts, "user_id", "left").select(
        "user_id",
        F.col("_latest.age").alias("age"),
        F.col("_latest.preferences").alias("preferences"),
        "updated_at",
        (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("versions"),
    )
    seen = fresh if seen_versions is None else seen_versions.unionByName(fresh)
    return out, seen


def age_band(age) -> F.Column:
    """``struct(profile, nudge_strategy)`` of an age; NULL or NaN gives NULLs."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for bound, name, strategy in AGE_BANDS:
        value = F.struct(F.lit(name).alias("profile"), F.lit(strategy).alias("nudge_strategy"))
        cond = F.lit(True) if bound is None else age < F.lit(bound)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    empty = F.struct(F.lit(None).cast("string").alias("profile"), F.lit(None).cast("string").alias("nudge_strategy"))
    return F.when(age.isNull() | F.isnan(age), empty).otherwise(expr)


def age_profiles(current: DataFrame) -> DataFrame:
    """Each user's age band and strategy. Columns: ``user_id, age, profile, nudge_strategy``."""
    band = age_band("age")
    return current.select("user_id", "age", band["profile"].alias("profile"), band["nudge_strategy"].alias("nudge_strategy"))


def normalise_interactions(log: DataFrame) -> DataFrame:
    """Trimmed, lower-cased ``nudge_type`` and ``action_taken``; exact repeats dropped.

    ``feedback`` is kept exactly. Columns: ``user_id, timestamp, nudge_type,
    action_taken, feedback``.
    """
    out = log.select(
        "user_id",
        "timestamp",
        normalise_label("nudge_type").alias("nudge_type"),
        normalise_label("action_taken").alias("action_taken"),
        "feedback",
    )
    return out.dropDuplicates()


def distinct_rewards(log: DataFrame) -> DataFrame:
    """Reward rows with exact repeats dropped. Columns: ``user_id, reward_amount, timestamp``."""
    return log.select("user_id", "reward_amount", "timestamp").dropDuplicates()


def reward_summary(rewards: DataFrame) -> DataFrame:
    """Per user: reward rows, sum of non-NULL amounts (NULL if none), first and last time."""
    return rewards.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.sum("reward_amount").alias("total"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def _user_counts(interactions: DataFrame, accepted: Sequence[str]) -> DataFrame:
    acc = F.col("action_taken").isin(*accepted)
    return interactions.groupBy("user_id", "nudge_type").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if(F.coalesce(acc, F.lit(False))).alias("accepted")
    )


def _with_cohort(user_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    p = profiles.select("user_id", "profile", "nudge_strategy")
    return user_counts.join(p, "user_id", "left")


def cohort_nudge_rates(interactions: DataFrame, profiles: DataFrame, accepted: Sequence[str] = ACCEPTED_ACTIONS) -> DataFrame:
    """Acceptance rate of each nudge type within each age cohort (NULL cohort included).

    Columns: ``profile, nudge_type, shown, accepted, rate``.
    """
    counts = _with_cohort(_user_counts(interactions, accepted), profiles)
    rates = counts.groupBy("profile", "nudge_type").agg(F.sum("shown").alias("shown"), F.sum("accepted").alias("accepted"))
    return rates.select(
        "profile",
        "nudge_type",
        F.col("shown").cast("long"),
        F.col("accepted").cast("long"),
        safe_ratio("accepted", "shown").alias("rate"),
    )


def select_nudges(
    interactions: DataFrame,
    profiles: DataFrame,
    k: int = TOP_K,
    m: float = SMOOTHING,
    accepted: Sequence[str] = ACCEPTED_ACTIONS,
) -> DataFrame:
    """Top ``k`` nudge types per user, the user's rate smoothed toward the cohort's.

    ``score = (accepted + m * cohort_rate) / (shown + m)`` over the nudge types
    seen in the user's cohort (the user's own counts 0 for types they never
    saw); ties by type name. Users without interactions get no rows.
    Columns: ``user_id, rank, nudge_type, score, profile, nudge_strategy``.
    """
    counts = _with_cohort(_user_counts(interactions, accepted), profiles)
    counts = counts.withColumn("_cohort", F.coalesce("profile", F.lit(_NO_COHORT)))
    cohort = counts.groupBy("_cohort", "nudge_type").agg(
        (F.sum("accepted") / F.sum("shown")).alias("cohort_rate")
    )
    users = counts.select("user_id", "_cohort", "profile", "nudge_strategy").distinct()
    cand = users.join(cohort, "_cohort")
    own = counts.select("user_id", "nudge_type", "shown", "accepted")
    cand = cand.join(own, ["user_id", "nudge_type"], "left").fillna(0, ["shown", "accepted"])
    score = (F.col("accepted") + F.lit(float(m)) * F.col("cohort_rate")) / (F.col("shown") + F.lit(float(m)))
    cand = cand.withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("nudge_type")))
    ranked = cand.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), "nudge_type", "score", "profile", "nudge_strategy")


def cohort_label_rates(summary: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of flagged windows per age cohort (users without profile in the NULL cohort)."""
    j = summary.join(profiles.select("user_id", "profile"), "user_id", "left")
    agg = j.groupBy("profile").agg(
        F.count(F.lit(1)).alias("users"), F.sum("windows").alias("windows"), F.sum("flagged").alias("flagged")
    )
    return agg.select(
        "profile",
        F.col("users").cast("long"),
        F.col("windows").cast("long"),
        F.col("flagged").cast("long"),
        safe_ratio("flagged", "windows").alias("flagged_share"),
    )
