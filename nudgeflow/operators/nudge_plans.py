"""Plan when, how and with what each user is nudged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalise_label

QUIET_HOURS = "quiet_hours"
CHANNEL = "nudge_channel"
NO_CHANNEL = "none"
_HOUR = "([01][0-9]|2[0-3])"


def preference(name: str) -> Column:
    """The first non-NULL value of a named preference, trimmed and in lower case; NULL if not set."""
    own = F.filter("preferences", lambda p: (normalise_label(p["name"]) == name) & p["value"].isNotNull())
    return normalise_label(F.get(own, F.lit(0))["value"])


def _is_quiet(hour: Column, span: Column) -> Column:
    """Whether ``hour`` lies in a span such as ``22-07``; any other text bars no hour."""
    valid = span.rlike(f"^{_HOUR}-{_HOUR}$")
    start, end = (F.when(valid, F.regexp_extract(span, f"^{_HOUR}-{_HOUR}$", i).cast("int")) for i in (1, 2))
    return (
        F.when(start < end, (hour >= start) & (hour < end))
        .when(start > end, (hour >= start) | (hour < end))
        .otherwise(F.lit(False))
    )


def plan_nudges(stretches: DataFrame, profiles: DataFrame, strategies: DataFrame, ranked: DataFrame) -> DataFrame:
    """One nudge plan per user with compulsive-looking windows in an hour that they allow.

    ``stretches`` are flagged windows with ``start_ts``, ``profiles`` the current
    profiles with their preferences, ``strategies`` their age bands and
    ``ranked`` the users' ranked nudges. The hour is the allowed one in which
    most flagged windows start, the earliest among equals. Users who set their
    channel to ``none`` get no plan; those without a profile allow every hour.
    Columns: ``user_id, hour, windows, nudge_type, nudge_strategy, channel``.
    """
    hourly = (
        stretches.where(F.col("start_ts").isNotNull())
        .groupBy("user_id", F.hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("windows"))
    )
    wishes = profiles.select("user_id", preference(QUIET_HOURS).alias("quiet"), preference(CHANNEL).alias("channel"))
    allowed = hourly.join(wishes, "user_id", "left").where(
        ~_is_quiet(F.col("hour"), F.col("quiet")) & ~F.col("channel").eqNullSafe(NO_CHANNEL)
    )
    best = allowed.groupBy("user_id", "channel").agg(
        F.max_by(F.struct("hour", "windows"), F.struct("windows", -F.col("hour"))).alias("best")
    )
    first = ranked.where(F.col("rank") == 1).select("user_id", "nudge_type")
    planned = best.join(first, "user_id", "left").join(strategies.select("user_id", "nudge_strategy"), "user_id", "left")
    return planned.select("user_id", "best.hour", "best.windows", "nudge_type", "nudge_strategy", "channel")
