"""Which apps carry compulsive-looking activity.

App names arrive with case and white-space variants ("ReelRush", " reelrush",
"Reel\tRush"), so they are compared by a key: white space trimmed, inner runs
of white space collapsed to one space, lower case. A reading counts as flagged
when it lies inside at least one flagged window of its user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of

# White space for app names: ASCII white space and every Unicode separator.
_SPACE = r"[\t\n\x0B\f\r\p{Z}]"


def app_key(c) -> Column:
    """Comparison key of an app name (NULL stays NULL)."""
    trimmed = F.regexp_replace(col_of(c), rf"^{_SPACE}+|{_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{_SPACE}+", " "))


def flagged_rows(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``user_id, row_idx, flagged``: the rows inside flagged windows, ``flagged`` being 1.

    A window's rows follow one another, so its first and last one stand for all
    of them until the flagged windows are known.
    """
    spans = members.groupBy("user_id", "window_id").agg(F.min("row_idx").alias("first"), F.max("row_idx").alias("last"))
    flagged = spans.join(labels.where(F.col("label") == 1), ["user_id", "window_id"], "left_semi")
    rows = flagged.select("user_id", F.explode(F.sequence("first", "last")).alias("row_idx")).distinct()
    return rows.withColumn("flagged", F.lit(1).cast("long"))


def app_compulsive_share(cleaned: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Per app key: users, readings, readings in flagged windows and their share.

    Counts are taken per (app, user) first, so one busy app or user is reduced
    map-side before the per-app totals. Columns: ``app, users, readings,
    flagged_readings, flagged_share``.
    """
    flags = flagged_rows(members, labels)
    rows = cleaned.select("user_id", "row_idx", app_key("active_app").alias("app"))
    rows = rows.join(flags, ["user_id", "row_idx"], "left")
    per_user = rows.groupBy("app", "user_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.coalesce(F.col("flagged"), F.lit(0))).alias("flagged")
    )
    per_app = per_user.groupBy("app").agg(
        F.count(F.lit(1)).alias("users"), F.sum("readings").alias("readings"), F.sum("flagged").alias("flagged_readings")
    )
    return per_app.select(
        "app",
        F.col("users").cast("long"),
        F.col("readings").cast("long"),
        F.col("flagged_readings").cast("long"),
        (F.col("flagged_readings") / F.col("readings")).alias("flagged_share"),
    )
