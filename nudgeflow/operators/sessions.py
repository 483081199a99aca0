"""Usage sessions: runs of a user's readings without a long pause.

Readings come every few seconds while a phone is in use and stop for minutes
or hours between uses. A session starts at a user's first reading and at every
reading whose gap to the previous one exceeds a bound, and is named by the
position (``row_idx``) of its first reading. Each row finds its session start
with a forward fill along the series, run segment by segment, so a very long
series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scans import index_segments, segmented_scan
from .cleaning import KEYS, ROWS_PER_SEGMENT

# Longest pause, in seconds, that does not end a session.
SESSION_GAP_SECONDS = 300


def session_starts(series: DataFrame, max_gap_seconds: float = SESSION_GAP_SECONDS,
                   rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Add ``session_start``: the ``row_idx`` of the first reading of each row's session.

    ``series`` holds ``user_id, row_idx, gap_us`` (the cleaned series with its
    gaps); a NULL gap (first row, or no known time) starts a session.
    """
    bound = F.lit(int(max_gap_seconds * 1_000_000))
    starts = (F.col("row_idx") == 0) | F.col("gap_us").isNull() | (F.col("gap_us") > bound)
    staged = series.withColumns(
        {"_start": F.when(starts, F.col("row_idx")), "_segment": index_segments("row_idx", rows_per_segment)}
    )
    filled = segmented_scan(staged, KEYS, "_segment", ["row_idx"], ffill=["_start"])
    return filled.withColumnRenamed("_start", "session_start").drop("_segment")


def usage_sessions(series: DataFrame, max_gap_seconds: float = SESSION_GAP_SECONDS,
                   rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """One row per session with its span, size and mean intensity (unscaled values).

    Columns: ``user_id, session_start, start_ts, end_ts, readings,
    duration_seconds, mean_scroll_speed, swipes, mean_touches_per_minute``.
    """
    rows = series.select(
        "user_id", "row_idx", "gap_us", "timestamp", "scroll_speed", "swipe_count", "touches_per_minute"
    )
    tagged = session_starts(rows, max_gap_seconds, rows_per_segment)
    agg = tagged.groupBy("user_id", "session_start").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("scroll_speed").alias("mean_scroll_speed"),
        F.sum("swipe_count").alias("swipes"),
        F.avg("touches_per_minute").alias("mean_touches_per_minute"),
    )
    duration = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")).cast("double") / F.lit(1e6)
    return agg.select(
        "user_id",
        F.col("session_start").cast("long"),
        "start_ts",
        "end_ts",
        F.col("readings").cast("long"),
        duration.alias("duration_seconds"),
        "mean_scroll_speed",
        "swipes",
        "mean_touches_per_minute",
    )
