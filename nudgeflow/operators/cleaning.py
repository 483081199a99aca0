"""Telemetry cleaning: one row per reading, time order, gap filling.

The steps mirror what a data scientist does to a single phone log in pandas
(sort by time, forward fill, backward fill, drop rows without the critical
channels), re-expressed per user series and run segment by segment so that a
series of any length is spread over many tasks (see ``functions.scans``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null_all
from ..functions.scans import NULL_TIME_SEGMENT, index_segments, segmented_scan, time_segments
from ..sources.tables import TELEMETRY

KEYS = ["user_id"]
TIE = "reading_id"
# Columns that are filled along each series (everything but the keys).
FILLED = [
    "timestamp",
    "scroll_speed",
    "swipe_count",
    "touches_per_minute",
    "session_duration",
    "screen_on_off",
    "active_app",
]
# Channels a usable reading must have.
CRITICAL = ["scroll_speed", "swipe_count", "touches_per_minute"]
CLEAN_COLUMNS = ["user_id", "row_idx", "reading_id", *FILLED]

# Rows per ordered segment. A series longer than this is ordered and filled by
# several tasks; shorter series take one segment.
ROWS_PER_SEGMENT = 1_000_000


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per ``reading_id``: the earliest delivery, NaN turned into NULL.

    Re-deliveries repeat the values with a later ``received_at``, so the row
    with the earliest ``received_at`` is kept. The window is keyed by the
    reading id, so it spreads evenly however skewed the users are.
    """
    cols = [f.name for f in TELEMETRY.fields]
    first = Window.partitionBy("reading_id").orderBy(F.col("received_at").asc_nulls_last())
    dedup = raw.select(*cols).withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    return nan_to_null_all(dedup.drop("_rn"))


def order_samples(
    readings: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT, sizing: DataFrame | None = None
) -> DataFrame:
    """Number each user's readings 0, 1, 2... by time (NULL times last, ties by reading id).

    Returns the input columns plus ``row_idx``. ``sizing`` optionally sizes the
    ordered segments (see ``time_segments``).
    """
    staged = time_segments(readings, KEYS, "timestamp", rows_per_segment, sizing=sizing, tie=TIE)
    ordered = segmented_scan(staged, KEYS, "_segment", ["timestamp", TIE], index="row_idx")
    return ordered.drop("_segment")


def forward_fill(ordered: DataFrame, columns=FILLED, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Replace each NULL by the last non-NULL value earlier in the user's row order."""
    staged = ordered.withColumn("_segment", index_segments("row_idx", rows_per_segment))
    return segmented_scan(staged, KEYS, "_segment", ["row_idx"], ffill=list(columns)).drop("_segment")


def backward_fill(ordered: DataFrame, columns=FILLED, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Replace each NULL by the first non-NULL value later in the user's row order."""
    staged = ordered.withColumn("_segment", index_segments("row_idx", rows_per_segment))
    return segmented_scan(staged, KEYS, "_segment", ["row_idx"], bfill=list(columns)).drop("_segment")


def ordered_and_filled(
    readings: DataFrame,
    rows_per_segment: int = ROWS_PER_SEGMENT,
    sizing: DataFrame | None = None,
    columns: Sequence[str] = FILLED,
) -> DataFrame:
    """Order, forward fill and backward fill in a single windowed pass.

    Equal to ``backward_fill(forward_fill(order_samples(readings)))``: after a
    forward fill only leading NULLs remain, and those take the next known value.
    Also adds ``gap_us``, the microseconds since the previous row's filled time
    (NULL for row 0), taken in the same pass. Known times sort before missing
    ones, so a row with a known time follows a row whose time was known too,
    and a row whose time was filled repeats the time before it (gap 0).
    ``sizing`` optionally sizes the ordered segments (see ``time_segments``);
    ``columns`` are the ones to fill, the sample time among them. Readings that were numbered before keep their ``row_idx`` order at equal
    times, which may come from filling.
    """
    ties = [TIE]
    if "row_idx" in readings.columns:
        readings, ties = readings.withColumnRenamed("row_idx", "_given_idx"), ["_given_idx", TIE]
    staged = time_segments(readings, KEYS, "timestamp", rows_per_segment, sizing=sizing, tie=ties[0])
    out = segmented_scan(
        staged, KEYS, "_segment", ["timestamp", *ties], index="row_idx", fill=columns, prev={"_prev_ts": "timestamp"}
    )
    gap = (
        F.when(F.col("row_idx") == 0, F.lit(None))
        .when(F.col("_segment") >= F.lit(NULL_TIME_SEGMENT), F.when(F.col("timestamp").isNotNull(), F.lit(0)))
        .otherwise(F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("timestamp")))
        .cast("long")
    )
    return out.withColumn("gap_us", gap).drop("_segment", "_prev_ts", "_given_idx")


def drop_incomplete(filled: DataFrame) -> DataFrame:
    """Keep rows that have every critical channel.

    After both fills a critical channel is NULL only where it is NULL for the
    user's whole series, so this removes whole users and leaves ``row_idx``
    without gaps.
    """
    cond = None
    for c in CRITICAL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return filled.where(cond)


def incomplete_users(filled: DataFrame) -> DataFrame:
    """Users removed by :func:`drop_incomplete`, with their row count and empty channels.

    Columns: ``user_id, rows_dropped, missing`` (names of the wholly NULL
    critical channels, ascending).
    """
    counts = filled.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows_dropped"), *[F.count(c).alias(f"_n_{c}") for c in CRITICAL]
    )
    names = F.array(*[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in CRITICAL])
    missing = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    out = counts.select("user_id", "rows_dropped", missing.alias("missing"))
    return out.where(F.size("missing") > 0)


def clean_series(
    readings: DataFrame,
    rows_per_segment: int = ROWS_PER_SEGMENT,
    sizing: DataFrame | None = None,
    columns: Sequence[str] = FILLED,
) -> DataFrame:
    """The cleaned series of :func:`clean_telemetry` plus each row's ``gap_us``.

    Window preparation stores this once, so the sampling interval reads the
    gaps instead of ordering every series a second time. ``sizing`` (such as
    the raw deliveries) sizes the ordered segments without a second pass over
    the de-duplicated readings. ``columns`` are filled and kept.
    """
    filled = ordered_and_filled(readings, rows_per_segment, sizing, columns)
    return drop_incomplete(filled).select(*KEYS, "row_idx", TIE, *columns, "gap_us")


def clean_telemetry(readings: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Distinct readings to cleaned series: ordered, filled, incomplete users dropped.

    Columns: ``user_id, row_idx, reading_id, timestamp, scroll_speed,
    swipe_count, touches_per_minute, session_duration, screen_on_off,
    active_app``. Cleaning the output again returns it unchanged.
    """
    return clean_series(readings, rows_per_segment).select(*CLEAN_COLUMNS)


def null_profile(readings: DataFrame, cleaned: DataFrame) -> DataFrame:
    """NULL counts per column before (``raw``) and after (``cleaned``) cleaning.

    One aggregate per stage computes every column's count at once.
    Columns: ``stage, column_name, nulls, rows``.
    """

    def stage(df: DataFrame, name: str) -> DataFrame:
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("nulls")) for i, c in enumerate(cols)]
        )
        return agg.select(F.lit(name).alias("stage"), F.inline(pairs), F.col("_rows").alias("rows"))

    return stage(readings, "raw").unionByName(stage(cleaned, "cleaned")).select(
        "stage", "column_name", F.col("nulls").cast("long"), F.col("rows").cast("long")
    )
