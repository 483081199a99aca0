"""Sampling rate, window geometry and sliding row-count windows.

A window covers a fixed number of *rows*, chosen per user so that it spans
about ``window_seconds`` at that user's typical sampling interval, and windows
start every ``step`` rows. Spark's ``window()`` is time-based and
``rowsBetween`` needs literal bounds, so membership is computed arithmetically:
row ``i`` belongs to windows ``ceil((i - size + 1) / step)`` through
``floor(i / step)`` (clipped to existing windows) and is exploded into them.

Windows are built in blocks of consecutive ones. Rows are shuffled by user and
block before they multiply, so a user with a large share of all rows is spread
over as many tasks as their series has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import grouped_quantile
from ..functions.scans import index_segments, segmented_scan
from .cleaning import KEYS, ROWS_PER_SEGMENT

WINDOW_SECONDS = 30
STEP_SECONDS = 10
#: Consecutive windows of a user that one task builds together, at most.
WINDOWS_PER_BLOCK = 256
#: Rows after which a block of windows ends sooner, so that long windows don't make it large.
ROWS_PER_BLOCK = 10_000
#: Rows of a user that meet the window geometry in one task.
ROWS_PER_PART = 100_000


def sample_gaps(cleaned: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Microseconds and seconds since each user's previous row (NULL for row 0).

    A cleaned series that already carries ``gap_us`` (see
    ``cleaning.clean_series``) is read as it is; otherwise the gaps are taken
    by an ordered scan over ``row_idx``.
    Columns: ``user_id, row_idx, gap_us, gap_seconds``.
    """
    if "gap_us" in cleaned.columns:
        gap = F.col("gap_us")
        scanned = cleaned
    else:
        staged = cleaned.select("user_id", "row_idx", "timestamp").withColumn(
            "_segment", index_segments("row_idx", rows_per_segment)
        )
        scanned = segmented_scan(staged, KEYS, "_segment", ["row_idx"], prev={"_prev_ts": "timestamp"})
        gap = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("timestamp"))
    return scanned.select(
        "user_id", "row_idx", gap.alias("gap_us"), (gap.cast("double") / F.lit(1e6)).alias("gap_seconds")
    )


def sampling_interval(cleaned: DataFrame, gaps: DataFrame, approx: bool = False) -> DataFrame:
    """Each cleaned user's median gap in seconds (1.0 without gaps or when <= 0).

    The median interpolates between the two middle gaps for an even count and
    is computed without buffering a user's gaps in one task; ``approx`` stops
    at the gap histogram (within 1% of the exact median).
    Columns: ``user_id, interval_seconds, n_gaps``.
    """
    med = grouped_quantile(gaps, KEYS, "gap_us", 0.5, approx=approx)
    users = cleaned.select(*KEYS).distinct()
    out = users.join(med, KEYS, "left")
    seconds = F.col("quantile") / F.lit(1e6)
    interval = F.when(F.col("quantile").isNull() | (seconds <= 0), F.lit(1.0)).otherwise(seconds)
    return out.select(
        "user_id", interval.alias("interval_seconds"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_gaps")
    )


def window_geometry(
    cleaned: DataFrame,
    interval: DataFrame,
    window_seconds: float = WINDOW_SECONDS,
    step_seconds: float = STEP_SECONDS,
) -> DataFrame:
    """Per user: rows, interval, window size and step in rows, number of full windows.

    Sizes round half to even (``bround``) with a floor of one row. A user with
    fewer rows than the window size has no windows.
    Columns: ``user_id, n_rows, interval_seconds, size_rows, step_rows, n_windows``.
    """
    counts = cleaned.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    g = counts.join(interval.select("user_id", "interval_seconds"), KEYS, "left")
    size = F.greatest(F.lit(1), F.bround(F.lit(float(window_seconds)) / F.col("interval_seconds"), 0).cast("int"))
    step = F.greatest(F.lit(1), F.bround(F.lit(float(step_seconds)) / F.col("interval_seconds"), 0).cast("int"))
    g = g.withColumns({"size_rows": size, "step_rows": step})
    n_windows = F.when(
        F.col("n_rows") < F.col("size_rows"), F.lit(0).cast("long")
    ).otherwise(F.floor((F.col("n_rows") - F.col("size_rows")) / F.col("step_rows")).cast("long") + F.lit(1))
    return g.select(
        "user_id",
        F.col("n_rows").cast("long"),
        "interval_seconds",
        "size_rows",
        "step_rows",
        n_windows.alias("n_windows"),
    )


def fixed_geometry(cleaned: DataFrame, size_rows: int, step_rows: int) -> DataFrame:
    """Geometry with the same window size and step for every user."""
    counts = cleaned.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    n_windows = F.when(F.col("n_rows") < F.lit(size_rows), F.lit(0).cast("long")).otherwise(
        F.floor((F.col("n_rows") - F.lit(size_rows)) / F.lit(step_rows)).cast("long") + F.lit(1)
    )
    return counts.select(
        "user_id",
        F.col("n_rows").cast("long"),
        F.lit(None).cast("double").alias("interval_seconds"),
        F.lit(size_rows).alias("size_rows"),
        F.lit(step_rows).alias("step_rows"),
        n_windows.alias("n_windows"),
    )


def windows_per_block(step_rows: Column) -> Column:
    """Number of consecutive windows in a block, at least one."""
    fitting = F.floor(F.lit(ROWS_PER_BLOCK) / step_rows).cast("long")
    return F.greatest(F.lit(1).cast("long"), F.least(F.lit(WINDOWS_PER_BLOCK).cast("long"), fitting))


def _first_window(i: Column, size: Column, step: Column) -> Column:
    """ceil((i - size + 1) / step) with integer arithmetic, never below window 0."""
    return F.greatest(F.lit(0).cast("long"), -F.floor((size - F.lit(1) - i) / step).cast("long"))


def _windows_of_one_shape(rows: DataFrame, geometry: DataFrame, size_rows: int, step_rows: int) -> DataFrame:
    i, w, s = F.col("row_idx"), F.lit(size_rows).cast("long"), F.lit(step_rows).cast("long")
    per_block = windows_per_block(s)
    lo, hi = _first_window(i, w, s), F.floor(i / s).cast("long")
    own = F.sequence(F.floor(lo / per_block), F.floor(hi / per_block))
    # With a step beyond the size, some rows lie between two windows.
    j = rows.where(lo <= hi).withColumn("window_block", F.explode(own)).repartition("user_id", "window_block")
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_windows") - F.lit(1)) / per_block))
    j = j.join(geometry.withColumn("window_block", F.explode(blocks)), [*KEYS, "window_block"])
    start = F.col("window_block") * per_block
    first, last = F.greatest(lo, start), F.least(hi, start + per_block - F.lit(1), F.col("n_windows") - F.lit(1))
    j = j.where(first <= last).withColumn("window_id", F.explode(F.sequence(first, last)))
    return j.withColumn("pos", (i - F.col("window_id") * s).cast("int")).drop("n_windows")


def sliding_windows(
    rows: DataFrame, geometry: DataFrame, size_rows: int | None = None, step_rows: int | None = None
) -> DataFrame:
    """Explode each row into the windows that contain it.

    ``rows`` holds ``user_id, row_idx`` and any value columns, which are
    carried along. Adds ``window_id`` and ``pos`` (``row_idx - window_id *
    step``), the user's ``size_rows`` and ``step_rows``, and ``window_block``, by
    which the result is partitioned together with ``user_id``. Rows covered by
    no window (a short series, the tail) drop out.

    Rows meet the geometry by user and part of the series, so a long series
    isn't joined in one task. Where ``geometry`` gives all users one size and
    step, naming them as ``size_rows`` and ``step_rows`` saves shuffling the rows
    for that: their blocks are then known before, and they meet it block by block.
    """
    g = geometry.where(F.col("n_windows") > 0).select("user_id", "size_rows", "step_rows", "n_windows")
    if size_rows is not None and step_rows is not None:
        return _windows_of_one_shape(rows, g, size_rows, step_rows)
    last_row = (F.col("n_windows") - F.lit(1)) * F.col("step_rows") + F.col("size_rows") - F.lit(1)
    parts = F.sequence(F.lit(0).cast("long"), F.floor(last_row / F.lit(ROWS_PER_PART)).cast("long"))
    j = rows.withColumn("_part", index_segments("row_idx", ROWS_PER_PART))
    j = j.join(g.withColumn("_part", F.explode(parts)), [*KEYS, "_part"], "inner").drop("_part")
    i, w, s = F.col("row_idx"), F.col("size_rows").cast("long"), F.col("step_rows").cast("long")
    lo = _first_window(i, w, s)
    hi = F.least(F.floor(i / s).cast("long"), F.col("n_windows") - F.lit(1))
    j = j.withColumns({"_lo": lo, "_hi": hi}).where(F.col("_lo") <= F.col("_hi"))
    per_block = windows_per_block(s)
    block = F.floor(F.col("_lo") / per_block), F.floor(F.col("_hi") / per_block)
    j = j.withColumn("window_block", F.explode(F.sequence(*block))).repartition("user_id", "window_block")
    start = F.col("window_block") * per_block
    within = F.sequence(F.greatest(F.col("_lo"), start), F.least(F.col("_hi"), start + per_block - F.lit(1)))
    j = j.withColumn("window_id", F.explode(within))
    j = j.withColumn("pos", (i - F.col("window_id") * s).cast("int"))
    return j.drop("_lo", "_hi", "n_windows")
