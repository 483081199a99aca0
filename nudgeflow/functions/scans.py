"""Ordered scans over series that may be far too long for one task.

A plain ``Window.partitionBy(user_id).orderBy(...)`` sends a whole series to a
single task. One shared account can hold a large share of all rows, so the
ordered operators here cut each series into *segments* (contiguous ranges of
the order), run the window inside ``(keys, segment)``, and stitch segments
together with a small per-segment table: row offsets for numbering, and the
last / first known values carried across segment borders for filling.

The per-segment table has one row per segment, far smaller than the data, so
its own window (partitioned by the series key only) stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import epoch_micros

# Segments of rows whose time is NULL are numbered from here on: they sort after every known time.
NULL_TIME_SEGMENT = 1 << 61
_NULL_MIDDLE = 1 << 62

MINUTE = 60_000_000
#: Numbers of the tie-breaking column that are counted together.
TIE_BLOCK = 1 << 16


def _width(block: int, fullest: str, rows_per_segment: int) -> Column:
    """Span of a segment: as many whole blocks as surely fit, or a part of one, from the fullest block's rows."""
    share = F.lit(float(rows_per_segment)) / F.col(fullest)
    width = F.when(share >= 1, F.floor(share) * F.lit(block)).otherwise(F.floor(share * F.lit(block)))
    return F.greatest(F.lit(1), width).cast("long")


def time_segments(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    rows_per_segment: int,
    out: str = "_segment",
    sizing: DataFrame | None = None,
    tie: str | None = None,
) -> DataFrame:
    """Add a segment number that grows with ``ts`` inside each series.

    A series of up to ``rows_per_segment`` rows is one segment. Of a longer one
    the rows are counted per minute, and segments span as many minutes as hold
    ``rows_per_segment`` rows even where the series is densest. A stray reading
    from another decade therefore gets a segment of its own and changes no other.
    Rows with a NULL time sort last. With ``tie``, a whole-number column that
    orders them, they are cut into segments in the same way.

    ``sizing`` (default ``df``) is the table that is counted. Any segmentation
    gives the same scan results, so an upstream table (say, before
    de-duplication) may size the segments and save evaluating ``df`` again.

    Both broadcasts hold one row per long series, at most ``total rows /
    rows_per_segment``: the rows are never shuffled by series key here, which
    would send a hot series to one task.
    """
    us = epoch_micros(ts)
    counted = df if sizing is None else sizing
    at_tie = F.lit(0).cast("long") if tie is None else F.col(tie).cast("long")
    long_series = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_seg_n")).where(F.col("_seg_n") > rows_per_segment)
    timed = us.isNotNull()
    block = F.when(timed, F.floor(us / F.lit(MINUTE))).otherwise(
        F.floor(at_tie / F.lit(TIE_BLOCK)) if sizing is None or tie in sizing.columns else F.lit(0)
    )
    fullest = (
        counted.join(F.broadcast(long_series.select(*keys)), list(keys))
        .groupBy(*keys, timed.alias("_seg_timed"), block.alias("_seg_block"))
        .agg(F.count(F.lit(1)).alias("_seg_n"))
        .groupBy(*keys)
        .agg(
            F.coalesce(F.max(F.when(F.col("_seg_timed"), F.col("_seg_n"))), F.lit(1)).alias("_seg_most"),
            F.coalesce(F.max(F.when(~F.col("_seg_timed"), F.col("_seg_n"))), F.lit(1)).alias("_seg_most_null"),
        )
    )
    widths = fullest.select(
        *keys,
        _width(MINUTE, "_seg_most", rows_per_segment).alias("_seg_w"),
        _width(TIE_BLOCK, "_seg_most_null", rows_per_segment).alias("_seg_w_null"),
    )
    reach = F.lit(NULL_TIME_SEGMENT)
    place = F.greatest(-reach, F.least(reach, F.floor(at_tie / F.col("_seg_w_null")).cast("long")))
    # Never NULL, and declared so (the coalesce), which keeps the optimizer from
    # adding NULL checks on one side of the stitching join but not the other.
    seg = F.coalesce(
        F.when(us.isNull(), F.lit(_NULL_MIDDLE) + F.coalesce(place, F.lit(0)))
        .when(F.col("_seg_w").isNull(), F.lit(0).cast("long"))
        .otherwise(F.floor(us / F.col("_seg_w")).cast("long")),
        F.lit(_NULL_MIDDLE),
    )
    joined = df.join(F.broadcast(widths), list(keys), "left")
    return joined.withColumn(out, seg).drop("_seg_w", "_seg_w_null")


def index_segments(index: str, rows_per_segment: int) -> Column:
    """Segment number of an existing 0-based position column."""
    return F.coalesce(F.floor(F.col(index) / F.lit(rows_per_segment)).cast("long"), F.lit(0).cast("long"))


def segmented_scan(
    df: DataFrame,
    keys: Sequence[str],
    segment: str,
    order: Sequence[str],
    *,
    index: str | None = None,
    ffill: Iterable[str] = (),
    bfill: Iterable[str] = (),
    fill: Iterable[str] = (),
    prev: dict[str, str] | None = None,
    total: dict[str, str] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Ordered per-series computations, run segment by segment.

    Rows are ordered by ``order`` (ascending, NULLs last) within ``keys``;
    ``segment`` must never decrease along that order. Rows with a NULL key are
    dropped.

    * ``index``: name of a new 0-based position of each row in its series.
    * ``ffill``: columns replaced by their last non-NULL value so far.
    * ``bfill``: columns replaced by their next non-NULL value from here on.
    * ``fill``: forward fill, then backward fill for what remains (leading NULLs).
    * ``prev``: ``{new_column: column}``, the column's value on the previous row.
    * ``total``: ``{new_column: column}``, the column's sum up to and including the row.
    * ``size``: name of a new column with the number of rows of the series.
    """
    keys = list(keys)
    ffill, bfill, fill = list(ffill), list(bfill), list(fill)
    prev, total = dict(prev or {}), dict(total or {})
    fwd_cols = ffill + fill
    # A full backward fill needs a descending pass. After a forward fill only a
    # series' leading NULLs remain, and their next known value is the series'
    # first known value, which the per-segment table gives: ``fill`` columns
    # need no second pass over the rows.
    bwd_cols = bfill
    part = keys + [segment]
    # A row without a series key belongs to no series. Filtering here, before
    # the two branches below split, keeps their shuffles identical, so Spark
    # runs the shuffle once and reuses it.
    for k in keys:
        df = df.where(F.col(k).isNotNull())

    wp = Window.partitionBy(*part)
    asc = [F.col(c).asc_nulls_last() for c in order]
    dsc = [F.col(c).desc_nulls_first() for c in order]
    w_up = wp.orderBy(*asc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_down = wp.orderBy(*dsc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ord = wp.orderBy(*asc)

    local = {"_scan_li": F.row_number().over(w_ord) - F.lit(1)}
    for c in fwd_cols:
        local[f"_scan_f_{c}"] = F.last(c, ignorenulls=True).over(w_up)
    for c in bwd_cols:
        local[f"_scan_b_{c}"] = F.last(c, ignorenulls=True).over(w_down)
    for new, c in prev.items():
        local[f"_scan_p_{new}"] = F.lag(c).over(w_ord)
    for new, c in total.items():
        local[f"_scan_t_{new}"] = F.sum(c).over(w_up)
    rows = df.withColumns(local)

    # One row per segment, aggregated from the windowed rows: they are already
    # partitioned by (keys, segment), so this adds no shuffle.
    li = F.col("_scan_li")
    aggs = [F.count(F.lit(1)).alias("_scan_n")]
    for c in fwd_cols:
        aggs.append(F.max_by(c, F.when(F.col(c).isNotNull(), li)).alias(f"_seg_last_{c}"))
    for c in bwd_cols + fill:
        aggs.append(F.min_by(c, F.when(F.col(c).isNotNull(), li)).alias(f"_seg_first_{c}"))
    for new, c in prev.items():
        aggs.append(F.max_by(c, li).alias(f"_seg_tail_{new}"))
    for new, c in total.items():
        aggs.append(F.sum(c).alias(f"_seg_sum_{new}"))
    seg = rows.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(F.col(segment).asc())
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(segment).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = [*part, F.coalesce(F.sum("_scan_n").over(before), F.lit(0)).alias("_scan_off")]
    for c in fwd_cols:
        carries.append(F.last(f"_seg_last_{c}", ignorenulls=True).over(before).alias(f"_carry_f_{c}"))
    for c in bwd_cols:
        carries.append(F.last(f"_seg_first_{c}", ignorenulls=True).over(after).alias(f"_carry_b_{c}"))
    whole = Window.partitionBy(*keys).orderBy(F.col(segment).asc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for c in fill:
        carries.append(F.first(f"_seg_first_{c}", ignorenulls=True).over(whole).alias(f"_carry_s_{c}"))
    for new in prev:
        carries.append(F.lag(f"_seg_tail_{new}").over(ws).alias(f"_carry_p_{new}"))
    for new in total:
        carries.append(F.coalesce(F.sum(f"_seg_sum_{new}").over(before), F.lit(0)).alias(f"_carry_t_{new}"))
    if size:
        carries.append(F.sum("_scan_n").over(whole).alias(size))
    seg = seg.select(*carries)

    # Every row has its segment's row. A left join (rather than inner) adds no
    # inferred filters to the rows, so both branches read one shared shuffle.
    out = rows.join(seg, part, "left")
    result = {}
    if index:
        result[index] = (F.col("_scan_off") + F.col("_scan_li")).cast("long")
    for c in ffill:
        result[c] = F.coalesce(F.col(f"_scan_f_{c}"), F.col(f"_carry_f_{c}"))
    for c in bfill:
        result[c] = F.coalesce(F.col(f"_scan_b_{c}"), F.col(f"_carry_b_{c}"))
    for c in fill:
        result[c] = F.coalesce(F.col(f"_scan_f_{c}"), F.col(f"_carry_f_{c}"), F.col(f"_carry_s_{c}"))
    for new in prev:
        result[new] = F.when(F.col("_scan_li") == 0, F.col(f"_carry_p_{new}")).otherwise(F.col(f"_scan_p_{new}"))
    for new in total:
        result[new] = F.coalesce(F.col(f"_scan_t_{new}"), F.lit(0)) + F.col(f"_carry_t_{new}")
    out = out.withColumns(result)
    helper = [c for c in out.columns if c.startswith(("_scan_", "_carry_"))]
    return out.drop(*helper)
