"""Per-window behavioural features and the heuristic compulsive-use label.

A window's values are gathered once into arrays (one group per window, whose
size is bounded by the window length), and every feature is an expression over
those arrays: means, deviations, the interpolated 75th percentile, counts
above thresholds. The same expressions therefore work on windows built from
rows (a ``groupBy``) and on stored tensors (no shuffle at all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clip01
from .windows import windows_per_block

LABEL_THRESHOLD = 0.7

# Weights of the composite compulsive score: |mean scroll|, burst share,
# swipe intensity, touch variation, spike share.
SCORE_WEIGHTS = (0.25, 0.20, 0.20, 0.20, 0.15)


def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def _mean(a: Column) -> Column:
    return _sum(a) / F.size(a)


def _sq_dev(a: Column, mean: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))


def _quantile_linear(a: Column, q: float) -> Column:
    """Quantile ``q`` of a non-empty array, interpolating between order statistics."""
    srt = F.array_sort(a)
    pos = F.lit(q) * (F.size(a) - F.lit(1)).cast("double")
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a_lo = F.element_at(srt, lo + F.lit(1))
    a_hi = F.element_at(srt, hi + F.lit(1))
    return a_lo + (a_hi - a_lo) * (pos - lo.cast("double"))


def add_window_scores(df: DataFrame, scroll: Column, swipes: Column, touches: Column) -> DataFrame:
    """Add the six features and ``label_score`` of each window row of ``df``.

    ``scroll``, ``swipes`` and ``touches`` are non-empty ``array<double>``
    expressions over a window's standardised scroll speed, swipe count and
    touches per minute. Intermediate statistics are projected once and reused.
    """
    df = df.withColumns({"_f_s": scroll, "_f_v": swipes, "_f_t": touches})
    s, v, t = F.col("_f_s"), F.col("_f_v"), F.col("_f_t")
    df = df.withColumns(
        {
            "_f_w": F.size(s).cast("double"),
            "_f_ms": _mean(s),
            "_f_mv": _mean(v),
            "_f_mt": _mean(t),
            "_f_p75": _quantile_linear(s, 0.75),
        }
    )
    w, ms, mv, mt = F.col("_f_w"), F.col("_f_ms"), F.col("_f_mv"), F.col("_f_mt")
    df = df.withColumns(
        {
            "_f_sds": F.sqrt(_sq_dev(s, ms) / w),
            "_f_sdt": F.when(w > 1, F.sqrt(_sq_dev(t, mt) / (w - F.lit(1.0)))),
        }
    )
    sds, sdt, p75 = F.col("_f_sds"), F.col("_f_sdt"), F.col("_f_p75")
    burst = F.size(F.filter(s, lambda x: x > p75)).cast("double") / w
    spikes = F.size(F.filter(s, lambda x: F.abs(x - ms) > F.lit(2.0) * sds)).cast("double") / w
    df = df.withColumns(
        {
            "avg_scroll_speed": ms,
            "burst_scrolls": burst,
            "swipe_intensity": (F.abs(mv) + F.abs(mt)) / F.lit(2.0),
            "touch_variation": F.when(mt == 0, F.lit(0.0)).otherwise(sdt / F.abs(mt)),
            "engagement_spike": F.when((w < 2) | (sds == 0), F.lit(0.0)).otherwise(spikes),
            "label_score": (F.abs(ms) + F.abs(mv) + F.abs(mt)) / F.lit(3.0),
        }
    )
    a, b, c, d, e = SCORE_WEIGHTS
    raw = (
        F.lit(a) * F.abs(F.col("avg_scroll_speed"))
        + F.lit(b) * F.col("burst_scrolls")
        + F.lit(c) * F.col("swipe_intensity")
        + F.lit(d) * F.col("touch_variation")
        + F.lit(e) * F.col("engagement_spike")
    )
    df = df.withColumn("compulsive_score", clip01(raw))
    return df.drop(*[c for c in df.columns if c.startswith("_f_")])


def label_of(label_score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """1 when the label score is strictly above ``threshold``, else 0."""
    return F.when(label_score > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("long")


def gather_windows(members: DataFrame, value_columns: list[str]) -> DataFrame:
    """One row per window with its member rows as an array sorted by ``pos``.

    ``members`` is the output of ``sliding_windows`` carrying ``value_columns``.
    Columns: ``user_id, window_id, step_rows, steps`` where ``steps`` is
    ``array<struct<pos, value columns...>>``.

    Overlapping windows share most rows. Each block's rows are gathered and sorted
    once, and its windows are cut out of them.
    """
    size, step = F.col("size_rows"), F.col("step_rows")
    first = F.col("window_block") * windows_per_block(step)
    # Of a row's windows in the block, only the first one brings it along.
    new = (F.col("pos") + step >= size) | (F.col("window_id") == first)
    place = ((F.col("window_id") - first) * step + F.col("pos")).cast("int")
    row = F.struct(place.alias("place"), *[F.col(c) for c in value_columns])
    blocks = (
        members.where(new)
        .select("user_id", "window_block", "size_rows", "step_rows", row.alias("row"))
        .groupBy("user_id", "window_block")
        .agg(
            F.first("size_rows").alias("size_rows"),
            F.first("step_rows").alias("step_rows"),
            F.array_sort(F.collect_list("row")).alias("rows"),
        )
    )
    # The last row of a block ends its last window.
    last = F.floor((F.element_at("rows", -1)["place"] - size + F.lit(1)) / step).cast("int")

    def window(k: Column) -> Column:
        own = F.slice("rows", k * F.least(size, step) + F.lit(1), size)
        steps = F.transform(own, lambda row, pos: F.struct(pos.alias("pos"), *[row[c].alias(c) for c in value_columns]))
        return F.struct((first + k).alias("window_id"), steps.alias("steps"))

    windows = F.transform(F.sequence(F.lit(0), last), window)
    return blocks.select("user_id", "step_rows", F.inline(windows)).select("user_id", "window_id", "step_rows", "steps")


def field_array(steps: str | Column, field: str) -> Column:
    """The array of one field of an array of structs."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    return F.transform(steps, lambda s: s[field])


def features_of_steps(windows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Add the six features, ``label_score`` and ``label`` to gathered windows."""
    out = add_window_scores(
        windows,
        field_array("steps", "scroll_speed"),
        field_array("steps", "swipe_count"),
        field_array("steps", "touches_per_minute"),
    )
    return out.withColumn("label", label_of(F.col("label_score"), threshold))


def features_of_tensor(windows: DataFrame, channel_names=("scroll_speed", "swipe_count", "touches_per_minute")) -> DataFrame:
    """Add the six features to stored windows, straight from their tensors.

    Channel positions come from each window's ``channels`` list, the values are
    widened from float to double. No shuffle: every window is one row.
    """
    def channel(name: str) -> Column:
        idx = F.array_position(F.col("channels"), name).cast("int")
        check = F.when(idx == 0, F.raise_error(F.lit(f"channel {name} missing from the window's channel list")))
        return F.transform(
            F.col("tensor"), lambda step: F.coalesce(check.cast("double"), F.element_at(step, idx).cast("double"))
        )

    s, v, t = (channel(n) for n in channel_names)
    return add_window_scores(windows, s, v, t).drop("label_score")
