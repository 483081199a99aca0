"""Per-group quantiles of integer values that never buffer a whole group.

``percentile(x, 0.5)`` per group keeps every value of the group in one
aggregation buffer, which fails for a series holding a large share of the
data. Here values are first counted in logarithmic buckets (partial
aggregation shrinks a hot group to a few thousand counts), cumulative counts
locate the bucket holding each wanted rank, and only the values of those
buckets are counted exactly. The approximate variant stops after the first
level and answers with the bucket's middle, within about 0.5% of the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _log_bucket(v: Column, per_octave: int) -> Column:
    # Monotone in v: 0 -> 0, positives grow, negatives mirror below zero.
    pos = F.floor(F.log2(v.cast("double") + F.lit(1.0)) * F.lit(float(per_octave)))
    neg = -F.floor(F.log2(-v.cast("double") + F.lit(1.0)) * F.lit(float(per_octave))) - F.lit(1)
    return F.when(v >= 0, pos).otherwise(neg).cast("long")


def _bucket_middle(b: Column, per_octave: int) -> Column:
    # Bucket k >= 0 spans [2^(k/p) - 1, 2^((k+1)/p) - 1); bucket -k-1 mirrors it.
    k = F.when(b >= 0, b).otherwise(-b - F.lit(1)).cast("double")
    p = F.lit(float(per_octave))
    mid = (F.pow(F.lit(2.0), k / p) + F.pow(F.lit(2.0), (k + F.lit(1.0)) / p)) / F.lit(2.0) - F.lit(1.0)
    return F.when(b == 0, F.lit(0.0)).when(b > 0, mid).otherwise(-mid)


def _ranks(hist: DataFrame, keys: list[str], q: float) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("_q_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_q_before", F.coalesce(F.sum("_q_cnt").over(w), F.lit(0)))
    hist = hist.withColumn("_q_n", F.sum("_q_cnt").over(Window.partitionBy(*keys)))
    pos = F.lit(q) * (F.col("_q_n") - F.lit(1)).cast("double")
    return hist.withColumns(
        {"_q_lo": F.floor(pos).cast("long"), "_q_hi": F.ceil(pos).cast("long"), "_q_frac": pos - F.floor(pos)}
    )


def grouped_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float = 0.5,
    *,
    method: str = "linear",
    approx: bool = False,
    per_octave: int = 128,
) -> DataFrame:
    """Quantile ``q`` of the non-NULL integer ``value`` per group of ``keys``.

    Returns ``keys, n, quantile`` (double) for every group with at least one
    value. ``method='linear'`` interpolates between the two neighbouring order
    statistics at position ``q * (n - 1)``; ``method='lower'`` takes the lower.
    """
    keys = list(keys)
    v = F.col(value)
    src = df.where(v.isNotNull()).select(*keys, v.alias("_q_v")).withColumn(
        "_q_b", _log_bucket(F.col("_q_v"), per_octave)
    )
    hist = src.groupBy(*keys, "_q_b").agg(F.count(F.lit(1)).alias("_q_cnt"))
    hist = _ranks(hist, keys, q)
    end = F.col("_q_before") + F.col("_q_cnt")
    has_lo = (F.col("_q_before") <= F.col("_q_lo")) & (F.col("_q_lo") < end)
    has_hi = (F.col("_q_before") <= F.col("_q_hi")) & (F.col("_q_hi") < end)

    if approx:
        mid = _bucket_middle(F.col("_q_b"), per_octave)
        res = hist.groupBy(*keys).agg(
            F.first("_q_n").alias("n"),
            F.max(F.when(has_lo, mid)).alias("_v_lo"),
            F.max(F.when(has_hi, mid)).alias("_v_hi"),
            F.first("_q_frac").alias("_q_frac"),
        )
    else:
        targets = hist.where(has_lo | has_hi).select(*keys, "_q_b", "_q_before", "_q_lo", "_q_hi", "_q_frac", "_q_n")
        exact = (
            src.groupBy(*keys, "_q_b", "_q_v")  # equal values are counted before any join
            .agg(F.count(F.lit(1)).alias("_q_c"))
            .join(targets, keys + ["_q_b"])
        )
        wv = Window.partitionBy(*keys, "_q_b").orderBy("_q_v").rowsBetween(Window.unboundedPreceding, -1)
        exact = exact.withColumn("_q_start", F.col("_q_before") + F.coalesce(F.sum("_q_c").over(wv), F.lit(0)))
        stop = F.col("_q_start") + F.col("_q_c")
        res = exact.groupBy(*keys).agg(
            F.first("_q_n").alias("n"),
            F.max(F.when((F.col("_q_start") <= F.col("_q_lo")) & (F.col("_q_lo") < stop), F.col("_q_v"))).alias(
                "_v_lo"
            ),
            F.max(F.when((F.col("_q_start") <= F.col("_q_hi")) & (F.col("_q_hi") < stop), F.col("_q_v"))).alias(
                "_v_hi"
            ),
            F.first("_q_frac").alias("_q_frac"),
        )
    lo = F.col("_v_lo").cast("double")
    hi = F.col("_v_hi").cast("double")
    if method == "lower":
        quant = lo
    elif method == "linear":
        quant = lo + (hi - lo) * F.col("_q_frac")
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return res.select(*keys, F.col("n").cast("long").alias("n"), quant.alias("quantile"))


def covering_value(df: DataFrame, value: str, percent: int, ranges: int = 4096) -> int | None:
    """The smallest ``value`` that at least ``percent`` % of the non-NULL ones don't exceed; None without any.

    Exact, for integers. Each pass over ``df`` counts rows in at most ``ranges``
    equal ranges and goes on inside the one that holds the answer.
    """
    low, high, n = df.agg(F.min(value), F.max(value), F.count(value)).first()
    missing = -(-n * percent // 100)
    while n and low < high:
        width = (high - low) // ranges + 1
        inside = df.where(F.col(value).between(low, high))
        counts = inside.groupBy(F.expr(f"({value} - {low}L) div {width}L").alias("at")).count()
        for at, rows in sorted(map(tuple, counts.collect())):
            if rows >= missing:
                break
            missing -= rows
        low, high = low + at * width, min(high, low + (at + 1) * width - 1)
    return low
