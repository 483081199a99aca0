"""Column expressions and distributed building blocks used by the operators."""

from .columns import (
    clip01,
    epoch_micros,
    hash_uniform,
    nan_to_null,
    nan_to_null_all,
    normalise_label,
    safe_ratio,
)
from .quantiles import grouped_quantile
from .scans import index_segments, segmented_scan, time_segments

__all__ = [
    "clip01",
    "epoch_micros",
    "grouped_quantile",
    "hash_uniform",
    "index_segments",
    "nan_to_null",
    "nan_to_null_all",
    "normalise_label",
    "safe_ratio",
    "segmented_scan",
    "time_segments",
]
