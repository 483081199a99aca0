"""Window tensors: packing rows into steps-by-channels arrays and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..sources.tables import FEATURE_NAMES
from .scaling import CHANNELS


def pack_tensor(steps: str, channels: Sequence[str] = CHANNELS):
    """``array<array<float>>`` of a window's steps (sorted by ``pos``), channels in order.

    Values are narrowed to the nearest single-precision float; NULL stays NULL.
    """
    return F.transform(F.col(steps), lambda st: F.array(*[st[c].cast("float") for c in channels]))


def channel_list(channels: Sequence[str] = CHANNELS):
    return F.array(*[F.lit(c) for c in channels])


def tensor_rows(windows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per window step with each channel as a double column.

    A channel's value is taken by its position in the window's own ``channels``
    list. Columns: ``user_id, window_id, pos`` and the channels.
    """
    exploded = windows.select("user_id", "window_id", "channels", F.posexplode("tensor").alias("pos", "_step"))
    values = {
        c: F.element_at("_step", F.array_position("channels", c).cast("int")).cast("double") for c in channels
    }
    return exploded.select("user_id", "window_id", F.col("pos").cast("int"), *[values[c].alias(c) for c in channels])


def repack_tensor(rows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Inverse of :func:`tensor_rows`: one row per window with its float tensor."""
    step = F.struct(F.col("pos"), *[F.col(c) for c in channels])
    grouped = rows.groupBy("user_id", "window_id").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
    return grouped.select(
        "user_id", "window_id", pack_tensor("_steps", channels).alias("tensor"), channel_list(channels).alias("channels")
    )


def as_sequence(df: DataFrame, keys: Sequence[str] = ("user_id", "window_id")) -> DataFrame:
    """Each window's model input as a sequence of steps.

    A table with a ``tensor`` column (already steps by channels) passes through
    as ``sequence``; a table of the six window features becomes a one-step
    sequence of those features, NULLs kept.
    """
    if "tensor" in df.columns and isinstance(df.schema["tensor"].dataType, ArrayType):
        return df.select(*keys, F.col("tensor").alias("sequence"))
    step = F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES])
    return df.select(*keys, F.array(step).alias("sequence"))
