"""Channel selection and standardisation.

The scaler is a population z-score per channel, fitted once over all cleaned
readings. Its statistics come from one global aggregate (partial aggregation
on every task, a few bytes shuffled), and applying it is a projection against
a one-row table broadcast to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

# Columns that are never channels, whatever their type.
NON_CHANNELS = ("timestamp", "screen_on_off", "active_app")
# The model channels of the telemetry table, in input order.
CHANNELS = ["scroll_speed", "swipe_count", "touches_per_minute", "session_duration"]


def select_channels(schema: StructType, keys: Sequence[str] = ("user_id",), tie: Sequence[str] = ("reading_id",)) -> list[str]:
    """Names of the model channels of a telemetry schema, in column order.

    A channel is a numeric or boolean column other than the time, screen state
    and app columns, the series keys and the tie-breakers. Any extra numeric
    column therefore becomes a channel.
    """
    skip = set(NON_CHANNELS) | set(keys) | set(tie)
    return [
        f.name
        for f in schema.fields
        if f.name not in skip and isinstance(f.dataType, (NumericType, BooleanType))
    ]


def channel_table(spark: SparkSession, schema: StructType, keys=("user_id",), tie=("reading_id",)) -> DataFrame:
    """:func:`select_channels` as a table ``(position, channel)``."""
    names = select_channels(schema, keys, tie)
    return spark.createDataFrame(list(enumerate(names)), "position int, channel string")


def scaler_fit(cleaned: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Mean and population deviation per channel; scale 1 where that is 0 or undefined.

    Columns: ``channel, mean, scale``. NULLs are ignored.
    """
    stats = cleaned.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(channels)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(channels)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                F.col(f"_m{i}").alias("mean"),
                F.when(F.col(f"_s{i}").isNull() | (F.col(f"_s{i}") == 0), F.lit(1.0))
                .otherwise(F.col(f"_s{i}"))
                .alias("scale"),
            )
            for i, c in enumerate(channels)
        ]
    )
    return stats.select(F.inline(rows))


def scaler_apply(df: DataFrame, scaler: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Standardise ``channels`` of ``df``: ``(value - mean) / scale``; NULL stays NULL.

    ``scaler`` is a ``(channel, mean, scale)`` table, freshly fitted or loaded
    from a store. It is pivoted to one row and broadcast: its size is one row by
    construction.
    """
    wide = scaler.agg(
        *[F.max(F.when(F.col("channel") == c, F.col("mean"))).alias(f"_mean_{c}") for c in channels],
        *[F.max(F.when(F.col("channel") == c, F.col("scale"))).alias(f"_scale_{c}") for c in channels],
    )
    joined = df.crossJoin(F.broadcast(wide))
    scaled = joined.withColumns(
        {c: (F.col(c).cast("double") - F.col(f"_mean_{c}")) / F.col(f"_scale_{c}") for c in channels}
    )
    return scaled.drop(*[f"_mean_{c}" for c in channels], *[f"_scale_{c}" for c in channels])
