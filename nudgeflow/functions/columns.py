"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType



def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    ``unix_micros`` rejects TIMESTAMP_NTZ and a cast to TIMESTAMP would depend on
    the session time zone, so take the difference from the epoch instead.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(ts))


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into NULL so null-aware functions skip it."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast(DoubleType())).otherwise(c)


def nan_to_null_all(df, columns=None):
    """Apply :func:`nan_to_null` to every double or float column (or the given ones)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in columns}) if columns else df


def normalise_label(c) -> Column:
    """Trim surrounding white space (Unicode-aware) and lower-case a label."""
    return F.lower(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")), F.lit(0.0))


def hash_uniform(seed: int, purpose: str, *keys) -> Column:
    """A repeatable U[0, 1) draw per row from a seed, a purpose tag and row keys.

    ``rand(seed)`` depends on partitioning and task order; a hash of the row's
    own key does not, so re-running, repartitioning or retrying a task gives the
    same draw. 53 bits of xxhash64 fill a double's mantissa.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col_of(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def clip01(c) -> Column:
    """Clip to [0, 1] keeping NULL as NULL (``least``/``greatest`` would not)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast(DoubleType())).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))
