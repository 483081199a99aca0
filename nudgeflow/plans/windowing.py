"""From delivered telemetry to labelled, featurised windows.

``WindowPlan`` wires the operators into one lazy plan:

    distinct readings -> cleaned series (with gaps) -> scaler -> standardised rows
    gaps -> sampling interval -> window geometry
    standardised rows x geometry -> window members -> gathered windows
    gathered windows -> six features, label score, label, tensor

Each stage is a property, built on first use, so a job that needs only the
geometry never builds windows. The cleaned series feeds four consumers; with
``materialize_to`` set it is written once as Parquet under that folder and
read back, which cuts the lineage and keeps those consumers from repeating
the cleaning shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null_all
from ..operators.cleaning import CRITICAL, FILLED, KEYS, ROWS_PER_SEGMENT, TIE, clean_series, distinct_readings
from ..operators.features import LABEL_THRESHOLD, features_of_steps, gather_windows
from ..operators.scaling import CHANNELS, scaler_apply, scaler_fit, select_channels
from ..operators.tensors import channel_list, pack_tensor
from ..operators.windows import (
    STEP_SECONDS,
    WINDOW_SECONDS,
    fixed_geometry,
    sample_gaps,
    sampling_interval,
    sliding_windows,
    window_geometry,
)
from ..sources.tables import FEATURE_NAMES, TELEMETRY, check_schema


class WindowPlan:
    """Lazily built stages of window preparation for one telemetry table.

    Parameters mirror the preparation step: window and step length in seconds
    (per-user geometry) or fixed ``size_rows``/``step_rows`` for every user,
    the label threshold, an optional pre-fitted ``scaler`` table
    ``(channel, mean, scale)``, and an optional folder for the cleaned series.
    ``channels`` are the ones that windows hold; labels and features always come
    from the critical ones. ``filled`` names the columns of the cleaned series, the
    sample time and all channels among them; a job that needs no others moves less.
    """

    #: Columns filled along each series and kept.
    filled: Sequence[str] = FILLED

    def __init__(
        self,
        raw: DataFrame,
        *,
        window_seconds: float = WINDOW_SECONDS,
        step_seconds: float = STEP_SECONDS,
        size_rows: int | None = None,
        step_rows: int | None = None,
        threshold: float = LABEL_THRESHOLD,
        scaler: DataFrame | None = None,
        geometry: DataFrame | None = None,
        materialize_to: str | None = None,
        rows_per_segment: int = ROWS_PER_SEGMENT,
        channels: Sequence[str] = CHANNELS,
        filled: Sequence[str] | None = None,
    ):
        self.raw = self._checked(raw)
        self.channels = list(channels)
        if filled is not None:
            self.filled = list(filled)
        self.window_seconds = window_seconds
        self.step_seconds = step_seconds
        self.size_rows = size_rows
        self.step_rows = step_rows
        self.threshold = threshold
        self._scaler = scaler
        self._geometry = geometry
        self.materialize_to = materialize_to
        self.rows_per_segment = rows_per_segment

    def _checked(self, raw: DataFrame) -> DataFrame:
        return check_schema(raw, TELEMETRY, "telemetry")

    @property
    def standardised(self) -> list[str]:
        return list(dict.fromkeys([*self.channels, *CRITICAL]))

    @cached_property
    def readings(self) -> DataFrame:
        return distinct_readings(self.raw)

    @cached_property
    def series(self) -> DataFrame:
        """The cleaned series with each row's gap to the previous one (``gap_us``)."""
        series = clean_series(self.readings, self.rows_per_segment, sizing=self.raw, columns=self.filled)
        if self.materialize_to:
            path = f"{self.materialize_to}/cleaned"
            series.write.parquet(path)
            series = series.sparkSession.read.parquet(path)
        return series

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.series.drop("gap_us")

    @cached_property
    def scaler(self) -> DataFrame:
        return self._scaler if self._scaler is not None else scaler_fit(self.cleaned, self.standardised)

    def use_scaler(self, scaler: DataFrame) -> None:
        """Standardise with a stored ``scaler``; call it before anything standardised is built."""
        self.scaler = scaler

    @cached_property
    def scaled(self) -> DataFrame:
        return scaler_apply(self.cleaned, self.scaler, self.standardised)

    @cached_property
    def gaps(self) -> DataFrame:
        return sample_gaps(self.series, self.rows_per_segment)

    @cached_property
    def interval(self) -> DataFrame:
        return sampling_interval(self.cleaned, self.gaps)

    @cached_property
    def geometry(self) -> DataFrame:
        if self._geometry is not None:
            return self._geometry
        if self.size_rows is not None:
            return fixed_geometry(self.cleaned, self.size_rows, self.step_rows or 1)
        return window_geometry(self.cleaned, self.interval, self.window_seconds, self.step_seconds)

    @cached_property
    def members(self) -> DataFrame:
        """Window membership rows carrying the standardised values and time."""
        rows = self.cleaned.select("user_id", "row_idx", "timestamp", *self.standardised)
        shape = (self.size_rows, self.step_rows or 1) if self.size_rows is not None and self._geometry is None else ()
        # Measured values shrink better in a shuffle than standardised ones.
        return scaler_apply(sliding_windows(rows, self.geometry, *shape), self.scaler, self.standardised)

    @cached_property
    def windows(self) -> DataFrame:
        """One row per window: ``steps`` array, features, label score and label."""
        gathered = gather_windows(self.members, ["timestamp", *self.standardised])
        return features_of_steps(gathered, self.threshold)

    def window_table(self) -> DataFrame:
        """The stored form of the windows: tensor, channel list and label.

        Columns: ``user_id, window_id, start_row, tensor, channels, label``.
        """
        return self.windows.select(
            "user_id",
            "window_id",
            (F.col("window_id") * F.col("step_rows")).cast("long").alias("start_row"),
            pack_tensor("steps", self.channels).alias("tensor"),
            channel_list(self.channels).alias("channels"),
            "label",
        )

    def features(self) -> DataFrame:
        """Columns: ``user_id, window_id`` and the six features."""
        return self.windows.select("user_id", "window_id", *FEATURE_NAMES)

    def labels(self) -> DataFrame:
        """Columns: ``user_id, window_id, label_score, label``."""
        return self.windows.select("user_id", "window_id", "label_score", "label")

    def spans(self, *more: Column) -> DataFrame:
        """Columns: ``user_id, window_id, label``, the times of the first and last row, ``start_ts, end_ts``, and ``more``."""
        times = [F.element_at("steps", at)["timestamp"].alias(name) for at, name in ((1, "start_ts"), (-1, "end_ts"))]
        return self.windows.select("user_id", "window_id", "label", *times, *more)

    def stretches(self) -> DataFrame:
        """Flagged windows with their time span, size, score and features."""
        first_ts = F.element_at(F.col("steps"), 1)["timestamp"]
        last_ts = F.element_at(F.col("steps"), -1)["timestamp"]
        return self.windows.where(F.col("label") == 1).select(
            "user_id",
            "window_id",
            first_ts.alias("start_ts"),
            last_ts.alias("end_ts"),
            F.size("steps").alias("n_rows"),
            "label_score",
            *FEATURE_NAMES,
        )


class SeriesPlan(WindowPlan):
    """Windows of rows that carry no user: all of them are one series.

    ``rows`` need ``timestamp``, the critical channels and ``reading_id``, which
    orders rows of one time; the other columns may be any. ``user_id`` and
    ``received_at`` are left out, and every row counts, also repeated ones.
    Channels are all numeric columns unless the caller names them. The series is
    ordered, filled and cut segment by segment like a user's, so no task holds it.
    """

    def __init__(self, rows: DataFrame, *, channels: Sequence[str] | None = None, **options):
        rows = rows.drop("user_id", "received_at")
        channels = select_channels(rows.schema, keys=(), tie=(TIE,)) if channels is None else channels
        self.filled = [c for c in rows.columns if c != TIE]
        super().__init__(rows, channels=channels, **options)

    def _checked(self, raw: DataFrame) -> DataFrame:
        missing = [c for c in ("timestamp", TIE, *CRITICAL, *self.filled) if c not in raw.columns]
        if missing:
            raise ValueError(f"series lacks the columns {missing}")
        return raw.withColumns({key: F.lit(0).cast("long") for key in KEYS})

    @cached_property
    def readings(self) -> DataFrame:
        return nan_to_null_all(self.raw)

    def window_table(self) -> DataFrame:
        """Columns: ``window_id, start_row, tensor, channels, label``."""
        return super().window_table().drop(*KEYS)
