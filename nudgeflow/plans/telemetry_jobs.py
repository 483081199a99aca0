"""Telemetry jobs: each takes a session and the folder holding the tables.

Every job reads ``<root>/telemetry.parquet`` (and other tables where named),
runs its operators and returns a DataFrame. Jobs that store results write them
under a fresh run folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomalies, apps, cleaning, features, scaling, sessions, splits, tensors
from ..operators.drift import channel_drift
from ..operators.windows import sampling_interval
from ..session import new_run_dir
from ..sources import ingest, stores
from ..sources.tables import FEATURE_NAMES, read_table
from .windowing import SeriesPlan, WindowPlan

CLEAN_COLUMNS = cleaning.CLEAN_COLUMNS


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry")


def window_plan(spark: SparkSession, root: str, job: str, **kwargs) -> WindowPlan:
    """A window plan over the root's telemetry whose cleaned series is stored once."""
    return WindowPlan(telemetry(spark, root), materialize_to=new_run_dir(spark, job), **kwargs)


# -- ingest and cleaning ---------------------------------------------------


def ingest_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Accept delivered telemetry into a table (one row per reading) and quarantine
    readings without a sample time."""
    run = new_run_dir(spark, "ingest_telemetry")
    return ingest.ingest_telemetry(spark, telemetry(spark, root), f"{run}/accepted", f"{run}/quarantine")


def write_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Export accepted telemetry as headed text files, replacing earlier output, and read it back."""
    run = new_run_dir(spark, "write_telemetry")
    accepted, _ = ingest.accept_readings(telemetry(spark, root))
    stores.write_telemetry_csv(accepted, f"{run}/export")
    stores.write_telemetry_csv(accepted, f"{run}/export", mode="overwrite")
    return stores.read_telemetry_csv(spark, f"{run}/export")


def channel_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Does behaviour still look like that of earlier weeks, or is it time to fit models anew?"""
    path = f"{new_run_dir(spark, 'channel_drift')}/readings"
    accepted, _ = ingest.accept_readings(telemetry(spark, root))
    accepted.select("timestamp", *scaling.CHANNELS).write.parquet(path)
    return channel_drift(spark.read.parquet(path))


def _ordered(spark: SparkSession, root: str) -> DataFrame:
    raw = telemetry(spark, root)
    return cleaning.order_samples(cleaning.distinct_readings(raw), sizing=raw)


def order_samples_job(spark: SparkSession, root: str) -> DataFrame:
    """Position of every distinct reading in its user's time order."""
    return _ordered(spark, root).select("user_id", "reading_id", "timestamp", "row_idx")


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Every column carried forward along each user's time order."""
    return cleaning.forward_fill(_ordered(spark, root)).select(*CLEAN_COLUMNS)


def backward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Leading NULLs left by the forward fill taken from the next known value."""
    filled = cleaning.backward_fill(cleaning.forward_fill(_ordered(spark, root)))
    return filled.select(*CLEAN_COLUMNS)


def drop_incomplete_job(spark: SparkSession, root: str) -> DataFrame:
    """Users dropped because a critical channel is empty for their whole series."""
    raw = telemetry(spark, root)
    return cleaning.incomplete_users(cleaning.ordered_and_filled(cleaning.distinct_readings(raw), sizing=raw))


def clean_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned series, stored once; the null profile before and after is stored beside it."""
    plan = window_plan(spark, root, "clean_telemetry")
    profile = cleaning.null_profile(plan.readings, plan.cleaned)
    stores.write_parquet(profile, f"{plan.materialize_to}/null_profile")
    return plan.cleaned


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column of the distinct readings and of the cleaned series."""
    plan = window_plan(spark, root, "null_profile")
    return cleaning.null_profile(plan.readings, plan.cleaned)


def select_channels_job(spark: SparkSession, root: str) -> DataFrame:
    """The model channels named by the telemetry schema."""
    return scaling.channel_table(spark, telemetry(spark, root).schema)


# -- scaling, sampling, geometry ------------------------------------------


def scaler_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "scaler_fit").scaler


def scaler_apply_job(spark: SparkSession, root: str) -> DataFrame:
    plan = window_plan(spark, root, "scaler_apply")
    return plan.scaled.select("user_id", "row_idx", "timestamp", *scaling.CHANNELS, "screen_on_off", "active_app")


def sample_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "sample_gaps").gaps.select("user_id", "row_idx", "gap_seconds")


def sampling_interval_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "sampling_interval").interval


def approx_sampling_interval_job(spark: SparkSession, root: str) -> DataFrame:
    """Median gap per user from a gap histogram (within 1%), for very long series."""
    plan = window_plan(spark, root, "approx_sampling_interval")
    return sampling_interval(plan.cleaned, plan.gaps, approx=True)


def window_geometry_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "window_geometry").geometry


def sliding_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "sliding_windows").members.select("user_id", "window_id", "pos", "row_idx")


# -- windows, features, labels --------------------------------------------


def window_tensor_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "window_tensor").window_table().select("user_id", "window_id", "tensor", "channels")


def window_features_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "window_features").features()


def heuristic_label_job(spark: SparkSession, root: str) -> DataFrame:
    return window_plan(spark, root, "heuristic_label").labels()


def label_counts(labels: DataFrame) -> DataFrame:
    """Windows per label, with both 0 and 1 present (0 when none)."""
    both = labels.sparkSession.createDataFrame([(0,), (1,)], "label long")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("windows"))
    return both.join(counts, "label", "left").select("label", F.coalesce("windows", F.lit(0)).cast("long").alias("windows"))


def label_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return label_counts(window_plan(spark, root, "label_distribution").labels())


def compulsive_stretches_job(spark: SparkSession, root: str) -> DataFrame:
    """Which stretches of each user's activity look compulsive, and why."""
    return window_plan(spark, root, "compulsive_stretches").stretches()


def user_summary(windows: DataFrame) -> DataFrame:
    """Per user: windows, flagged windows and share, mean compulsive score, max label score."""
    agg = windows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("label").alias("flagged"),
        F.avg("compulsive_score").alias("mean_compulsive"),
        F.max("label_score").alias("max_label_score"),
    )
    return agg.select(
        "user_id",
        F.col("windows").cast("long"),
        F.col("flagged").cast("long"),
        (F.col("flagged") / F.col("windows")).alias("flagged_share"),
        "mean_compulsive",
        "max_label_score",
    )


def user_compulsive_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_summary(window_plan(spark, root, "user_compulsive_summary").windows)


def app_compulsive_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Per app: users, readings, readings inside flagged windows and their share."""
    plan = window_plan(spark, root, "app_compulsive_share")
    path = f"{plan.materialize_to}/labels"
    plan.labels().write.parquet(path)
    return apps.app_compulsive_share(plan.cleaned, plan.members, spark.read.parquet(path))


def usage_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's usage sessions (pauses over five minutes end a session)."""
    return sessions.usage_sessions(window_plan(spark, root, "usage_sessions").series)


# -- stored windows and features ------------------------------------------


def store_windows(plan: WindowPlan) -> str:
    """Write the fitted scaler, the windows table and the label counts of a plan.

    The scaler is stored first and used from there, and the label counts are
    taken from the stored windows, so each is computed once.
    """
    run = plan.materialize_to
    stores.write_parquet(plan.scaler, f"{run}/scaler")
    plan.use_scaler(plan.raw.sparkSession.read.parquet(f"{run}/scaler"))
    stores.write_windows(plan.window_table(), f"{run}/windows")
    stored = plan.raw.sparkSession.read.parquet(f"{run}/windows")
    stores.write_parquet(label_counts(stored), f"{run}/label_distribution")
    return f"{run}/windows"


def prepare_series_windows(rows: DataFrame, folder: str, channels: Sequence[str] | None = None) -> DataFrame:
    """Windows of telemetry without users, stored with their labels and channel order in ``folder``/windows.

    The fitted scaler is stored beside them. See ``windowing.SeriesPlan`` for
    what ``rows`` must hold and how channels are chosen.
    """
    plan = SeriesPlan(rows, channels=channels, materialize_to=folder)
    stores.write_parquet(plan.scaler, f"{folder}/scaler")
    plan.use_scaler(rows.sparkSession.read.parquet(f"{folder}/scaler"))
    stores.write_parquet(plan.window_table(), f"{folder}/windows")
    return rows.sparkSession.read.parquet(f"{folder}/windows")


def prepare_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw telemetry to stored, labelled window tensors (with scaler and label counts)."""
    plan = window_plan(spark, root, "prepare_windows")
    return spark.read.parquet(store_windows(plan))


def write_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the windows, replace them with a second write, and read them back."""
    plan = window_plan(spark, root, "write_windows")
    path = f"{plan.materialize_to}/windows"
    table = plan.window_table()
    stores.write_windows(table, path)
    stores.write_windows(spark.read.parquet(path), f"{plan.materialize_to}/windows_copy")
    stores.write_windows(spark.read.parquet(f"{plan.materialize_to}/windows_copy"), path, mode="overwrite")
    return spark.read.parquet(path)


def read_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored windows loaded for training, with their shape checked."""
    plan = window_plan(spark, root, "read_windows")
    return stores.read_windows(spark, store_windows(plan))


def featurize_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Features of every stored window, computed from the tensors and stored."""
    plan = window_plan(spark, root, "featurize_store")
    stored = stores.read_windows(spark, store_windows(plan))
    feats = features.features_of_tensor(stored).select("user_id", "window_id", *FEATURE_NAMES)
    stores.write_features(feats, f"{plan.materialize_to}/features")
    return spark.read.parquet(f"{plan.materialize_to}/features")


def write_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature table stored, replaced by a second write, and read back."""
    plan = window_plan(spark, root, "write_features")
    stored = stores.read_windows(spark, store_windows(plan))
    feats = features.features_of_tensor(stored).select("user_id", "window_id", *FEATURE_NAMES)
    path = f"{plan.materialize_to}/features"
    stores.write_features(feats, path)
    stores.write_features(feats, path, mode="overwrite")
    return spark.read.parquet(path)


def tensor_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored tensors unpacked into one row per step with named channels."""
    plan = window_plan(spark, root, "tensor_rows")
    stored = stores.read_windows(spark, store_windows(plan))
    return tensors.tensor_rows(stored)


def as_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Each window's feature vector as a one-step sequence."""
    return tensors.as_sequence(window_plan(spark, root, "as_sequence").features())


# -- augmentation ----------------------------------------------------------


def _ordered_values(spark: SparkSession, root: str) -> DataFrame:
    return _ordered(spark, root).select(
        "user_id", "row_idx", "scroll_speed", "swipe_count", "touches_per_minute", "active_app"
    )


def inject_point_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in series with 2% of each user's readings boosted to compulsive levels."""
    return anomalies.inject_point_anomalies(_ordered_values(spark, root))


def inject_block_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in series with up to three 30-row runs per user boosted to compulsive levels."""
    return anomalies.inject_block_anomalies(_ordered_values(spark, root))


# -- splits ----------------------------------------------------------------


def labelled_windows(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Window keys and labels, written once to the run folder and read back.

    A split reads its input several times (label counts, ranking, stitching);
    reading a stored table keeps each read from rebuilding every window.
    """
    plan = window_plan(spark, root, job)
    path = f"{plan.materialize_to}/labels"
    plan.labels().select("user_id", "window_id", "label").write.parquet(path)
    return spark.read.parquet(path)


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    """60/20/20 split of the labelled windows keeping label shares (unstratified when a label is rare)."""
    return splits.stratified_split(labelled_windows(spark, root, "stratified_split"))


def fallback_split_job(spark: SparkSession, root: str) -> DataFrame:
    """The same split sizes without strata."""
    return splits.fallback_split(labelled_windows(spark, root, "fallback_split"))


def split_by_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Users divided 60/20/20; each window follows its user."""
    return splits.split_by_user(labelled_windows(spark, root, "split_by_user"))


def class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights from the training split's label counts."""
    return splits.class_weights(splits.stratified_split(labelled_windows(spark, root, "class_weights")))
