"""Jobs over a past model run's scores: threshold tuning, metrics, reports, epoch choice.

They read ``window_scores`` (one scored window per row, with its split) and
``epoch_scores`` (validation scores after each epoch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators.calibration import calibrate_scores
from ..session import new_run_dir
from ..sources import stores
from ..sources.tables import read_table


def _scores(spark: SparkSession, root: str, split: str) -> DataFrame:
    return read_table(spark, root, "window_scores").where(F.col("split") == split)


def tuned_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(_scores(spark, root, "val")))


def test_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ev.apply_threshold(_scores(spark, root, "test"), tuned_threshold(spark, root))


def threshold_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation F1-score at each threshold 0.10 ... 0.90."""
    return ev.threshold_sweep(_scores(spark, root, "val"))


def best_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return tuned_threshold(spark, root)


def apply_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return test_predictions(spark, root).select("score_id", "user_id", "window_id", "y_true", "y_prob", "y_pred")


def binary_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.binary_metrics(test_predictions(spark, root), tuned_threshold(spark, root))


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(test_predictions(spark, root))


def weighted_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.weighted_metrics(test_predictions(spark, root))


def metrics_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The five-row metric report, written as a headed CSV file and read back."""
    report = ev.metrics_table(binary_metrics_job(spark, root))
    path = f"{new_run_dir(spark, 'metrics_report')}/metrics"
    stores.write_report_csv(report, path, single_file=True)
    return stores.read_report_csv(spark, path, "metric string, value double")


def prediction_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-window test predictions ``(y_true, y_prob, y_pred)`` written as headed CSV and read back."""
    report = test_predictions(spark, root).select("y_true", "y_prob", "y_pred")
    path = f"{new_run_dir(spark, 'prediction_report')}/predictions"
    stores.write_report_csv(report, path)
    return stores.read_report_csv(spark, path, "y_true int, y_prob double, y_pred int")


def select_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch validation loss and accuracy, the early-stopping point and the kept epochs."""
    return ev.select_model(read_table(spark, root, "epoch_scores"))


def calibrate_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Test scores corrected by the label frequencies seen on validation windows."""
    calibrated = calibrate_scores(_scores(spark, root, "val"), _scores(spark, root, "test"))
    return calibrated.select("score_id", "user_id", "window_id", "y_true", "y_prob", "calibrated")
