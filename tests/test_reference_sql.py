"""Jobs compared with their reference SQL (DuckDB) on the sf0.01 tables."""

import datetime as dt
import math
import numbers

import duckdb
import pandas as pd
import pytest

from nudgeflow.plans import evaluation_jobs as ev
from nudgeflow.plans import evaluation_sql, personalisation_sql, telemetry_sql
from nudgeflow.plans import personalisation_jobs as pj
from nudgeflow.plans import telemetry_jobs as tj

TABLES = ["telemetry", "user_profiles", "nudge_interactions", "nudge_rewards", "policy_settings",
          "policy_transitions", "nudge_requests", "window_scores", "epoch_scores"]

CASES = {
    "compulsive_stretches": (tj.compulsive_stretches_job, telemetry_sql.COMPULSIVE_STRETCHES_SQL),
    "window_features": (tj.window_features_job, telemetry_sql.WINDOW_FEATURES_SQL),
    "window_geometry": (tj.window_geometry_job, telemetry_sql.WINDOW_GEOMETRY_SQL),
    "app_compulsive_share": (tj.app_compulsive_share_job, telemetry_sql.APP_COMPULSIVE_SHARE_SQL),
    "usage_sessions": (tj.usage_sessions_job, telemetry_sql.USAGE_SESSIONS_SQL),
    "channel_drift": (tj.channel_drift_job, telemetry_sql.CHANNEL_DRIFT_SQL),
    "class_weights": (tj.class_weights_job, telemetry_sql.CLASS_WEIGHTS_SQL),
    "window_tensor": (tj.window_tensor_job, telemetry_sql.WINDOW_TENSOR_SQL),
    "read_windows": (tj.read_windows_job, telemetry_sql.READ_WINDOWS_SQL),
    "select_channels": (tj.select_channels_job, telemetry_sql.SELECT_CHANNELS_SQL),
    "featurize_store": (tj.featurize_store_job, telemetry_sql.FEATURIZE_STORE_SQL),
    "clean_telemetry": (tj.clean_telemetry_job, telemetry_sql.CLEAN_TELEMETRY_SQL),
    "ingest_telemetry": (tj.ingest_telemetry_job, telemetry_sql.ACCEPTED_TELEMETRY_SQL),
    "threshold_sweep": (ev.threshold_sweep_job, evaluation_sql.THRESHOLD_SWEEP_SQL),
    "weighted_metrics": (ev.weighted_metrics_job, evaluation_sql.WEIGHTED_METRICS_SQL),
    "select_model": (ev.select_model_job, evaluation_sql.SELECT_MODEL_SQL),
    "calibrate_scores": (ev.calibrate_scores_job, evaluation_sql.CALIBRATE_SCORES_SQL),
    "nudge_fatigue": (pj.nudge_fatigue_job, personalisation_sql.NUDGE_FATIGUE_SQL),
    "plan_nudges": (pj.plan_nudges_job, personalisation_sql.PLAN_NUDGES_SQL),
    "q_update": (pj.q_update_job, personalisation_sql.Q_UPDATE_SQL),
    "select_nudges": (pj.select_nudges_job, personalisation_sql.SELECT_NUDGES_SQL),
    "nudge_reward_join": (pj.nudge_reward_join_job, personalisation_sql.NUDGE_REWARD_JOIN_SQL),
    "merge_user_profiles": (pj.merge_user_profiles_job, personalisation_sql.MERGE_USER_PROFILES_SQL),
    "cohort_label_rates": (pj.cohort_label_rates_job, personalisation_sql.COHORT_LABEL_RATES_SQL),
}


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


def canon(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if type(v) is dt.date:
        return str(pd.Timestamp(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, numbers.Integral):
        return int(v)
    if isinstance(v, numbers.Real):
        return canon(float(v))
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return v if v is None or isinstance(v, (int, bool, str)) else str(v)


def rows(pdf):
    return sorted((tuple(canon(v) for v in r) for r in pdf.itertuples(index=False)), key=str)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, f"{data_dir}/sf0.01").toPandas()
    want = duck.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-6, abs=1e-6)
            else:
                assert u == v
