"""Stored window tensors, tensor features, approximate intervals and window classifiers."""

import datetime as dt
import random

import numpy as np
import pytest
from nudgeflow.functions.quantiles import grouped_quantile
from nudgeflow.operators import features, tensors
from nudgeflow.plans.windowing import WindowPlan
from nudgeflow.sources import stores
from nudgeflow.sources.tables import FEATURE_NAMES, TELEMETRY


def made_up_telemetry(spark, rng, users=3, n=80):
    t0 = dt.datetime(2026, 3, 2)
    rows, rid = [], 0
    for user in range(1, users + 1):
        t = t0
        for _ in range(n):
            t = t + dt.timedelta(seconds=rng.choice([2, 3, 3, 4]))
            rows.append((rid, user, t, rng.uniform(0, 2), float(rng.randint(0, 6)), rng.uniform(5, 40),
                         rng.uniform(10, 600), 1, "app", t + dt.timedelta(seconds=1)))
            rid += 1
    return spark.createDataFrame(rows, TELEMETRY)


def test_stored_tensors_round_trip_and_give_the_same_features(spark, tmp_path):
    plan = WindowPlan(made_up_telemetry(spark, random.Random(2)))
    path = str(tmp_path / "windows")
    stores.write_windows(plan.window_table(), path)
    stored = stores.read_windows(spark, path)
    assert {r.n_channels for r in stored.select("n_channels").distinct().collect()} == {4}
    # Unpacked steps equal the window members, narrowed to float.
    got = {(r.user_id, r.window_id, r.pos): r.scroll_speed for r in tensors.tensor_rows(stored).collect()}
    want = {(r.user_id, r.window_id, r.pos): float(np.float32(r.scroll_speed)) for r in plan.members.collect()}
    assert got == want
    # Features from stored tensors agree with features from the rows, up to float narrowing.
    from_rows = {(r.user_id, r.window_id): r for r in plan.features().collect()}
    from_tensor = features.features_of_tensor(stored).collect()
    assert len(from_tensor) == len(from_rows) > 10
    for r in from_tensor:
        w = from_rows[(r.user_id, r.window_id)]
        for c in ("avg_scroll_speed", "swipe_intensity"):
            assert r[c] == pytest.approx(w[c], rel=1e-5, abs=1e-6)


def test_ragged_tensor_is_rejected(spark, tmp_path):
    schema = "user_id long, window_id long, tensor array<array<float>>, channels array<string>, label long"
    chans = ["scroll_speed", "swipe_count", "touches_per_minute", "session_duration"]
    bad = spark.createDataFrame([(1, 0, [[1.0, 2.0, 3.0, 4.0], [1.0, 2.0]], chans, 0)], schema)
    bad.write.parquet(str(tmp_path / "w"))
    with pytest.raises(Exception):
        stores.read_windows(spark, str(tmp_path / "w")).collect()


def test_approximate_median_is_within_one_percent(spark):
    rng = np.random.default_rng(8)
    rows = [(int(u), int(v)) for u in range(4) for v in rng.integers(1_000_000, 10_000_000, size=301 + 50 * u)]
    df = spark.createDataFrame(rows, "user_id long, gap_us long")
    exact = {r.user_id: r.quantile for r in grouped_quantile(df, ["user_id"], "gap_us", 0.5).collect()}
    approx = {r.user_id: r.quantile for r in grouped_quantile(df, ["user_id"], "gap_us", 0.5, approx=True).collect()}
    for u in range(4):
        assert exact[u] == pytest.approx(float(np.median([v for k, v in rows if k == u])))
        assert abs(approx[u] - exact[u]) <= 0.01 * exact[u]
