import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nudgeflow.functions.quantiles import grouped_quantile
from nudgeflow.operators import scaling, windows
from nudgeflow.operators.features import gather_windows

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def cleaned_rows(spark, user_secs):
    rows = []
    for user, secs in user_secs.items():
        for i, s in enumerate(secs):
            rows.append((user, i, T0 + dt.timedelta(seconds=s)))
    return spark.createDataFrame(rows, "user_id long, row_idx long, timestamp timestamp_ntz")


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    sc = {r.channel: r for r in scaling.scaler_fit(df, ["a", "b"]).collect()}
    assert sc["a"].scale == pytest.approx(np.std([1, 2, 3]))
    assert sc["b"].scale == 1.0
    out = scaling.scaler_apply(df, scaling.scaler_fit(df, ["a", "b"]), ["a", "b"]).collect()
    assert [round(r.a, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in out] == [0.0, 0.0, 0.0]


def test_sampling_interval_cases(spark):
    cleaned = cleaned_rows(spark, {1: [0, 2, 6], 2: [0], 3: [5, 5, 5]})
    gaps = windows.sample_gaps(cleaned)
    got = {r.user_id: (r.interval_seconds, r.n_gaps) for r in windows.sampling_interval(cleaned, gaps).collect()}
    assert got == {1: (3.0, 2), 2: (1.0, 0), 3: (1.0, 2)}


@pytest.mark.parametrize(
    "rows,gap,size,step,count",
    [(2000, 3, 10, 3, 664), (10, 3, 10, 3, 1), (9, 3, 10, 3, 0), (20, 4, 8, 2, 7), (6, 12, 2, 1, 5), (3, 60, 1, 1, 3)],
)
def test_window_geometry(spark, rows, gap, size, step, count):
    cleaned = cleaned_rows(spark, {1: [i * gap for i in range(rows)]})
    geo = windows.window_geometry(cleaned, windows.sampling_interval(cleaned, windows.sample_gaps(cleaned))).collect()[0]
    assert (geo.size_rows, geo.step_rows, geo.n_windows) == (size, step, count)
    members = windows.sliding_windows(cleaned, windows.window_geometry(
        cleaned, windows.sampling_interval(cleaned, windows.sample_gaps(cleaned))))
    assert members.select("window_id").distinct().count() == count
    if count:
        bad = members.where(F.col("row_idx") != F.col("window_id") * step + F.col("pos")).count()
        assert bad == 0 and members.count() == count * size


def test_grouped_quantile_matches_numpy(spark):
    rng = random.Random(5)
    rows = [(1, rng.choice([0, 3_000_000, rng.randint(0, 10**9)])) for _ in range(3000)]
    rows += [(g, rng.randint(0, 10**7)) for g in range(2, 30) for _ in range(rng.randint(1, 12))]
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r.g: r.quantile for r in grouped_quantile(df, ["g"], "v", 0.5).collect()}
    low = {r.g: r.quantile for r in grouped_quantile(df, ["g"], "v", 0.5, method="lower").collect()}
    approx = {r.g: r.quantile for r in grouped_quantile(df, ["g"], "v", 0.5, approx=True).collect()}
    for g in got:
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == pytest.approx(float(np.median(vals)))
        assert low[g] == vals[(len(vals) - 1) // 2]
        assert approx[g] == pytest.approx(float(np.median(vals)), rel=0.01, abs=1e-9)


def test_a_user_with_most_rows_is_spread_by_window_block(spark, monkeypatch):
    """Rows are shuffled by user and block before grouping, and blocks don't change the windows."""
    cleaned = cleaned_rows(spark, {1: range(0, 900, 3), 2: range(0, 60, 3)})
    geometry = windows.fixed_geometry(cleaned, 10, 3)

    def gathered():
        return gather_windows(windows.sliding_windows(cleaned, geometry), ["row_idx"])

    def found():
        return {(r.user_id, r.window_id): [s.row_idx for s in r.steps] for r in gathered().collect()}

    whole = found()
    assert whole == {(u, k): list(range(3 * k, 3 * k + 10)) for u, n in ((1, 97), (2, 4)) for k in range(n)}
    monkeypatch.setattr(windows, "WINDOWS_PER_BLOCK", 5)
    assert found() == whole
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gathered()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_join = plan[: plan.index("Join")]
    assert above_join.count("Exchange") == 1 and "window_block" in above_join[above_join.index("Exchange") :]


def joined_by(frame):
    """Keys of the first join in the physical plan, when no table is broadcast."""
    spark = frame.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = frame.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return next(line for line in plan.splitlines() if "Join" in line)


def test_a_long_series_meets_its_geometry_part_by_part(spark, monkeypatch):
    """All rows may belong to one series, so its key alone must not choose the task that joins them."""
    cleaned = cleaned_rows(spark, {1: range(0, 300, 3), 2: range(0, 27, 3), 3: range(0, 45, 3)})
    members = windows.sliding_windows(cleaned, windows.fixed_geometry(cleaned, 10, 3))
    whole = sorted(map(tuple, members.select("user_id", "window_id", "pos", "row_idx").collect()))
    assert len(whole) == (31 + 2) * 10
    assert "_part" in joined_by(members)
    monkeypatch.setattr(windows, "ROWS_PER_PART", 7)
    members = windows.sliding_windows(cleaned, windows.fixed_geometry(cleaned, 10, 3))
    assert sorted(map(tuple, members.select("user_id", "window_id", "pos", "row_idx").collect())) == whole


@pytest.mark.parametrize("size,step", [(10, 3), (4, 4), (3, 5), (1, 1), (40, 7)])
def test_windows_are_cut_from_rows_gathered_once(spark, monkeypatch, size, step):
    """Rows are sorted once a block, not once for each window that they are in."""
    monkeypatch.setattr(windows, "ROWS_PER_BLOCK", 30)
    cleaned = cleaned_rows(spark, {1: range(0, 300, 3), 2: range(0, 27, 3)})
    gathered = gather_windows(windows.sliding_windows(cleaned, windows.fixed_geometry(cleaned, size, step)), ["row_idx"])
    got = {(r.user_id, r.window_id): [(s.pos, s.row_idx) for s in r.steps] for r in gathered.collect()}
    assert got == {
        (user, k): [(i, k * step + i) for i in range(size)]
        for user, n in ((1, 100), (2, 9)) for k in range((n - size) // step + 1 if n >= size else 0)
    }
    plan = gathered._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "window_block" in grouped and "window_id" not in grouped.split("]")[0]


@pytest.mark.parametrize("size,step", [(10, 3), (4, 4), (3, 5), (1, 1), (40, 7)])
def test_windows_of_one_shape_need_one_shuffle_of_the_rows(spark, monkeypatch, size, step):
    monkeypatch.setattr(windows, "WINDOWS_PER_BLOCK", 5)
    cleaned = cleaned_rows(spark, {1: range(0, 300, 3), 2: range(0, 27, 3), 3: range(0, 45, 3)})
    geometry = windows.fixed_geometry(cleaned, size, step)
    columns = ["user_id", "window_id", "pos", "row_idx", "size_rows", "step_rows", "window_block"]

    def found(frame):
        return sorted(map(tuple, frame.select(columns).collect()))

    members = windows.sliding_windows(cleaned, geometry, size, step)
    assert found(members) == found(windows.sliding_windows(cleaned, geometry)) != []
    assert "window_block" in joined_by(members)
