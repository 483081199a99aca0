"""Forecasts of compulsive activity, on made-up windows and on stored telemetry."""

import datetime as dt
import random

import pytest

from nudgeflow.functions.quantiles import covering_value
from nudgeflow.operators import forecast
from nudgeflow.operators.cleaning import CRITICAL, clean_series

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("ranges", [2, 7, 4096])
def test_covering_value_equals_the_sorted_one(spark, ranges):
    rng = random.Random(5)
    for n in (1, 5, 40):
        values = sorted(rng.choice([-10**12, 3, 4, 10**15, rng.randint(-50, 50)]) for _ in range(n))
        frame = spark.createDataFrame([(v,) for v in [*values, None]], "v long")
        assert covering_value(frame, "v", 80, ranges) == values[-(-n * 80 // 100) - 1]
    assert covering_value(frame.where("v is null"), "v", 80, ranges) is None


def test_normal_windows_split_at_the_cut(spark):
    rng = random.Random(8)
    rows = []
    for user in (1, 2, 3):
        for k in range(30):
            start = None if rng.random() < 0.1 else T0 + dt.timedelta(minutes=user + 3 * k)
            rows.append((user, k, rng.randint(0, 1), start, T0 + dt.timedelta(minutes=user + 3 * k + 9), [[1.0]]))
    windows = spark.createDataFrame(
        rows, "user_id long, window_id long, label long, start_ts timestamp_ntz, end_ts timestamp_ntz, tensor array<array<float>>"
    )
    at = {(r[0], r[1]): r for r in rows}
    normal = [(r, at[r[0], r[1] + 4]) for r in rows if r[2] == 0 and r[3] and (r[0], r[1] + 4) in at]
    cut = sorted(r[3] for r, _ in normal)[-(-len(normal) * 80 // 100) - 1]
    training, test = forecast.earlier_and_later(forecast.normal_windows(windows, 10, 3))

    def got(frame):
        return sorted((r.user_id, r.window_id, r.y_true) for r in frame.collect())

    assert got(test) == [(r[0], r[1], after[2]) for r, after in normal if r[3] > cut] != []
    assert got(training) == [(r[0], r[1], after[2]) for r, after in normal if after[4] <= cut] != []


def test_values_first_reported_after_a_window_are_hidden(spark):
    minute = dt.timedelta(minutes=1)
    readings = spark.createDataFrame(
        [(1, T0, 1.0, None), (1, T0 + 5 * minute, 1.0, 2.0), (2, T0, None, 3.0)],
        "user_id long, timestamp timestamp_ntz, a double, b double",
    )
    windows = spark.createDataFrame(
        [(1, T0 + 4 * minute, [[0.5, 0.7]]), (1, T0 + 6 * minute, [[0.5, 0.7]]), (2, T0 + minute, [[0.5, 0.7]])],
        "user_id long, end_ts timestamp_ntz, tensor array<array<double>>",
    )
    seen = forecast.hide_later_values(windows, readings, ["a", "b"]).orderBy("user_id", "end_ts").collect()
    assert [r.tensor for r in seen] == [[[0.5, None]], [[0.5, 0.7]], [[None, 0.7]]]


def test_cleaning_keeps_which_values_were_reported(spark):
    """The series tells what was known when, so readings need no second pass."""
    minute = dt.timedelta(minutes=1)
    rows = [(1, 7, T0, None, 2.0), (2, 7, T0 + minute, 1.0, None), (3, 7, None, 4.0, 5.0), (4, 7, T0 + 2 * minute, None, None)]
    readings = spark.createDataFrame(
        [(i, u, at, a, b, 1.0) for i, u, at, a, b in rows],
        "reading_id long, user_id long, timestamp timestamp_ntz, scroll_speed double, swipe_count double, touches_per_minute double",
    )
    channels = ["scroll_speed", "swipe_count"]
    marked = forecast.mark_reported(readings, channels)
    series = clean_series(marked, columns=["timestamp", *CRITICAL, "reported"])
    got = forecast.reported_values(series, channels).where("scroll_speed is not null or swipe_count is not null")
    assert sorted(tuple(r) for r in got.collect()) == [(7, T0, None, 2.0), (7, T0 + minute, 1.0, None)]
