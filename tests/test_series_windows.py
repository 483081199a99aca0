"""Windows of one series without users, compared with plain loops; all readings are made up."""

import datetime as dt
import math
import random
import statistics
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from nudgeflow.plans.telemetry_jobs import prepare_series_windows
from nudgeflow.plans.windowing import SeriesPlan

SCHEMA = (
    "reading_id long, user_id long, timestamp timestamp_ntz, scroll_speed double, swipe_count double, "
    "touches_per_minute double, screen_on_off int, active_app string, battery double, received_at timestamp_ntz"
)
CHANNELS = ["scroll_speed", "swipe_count", "touches_per_minute", "battery"]


def readings(n=260, seed=2):
    rng, t = random.Random(seed), dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        t += dt.timedelta(seconds=rng.choice([0, 4, 4, 5, 6]))
        value = lambda hi: None if rng.random() < 0.2 or i < 3 else round(rng.uniform(0, hi), 3)
        rows.append((i, rng.randrange(5), rng.choice([t] * 12 + [None]), value(9), value(5), value(60), 1, "x", value(100) if i % 2 else math.nan, t))
    rng.shuffle(rows)
    return rows


def expected(rows, names=CHANNELS):
    at = {"scroll_speed": 3, "swipe_count": 4, "touches_per_minute": 5, "battery": 8}
    rows = sorted(rows, key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))

    def filled(values):
        values = [None if isinstance(v, float) and math.isnan(v) else v for v in values]
        first = next((v for v in values if v is not None), None)
        out = []
        for v in values:
            out.append(v if v is not None else out[-1] if out else first)
        return out

    times = filled([r[2] for r in rows])
    columns = {}
    for name, i in at.items():
        values = filled([r[i] for r in rows])
        scale = statistics.pstdev(values) or 1.0
        columns[name] = [(v - statistics.fmean(values)) / scale for v in values]
    gap = statistics.median((b - a).total_seconds() for a, b in zip(times, times[1:]))
    size, step = (int(Decimal(s / gap).quantize(0, ROUND_HALF_EVEN)) for s in (30, 10))
    out = []
    for k in range((len(rows) - size) // step + 1):
        part = slice(k * step, k * step + size)
        score = sum(abs(statistics.fmean(columns[c][part])) for c in CHANNELS[:3]) / 3
        out.append((k, k * step, list(zip(*[columns[c][part] for c in names])), names, int(score > 0.7)))
    return out


@pytest.mark.parametrize("names", [None, ["battery", "scroll_speed"]])
def test_windows_of_one_series(spark, tmp_path, names):
    rows = readings()
    got = prepare_series_windows(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/out", channels=names)
    assert got.columns == ["window_id", "start_row", "tensor", "channels", "label"]
    got = sorted(got.collect())
    want = expected(rows, names or CHANNELS)
    assert len(got) == len(want) > 50
    for a, b in zip(got, want):
        assert (a.window_id, a.start_row, a.channels, a.label) == (b[0], b[1], b[3], b[4])
        assert [x for step in a.tensor for x in step] == pytest.approx([x for step in b[2] for x in step], abs=1e-5)
    assert {r.channel for r in spark.read.parquet(f"{tmp_path}/out/scaler").collect()} == set(CHANNELS)


def test_long_series_is_spread_over_segments(spark):
    rows = spark.createDataFrame(readings(), SCHEMA)
    few, many = SeriesPlan(rows), SeriesPlan(rows, rows_per_segment=20)
    assert sorted(many.series.collect()) == sorted(few.series.collect())


def test_a_series_without_a_critical_channel_has_no_windows(spark, tmp_path):
    rows = [(*r[:5], None, *r[6:]) for r in readings(40)]
    assert prepare_series_windows(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/out").collect() == []
