import datetime as dt
import random

import pytest

from nudgeflow.operators.drift import channel_drift

MONDAY = dt.datetime(2026, 3, 2)
SCHEMA = "timestamp timestamp_ntz, a double, b double"


def share(values, x):
    return sum(v <= x for v in values) / len(values)


@pytest.mark.parametrize("blocks", [1, 1000])
def test_equals_comparing_the_shares_at_every_value(spark, blocks):
    """Made-up values of both signs and many sizes, with ties, gaps and a week without ``b``."""
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        at = MONDAY + dt.timedelta(minutes=rng.randrange(5 * 7 * 24 * 60))
        week = (at - MONDAY).days // 7
        a = rng.choice([None, float("nan"), 0.0, -0.0, float(rng.randrange(-4, 5)), rng.gauss(week / 4, 1), 10.0 ** rng.randrange(-300, 300)])
        rows.append((at, a, None if week in (0, 3) else rng.choice([1.0, 1.0001, 1.0002, float("inf")])))
    rows.append((None, 5.0, 5.0))
    want = {}
    for column, name in ((1, "a"), (2, "b")):
        weeks = {}
        for row in rows:
            if row[0] and row[column] is not None and row[column] == row[column]:
                weeks.setdefault((row[0] - MONDAY).days // 7, []).append(row[column])
        for week, own in weeks.items():
            before = [v for w, values in weeks.items() if w < week for v in values]
            if before:
                gap = max(abs(share(own, x) - share(before, x)) for x in own + before)
                want[name, (MONDAY + dt.timedelta(weeks=week)).date()] = (len(own), len(before), pytest.approx(gap))
    got = channel_drift(spark.createDataFrame(rows, SCHEMA), ["a", "b"], blocks).collect()
    assert len(got) == len(want)
    assert {(r.channel, r.week_start): (r.n, r.n_before, r.distance) for r in got} == want


def test_one_week_alone_has_no_row(spark):
    assert channel_drift(spark.createDataFrame([(MONDAY, 1.0, None)], SCHEMA), ["a", "b"]).count() == 0
