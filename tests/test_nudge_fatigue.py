import datetime as dt
import random

import pytest

from nudgeflow.operators.nudge_fatigue import nudge_fatigue

T0 = dt.datetime(2026, 3, 2)
DAY = dt.timedelta(hours=24)
LOG = "user_id long, timestamp timestamp_ntz, nudge_type string, action_taken string"


@pytest.mark.parametrize("rows_per_segment", [10**6, 12])
def test_counts_equal_comparing_every_pair(spark, rows_per_segment):
    """Made-up nudges, most of one user; whole hours make many fall together or exactly a day apart."""
    rng = random.Random(7)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([None] + [T0 + dt.timedelta(hours=rng.randrange(90))] * 9), "a", rng.choice(["accepted", "ignored", None]))
        for _ in range(200)
    ]
    want = {}
    for user, t, _, action in rows:
        if t is None:
            continue
        recent = sum(1 for u, s, *_ in rows if u == user and s and t - DAY <= s < t)
        own = want.setdefault(recent, [0, set(), 0])
        own[0] += 1
        own[1].add(user)
        own[2] += action == "accepted"
    got = nudge_fatigue(spark.createDataFrame(rows, LOG), rows_per_segment=rows_per_segment).collect()
    assert {r.recent: (r.nudges, r.users, r.accepted) for r in got} == {k: (n, len(u), a) for k, (n, u, a) in want.items()}
    assert all(r.rate == pytest.approx(r.accepted / r.nudges) for r in got)


def test_empty_log_gives_no_rows(spark):
    assert nudge_fatigue(spark.createDataFrame([], LOG)).count() == 0
