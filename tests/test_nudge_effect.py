import datetime as dt
import random

import pytest

from nudgeflow.operators.nudge_effect import nudge_effect

T0 = dt.datetime(2026, 3, 2)
DAY = dt.timedelta(hours=24)


@pytest.mark.parametrize("rows_per_segment", [10**6, 15])
def test_counts_equal_comparing_every_pair(spark, rows_per_segment):
    """Made-up nudges and windows of which one user has most; whole hours make borders meet."""
    rng = random.Random(4)
    moment = lambda: T0 + dt.timedelta(hours=rng.randrange(120))
    nudges = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([moment(), moment(), moment(), None]), rng.choice("ab"), rng.choice(["yes", "no", None]), None)
        for _ in range(90)
    ] + [(9, T0, "alone", None, None)]
    windows = []
    for _ in range(400):
        start = moment()
        windows.append((rng.choice([1, 1, 1, 2]), start, start + dt.timedelta(hours=rng.randrange(4)), rng.randrange(2)))
    windows.append((1, None, None, 1))
    want = {}
    for user, t, kind, action, _ in nudges:
        if t is None:
            continue
        own = want.setdefault((kind, action), [0] * 5)
        before = [w[3] for w in windows if w[0] == user and w[2] and t - DAY <= w[2] < t]
        after = [w[3] for w in windows if w[0] == user and w[1] and t <= w[1] < t + DAY]
        for i, n in enumerate((1, len(before), sum(before), len(after), sum(after))):
            own[i] += n
    log = spark.createDataFrame(nudges, "user_id long, timestamp timestamp_ntz, nudge_type string, action_taken string, feedback string")
    spans = spark.createDataFrame(windows, "user_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, label long")
    got = nudge_effect(log, spans, rows_per_segment=rows_per_segment).collect()
    assert {(r.nudge_type, r.action_taken): [r.nudges, r.windows_before, r.flagged_before, r.windows_after, r.flagged_after] for r in got} == want
    for r in got:
        assert r.share_before == (pytest.approx(r.flagged_before / r.windows_before) if r.windows_before else None)
        assert r.share_after == (pytest.approx(r.flagged_after / r.windows_after) if r.windows_after else None)
