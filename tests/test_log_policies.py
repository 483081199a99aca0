import datetime as dt
import random

import pytest

from nudgeflow.operators.log_policies import logged_steps

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("rows_per_segment", [10**6, 12])
def test_steps_equal_looking_every_moment_up(spark, rows_per_segment):
    """Made-up logs on a grid of ten minutes, so that events of different logs meet."""
    rng = random.Random(12)
    moment = lambda: rng.choice([T0 + dt.timedelta(minutes=10 * rng.randrange(900))] * 12 + [None])
    user = lambda: rng.choice([1, 1, 1, 2, 3])
    windows = [(user(), moment(), rng.randrange(2)) for _ in range(500)]
    nudges = [(user(), moment(), rng.choice(["pause", "focus", "walk"])) for _ in range(80)] + [(7, T0, "pause")]
    rewards = [(user(), rng.choice([None, float(rng.randint(-2, 9))]), moment()) for _ in range(120)]
    types = ["focus", "pause", "walk"]
    want = []
    for u in {n[0] for n in nudges}:
        times = sorted({t for v, t, _ in nudges if v == u and t})
        found = []
        for t, after in zip(times, [*times[1:], dt.datetime.max]):
            ended = [(end, label) for v, end, label in windows if v == u and end and end < t]
            state = 0 if not ended or t - max(ended)[0] > dt.timedelta(minutes=30) else max(ended)[1] + 1
            until = min(after - dt.timedelta(microseconds=1), t + dt.timedelta(hours=24))
            reward = sum(a or 0 for v, a, at in rewards if v == u and at and t <= at <= until)
            found.append((state, types.index(min(k for v, at, k in nudges if v == u and at == t)), reward))
        want += [(u, i + 1, *step, found[i + 1][0]) for i, step in enumerate(found[:-1])]
    got = logged_steps(
        spark.createDataFrame(windows, "user_id long, end_ts timestamp_ntz, label long"),
        spark.createDataFrame(nudges, "user_id long, timestamp timestamp_ntz, nudge_type string"),
        spark.createDataFrame(rewards, "user_id long, reward_amount double, timestamp timestamp_ntz"),
        rows_per_segment,
    )
    assert sorted(map(tuple, got.collect())) == sorted(want)
