import datetime as dt
import random

from nudgeflow.operators import sessions

SCHEMA = ("user_id long, row_idx long, gap_us long, timestamp timestamp_ntz, scroll_speed double, "
          "swipe_count double, touches_per_minute double")


def made_up_series(rng):
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for user, n in ((1, 120), (2, 15), (3, 1)):  # user 1 holds most rows
        t = t0
        for i in range(n):
            gap = None if i == 0 else rng.choice([2, 5, 9, 300, 301, 4000]) * 1_000_000
            if gap is not None:
                t = t + dt.timedelta(microseconds=gap)
            rows.append((user, i, gap, t, rng.random(), float(rng.randint(0, 4)), rng.random() * 30))
    return rows


def brute_force(rows, bound_us):
    out = {}
    start = None
    for user, i, gap, t, s, v, tp in sorted(rows):
        if i == 0 or gap is None or gap > bound_us:
            start = i
        out.setdefault((user, start), []).append((t, s, v, tp))
    return out


def test_sessions_match_brute_force_for_any_segment_size(spark):
    rows = made_up_series(random.Random(5))
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, 300 * 1_000_000)
    for rps in (4, 10**6):
        got = {(r.user_id, r.session_start): r for r in sessions.usage_sessions(df, rows_per_segment=rps).collect()}
        assert set(got) == set(want)
        for key, members in want.items():
            r = got[key]
            assert r.readings == len(members)
            assert r.start_ts == members[0][0] and r.end_ts == members[-1][0]
            assert r.duration_seconds == (members[-1][0] - members[0][0]).total_seconds()
            assert abs(r.mean_scroll_speed - sum(m[1] for m in members) / len(members)) < 1e-12
            assert r.swipes == sum(m[2] for m in members)


def test_readings_without_times_each_start_a_session(spark):
    # Made-up series: user 4 never reports a sample time, so no gap is known.
    rows = [(4, i, None, None, 0.5, 1.0, 10.0) for i in range(3)]
    out = sorted(sessions.usage_sessions(spark.createDataFrame(rows, SCHEMA), rows_per_segment=2).collect())
    assert [(r.session_start, r.readings) for r in out] == [(0, 1), (1, 1), (2, 1)]
    assert all(r.start_ts is None and r.duration_seconds is None for r in out)
