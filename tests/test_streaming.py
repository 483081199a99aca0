"""Streams over small delivery files built here, compared with the batch jobs."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from nudgeflow.operators import nudges
from nudgeflow.sources.tables import REWARDS, TELEMETRY, USER_PROFILES
from nudgeflow.streaming import ingest, profiles, totals

SETTINGS = "policy_id long, n_states int, n_actions int, alpha double, gamma double, epsilon double"


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_reward_totals_ignore_repeats(spark):
    base = tempfile.mkdtemp(prefix="nudgeflow-test-")
    t = dt.datetime(2026, 3, 2)
    rows = [(1, 2.0, t), (1, None, t + dt.timedelta(hours=1)), (2, -1.0, t), (2, 0.0, t)]
    deliver(spark, rows[:2], REWARDS, f"{base}/source")
    totals.stream_reward_totals(spark, f"{base}/source", f"{base}/log", f"{base}/deltas", f"{base}/checkpoint")
    deliver(spark, rows, REWARDS, f"{base}/source")  # repeats the first delivery
    totals.stream_reward_totals(spark, f"{base}/source", f"{base}/log", f"{base}/deltas", f"{base}/checkpoint")
    got = sorted(totals.current_totals(spark, f"{base}/deltas").collect())
    want = sorted(nudges.reward_summary(nudges.distinct_rewards(spark.createDataFrame(rows, REWARDS))).collect())
    assert got == want


def fixed(spark, frame):
    """The small frame's rows as they are now."""
    return spark.createDataFrame(frame.collect(), frame.schema)


def made_up_telemetry():
    """User 1 holds most rows; user 2 reports touches only later; user 3 never does; some values and times are missing."""
    rng = random.Random(17)
    t0 = dt.datetime(2026, 3, 2)
    rows, rid = [], 0
    for user, n in ((1, 450), (2, 40), (3, 20)):
        t = t0
        for i in range(n):
            t = t + dt.timedelta(seconds=rng.choice([1, 2, 3, 3, 4]))
            touch = None if user == 3 or (user == 2 and i < 15) else rng.uniform(0, 40)
            scroll = None if rng.random() < 0.1 else rng.uniform(-1, 3)
            ts = None if rng.random() < 0.03 else t
            delay = dt.timedelta(seconds=rng.choice([1, 2, 5, 30, 200]))
            rows.append((rid, user, ts, scroll, float(rng.randint(0, 5)), touch, rng.uniform(5, 500), 1, "app",
                         t + delay))
            rid += 1
    return rows + [r[:-1] + (r[-1] + dt.timedelta(seconds=20),) for r in rows[::17]]  # re-deliveries


def deliver_arrivals(spark, rows, source, deliveries, files, run):
    """Deliver in order of arrival, with a run (and restart) after each; every file covers its whole delivery's time."""
    arrivals = sorted(rows, key=lambda r: r[-1])
    for k in range(deliveries):
        part = arrivals[k * len(arrivals) // deliveries:(k + 1) * len(arrivals) // deliveries]
        for file in range(files):
            deliver(spark, part[file::files], TELEMETRY, source)
        run()
    return arrivals


def test_many_small_telemetry_files_are_ingested_in_one_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="nudgeflow-test-")
    rows = made_up_telemetry()[:40]
    for i in range(4):
        deliver(spark, rows[i::4], TELEMETRY, f"{base}/source")
    query = ingest.stream_telemetry_ingest(spark, f"{base}/source", f"{base}/accepted", f"{base}/quarantine", f"{base}/checkpoint")
    assert len({p.batchId for p in query.recentProgress if p.numInputRows}) == 1
    accepted = spark.read.parquet(f"{base}/accepted").select("reading_id").collect()
    assert sorted(r.reading_id for r in accepted) == [r[0] for r in rows if r[2] is not None]


def test_many_small_profile_files_make_one_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="nudgeflow-test-")
    for i in range(4):
        deliver(spark, [(i, 30.0, [], dt.datetime(2026, 3, 2))], USER_PROFILES, f"{base}/source")
    profiles.stream_profile_upserts(spark, f"{base}/source", f"{base}/current", f"{base}/seen", f"{base}/checkpoint")
    assert spark.read.parquet(f"{base}/current").select("batch").distinct().count() == 1
    assert sorted(r.user_id for r in profiles.current_profiles(spark, f"{base}/current").collect()) == [0, 1, 2, 3]
