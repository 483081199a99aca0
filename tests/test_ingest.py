"""Ingesting a delivery again, or one that repeats it, adds nothing."""

import datetime as dt

from nudgeflow.sources import ingest
from nudgeflow.sources.tables import INTERACTIONS, REWARDS, TELEMETRY

T = dt.datetime(2026, 3, 2, 8)


def test_repeated_telemetry_is_stored_once(spark, tmp_path):
    # Made-up readings on two days, one without a sample time.
    rows = [(i, 1, T + dt.timedelta(days=i % 2), 1.0, 2.0, 3.0, 4.0, 1, "app", T) for i in range(6)]
    rows.append((9, 1, None, 1.0, 2.0, 3.0, 4.0, 1, "app", T))
    new = (10, 2, T, 1.0, 2.0, 3.0, 4.0, 0, None, T)
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    for delivery in (rows, rows, [*rows, new]):
        stored = ingest.ingest_telemetry(spark, spark.createDataFrame(delivery, TELEMETRY), *paths)
    assert sorted(map(tuple, stored.collect())) == [*rows[:6], new]
    assert [r.reading_id for r in spark.read.parquet(paths[1]).collect()] == [9]


def test_repeated_logs_are_stored_once(spark, tmp_path):
    shown = spark.createDataFrame([(1, T, " Pause ", "Accepted", None), (1, T, "pause", "accepted", None)], INTERACTIONS)
    granted = spark.createDataFrame([(1, 2.0, T), (1, 2.0, T), (1, None, T)], REWARDS)
    for _ in range(2):
        interactions = ingest.ingest_interactions(spark, shown, str(tmp_path / "interactions"))
        rewards = ingest.ingest_rewards(spark, granted, str(tmp_path / "rewards"))
    assert [tuple(r) for r in interactions.collect()] == [(1, T, "pause", "accepted", None)]
    assert rewards.count() == 2
