import datetime as dt

from pyspark.sql import functions as F

from nudgeflow.operators import apps


def test_app_key_ignores_case_and_white_space(spark):
    names = ["ReelRush", " reelrush\t", "Reel\t Rush", "REEL RUSH ", "视频 ", None]
    df = spark.createDataFrame([(n,) for n in names], "a string")
    keys = [r.k for r in df.select(apps.app_key("a").alias("k")).collect()]
    assert keys == ["reelrush", "reelrush", "reel rush", "reel rush", "视频", None]


def test_share_counts_rows_in_any_flagged_window(spark):
    t0 = dt.datetime(2026, 3, 2)
    # Made-up cleaned rows of one user: six readings alternating between two apps.
    cleaned = spark.createDataFrame(
        [(1, i, t0 + dt.timedelta(seconds=i), "A" if i % 2 == 0 else " a ") for i in range(4)]
        + [(1, 4, t0, "B"), (1, 5, t0, "B")],
        "user_id long, row_idx long, timestamp timestamp_ntz, active_app string",
    )
    # Windows of three rows, step two: window 0 holds rows 0-2 (flagged), window 1 rows 2-4.
    members = spark.createDataFrame(
        [(1, 0, r) for r in (0, 1, 2)] + [(1, 1, r) for r in (2, 3, 4)], "user_id long, window_id long, row_idx long"
    )
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "user_id long, window_id long, label long")
    out = {r.app: r for r in apps.app_compulsive_share(cleaned, members, labels).collect()}
    assert (out["a"].users, out["a"].readings, out["a"].flagged_readings) == (1, 4, 3)
    assert (out["b"].readings, out["b"].flagged_readings, out["b"].flagged_share) == (2, 0, 0.0)
    assert out["a"].flagged_share == 0.75


def test_windows_meet_their_labels_as_spans(spark):
    """Members of overlapping windows outnumber the readings, so they are summed up before the join."""
    members = spark.range(0, 40).selectExpr("1L AS user_id", "id div 10 AS window_id", "id div 10 * 3 + id % 10 AS row_idx")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 1), (1, 2, 1), (1, 3, 0)], "user_id long, window_id long, label long")
    flagged = apps.flagged_rows(members, labels)
    assert sorted(r.row_idx for r in flagged.collect()) == list(range(3, 16))
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert "min(" in plan[plan.index("Join") :]
