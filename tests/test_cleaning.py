import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nudgeflow.functions.scans import segmented_scan, time_segments
from nudgeflow.operators import cleaning
from nudgeflow.sources.tables import TELEMETRY

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def reading(rid, user, sec, scroll=0.5, swipe=2.0, touch=10.0, dur=100.0, screen=1, app="ReelRush", late=0):
    ts = None if sec is None else T0 + dt.timedelta(seconds=sec)
    received = T0 + dt.timedelta(seconds=(sec or 0) + 1 + late)
    return (rid, user, ts, scroll, swipe, touch, dur, screen, app, received)


def frame(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY)


def test_fill_forward_then_backward(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    rows = [reading(i, 1, i * 3, scroll=v) for i, v in enumerate(vals)]
    out = cleaning.clean_telemetry(cleaning.distinct_readings(frame(spark, rows))).orderBy("row_idx")
    assert [r.scroll_speed for r in out.collect()] == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_wholly_null_critical_channel_drops_the_user(spark):
    rows = [reading(i, 1, i, touch=None) for i in range(4)] + [reading(10 + i, 2, i) for i in range(3)]
    readings = cleaning.distinct_readings(frame(spark, rows))
    assert {r.user_id for r in cleaning.clean_telemetry(readings).collect()} == {2}
    dropped = cleaning.incomplete_users(cleaning.ordered_and_filled(readings)).collect()
    assert [(r.user_id, r.rows_dropped, r.missing) for r in dropped] == [(1, 4, ["touches_per_minute"])]


def test_session_duration_may_stay_null(spark):
    rows = [reading(i, 1, i, dur=None) for i in range(3)]
    out = cleaning.clean_telemetry(cleaning.distinct_readings(frame(spark, rows))).collect()
    assert len(out) == 3 and all(r.session_duration is None for r in out)


def test_redelivery_keeps_the_earliest_and_nan_is_null(spark):
    rows = [reading(1, 1, 0, late=50), reading(1, 1, 0, late=5), reading(2, 1, 3, scroll=float("nan"))]
    out = {r.reading_id: r for r in cleaning.distinct_readings(frame(spark, rows)).collect()}
    assert len(out) == 2
    assert out[1].received_at == T0 + dt.timedelta(seconds=6)
    assert out[2].scroll_speed is None


def test_null_times_sort_last_and_ties_by_reading_id(spark):
    rows = [reading(5, 1, None), reading(3, 1, 10), reading(2, 1, 10), reading(4, 1, 0)]
    out = cleaning.order_samples(cleaning.distinct_readings(frame(spark, rows))).orderBy("row_idx")
    assert [r.reading_id for r in out.collect()] == [4, 2, 3, 5]


def test_cleaning_is_idempotent(spark):
    rng = random.Random(3)
    rows = [reading(i, rng.randint(1, 3), rng.randint(0, 50),
                    scroll=rng.choice([None, rng.random()]), app=rng.choice([None, "A", " a "]))
            for i in range(60)]
    once = cleaning.clean_telemetry(cleaning.distinct_readings(frame(spark, rows)))
    again_in = once.drop("row_idx").withColumn("received_at", F.col("timestamp"))
    again = cleaning.clean_telemetry(cleaning.distinct_readings(again_in.select(*[f.name for f in TELEMETRY.fields])))
    assert sorted(once.collect(), key=lambda r: (r.user_id, r.row_idx)) == sorted(
        again.select(*once.columns).collect(), key=lambda r: (r.user_id, r.row_idx)
    )


def test_recleaning_keeps_a_filled_null_time_in_place(spark):
    """A NULL-time reading sorts last and copies the previous time; the tie this makes keeps its order."""
    rows = [reading(0, 1, None), reading(5, 1, 10)]
    once = cleaning.clean_telemetry(cleaning.distinct_readings(frame(spark, rows)))
    assert [r.reading_id for r in once.orderBy("row_idx").collect()] == [5, 0]
    assert cleaning.clean_telemetry(once).orderBy("row_idx").collect() == once.orderBy("row_idx").collect()


def test_segmented_scan_equals_whole_series_windows(spark):
    """Tiny segments must give what one window over the whole series gives."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        user = 1 if i < 300 else rng.randint(2, 4)  # one hot user with most rows
        sec = rng.choice([None] + [rng.randint(0, 500)] * 9)
        rows.append(reading(i, user, sec, scroll=rng.choice([None, None, rng.random()]),
                            app=rng.choice([None, "X", "Y"])))
    readings = cleaning.distinct_readings(frame(spark, rows))
    staged = time_segments(readings, ["user_id"], "timestamp", rows_per_segment=7)
    got = segmented_scan(staged, ["user_id"], "_segment", ["timestamp", "reading_id"], index="row_idx",
                         fill=["scroll_speed", "active_app"], prev={"prev_app": "active_app"})
    w = Window.partitionBy("user_id").orderBy(F.col("timestamp").asc_nulls_last(), "reading_id")
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    bwd = w.rowsBetween(0, Window.unboundedFollowing)
    want = readings.select(
        "reading_id",
        (F.row_number().over(w) - 1).alias("row_idx"),
        F.coalesce(F.last("scroll_speed", True).over(fwd), F.first("scroll_speed", True).over(bwd)).alias("scroll_speed"),
        F.coalesce(F.last("active_app", True).over(fwd), F.first("active_app", True).over(bwd)).alias("active_app"),
        F.lag("active_app").over(w).alias("prev_app"),
    )
    cols = ["reading_id", "row_idx", "scroll_speed", "active_app", "prev_app"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_series_and_gaps_do_not_depend_on_segment_size(spark):
    """Tiny segments give the same cleaned series and gaps as whole-series scans."""
    from nudgeflow.operators import windows

    rng = random.Random(11)
    rows = []
    for i in range(300):
        user = 1 if i < 220 else rng.randint(2, 3)  # one hot user with most rows
        sec = rng.choice([None] + [rng.randint(0, 400)] * 6)
        rows.append(reading(i, user, sec, scroll=rng.choice([None, rng.random()]), app=rng.choice([None, "X"])))
    readings = cleaning.distinct_readings(frame(spark, rows))
    tiny = cleaning.clean_series(readings, rows_per_segment=5)
    whole = cleaning.clean_series(readings, rows_per_segment=10**6)
    assert sorted(tiny.collect()) == sorted(whole.collect())
    # The gaps taken in the cleaning pass equal gaps taken afterwards from the filled times.
    scanned = windows.sample_gaps(whole.drop("gap_us"))
    got = {(r.user_id, r.row_idx): r.gap_us for r in whole.collect()}
    want = {(r.user_id, r.row_idx): r.gap_us for r in scanned.collect()}
    assert got == want


def test_segments_hold_few_rows_despite_stray_and_missing_times(spark):
    """One reading dated 1970 and many without a time must not crowd the others together."""
    seconds = [i * 3 for i in range(9_000)] + [-1_772_000_000] + [None] * 5_000
    rows = [reading(1_000 * i, 1, sec) for i, sec in enumerate(seconds)] + [reading(5, 2, 0), reading(6, 2, None)]
    staged = time_segments(frame(spark, rows), ["user_id"], "timestamp", rows_per_segment=1_000, tie="reading_id")
    sizes = staged.groupBy("user_id", "_segment").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
        F.min("reading_id").alias("lo_id"), F.max("reading_id").alias("hi_id"),
    ).orderBy("user_id", "_segment").collect()
    assert [r.n for r in sizes if r.user_id == 2] == [1, 1]
    hot = [r for r in sizes if r.user_id == 1]
    assert max(r.n for r in hot) <= 1_000 and 14 <= len(hot) <= 40
    for before, after in zip(hot, hot[1:]):  # segments follow the order of the series
        assert after.lo is None and (before.hi is not None or before.hi_id < after.lo_id) or before.hi < after.lo


def test_running_totals_and_sizes_equal_whole_series_windows(spark):
    rng = random.Random(21)
    rows = [reading(i, 1 if i < 200 else 2, rng.randint(0, 400), scroll=rng.choice([None, float(rng.randint(0, 9))])) for i in range(240)]
    staged = time_segments(frame(spark, rows), ["user_id"], "timestamp", rows_per_segment=9)
    got = segmented_scan(staged, ["user_id"], "_segment", ["timestamp", "reading_id"], total={"so_far": "scroll_speed"}, size="n")
    w = Window.partitionBy("user_id").orderBy("timestamp", "reading_id")
    want = frame(spark, rows).select(
        "reading_id", F.coalesce(F.sum("scroll_speed").over(w), F.lit(0.0)), F.count("*").over(Window.partitionBy("user_id"))
    )
    assert sorted(map(tuple, got.select("reading_id", "so_far", "n").collect())) == sorted(map(tuple, want.collect()))
