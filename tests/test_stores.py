"""Text logs and exports: written or hand-made files read back into typed tables."""

import datetime as dt

from nudgeflow.sources import stores
from nudgeflow.sources.tables import TELEMETRY


def test_interaction_log_with_comments(spark, tmp_path):
    # A made-up log: comment lines first, then a header and three interactions.
    text = (
        "# interaction log\n"
        "# columns: user_id, timestamp, nudge_type, action_taken, feedback\n"
        "user_id,timestamp,nudge_type,action_taken,feedback\n"
        "1,2026-03-02 08:00:00,Break Reminder,accepted,\"nice, thanks\"\n"
        "2,2026-03-02T08:05:00.250000,focus_mode,dismissed,\n"
        "3,2026-03-02 09:00:00,focus_mode,snoozed,\"line one\nline two\"\n"
    )
    (tmp_path / "log.csv").write_text(text)
    rows = sorted(stores.read_interactions_csv(spark, str(tmp_path)).collect())
    assert [r.user_id for r in rows] == [1, 2, 3]
    assert rows[0].timestamp == dt.datetime(2026, 3, 2, 8, 0, 0)
    assert rows[1].timestamp == dt.datetime(2026, 3, 2, 8, 5, 0, 250000)
    assert rows[0].feedback == "nice, thanks" and rows[1].feedback is None
    assert rows[2].feedback == "line one\nline two"


def test_comment_only_logs_are_empty(spark, tmp_path):
    (tmp_path / "i.csv").write_text("# nothing logged yet\n# user_id,timestamp,nudge_type,action_taken,feedback")
    assert stores.read_interactions_csv(spark, str(tmp_path / "i.csv")).count() == 0
    (tmp_path / "r.csv").write_text("# rewards\n# user_id, reward_amount, timestamp\n")
    assert stores.read_rewards_csv(spark, str(tmp_path / "r.csv")).count() == 0


def test_reward_log_with_spaces_and_optional_header(spark, tmp_path):
    # Made-up reward rows, written with a space after each comma.
    body = "1, 10, 2023-10-01 12:00:00\n2, -2.5, 2023-10-01 12:05:00\n3, , 2023-10-01 12:06:00\n"
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "r.csv").write_text("# rewards\nuser_id, reward_amount, timestamp\n" + body)
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "r.csv").write_text(body)
    for folder in ("a", "b"):
        rows = sorted(stores.read_rewards_csv(spark, str(tmp_path / folder)).collect())
        assert [(r.user_id, r.reward_amount) for r in rows] == [(1, 10.0), (2, -2.5), (3, None)]
        assert rows[1].timestamp == dt.datetime(2023, 10, 1, 12, 5)


def test_telemetry_text_round_trip(spark, tmp_path):
    t = dt.datetime(2026, 3, 2, 8, 0, 0, 123456)
    # Made-up readings with awkward app names: quotes, commas, tabs, padding, empty text and NULLs.
    rows = [
        (1, 7, t, 0.5, 2.0, 10.0, 60.0, 1, 'say "hi", ok', t),
        (2, 7, None, None, None, None, None, None, None, t),
        (3, 8, t, -1.25, 0.0, 3.5, 1.0, 0, "\ttabbed  ", t),
        (4, 8, t, 1e-7, 1.0, 2.0, 3.0, 1, "", t),
        (5, 9, t, 2.0, 1.0, 2.0, 3.0, 1, "视频\nnext line", t),
    ]
    df = spark.createDataFrame(rows, TELEMETRY)
    path = str(tmp_path / "export")
    stores.write_telemetry_csv(df, path)
    stores.write_telemetry_csv(df, path, mode="overwrite")
    back = stores.read_telemetry_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_telemetry_text_is_read_by_column_name(spark, tmp_path):
    # Made-up readings in another column order, without ids and with one more column.
    text = "swipe_count,timestamp,battery,scroll_speed\n3,2026-03-02T08:00:00.000000,81,0.5\n,2026-03-02T08:00:02.000000,,1.5\n"
    (tmp_path / "readings.csv").write_text(text)
    read = stores.read_telemetry_csv(spark, str(tmp_path))
    assert read.columns == [*TELEMETRY.names, "battery"]
    first, second = read.orderBy("timestamp").collect()
    assert (first.timestamp, first.swipe_count, first.scroll_speed) == (dt.datetime(2026, 3, 2, 8), 3.0, 0.5)
    assert (first.battery, first.user_id, second.swipe_count) == ("81", None, None)
