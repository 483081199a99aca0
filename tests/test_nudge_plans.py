import datetime as dt

from nudgeflow.operators.nudge_plans import plan_nudges

PROFILES = "user_id long, preferences array<struct<name: string, value: string>>"


def test_picks_the_busiest_hour_that_each_user_allows(spark):
    """Made-up users: 23:00 has most windows, 9:00 and 8:00 equally many, 12:00 one."""
    hours = [23] * 3 + [9] * 2 + [8] * 2 + [12]
    wishes = {
        1: None,
        2: [(" Quiet_Hours ", "22-07"), ("nudge_channel", " Push ")],
        3: [("quiet_hours", None), ("quiet_hours", "08-00"), ("quiet_hours", "12-13")],
        4: [("nudge_channel", "NONE")],
        5: [("quiet_hours", "23-23"), (None, "x")],
        6: [("quiet_hours", "8-24"), ("nudge_channel", None)],
        7: [("quiet_hours", "08-10"), ("quiet_hours", "22-07")],
    }
    stretches = spark.createDataFrame(
        [(u, dt.datetime(2026, 3, 2 + i, h, 30)) for u in [*wishes, 8] for i, h in enumerate(hours)] + [(9, None)],
        "user_id long, start_ts timestamp_ntz",
    )
    profiles = spark.createDataFrame(list(wishes.items()), PROFILES)
    strategies = spark.createDataFrame([(1, "goals")], "user_id long, nudge_strategy string")
    ranked = spark.createDataFrame([(2, 1, "break"), (2, 2, "quote")], "user_id long, rank int, nudge_type string")
    got = {r.user_id: tuple(r)[1:] for r in plan_nudges(stretches, profiles, strategies, ranked).collect()}
    assert got == {
        1: (23, 3, None, "goals", None),
        2: (8, 2, "break", None, "push"),
        5: (23, 3, None, None, None),
        6: (23, 3, None, None, None),
        7: (23, 3, None, None, None),
        8: (23, 3, None, None, None),
    }
