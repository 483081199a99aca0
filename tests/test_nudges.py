import datetime as dt

import pytest

from nudgeflow.operators import nudges


@pytest.mark.parametrize(
    "age,profile",
    [(-1.0, "Teenager"), (17.9, "Teenager"), (18.0, "Young Adult"), (34.0, "Young Adult"), (35.0, "Adult"),
     (59.0, "Adult"), (60.0, "Senior"), (120.0, "Senior"), (None, None), (float("nan"), None)],
)
def test_age_bands(spark, age, profile):
    df = spark.createDataFrame([(1, age)], "user_id long, age double")
    assert nudges.age_profiles(df).collect()[0].profile == profile


def test_merge_keeps_latest_and_counts_versions(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 30.0, None, t), (1, float("nan"), [], t + dt.timedelta(days=1)), (1, float("nan"), [], t + dt.timedelta(days=1)),
            (2, 50.0, [("theme", "dark")], t)]
    df = spark.createDataFrame(rows, "user_id long, age double, preferences array<struct<name:string,value:string>>, updated_at timestamp_ntz")
    got = {r.user_id: r for r in nudges.merge_profiles(df).collect()}
    assert got[1].age is None and got[1].versions == 2 and got[1].preferences == []
    # Upserting in two batches, the second repeating the first, gives the same table.
    first, seen = nudges.upsert_profiles(None, df.limit(1), None)
    second, _ = nudges.upsert_profiles(first, df, seen)
    assert sorted(second.collect()) == sorted(nudges.merge_profiles(df).collect())


def test_select_nudges_smoothing(spark):
    t = dt.datetime(2026, 3, 2)
    # made-up interaction log for the test
    log = [(1, t, " Goal_Prompt", "accepted", None), (1, t, "goal_prompt", "accepted", "helpful"),
           (2, t, "app_timer", "ignored", None), (2, t, "goal_prompt", None, None)]
    df = spark.createDataFrame(log, "user_id long, timestamp timestamp_ntz, nudge_type string, action_taken string, feedback string")
    inter = nudges.normalise_interactions(df)
    profiles = spark.createDataFrame([(1, "Adult", "x"), (2, "Adult", "x")], "user_id long, profile string, nudge_strategy string")
    rates = {(r.profile, r.nudge_type): r.rate for r in nudges.cohort_nudge_rates(inter, profiles).collect()}
    assert rates == {("Adult", "goal_prompt"): pytest.approx(2 / 3), ("Adult", "app_timer"): 0.0}
    picks = {(r.user_id, r.rank): (r.nudge_type, r.score) for r in nudges.select_nudges(inter, profiles).collect()}
    assert picks[(1, 1)][0] == "goal_prompt"
    assert picks[(1, 1)][1] == pytest.approx((2 + 5 * 2 / 3) / 7)
    assert picks[(2, 1)] == ("goal_prompt", pytest.approx((0 + 5 * 2 / 3) / 6))
