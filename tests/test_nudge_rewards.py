"""Rewards tied to the latest nudge of the same user, on made-up logs."""

import datetime as dt

import pytest

from nudgeflow.operators.nudge_rewards import nudge_rewards

T0 = dt.datetime(2026, 3, 2)


def at(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


@pytest.mark.parametrize("rows_per_segment", [1_000_000, 2])
def test_each_reward_belongs_to_one_nudge_at_most(spark, rows_per_segment):
    shown = [(1, 0, "rest", "accepted"), (1, 5, "walk", None), (1, 5, "walk", "ignored"), (1, None, "rest", None), (2, 0, "rest", None)]
    paid = [(1, -1, 9.0), (1, 0, 1.0), (1, 4.9, None), (1, 29, 2.0), (1, 29.1, 7.0), (3, 1, 8.0)]
    interactions = spark.createDataFrame(
        [(u, at(h), kind, action) for u, h, kind, action in shown],
        "user_id long, timestamp timestamp_ntz, nudge_type string, action_taken string",
    )
    rewards = spark.createDataFrame(
        [(u, amount, at(h)) for u, h, amount in paid], "user_id long, reward_amount double, timestamp timestamp_ntz"
    )
    found = {tuple(row) for row in nudge_rewards(interactions, rewards, rows_per_segment=rows_per_segment).collect()}
    assert found == {
        ("rest", "accepted", 1, 2, 1.0),
        ("walk", "ignored", 1, 1, 2.0),
        ("walk", None, 1, 0, None),
        ("rest", None, 2, 0, None),
    }
