import pytest
from pyspark.sql import functions as F

from nudgeflow.operators.features import features_of_steps

# (scroll, swipes, touches) per case, then the six features, label score and label.
CASES = {
    "spike": ([0.0] * 9 + [5.0], [0.5] * 10, [1.0, 2.0] * 5, (0.5, 0.1, 1.0, 0.351364, 0.1, 0.430273, 0.833333, 1)),
    "constant_zero_mean": ([0.25] * 4, [0.0] * 4, [-1.0, 1.0, -1.0, 1.0], (0.25, 0.0, 0.0, 0.0, 0.0, 0.0625, 0.083333, 0)),
    "quiet_yet_flagged": ([-1.0] * 4, [-1.0] * 4, [-1.0] * 4, (-1.0, 0.0, 1.0, 0.0, 0.0, 0.45, 1.0, 1)),
    "clipped": ([1.0, 2.0, 3.0, 4.0], [2.0] * 4, [1.0, 2.0, 3.0, 4.0], (2.5, 0.25, 2.25, 0.516398, 0.0, 1.0, 2.333333, 1)),
    "z_exactly_two": ([0.0, 0.0, 0.0, 0.0, 5.0], [0.0] * 5, [1.0] * 5, (1.0, 0.2, 0.5, 0.0, 0.0, 0.39, 0.666667, 0)),
    "one_row": ([1.0], [1.0], [1.0], (1.0, 0.0, 1.0, None, 0.0, None, 1.0, 1)),
}
NAMES = ["avg_scroll_speed", "burst_scrolls", "swipe_intensity", "touch_variation", "engagement_spike",
         "compulsive_score", "label_score", "label"]


@pytest.mark.parametrize("case", sorted(CASES))
def test_worked_feature_cases(spark, case):
    s, v, t, want = CASES[case]
    steps = [(i, s[i], v[i], t[i]) for i in range(len(s))]
    df = spark.createDataFrame(
        [(1, 0, steps)],
        "user_id long, window_id long, steps array<struct<pos:int, scroll_speed:double, swipe_count:double, touches_per_minute:double>>",
    )
    row = features_of_steps(df).collect()[0]
    for name, expected in zip(NAMES, want):
        if expected is None:
            assert row[name] is None, name
        else:
            assert row[name] == pytest.approx(expected, abs=1e-6), name


def test_compulsive_score_stays_in_unit_interval(spark):
    import random

    rng = random.Random(2)
    rows = []
    for w in range(200):
        n = rng.randint(1, 15)
        rows.append((1, w, [(i, rng.gauss(0, 3), rng.gauss(0, 3), rng.gauss(0, 3)) for i in range(n)]))
    df = spark.createDataFrame(
        rows, "user_id long, window_id long, steps array<struct<pos:int, scroll_speed:double, swipe_count:double, touches_per_minute:double>>"
    )
    out = features_of_steps(df)
    assert out.where((F.col("compulsive_score") < 0) | (F.col("compulsive_score") > 1)).count() == 0
