import random

import pytest

from nudgeflow.operators.calibration import calibrate_scores

SCHEMA = "id int, y_true int, y_prob double"


def frame(spark, pairs):
    return spark.createDataFrame([(i, y, p) for i, (p, y) in enumerate(pairs)], SCHEMA)


def calibrated(spark, validation, scores):
    rows = calibrate_scores(frame(spark, validation), frame(spark, [(p, 0) for p in scores])).orderBy("id").collect()
    return [r.calibrated for r in rows]


def test_pools_falling_frequencies_and_joins_scores_by_lines(spark):
    validation = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    got = calibrated(spark, validation, [0.0, 0.1, 0.15, 0.2, 0.3, 0.35, 0.4, 0.9])
    assert got == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.75, 1, 1])


def test_equals_the_min_max_formula_with_tied_scores(spark):
    rng = random.Random(3)
    validation = [(p, int(rng.random() < p**2)) for p in (rng.randrange(25) / 25 for _ in range(300))]
    scores = sorted({p for p, _ in validation})

    def mean(low, high):
        labels = [y for p, y in validation if low <= p <= high]
        return sum(labels) / len(labels)

    want = [max(min(mean(a, b) for b in scores if b >= p) for a in scores if a <= p) for p in scores]
    got = calibrated(spark, validation, scores)
    assert got == pytest.approx(want)
    at = dict(zip(scores, got))
    assert sum(at[p] for p, _ in validation) == pytest.approx(sum(y for _, y in validation))


def test_missing_scores_are_left_out_and_no_validation_gives_null(spark):
    odd = [None, float("nan"), 0.5]
    assert calibrated(spark, [(None, 1), (float("nan"), 1)], odd) == [None]
    assert calibrated(spark, [(None, 1), (float("nan"), 1), (0.2, 0)], odd) == [0.0]
