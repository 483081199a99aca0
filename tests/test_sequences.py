import numpy as np
import pytest

from nudgeflow.operators import sequences
from nudgeflow.operators.sequences import lstm_layer


def test_single_lstm_unit():
    kernel = np.full((1, 4), 0.5)
    recurrent = np.full((1, 4), 0.25)
    bias = np.array([0.0, 1.0, 0.0, 0.0])
    h = lstm_layer(np.array([[[1.0], [-1.0]]]), kernel, recurrent, bias)[0, :, 0]
    assert h == pytest.approx([0.174270, 0.006324], abs=1e-6)


def test_batch_scoring_equals_per_window_forward(spark):
    from nudgeflow.operators.sequences import forward, score_sequences

    rng = np.random.default_rng(3)
    c, u1, u2, d = 4, 6, 3, 5
    weights = {
        "lstm_1/kernel": rng.normal(size=(c, 4 * u1)), "lstm_1/recurrent_kernel": rng.normal(size=(u1, 4 * u1)),
        "lstm_1/bias": rng.normal(size=4 * u1),
        "lstm_2/kernel": rng.normal(size=(u1, 4 * u2)), "lstm_2/recurrent_kernel": rng.normal(size=(u2, 4 * u2)),
        "lstm_2/bias": rng.normal(size=4 * u2),
        "dense_1/kernel": rng.normal(size=(u2, d)), "dense_1/bias": rng.normal(size=d),
        "dense_2/kernel": rng.normal(size=(d, 1)), "dense_2/bias": rng.normal(size=1),
    }
    rows = []
    for w in range(40):
        steps = int(rng.integers(1, 8))  # windows of different lengths share a batch
        rows.append((w % 3, w, [[float(v) for v in rng.normal(size=c)] for _ in range(steps)]))
    rows.append((9, 99, [[1.0, None, 0.5, 0.2], [0.1, 0.2, 0.3, 0.4]]))  # a missing value scores NULL
    df = spark.createDataFrame(rows, "user_id long, window_id long, tensor array<array<float>>")
    got = {r.window_id: r.y_prob for r in score_sequences(df.repartition(3), weights).collect()}
    assert got[99] is None
    for _, w, tensor in rows[:-1]:
        x = np.array([tensor], dtype=np.float32).astype(np.float64)
        assert got[w] == pytest.approx(float(forward(weights, x)[0]), rel=1e-9)


def test_many_windows_pass_the_network_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sequences, "STEPS_AT_ONCE", 6)

    def small_parts_only(weights, x):
        assert x.shape[0] * x.shape[1] <= 6
        return x[:, 0, 0]

    monkeypatch.setattr(sequences, "forward", small_parts_only)
    rows = [(1, k, [[float(k)], [0.0]]) for k in range(20)]
    tensors = spark.createDataFrame(rows, "user_id long, window_id long, tensor array<array<float>>").coalesce(1)
    got = sequences.score_sequences(tensors, {}).collect()
    assert sorted((r.window_id, r.y_prob) for r in got) == [(k, float(k)) for k in range(20)]
