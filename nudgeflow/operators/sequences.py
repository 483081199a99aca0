"""Batch scoring of window tensors with a two-layer recurrent network.

The network's weights are trained elsewhere and supplied as a table
``(weight_name, layer, shape, values)``. They have a fixed size set by the
architecture (tens of thousands of floats), checked before they are shipped to
the executors with the task closure. Windows are scored in Arrow batches with
``mapInPandas``: inside a batch, windows of equal length are stacked and run
through the network as matrix products, so the Python work is per batch, not
per row.

Architecture: LSTM(u1) -> LSTM(u2) -> Dense(ReLU) -> Dense(logistic). An LSTM
layer starts from zero state; at each step ``z = x K + h R + b`` is split into
input, forget, cell and output parts; ``c = f*c + i*g`` and ``h = o*tanh(c)``.
The second layer reads the first layer's output at every step and its last
output feeds the dense layers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the number of weight values shipped to executors.
MAX_WEIGHT_VALUES = 5_000_000


def load_weights(table: DataFrame) -> dict[str, np.ndarray]:
    """Weights by name, reshaped, after checking their total size."""
    total = table.agg(F.sum(F.size("values")).alias("n")).collect()[0]["n"] or 0
    if total > MAX_WEIGHT_VALUES:
        raise ValueError(f"network weights hold {total} values, more than {MAX_WEIGHT_VALUES}")
    out = {}
    for row in table.select("weight_name", "shape", "values").collect():
        out[row["weight_name"]] = np.asarray(row["values"], dtype=np.float64).reshape(tuple(row["shape"]))
    return out


#: Window steps that pass through the network together; a layer holds its output for each of them.
STEPS_AT_ONCE = 20_000


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def lstm_layer(x: np.ndarray, kernel: np.ndarray, recurrent: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Run one LSTM layer over ``x`` of shape (batch, steps, inputs); returns all outputs."""
    batch, steps, _ = x.shape
    units = recurrent.shape[0]
    h = np.zeros((batch, units))
    c = np.zeros((batch, units))
    outs = np.empty((batch, steps, units))
    for t in range(steps):
        z = x[:, t, :] @ kernel + h @ recurrent + bias
        i = _sigmoid(z[:, :units])
        f = _sigmoid(z[:, units : 2 * units])
        g = np.tanh(z[:, 2 * units : 3 * units])
        o = _sigmoid(z[:, 3 * units :])
        c = f * c + i * g
        h = o * np.tanh(c)
        outs[:, t, :] = h
    return outs


def forward(weights: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Class-1 probability for each window of ``x`` (batch, steps, channels)."""
    h1 = lstm_layer(x, weights["lstm_1/kernel"], weights["lstm_1/recurrent_kernel"], weights["lstm_1/bias"])
    h2 = lstm_layer(h1, weights["lstm_2/kernel"], weights["lstm_2/recurrent_kernel"], weights["lstm_2/bias"])
    last = h2[:, -1, :]
    d1 = np.maximum(last @ weights["dense_1/kernel"] + weights["dense_1/bias"], 0.0)
    d2 = d1 @ weights["dense_2/kernel"] + weights["dense_2/bias"]
    return _sigmoid(d2[:, 0])


def score_sequences(windows: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``user_id, window_id, y_prob`` for every window; NULL when its tensor holds a NULL.

    Tensors are flattened on the JVM side (``flatten``), so each Arrow batch
    arrives as flat float arrays that NumPy stacks without per-value Python work.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            probs = np.full(len(pdf), np.nan)
            steps = pdf["n_steps"].to_numpy()
            flat = pdf["flat"].to_numpy()
            sizes = np.array([0 if v is None else len(v) for v in flat])
            for n, size in {(int(a), int(b)) for a, b in zip(steps, sizes)}:
                if n == 0 or size == 0:
                    continue
                alike = np.nonzero((steps == n) & (sizes == size))[0]
                at_once = max(1, STEPS_AT_ONCE // n)
                for idx in (alike[i : i + at_once] for i in range(0, len(alike), at_once)):
                    arr = np.stack([np.asarray(flat[i], dtype=np.float64) for i in idx]).reshape(len(idx), n, size // n)
                    ok = ~np.isnan(arr).reshape(len(idx), -1).any(axis=1)
                    if ok.any():
                        probs[idx[ok]] = forward(weights, arr[ok])
            yield pd.DataFrame(
                {"user_id": pdf["user_id"], "window_id": pdf["window_id"], "y_prob": pd.Series(probs).where(~np.isnan(probs), None)}
            )

    staged = windows.select(
        "user_id", "window_id", F.size("tensor").alias("n_steps"), F.flatten("tensor").alias("flat")
    )
    return staged.mapInPandas(run, "user_id long, window_id long, y_prob double")
