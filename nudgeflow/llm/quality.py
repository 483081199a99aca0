"""Quality rules: plain measures of every text, then a learned verdict.

The measures reject texts that are too short or mostly repeat themselves. The
rest is judged by logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated to probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.grams import gram_blocks
from nudgeflow.llm.storage import labelled_sample, table
from nudgeflow.llm.words import in_slices, window_hashes, word_hashes

#: Labelled documents of each class used for fitting and calibration, at most.
SAMPLE_PER_CLASS = 2_000
#: Texts with fewer words, or with a larger share of repeated words, fail outright.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Documents at or above this probability of good quality are kept.
KEEP_FROM = 0.5

CHAR_SIZES = (3,)
BITS = 15
SYMBOLS = re.compile(r"[#*$%&|<>]+")
BLANK = " \t\n\x0b\x0c\r"

#: The model that gives every text the probability 1.
UNLEARNED = np.zeros(2 << BITS, np.float32), 0.0, 50.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words covered by windows of ``size`` words that occur at least twice."""
    windows = window_hashes(words, size)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def _features(texts: Sequence[str | None]):
    """Hashes of words, their offsets and lengths, and the n-gram buckets of each text."""
    words, offsets, lengths = word_hashes(texts)
    word_buckets = (words >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS)
    return words, offsets, lengths, word_buckets


def _means(texts, weights: np.ndarray, offsets: np.ndarray, word_buckets: np.ndarray) -> np.ndarray:
    """Mean weight of each text's character n-grams plus mean weight of its words."""
    sums = np.zeros(len(texts))
    sizes = np.array([max(1, len(t or "")) for t in texts])
    for rows, starts, (grams,) in gram_blocks(texts, CHAR_SIZES, BITS):
        np.add.at(sums, rows, np.add.reduceat(weights[grams], starts))
    running = np.concatenate([[0.0], np.cumsum(weights[word_buckets], dtype=np.float64)])
    counts = np.diff(offsets)
    return sums / sizes + (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(counts, 1)


def _frequencies(texts: pd.Series) -> pd.DataFrame:
    """Sparse relative n-gram and word frequencies, the inputs of the regression."""
    texts = [t or "" for t in texts]
    _, offsets, _, word_buckets = _features(texts)
    out = []
    for i, text in enumerate(texts):
        counts = np.zeros(1 << BITS, np.int64)
        for _, _, (grams,) in gram_blocks([text], CHAR_SIZES, BITS):
            counts += np.bincount(grams, minlength=1 << BITS)
        seen = np.flatnonzero(counts)
        words, n = np.unique(word_buckets[offsets[i] : offsets[i + 1]], return_counts=True)
        share = np.concatenate([counts[seen] / max(1, len(text)), n / max(1, n.sum())])
        out.append((np.concatenate([seen, words]).astype(np.int32), share.astype(np.float32)))
    return pd.DataFrame(out, columns=["at", "share"])


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS):
    """Weights, and the slope and offset that turn a text's score into a probability.

    Fitted on at most ``per_class`` labelled documents of each class: four
    fifths set the weights, the others calibrate. Without both classes nothing
    can be learned, and every text scores 1. One task fits the sample; the
    driver receives the model alone.
    """
    sample = labelled_sample(documents, labels, "quality", per_class)
    sparse = F.pandas_udf(_frequencies, "at array<int>, share array<float>")(F.col("text"))
    rows = sample.select("doc_id", "label", sparse.alias("x")).select("doc_id", "label", "x.at", "x.share")
    fitted = rows.repartition(1).mapInPandas(_fit, "weights binary, slope double, offset double").first()
    if fitted is None:
        return UNLEARNED
    return np.frombuffer(fitted["weights"], np.float32), fitted["slope"], fitted["offset"]


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the model of all examples, or none without both classes."""
    examples = list(batches)
    if examples:
        rows = pd.concat(examples).sort_values("doc_id")
        if rows["label"].nunique() == 2:
            weights, slope, offset = _regression(rows)
            yield pd.DataFrame({"weights": [weights.tobytes()], "slope": [slope], "offset": [offset]})


def _regression(rows: pd.DataFrame) -> tuple[np.ndarray, float, float]:
    good = rows["label"].to_numpy(float)
    sizes = rows["at"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    at, share = np.concatenate(rows["at"].to_numpy()), np.concatenate(rows["share"].to_numpy()).astype(float)
    fitting = np.arange(len(rows)) % 5 > 0
    balance = np.where(good == 1, 0.5 / max(1, good[fitting].sum()), 0.5 / max(1, (1 - good[fitting]).sum())) * fitting

    # Frequencies are small, so steps are scaled per feature by its mean square.
    scale = np.bincount(at, share**2 * balance[row], 2 << BITS) + 1e-6
    learned, offset = np.zeros(2 << BITS), 0.0
    for _ in range(150):
        score = np.bincount(row, learned[at] * share, len(rows)) + offset
        error = (1 / (1 + np.exp(-score)) - good) * balance
        slope = np.bincount(at, error[row] * share, 2 << BITS) + 1e-7 * learned
        learned -= 0.5 * slope / np.sqrt(scale)
        offset -= 0.5 * error.sum()
    score = np.bincount(row, learned[at] * share, len(rows))
    held = ~fitting if len(set(good[~fitting])) == 2 else fitting | True
    return learned.astype(np.float32), *_calibrate(score[held], good[held])


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-out scores, by Newton steps on smoothed labels."""
    n1, n0 = good.sum(), (1 - good).sum()
    target = np.where(good == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    middle, spread = score.mean(), score.std() or 1.0
    x = np.stack([(score - middle) / spread, np.ones(len(score))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * line)
    return float(line[0] / spread), float(line[1] - line[0] * middle / spread)


def judge_quality(spark, text: Column, model, keep_from: float = KEEP_FROM) -> Column:
    """Struct of the plain measures, ``base_failed``, ``quality`` (a probability) and ``kept``.

    A null text counts as empty: no words, ``base_failed``, not kept.
    """
    weights, slope, offset = model
    shared = spark.sparkContext.broadcast(weights)

    def judge(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        words, offsets, lengths, word_buckets = _features(texts)
        counts = np.diff(offsets)
        chars = np.concatenate([[0], np.cumsum(lengths)])
        repeated = np.array([repeated_words(words[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)
        failed = (counts < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * counts)
        score = slope * _means(texts, shared.value, offsets, word_buckets) + offset
        quality = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        return pd.DataFrame(
            {
                "n_words": counts,
                "word_chars": chars[offsets[1:]] - chars[offsets[:-1]],
                "n_symbols": [sum(map(len, SYMBOLS.findall(t))) for t in texts],
                "n_dup_lines": [repeated_lines(t) for t in texts],
                "n_repeat_words": repeated,
                "base_failed": failed,
                "quality": quality,
                "kept": ~failed & (quality >= keep_from),
            }
        )

    return F.pandas_udf(in_slices(judge), f"{MEASURES}, base_failed boolean, quality double, kept boolean")(text)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, one row each."""
    documents = table(spark, folder, "documents")
    model = fit_quality(documents, table(spark, folder, "labels"))
    judged = documents.select("doc_id", judge_quality(spark, F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "judged.*")


def keep_good_quality(spark, documents: DataFrame, folder: str) -> DataFrame:
    """Only the documents that pass the measures and the learned verdict, columns unchanged."""
    model = fit_quality(documents, table(spark, folder, "labels"))
    return documents.filter(judge_quality(spark, F.col("text"), model)["kept"])
