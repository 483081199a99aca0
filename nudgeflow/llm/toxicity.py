"""Find toxic passages and score documents by them.

Every word gets a log-odds weight: how much more often its stem occurs in toxic
than in clean documents, with Dirichlet priors that hold rare stems near zero.
A linear-time scan finds the maximal-scoring segments of each text. Extreme-value
(Gumbel) distributions of the best segment in clean and in toxic documents turn
segment scores into probabilities. Long clean texts hold better chance segments
than short ones, so the clean distribution moves with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import labelled_sample, table
from nudgeflow.llm.words import in_slices, word_hashes

#: Labelled documents of each class that are learned from, at most.
SAMPLE_PER_CLASS = 10_000
#: A word is known by its first letters, so that inflected forms share evidence.
STEM_CHARS = 8
BITS = 18
#: Documents that every stem has in both classes beyond those expected at their common rate.
PRIOR = 1.0
#: What each word costs, so that segments end where evidence does.
WORD_COST = 1.0
#: Documents at or above this probability are toxic.
TOXIC_FROM = 0.3


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)``, ends exclusive.

    No segment can grow or shrink into a better one, and none overlap. Time is
    linear in the number of words; only runs of positive words enter the loop.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    plus = np.concatenate([[False], scores > 0, [False]])
    edges = np.flatnonzero(plus[1:] != plus[:-1])
    found: list[list] = []  # start, end, sum before, sum after, index of the nearest earlier segment with a lower sum before
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        left, right = sums[start], sums[end]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                found.append([start, end, left, right, j])
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Word weights, the extreme-value fits ``(location, scale)`` and the share of toxic documents.

    ``clean`` holds for texts of one word; its location rises by ``growth`` with
    the natural logarithm of the word count.
    """

    weights: np.ndarray
    clean: tuple[float, float]
    toxic: tuple[float, float]
    share: float
    growth: float = 0.0

    def probability(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Chance that a document of so many words whose best segment has this score is toxic.

        It never falls as scores rise.
        """
        if not 0 < self.share < 1:
            return np.full(np.shape(score), self.share)
        # No segment scores below 0. Rounded, texts of nearly one length share a curve.
        locations = np.maximum(0, self.clean[0] + self.growth * np.log(np.maximum(words, 1))).round(2)
        odds = np.empty(np.shape(score))
        for location in np.unique(locations):
            same = locations == location
            odds[same] = self._log_odds(score[same], location)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def _log_odds(self, score: np.ndarray, location: float) -> np.ndarray:
        scale = self.clean[1]
        grid = np.linspace(0, self.toxic[0] + 20 * self.toxic[1] + location + 20 * scale, 2_000)
        odds = np.log(self.share / (1 - self.share)) + _log_density(grid, *self.toxic) - _log_density(grid, location, scale)
        middle = int(np.searchsorted(grid, location))
        odds[:middle] = odds[middle]
        return np.interp(score, grid, np.maximum.accumulate(odds))


def _log_density(x: np.ndarray, location: float, scale: float) -> np.ndarray:
    z = np.maximum((x - location) / scale, -30.0)
    return -z - np.exp(-z) - np.log(scale)


def _extreme_fit(best: np.ndarray, low: float, high: float) -> tuple[float, float]:
    """The Gumbel distribution with these two quantiles of ``best``; mislabelled extremes don't move it."""
    a, b = (-np.log(-np.log(share)) for share in (low, high))
    at_low, at_high = np.quantile(best, [low, high])
    scale = max(0.25, float(at_high - at_low) / (b - a))
    return float(at_low) - a * scale, scale


def _growth(best: np.ndarray, words: np.ndarray) -> float:
    """How far the typical best segment rises with the logarithm of the word count.

    The medians of the shortest and the longest third set it; mislabelled extremes don't move it.
    """
    size = np.log(np.maximum(words, 1))
    low, high = np.quantile(size, [1 / 3, 2 / 3])
    short, long = size <= low, size >= high
    run = np.median(size[long]) - np.median(size[short])
    return max(0.0, float((np.median(best[long]) - np.median(best[short])) / run)) if run > 0 else 0.0


def _stem_buckets(texts) -> tuple[np.ndarray, np.ndarray]:
    """The stem bucket of every word, and where each text's words begin."""
    stems, offsets, _ = word_hashes([t.lower() if t else None for t in texts], stem=STEM_CHARS)
    return (stems >> np.uint64(64 - BITS)).astype(np.int64), offsets


def _best(spark, sample: DataFrame, counts: np.ndarray) -> pd.DataFrame:
    """The best segment and the word count of each labelled document, by the evidence of all others.

    A document's own stems are taken out of the counts first: scored with them
    it would look more like its class than new documents do.
    """
    shared = spark.sparkContext.broadcast((counts, class_rates(counts)))

    def best(texts: pd.Series, labels: pd.Series) -> pd.DataFrame:
        counts, rates = shared.value
        buckets, offsets = _stem_buckets(texts)
        out = []
        for label, a, b in zip(labels, offsets, offsets[1:]):
            others = counts[:, buckets[a:b]]
            others[label] -= 1
            segments = maximal_segments(log_odds(others, rates) - WORD_COST)
            out.append(max((s for *_, s in segments), default=0.0))
        return pd.DataFrame({"best": np.array(out, float), "words": np.diff(offsets)})

    found = F.pandas_udf(best, "best double, words long")("text", "label").alias("found")
    return sample.select("label", found).select("label", "found.*").toPandas()


def class_rates(counts: np.ndarray) -> np.ndarray:
    """The share of all stem counts that each class holds."""
    return counts.sum(axis=1) / max(1.0, counts.sum())


def log_odds(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Log-odds between toxic and clean documents, for the counts ``(clean, toxic)`` of each stem.

    The documents of a class that have a stem are set against those expected at
    the common rate; ``PRIOR`` more on both sides keeps rare stems near zero.
    """
    clean, toxic = np.log((counts + PRIOR) / (counts.sum(axis=0) * rates[:, None] + PRIOR))
    return toxic - clean


def stem_counts(sample: DataFrame) -> np.ndarray:
    """How many documents labelled 0 and 1 have each stem bucket, each document counted once.

    The driver receives at most ``2 * 2**BITS`` counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            buckets, offsets = _stem_buckets(batch["text"])
            for label, a, b in zip(batch["label"], offsets, offsets[1:]):
                totals[label, np.unique(buckets[a:b])] += 1
        for label in (0, 1):
            seen = np.flatnonzero(totals[label])
            yield pd.DataFrame({"label": label, "bucket": seen, "n": totals[label][seen]})

    counted = sample.select("text", "label").mapInPandas(count, "label int, bucket int, n long")
    rows = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, 1 << BITS))
    counts[rows["label"], rows["bucket"]] = rows["n"]
    return counts


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    Without toxic or without clean examples every document gets the share of
    toxic labels seen (0 if there are no labels at all) as its score.
    """
    spark = documents.sparkSession
    counted = labels.filter(F.col("toxic").isin(0, 1)).agg(F.avg("toxic").alias("share")).first()["share"]
    share = float(counted or 0.0)
    sample = labelled_sample(documents, labels, "toxic", per_class)
    counts = stem_counts(sample)
    weights = log_odds(counts, class_rates(counts)).astype(np.float32)
    best = _best(spark, sample, counts)
    clean, toxic = (best.loc[best["label"] == label, "best"].to_numpy() for label in (0, 1))
    words = best.loc[best["label"] == 0, "words"].to_numpy()
    if not len(clean) or not len(toxic):
        return ToxicityModel(weights, (0.0, 1.0), (0.0, 1.0), float(len(toxic) > 0))
    growth = _growth(clean, words)
    at_one_word = _extreme_fit(clean - growth * np.log(np.maximum(words, 1)), 0.5, 0.95)
    return ToxicityModel(weights, at_one_word, _extreme_fit(toxic, 0.05, 0.5), share, growth)


def judge_toxicity(spark, text: Column, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> Column:
    """Struct ``(score, predicted, passages)`` of each text.

    ``passages`` lists every segment that would by itself make a document
    toxic: its first word, the word after its last one and its score. The
    document's score is the chance that at least one segment is toxic, taken
    over these, or that of its best segment. A null or empty text has the score
    of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        buckets, offsets = _stem_buckets(texts)
        scores = model.weights[buckets] - WORD_COST
        found = [maximal_segments(scores[a:b]) for a, b in zip(offsets, offsets[1:])]
        sizes = [max(1, len(f)) for f in found]
        segment_scores = np.array([s for f in found for *_, s in f or [(0, 0, 0.0)]])
        chances = model.probability(segment_scores, np.repeat(np.diff(offsets), sizes))
        out = []
        for segments, own in zip(found, np.split(chances, np.cumsum(sizes)[:-1])):
            toxic = own >= toxic_from
            score = 1 - np.prod(1 - own[toxic]) if toxic.any() else own.max()
            passages = [(a, b, s) for (a, b, s), hit in zip(segments, toxic) if hit]
            out.append((float(score), int(score >= toxic_from), passages))
        return pd.DataFrame(out, columns=["score", "predicted", "passages"])

    kind = "score double, predicted int, passages array<struct<start: int, end: int, score: double>>"
    return F.pandas_udf(in_slices(judge), kind)(text)


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    Returns ``doc_id``, ``held_out`` (its label was not used), ``score``,
    ``predicted`` and the toxic ``passages``.
    """
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.filter(~held_out))
    judged = documents.select(
        "doc_id", held_out.alias("held_out"), judge_toxicity(spark, F.col("text"), model).alias("judged")
    )
    return judged.select("doc_id", "held_out", "judged.*")


def drop_toxic(spark, documents: DataFrame, folder: str) -> DataFrame:
    """Only the documents that are not toxic, columns unchanged."""
    labels = table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    return documents.filter(judge_toxicity(spark, F.col("text"), model)["predicted"] == 0)
