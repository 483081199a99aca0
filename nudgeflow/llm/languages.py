"""Tell each document's language with multinomial naive Bayes.

Evidence is the document's hashed character n-grams. Their counts per language
cover every training document; the resulting log-probability matrix has a fixed
size and is broadcast, and texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.grams import gram_blocks
from nudgeflow.llm.storage import table

SIZES = (2, 3)
BITS = 16
#: Count that every n-gram has in every language before any text is read.
SMOOTHING = 0.5

UNDETERMINED = "und"


def language_counts(texts: DataFrame) -> DataFrame:
    """``(lang, bucket, n)``: n-gram counts per language over all rows of ``(text, lang)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                own = totals.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for _, _, buckets in gram_blocks([t.lower() for t in rows["text"]], SIZES, BITS):
                    for each in buckets:
                        own += np.bincount(each, minlength=1 << BITS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    counted = texts.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def language_model(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities, one matrix row per n-gram bucket.

    The driver receives at most ``2**BITS`` numbers per language.
    """
    counts = language_counts(texts).toPandas()
    names = sorted(counts["lang"].unique())
    matrix = np.full((1 << BITS, len(names)), SMOOTHING)
    matrix[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(names)}).astype(int)] += counts["n"]
    return names, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict_language(spark, text: Column, names: list[str], matrix: np.ndarray) -> Column:
    """Struct ``(lang_pred, score)``: the likeliest language and its probability.

    A null text, one without any letter, and every text when no language was
    learned are ``und`` with score 0. Equal scores go to the first name.
    """
    shared = spark.sparkContext.broadcast(matrix)

    def predict(texts: pd.Series) -> pd.DataFrame:
        known = [t.lower() if t and names and any(map(str.isalpha, t)) else None for t in texts]
        sums = np.zeros((len(known), max(1, len(names))))
        for rows, starts, buckets in gram_blocks(known, SIZES, BITS):
            for each in buckets:
                np.add.at(sums, rows, np.add.reduceat(shared.value[each], starts, axis=0))
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        named = np.array([t is not None for t in known], bool)
        return pd.DataFrame(
            {
                "lang_pred": [names[b] if ok else UNDETERMINED for b, ok in zip(best, named)],
                "score": np.where(named, score, 0.0),
            }
        )

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known.

    Returns ``doc_id``, ``held_out`` (the document's language was not used for
    learning), ``lang_pred`` and ``score``.
    """
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    names, matrix = language_model(documents.filter(~held_out))
    told = documents.select(
        "doc_id", held_out.alias("held_out"), predict_language(spark, F.col("text"), names, matrix).alias("told")
    )
    return told.select("doc_id", "held_out", "told.lang_pred", "told.score")
