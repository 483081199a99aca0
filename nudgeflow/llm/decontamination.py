"""Find benchmark passages in documents by winnowed fingerprints.

Both sides keep the least k-gram hash of every sliding window of ten words. Any
run of ten shared words yields the same minimum on both sides, so a join of the
kept fingerprints misses no shared passage. Documents with a common fingerprint
are then compared window by window, which extends the hits to all their words
and drops chance matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import broadcast_if_small, stored, table

#: Words of a window; every occurrence of a benchmark window in a document is a hit.
WINDOW_WORDS = 10
#: Words of a fingerprinted k-gram, and how many of them a window holds.
GRAM_WORDS = 5
GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1

#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _whole(each: Column, size: int) -> Column:
    """``each`` without the last entries, whose run of ``size`` would pass the end."""
    return F.slice(each, 1, F.greatest(F.size(each) - size + 1, F.lit(0)))


def _grams(words: Column, size: int) -> Column:
    each = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))
    return _bound(each, lambda hashes: _whole(hashes, size))


def _minima(hashes: Column) -> Column:
    span = GRAMS_PER_WINDOW
    each = F.transform(hashes, lambda h, i: F.least(h, *[F.get(hashes, i + k) for k in range(1, span)]))
    return _bound(each, lambda minima: _whole(minima, span))


def _loose_words(text: Column) -> Column:
    """Words in upper case of every script: a coarser match, settled by the exact one.

    Lower case would not do: a Greek sigma's depends on the letters around it.
    """
    return F.split(F.upper(text), NOT_WORD)


def fingerprints(text: Column) -> Column:
    """The least k-gram hash of every window of ten words, each once."""
    minima = _bound(_loose_words(text), lambda words: _bound(_grams(words, GRAM_WORDS), _minima))
    return F.array_distinct(minima)


def exact_words(text: Column) -> Column:
    """Words with A to Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, NOT_WORD), lambda word: word != "")


def _windows(words: Column, size: int) -> Column:
    """Structs ``(start, size, passage)`` of all runs of ``size`` words."""
    last = F.size(words) - size
    each = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(
            i.alias("start"), F.lit(size).alias("size"), F.concat_ws(" ", F.slice(words, i + 1, size)).alias("passage")
        ),
    )
    return F.filter(each, lambda window: (window["start"] <= last))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_hit`` and ``items`` of every document that holds a benchmark passage.

    An item shorter than ten words is one passage of its own length. Items
    without words or without an id are left out. ``n_hit`` counts the document's
    words inside any passage. Rows with one ``doc_id`` count as one document;
    a row without an id cannot be reported.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text"), exact_words(F.col("text")).alias("words"))
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    items = stored(items.filter("size > 0 and item_id is not null").distinct(), "decontamination")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())  # ten values at most

    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    suspects = []
    for size in sizes:
        own = items.filter(F.col("size") == size)
        marks = fingerprints if size == WINDOW_WORDS else lambda text, n=size: _bound(
            _loose_words(text), lambda words: _grams(words, n)
        )
        known = stored(own.select(F.explode(marks(F.col("item_text"))).alias("mark")).distinct(), "decontamination")
        marked = documents.select("doc_id", F.explode(marks(F.col("text"))).alias("mark"))
        suspects.append(marked.join(broadcast_if_small(known), "mark", "left_semi").select("doc_id"))
    if not suspects:
        return documents.select("doc_id", F.lit(0).alias("n_hit"), F.array("doc_id").alias("items")).limit(0)
    for more in suspects[1:]:
        suspects[0] = suspects[0].union(more)
    suspected = stored(suspects[0].distinct(), "decontamination")

    def passages(size_of: list[int]) -> Column:
        return F.explode(F.concat(*[_windows(F.col("words"), size) for size in size_of])).alias("w")

    wanted = items.select("item_id", "size", passages(sizes)).filter("w.size = size")
    wanted = stored(wanted.groupBy("w.passage").agg(F.collect_set("item_id").alias("items")), "decontamination")
    texts = documents.join(broadcast_if_small(suspected), "doc_id", "left_semi")
    windows = texts.select("doc_id", exact_words(F.col("text")).alias("words")).select("doc_id", passages(sizes))
    hits = windows.select("doc_id", "w.*").join(broadcast_if_small(wanted), "passage")
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)))
    return hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def document_contamination(spark, folder: str) -> DataFrame:
    """Every document's words, words inside benchmark passages, and a digest of the items found."""
    documents = table(spark, folder, "documents")
    hits = stored(benchmark_hits(documents, table(spark, folder, "benchmark")), "decontamination")
    names = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_words"))
    return counted.join(broadcast_if_small(hits), "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(names, F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(spark, documents: DataFrame, folder: str) -> DataFrame:
    """Only the documents without any benchmark passage, columns unchanged."""
    hits = stored(benchmark_hits(documents, table(spark, folder, "benchmark")).select("doc_id"), "decontamination")
    return documents.join(broadcast_if_small(hits), "doc_id", "left_anti").select(documents.columns)
