"""Group near-copies: documents whose word shingles overlap by three quarters or more.

1. Sign every document with the minima of many universal hashes of its distinct
   five-word shingles. Documents with equal sets are one from here on.
2. Band the signatures: documents that agree on a band share a bucket.
3. Link each bucket's documents to one of them, confirm the links on the full
   shingle sets, and join linked documents into components.
4. Buckets that still hold several components compare all signatures across
   components, in bounded blocks. Only rows that look like another one are sent
   on with their text, to confirm links on the full sets, again block by block.
   No link is lost because a bucket is large, and no list of pairs is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.components import connected_components
from nudgeflow.llm.storage import broadcast_if_small, stored, table
from nudgeflow.llm.words import mix, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: With 128 minima and 50 bands of 5, a pair at exactly 75 % shares no bucket
#: about once in 10,000 cases; closer pairs are missed far less often.
MINIMA = 128
BANDS = 50
BAND_ROWS = 5
#: Pairs that agree on a smaller share of minima are not confirmed on full sets:
#: at 75 % similarity the share lies below this about once in 50,000 cases.
LIKELY_SHARE = 0.59
#: Signatures of a bucket compared at once.
BLOCK = 512

_draw = np.random.default_rng(20_240_501)
_FACTORS = _draw.integers(0, 2**64, MINIMA, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _draw.integers(0, 2**64, MINIMA, dtype=np.uint64)
_BAND_MINIMA = np.stack([_draw.choice(MINIMA, BAND_ROWS, replace=False) for _ in range(BANDS)])


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set, as 32-bit numbers."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for start in range(0, len(items), 256):
        np.minimum(least, (items[start : start + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per signature and band."""
    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(signatures), 1), np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, _BAND_MINIMA[:, row]])
    return keys.view(np.int64)


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, MINIMA)


def _sign(texts: pd.Series) -> pd.DataFrame:
    words, offsets, _ = word_hashes(list(texts), lower_ascii=True)
    out = []
    for a, b in zip(offsets, offsets[1:]):
        items = shingles(words[a:b], SHINGLE_WORDS)
        if len(items):
            names = (int(items.sum().view(np.int64)), int(mix(items + np.uint64(1)).sum().view(np.int64)))
            out.append((len(items), *names, signature(items).tobytes()))
        else:
            out.append((0, None, None, None))
    return pd.DataFrame(out, columns=["n_shingles", "set_a", "set_b", "signature"]).astype(
        {"set_a": "Int64", "set_b": "Int64"}
    )


def _bands(signatures: pd.Series) -> pd.Series:
    return pd.Series(list(band_keys(_matrix(signatures)))) if len(signatures) else pd.Series([], dtype=object)


def similar_sets(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    if not len(few) or 100 * len(few) < SIMILAR_PERCENT * len(many):
        return False
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    common = int((many[at] == few).sum())
    return 100 * common >= SIMILAR_PERCENT * (len(few) + len(many) - common)


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts' shingle sets overlap enough; each distinct text is split once a batch."""
    codes, texts = pd.factorize(pd.concat([a, b], ignore_index=True))
    words, offsets, _ = word_hashes(list(texts), lower_ascii=True)
    sets = [shingles(words[x:y], SHINGLE_WORDS) for x, y in zip(offsets, offsets[1:])]
    return pd.Series([similar_sets(sets[x], sets[y]) for x, y in zip(codes[: len(a)], codes[len(a) :])], dtype=bool)


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose full shingle sets are similar."""
    pairs = stored(pairs, "near-copies")
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "near-copies")
    texts = stored(
        documents.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi"), "near-copies"
    )
    one = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    two = one.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return two.filter(F.pandas_udf(_similar, "boolean")("text_a", "text_b")).select("a", "b")


def _by_blocks(work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> Callable:
    """Apply ``work(rows, starts)`` to whole block pairs of rows sorted by bucket and block pair."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            group = batch[["key", "block_a", "block_b"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1)])
            rest = batch.iloc[starts[-1] :]
            if starts[-1]:
                yield work(batch.iloc[: starts[-1]], starts)
        if rest is not None:
            yield work(rest, np.array([0, len(rest)]))

    return run


def _lookalikes(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[tuple]:
    """Per block pair: its first row, its rows' components, and pairs of a row and the rows that look like it.

    Those are of other components and come most similar first. The components
    may be joined on the way: rows that share one by then are left out.
    """
    signatures = _matrix(rows["signature"])
    bands = band_keys(signatures)
    ids, parts = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
    keys, own, block_a, block_b = (rows[name].to_numpy() for name in ("key", "own_block", "block_a", "block_b"))

    def pairs(start: int, end: int, part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        right = start + np.flatnonzero(own[start:end] == block_b[start])
        for i in start + np.flatnonzero(own[start:end] == block_a[start]):
            other = right[part[right - start] != part[i - start]]
            if block_a[start] == block_b[start]:
                other = other[ids[other] > ids[i]]
            share = (signatures[other] == signatures[i]).mean(axis=1)
            other = other[np.argsort(-share, kind="stable")][: (share >= LIKELY_SHARE).sum()]
            # A pair that shares several buckets is compared in the first band's alone.
            first = (bands[other] == bands[i]).argmax(axis=1)
            yield i, other[bands[i][first] == keys[start]]

    for start, end in zip(starts, starts[1:]):
        part = parts[start:end].copy()
        yield start, part, pairs(start, end, part)


def _likely_rows(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """The rows that look like one of another component in their block pair."""
    likely = np.zeros(len(rows), bool)
    for _, _, pairs in _lookalikes(rows, starts):
        for i, partners in pairs:
            likely[partners] = True
            likely[i] |= len(partners) > 0
    return rows[likely]


def _block_links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Links between components, confirmed on full shingle sets."""
    links = []
    ids, texts = rows["doc_id"].to_numpy(), rows["text"].to_numpy()
    sets: dict[int, np.ndarray] = {}

    def items(i: int) -> np.ndarray:
        if ids[i] not in sets:
            sets[ids[i]] = shingles(word_hashes([texts[i]], lower_ascii=True)[0], SHINGLE_WORDS)
        return sets[ids[i]]

    for start, part, pairs in _lookalikes(rows, starts):
        sets.clear()
        for i, partners in pairs:
            for j in partners:
                if part[j - start] != part[i - start] and similar_sets(items(i), items(j)):
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    part[part == part[j - start]] = part[i - start]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _missing_links(members: DataFrame, parts: DataFrame, signatures: DataFrame, documents: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between different components that share a bucket."""
    part = F.coalesce("component", "doc_id").alias("component")
    placed = members.select("key", "n", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = stored(placed.select("key", "n", "doc_id", part), "near-copies")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = stored(placed.join(mixed.filter("low < high").select("key"), "key"), "near-copies")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("long")
    block_pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(other, own).alias("block_a"), F.greatest(other, own).alias("block_b")),
    )
    block = ["key", "block_a", "block_b"]
    compared = (
        open_rows.join(signatures, "doc_id")
        .select("key", "doc_id", "component", "signature", own.alias("own_block"), F.explode(block_pairs).alias("p"))
        .select("key", "p.block_a", "p.block_b", "own_block", "doc_id", "component", "signature")
        .repartition(*block)
        .sortWithinPartitions(*block)
    )
    # Signatures alone tell which rows need their text.
    likely = stored(compared.mapInPandas(_by_blocks(_likely_rows), compared.schema), "near-copies")
    ids = broadcast_if_small(stored(likely.select("doc_id").distinct(), "near-copies"))
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    confirming = likely.join(texts, "doc_id").repartition(*block).sortWithinPartitions(*block)
    return confirming.mapInPandas(_by_blocks(_block_links), "a long, b long").distinct()


def near_copy_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar pairs.

    Rows with one id count as one document. An empty or null text has no
    shingles and is linked with nothing; so is a row without an id, whose
    component is null.
    """
    sign = F.pandas_udf(_sign, "n_shingles long, set_a long, set_b long, signature binary")
    signed = documents.select("doc_id", sign(F.col("text")).alias("s")).select("doc_id", "s.*")
    signed = stored(signed, "near-copies")

    # One document stands for all with the same shingle set.
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    sets = stored(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id")), "near-copies")
    single = stored(named.select("doc_id", "signature").join(sets.select("doc_id"), "doc_id", "left_semi"), "near-copies")

    bands = F.pandas_udf(_bands, "array<long>")(F.col("signature"))
    keyed = single.select("doc_id", F.explode(bands).alias("key"))
    # The document nearest to the key stands for the bucket: another one in each bucket of a group.
    nearest = F.min(F.col("doc_id").bitwiseXOR(F.col("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), nearest.alias("hub")).filter("n > 1")
    shared = shared.select("key", "n", F.col("hub").bitwiseXOR(F.col("key")).alias("hub"))
    members = stored(keyed.join(shared, "key"), "near-copies")

    pairs = members.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    links = stored(confirmed(pairs.filter("a < b").distinct(), documents), "near-copies")
    parts = stored(connected_components(links), "near-copies")
    links = links.union(_missing_links(members, parts, single, documents))
    whole = connected_components(links).withColumnRenamed("node", "doc_id")

    part = F.coalesce("component", "doc_id").alias("component")
    named_sets = sets.join(whole, "doc_id", "left").select("set_a", "set_b", part)
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named_sets, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )


def document_near_copies(spark, folder: str) -> DataFrame:
    """Every document's component of near-copies, and whether it is the one that stays."""
    found = near_copy_components(table(spark, folder, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(spark, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies, columns unchanged."""
    found = near_copy_components(documents)
    dropped = stored(found.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(documents.columns)
