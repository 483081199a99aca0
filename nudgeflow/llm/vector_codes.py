"""Compress vectors to short codes by product quantization.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. To find it, a part falls into a cell of a
coarse grid. An entry whose least distance to the cell's box exceeds another
entry's greatest distance can be nearest nowhere in the box; the entries left are
remembered per cell, and only they are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import broadcast_if_small, stored, table

#: Vectors are cut into this many parts, each with a codebook of up to ``ENTRIES`` entries.
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become whole numbers of this many steps a unit.
STEPS = 1024
#: Edge of a grid cell, in steps.
CELL = 32
#: Cells remembered by a task; when they are full, a new memory is begun.
CELLS_KEPT = 1 << 17
#: Numbers worked on at once.
CHUNK = 1 << 21


class Codebook:
    """Nearest entries of one part's codebook, remembered by grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.seen: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be nearest to some point of its box."""
        half = (CELL - 1) / 2
        away = np.abs(self.entries - (cells * CELL + half)[:, None, :])
        greatest = np.square(away + half).sum(axis=2)
        least = np.square(np.maximum(away - half, 0)).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, the first of equally near ones, and the squared distance."""
        rows = max(1, CHUNK // max(1, self.entries.size))
        found = [self._nearest(points[at : at + rows]) for at in range(0, len(points), rows)]
        return np.concatenate([codes for codes, _ in found]), np.concatenate([errors for _, errors in found])

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = np.floor_divide(points, CELL).astype(np.int32)
        keys = [cell.tobytes() for cell in cells]
        new = {key: i for i, key in enumerate(keys) if key not in self.seen}
        if len(self.seen) + len(new) > CELLS_KEPT:
            self.seen = {}
            new = {key: i for i, key in enumerate(keys)}
        if new:
            self.seen.update(zip(new, np.packbits(self._possible(cells[list(new.values())]), axis=1)))
        n = len(self.entries)
        row, entry = np.nonzero(np.unpackbits(np.array([self.seen[key] for key in keys]), axis=1, count=n))
        # Whole numbers below 2**53, so sums are exact; the entry's number settles ties.
        distance = np.square(points[row] - self.entries[entry]).sum(axis=1).astype(np.int64)
        best = np.minimum.reduceat(distance * n + entry, np.searchsorted(row, np.arange(len(points))))
        return best % n, best // n


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, label)`` of the rows whose vector has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding", "label").filter(F.col("embedding").isNotNull() & finite)


def _parts(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The batch's vectors in whole steps: part, row, component."""
    vectors = batch.column("embedding")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not np.array_equal(vectors.value_lengths().to_numpy(zero_copy_only=False), np.full(len(vectors), dims)):
        raise ValueError(f"all vectors must have {dims} components")
    steps = np.floor(flat * STEPS)
    if len(steps) and np.abs(steps).max() > 2**26 / max(1, dims) ** 0.5:
        raise ValueError("vector components are too large for exact distances")
    return steps.reshape(len(vectors), PARTS, dims // PARTS).swapaxes(0, 1)


def first_codebooks(vectors: DataFrame, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ids, in order of id: part, entry, component."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not len(first):
        return np.zeros((PARTS, 0, 0))
    dims = len(first.column("embedding")[0])
    if dims % PARTS:
        raise ValueError(f"vectors of {dims} components can't be cut into {PARTS} equal parts")
    return _parts(first.combine_chunks().to_batches()[0], dims)


def improved_codebooks(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Tasks send sums per entry, and the driver receives one total per number in the codebooks.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch, parts * width)):
                if len(points):
                    codes, _ = known[part].nearest(points)
                    np.add.at(sums[part], codes, points.astype(np.int64))
                    counts[part] += np.bincount(codes, minlength=entries)
        part, entry = np.nonzero(counts)
        totals = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals], ["part", "entry", "n", "total"]
        )

    added = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
    added = added.select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
    added = added.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    books = books.copy()
    books[added["part"], added["entry"], added["at"]] = added["total"] // added["n"]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits a part, and the squared distance in steps."""
    kept = vectors.schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(book) for book in books]
        for batch in batches:
            if len(batch):
                found = [book.nearest(points) for book, points in zip(known, _parts(batch, books[:, 0].size))]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                columns = [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes])]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sum(errors for _, errors in found))], ["vec_id", "label", "code", "error"]
                )

    types = {name: kept[name].dataType.simpleString() for name in ("vec_id", "label")}
    return vectors.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks that decode them.

    Rows without a vector, or with a component that is null or not finite, are
    left out. Repeated rows are encoded each. With fewer vectors than
    ``entries`` the codebooks are shorter. Vectors of other lengths than the
    first, and components of several thousands or more, are errors.
    """
    vectors = usable_vectors(vectors)
    books = first_codebooks(vectors, entries)
    if books.shape[1]:
        for _ in range(rounds):
            books = improved_codebooks(vectors, books)
    return encode_vectors(vectors, books), books


def embedding_codes(spark, folder: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a digest of the codebooks.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (rows without a
    label together) and ``codebooks_sha256``.
    """
    codes, books = compress_vectors(table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-codes")
    labels = broadcast_if_small(labels.withColumnRenamed("label", "of_label"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
