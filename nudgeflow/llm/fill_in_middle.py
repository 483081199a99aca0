"""Rearrange documents for training models to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, which marker words
set apart in their new order. A text's UTF-8 bytes are counted in blocks of fixed
size. A Fenwick tree over the blocks holds their line ends and characters, so a
cut needs one descent through the tree and a look at one block.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of a block.
BLOCK = 4096
LINE_FEED = 10
SEED = 7
#: Percentage of documents that are rearranged, and of those whose suffix comes first.
REARRANGED = 100
SUFFIX_FIRST = 50


class TextIndex:
    """Where the lines of a UTF-8 text end, and how many characters lie before."""

    def __init__(self, text: np.ndarray):
        self.text = text
        n = -(-len(text) // BLOCK)
        totals = np.zeros((n + 1, 2), np.int64)
        if n:
            begins = np.arange(0, len(text), BLOCK)
            totals[1:, 0] = np.add.reduceat(text == LINE_FEED, begins, dtype=np.int64)
            totals[1:, 1] = np.add.reduceat((text & 0xC0) != 0x80, begins, dtype=np.int64)
        np.cumsum(totals, axis=0, out=totals)
        numbers = np.arange(n + 1)
        # Node i covers the blocks after i - (its lowest bit) up to i.
        self.tree = totals - totals[numbers & (numbers - 1)]
        self.lines = int(totals[-1, 0]) + bool(len(text) and text[-1] != LINE_FEED)
        self.chars = int(totals[-1, 1])

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        if lines == self.lines:
            return len(self.text), self.chars
        block, ends, chars = 0, 0, 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step < len(self.tree) and ends + self.tree[block + step, 0] < lines:
                block += step
                ends += int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
            step >>= 1
        inside = self.text[block * BLOCK : (block + 1) * BLOCK]
        size = int(np.flatnonzero(inside == LINE_FEED)[lines - ends - 1]) + 1
        return block * BLOCK + size, chars + int(np.count_nonzero((inside[:size] & 0xC0) != 0x80))


def rearranged(doc_id, text: bytes, seed: int, share: int, suffix_first: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text."""
    index = TextIndex(np.frombuffer(text, np.uint8))
    key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    a, b, chosen, order = struct.unpack(">4I", hashlib.sha256(key).digest()[:16])
    if not text or chosen % 100 >= share or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", None, None, text
    first, last = sorted((a % (index.lines + 1), b % (index.lines + 1)))
    (start, before), (end, until) = index.cut(first), index.cut(last)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return index.lines, form, before, until - before, output


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every document.

    ``n`` counts lines; ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``. Empty texts, null ones, those that
    hold a marker already and those beyond ``share`` percent stay as they are.
    All choices follow from ``seed`` and the id, so rows with one id are cut by
    the same draws, and a missing id draws like an empty one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary())
            rows = [rearranged(i.as_py(), t.as_py() or b"", seed, share, suffix_first) for i, t in zip(ids, texts)]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, types)], ["doc_id", *names])

    fields = "n long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select("doc_id", "text").mapInArrow(rearrange, f"doc_id {kind}, {fields}")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    markers = "|".join(re.escape(marker.decode()) for marker in (PREFIX, SUFFIX, MIDDLE))
    parts = F.split(output, markers)
    prefix_at = F.when(form == "psm", 1).otherwise(2)
    return F.when(form == "plain", output).otherwise(
        F.concat(F.get(parts, prefix_at), F.get(parts, F.lit(3)), F.get(parts, 3 - prefix_at))
    )


def document_middles(spark, folder: str) -> DataFrame:
    """How every document is cut, with digests of its new form and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
