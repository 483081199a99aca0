"""Count the tokens of each document in flat token files without an index.

Files hold fixed-width token ids; one id ends a document. Blocks of a file are
searched for it independently. A running sum and maximum over the blocks' small
summaries then gives every document its number and joins those that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgeflow.llm.files import open_ranges
from nudgeflow.llm.storage import broadcast_if_small, spread, stored

#: Tokens searched at once.
BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 16


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, start, n_tokens)``: position, first token and size of every document.

    ``files`` has columns ``file`` and ``n_bytes``. Ids are little-endian and
    ``width`` bytes wide (2 or 4). Separators are not counted; two in a row
    enclose an empty document. Tokens after the last separator are a document
    too. An empty file has none, and an incomplete last id is ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, size, block in batch.itertuples(index=False):
                first = block * block_tokens
                n = min(block_tokens, size - first)
                with open_ranges(file) as source:
                    ids = np.frombuffer(source.read_at(n * width, first * width), f"<u{width}")
                ends = first + np.flatnonzero(ids == separator)
                if first + n == size and (not len(ends) or ends[-1] < size - 1):
                    ends = np.append(ends, size)
                yield pd.DataFrame(
                    {"file": [file], "block": [block], "n": [len(ends)], "last": [ends[-1] if len(ends) else -1], "ends": [ends]}
                )

    size = F.floor(F.col("n_bytes") / width)
    blocks = files.select("file", size.alias("size")).filter("size > 0")
    blocks = blocks.select("file", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_tokens))))
    found = spread(stored(blocks, "token-counts"), BLOCKS_PER_TASK).mapInPandas(
        search, "file string, block long, n long, last long, ends array<long>"
    )
    found = stored(found, "token-counts")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begin"),
    )
    stitched = broadcast_if_small(stored(stitched, "token-counts"))
    documents = spread(found.select("file", "block", "ends"), BLOCKS_PER_TASK).join(stitched, ["file", "block"])
    starts = F.concat(F.array("begin"), F.transform("ends", lambda end: end + 1))
    documents = documents.select("file", "number", starts.alias("starts"), F.posexplode("ends").alias("i", "end"))
    start = F.get("starts", F.col("i"))
    return documents.select(
        "file", (F.col("number") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
