"""Write documents as flat token files, and count every document's tokens in them."""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from nudgeflow.llm.files import create
from nudgeflow.llm.storage import stored, table
from nudgeflow.llm.token_counts import count_tokens
from nudgeflow.session import new_run_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 50256
#: White space that is split off, up to its last character. The pattern makes one piece of
#: such a run anyway, but matching a very long one exhausts the tokenizer's stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}(?=[^\S\x1c-\x1f]|\Z)")


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Token ids of a text by byte-pair ranks."""
    import tiktoken

    words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            ids += words.encode_ordinary(text[at : space.start()]) + whole.encode_ordinary(space.group())
            at = space.end()
        return ids + words.encode_ordinary(text[at:])

    return encode


def write_token_files(documents: DataFrame, folder: str, rank_file: str) -> DataFrame:
    """Write one flat file per task; return ``(file, document, doc_id, n_bytes)`` for every document.

    ``rank_file`` lists byte-pair tokens in base64 with their ranks.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        file, size, ids = f"{folder}/{uuid.uuid4().hex}.tokens", 0, []
        with create(file) as out:
            for batch in batches:
                for doc_id, text in batch.itertuples(index=False):
                    tokens = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u2")
                    out.write(tokens.tobytes())
                    size += tokens.nbytes
                    ids.append(doc_id)
        yield pd.DataFrame({"file": file, "document": range(len(ids)), "doc_id": ids, "n_bytes": size})

    kind = "file string, document long, doc_id long, n_bytes long"
    return stored(documents.select("doc_id", "text").mapInPandas(write, kind), "token-files")


def document_token_counts(spark, folder: str) -> DataFrame:
    """Every document's tokens, and where they lie in the token files.

    The tokenizer's ranks come from ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names. Null and empty texts have
    no tokens; rows that repeat an id are counted each.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    written = write_token_files(table(spark, folder, "documents"), new_run_dir(spark, "token-files"), rank_file)
    counted = count_tokens(written.select("file", "n_bytes").distinct(), END_OF_DOCUMENT)
    return counted.join(written.select("file", "document", "doc_id"), ["file", "document"]).select(
        "doc_id", "n_tokens", "file", "document", "start"
    )
