"""Hashed character n-grams of whole texts, as NumPy arrays of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from nudgeflow.llm.words import BLOCK_CHARS, code_points


def _pieces(texts: Sequence[str | None], reach: int) -> Iterator[tuple[int, str, int]]:
    """Row, characters and number of n-grams that start in them.

    A long text comes in pieces that share ``reach`` characters, so that each
    of its n-grams starts in exactly one piece; its end is padded with blanks.
    """
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK_CHARS):
            own = min(BLOCK_CHARS, len(text) - start)
            yield row, text[start : start + own + reach].ljust(own + reach), own


def gram_blocks(
    texts: Sequence[str | None], sizes: tuple[int, ...], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Blocks of ``(rows, starts, buckets)``.

    ``buckets`` has one array per n-gram size, with a bucket below ``2**bits``
    for every character position; row ``rows[i]`` owns positions ``starts[i]``
    up to ``starts[i + 1]``. The n-gram sizes must ascend.
    """
    reach = sizes[-1] - 1
    block: list[tuple[int, str, int]] = []
    size = 0
    for piece in _pieces(texts, reach):
        if block and size + piece[2] > BLOCK_CHARS:
            yield _hashed(block, sizes, bits, reach)
            block, size = [], 0
        block.append(piece)
        size += piece[2]
    if block:
        yield _hashed(block, sizes, bits, reach)


def _hashed(block, sizes, bits, reach):
    codes = code_points("".join(piece for _, piece, _ in block))
    owned = np.array([own for _, _, own in block])
    ends = np.cumsum(owned + reach)
    own = np.ones(len(codes), bool)
    for back in range(1, reach + 1):
        own[ends - back] = False
    total = codes.copy()
    buckets = []
    for n in range(1, sizes[-1] + 1):
        if n > 1:
            total = total * np.uint32(0x01000193) + np.append(codes[n - 1 :], np.zeros(n - 1, np.uint32))
        if n in sizes:
            spread = (total ^ (total >> np.uint32(15)) ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            buckets.append((spread >> np.uint32(32 - bits))[own])
    return np.array([row for row, _, _ in block]), np.concatenate([[0], np.cumsum(owned)[:-1]]), buckets
