"""Hash the words of whole text batches with NumPy.

A word's hash depends on its characters alone, so equal words agree between
rows, batches and machines. Texts of any length are read in blocks of bounded
size that are cut at white space, never inside a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

#: Characters hashed at once; a longer single word still forms one block.
BLOCK_CHARS = 1 << 19

#: White space that ends a word: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = re.compile("[\x20\x09-\x0d]")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, n: int, kept: dict = {}) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls up to one block."""
    have = kept.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_CHARS + 2), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= BLOCK_CHARS + 2:
            kept[int(base)] = have
    return have[:n]


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[int, str]]:
    """Row number and text, long texts in pieces that end at white space."""
    for row, text in enumerate(texts):
        if not text:
            continue
        start = 0
        while len(text) - start > BLOCK_CHARS:
            cut = SPACE.search(text, start + BLOCK_CHARS - 1)
            if cut is None:
                break
            yield row, text[start : cut.start()]
            start = cut.end()
        yield row, text[start:]


def _blocks(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, part in _pieces(texts):
        if parts and size + len(part) > BLOCK_CHARS:
            yield rows, parts
            rows, parts, size = [], [], 0
        rows.append(row)
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield rows, parts


def code_points(text: str) -> np.ndarray:
    """The text's code points; lone surrogates count as themselves."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def in_slices(judge: Callable[[pd.Series], pd.DataFrame]) -> Callable[[pd.Series], pd.DataFrame]:
    """Judge a batch of texts in runs of about one block's characters.

    The arrays that ``judge`` makes per word then stay small however long the
    batch's texts are together. A text is never cut.
    """

    def judge_batch(texts: pd.Series) -> pd.DataFrame:
        run = np.cumsum([len(t or "") for t in texts]) // BLOCK_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(texts)]
        return pd.concat([judge(texts.iloc[a:b]) for a, b in zip(cuts, cuts[1:])], ignore_index=True)

    return judge_batch


def word_hashes(
    texts: Sequence[str | None], lower_ascii: bool = False, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each row's words begin, and all word lengths.

    Row ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``, in text order. With
    ``stem``, only a word's first ``stem`` characters count.
    """
    owners, hashes, lengths = [], [], []
    for rows, parts in _blocks(texts):
        codes = code_points(" ".join(parts))
        if lower_ascii:
            codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
        inside = np.empty(len(codes) + 2, bool)
        inside[0] = inside[-1] = False
        inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes)), out=sums[1:])
        last = ends if stem is None else np.minimum(ends, starts + stem)
        hashes.append(mix((sums[last] - sums[starts]) * _powers(_BASE_INVERSE, len(codes))[starts]))
        lengths.append(ends - starts)
        first = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        owners.append(np.asarray(rows)[np.searchsorted(first, starts, side="right") - 1])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64)
    counts = np.bincount(np.concatenate(owners), minlength=len(texts))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts)]), np.concatenate(lengths)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words (none when there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _WORD_STEP + words[k : k + n]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct word windows, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)
