import hashlib
import math

import numpy as np
import pytest

from nudgeflow.llm.vector_codes import Codebook, compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, entries=256, rounds=4):
    """Codes by comparing every part with every entry, in whole Python numbers."""
    kept = {}
    for vec_id, vector, label, _ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = ([math.floor(1024 * np.float32(x).item()) for x in vector], label)
    width = len(next(iter(kept.values()))[0]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, (v, _) in kept.items()}
    books = [[parts[i][p] for i in sorted(kept)[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for own in parts.values():
                members.setdefault(nearest(own[p], book)[1], []).append(own[p])
            for k, own in members.items():
                book[k] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [nearest(own[p], books[p]) for p in range(4)] for i, own in parts.items()}
    codes = {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    by_label = {}
    for i, (_, error) in codes.items():
        by_label[kept[i][1]] = by_label.get(kept[i][1], 0) + error
    return {i: (code, error, by_label[kept[i][1]], hashlib.sha256(text.encode()).hexdigest()) for i, (code, error) in codes.items()}


def vectors(n, seed=3):
    """Made-up vectors, some repeated and some unusable; the last column clashes with a result's name."""
    draw = np.random.default_rng(seed)
    rows = [(i * 3 % 1009, [float(x) for x in draw.normal(0, 0.1, 8).astype(np.float32)], i % 4 or None, "x") for i in range(n)]
    same = [0.25, -0.25, 0.0, 0.5, 0.25, -0.25, 0.0, 0.5]
    rows += [(2000 + i, same, 1, "x") for i in range(30)]
    odd = [None, [None] + same[1:], [math.nan] + same[1:], [math.inf] + same[1:]]
    return rows + [(3000 + i, vector, 1, "x") for i, vector in enumerate(odd)]


@pytest.mark.parametrize("n", [400, 20])
def test_codes_equal_brute_force(spark, tmp_path, n):
    rows = vectors(n)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = embedding_codes(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(rows)


def test_no_usable_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 2, "x")], SCHEMA))
    assert codes.collect() == [] and books.shape[1] == 0


def test_vectors_of_different_lengths_fail(spark):
    with pytest.raises(Exception, match="components"):
        compress_vectors(spark.createDataFrame([(1, [0.0] * 8, 2, "x"), (2, [0.0] * 4, 2, "x")], SCHEMA))[0].collect()


def test_cells_leave_entries_out_and_keep_ties():
    draw = np.random.default_rng(1)
    points = draw.integers(-500, 500, (300, 4)).astype(float)
    book = Codebook(np.concatenate([points[:60], points[:60]]))  # every entry twice: the first one counts
    codes, errors = book.nearest(points)
    exact = np.square(points[:, None] - book.entries).sum(axis=2)
    assert (codes == exact.argmin(axis=1)).all() and (errors == exact.min(axis=1)).all()
    compared = np.unpackbits(np.array(list(book.seen.values())), axis=1, count=120).sum(axis=1)
    assert compared.mean() < 30
