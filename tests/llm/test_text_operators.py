"""Classifiers and filters over whole texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nudgeflow.llm import decontamination, languages, mixing, near_copies, quality, toxicity
from nudgeflow.llm.words import shingles, word_hashes

OPERATORS = [
    languages.document_languages,
    quality.document_quality,
    toxicity.document_toxicity,
    near_copies.document_near_copies,
    decontamination.document_contamination,
    mixing.document_mix,
]


def rows_by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_every_document_gets_a_row(spark, folder, empty_folder, operator):
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert operator(spark, folder).count() == n
    assert operator(spark, empty_folder).count() == 0


def test_quality_measures_match_plain_counting(spark, folder):
    found = rows_by_id(quality.document_quality(spark, folder))
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {w: windows.count(w) for w in set(windows)} if len(words) < 1_000 else {w: 2 for w in windows}
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        got = found[row["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert np.mean([found[i]["kept"] for i in range(0, 240, 6)]) > 0.9
    assert np.mean([found[i]["kept"] for i in range(2, 240, 6)]) < 0.1


def test_repeated_lines_need_a_word():
    assert quality.repeated_lines("a\n\n\n \n \na\nb\na") == 2


def test_toxic_documents_score_high_and_others_low(spark, folder):
    found = rows_by_id(toxicity.document_toxicity(spark, folder))
    held = [row for row in found.values() if row["held_out"] and row["doc_id"] < 240]
    right = [row["predicted"] == (row["doc_id"] % 6 == 1) for row in held]
    assert np.mean(right) > 0.95
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_long_clean_documents_are_not_toxic_by_chance(spark):
    """Made-up words: toxic texts hold a run of ``mild`` words, which clean ones hold here and there."""
    draw = np.random.default_rng(1)
    mild = [f"mild{i}" for i in range(150)]

    def text(n, run=0):
        words = [draw.choice(mild) if draw.random() < 0.01 else f"word{draw.integers(300)}" for _ in range(n)]
        at = int(draw.integers(n))
        return " ".join(words[:at] + list(draw.choice(mild, run)) + words[at:])

    sizes = np.exp(draw.uniform(np.log(20), np.log(2_000), 600)).astype(int)
    rows = [(i, text(n, 8 * (i % 6 == 0)), int(i % 6 == 0)) for i, n in enumerate(sizes.tolist())]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled)
    long = spark.createDataFrame([(text(5_000),) for _ in range(40)], "text string")
    judged = long.select(toxicity.judge_toxicity(spark, F.col("text"), model)["predicted"].alias("toxic")).collect()
    assert np.mean([row["toxic"] for row in judged]) < 0.05


def test_maximal_segments_match_their_definition():
    draw = np.random.default_rng(4)
    for _ in range(50):
        scores = draw.normal(-0.2, 1, 12).round(2)

        def split(a, b):  # the best segment, then the same on both sides of it
            best = max(((scores[i:j].sum(), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=None)
            if best is None or best[0] <= 0:
                return []
            return split(a, best[2]) + [best[2:]] + split(best[3], b)

        assert [s[:2] for s in toxicity.maximal_segments(scores)] == split(0, 12)


def test_near_copies_match_all_pairs(spark, folder):
    found = rows_by_id(near_copies.document_near_copies(spark, folder))
    documents = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").distinct().collect())
    words, at, _ = word_hashes([text for _, text in documents], lower_ascii=True)
    sets = [shingles(words[a:b], 5) for a, b in zip(at, at[1:])]
    part = [i for i, _ in documents]
    for i, a in enumerate(sets):
        for j in range(i):
            if near_copies.similar_sets(a, sets[j]):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    assert {i: found[i]["component_id"] for i, _ in documents} == dict(zip((i for i, _ in documents), part))
    assert found[1_000]["component_id"] == found[1_001]["component_id"] == 3 and not found[1_001]["kept"]


def test_a_large_bucket_is_compared_in_blocks(spark, folder, monkeypatch):
    whole = near_copies.document_near_copies(spark, folder).select("doc_id", "component_id").distinct()
    before = sorted(whole.collect())
    monkeypatch.setattr(near_copies, "BLOCK", 2)
    assert sorted(near_copies.document_near_copies(spark, folder).select("doc_id", "component_id").distinct().collect()) == before


def test_benchmark_passages_are_found_whole(spark, folder):
    found = rows_by_id(decontamination.document_contamination(spark, folder))
    nothing = hashlib.sha256(b"").hexdigest()
    assert (found[1_002]["n_hit"], found[1_002]["n_items"]) == (14, 1)
    assert found[1_002]["items_sha256"] == hashlib.sha256(b"1").hexdigest()
    assert (found[1_007]["n_hit"], found[1_007]["items_sha256"]) == (2, hashlib.sha256(b"4").hexdigest())
    assert {i for i, row in found.items() if row["contaminated"]} == {1_002, 1_007}
    assert found[1_003]["n_words"] == found[1_005]["n_words"] == 0 and found[1_003]["items_sha256"] == nothing


def test_raking_meets_all_margins(spark):
    cells = [(s, lang, "t", tokens) for s, lang, tokens in (("a", "x", 10), ("a", "y", 30), ("b", "x", 50), ("b", "y", 10))]
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 3, "b": 1}, "lang": {"x": 1, "y": 1}, "topic": {"t": 1}}
    raked = mixing.calibrate(mixing.rake(frame, wanted), 0.4).collect()
    for i, name in enumerate(("source", "lang")):
        total = sum(wanted[name].values())
        for value, share in wanted[name].items():
            assert sum(r["weight"] for r in raked if r[i] == value) == pytest.approx(share / total, abs=1e-4)
    assert sum(r["tokens"] * r["probability"] for r in raked) == pytest.approx(40, rel=1e-6)


def test_a_large_sample_keeps_to_the_targets_it_can_reach(spark):
    tokens = {("a", "x"): 500, ("a", "y"): 200, ("b", "x"): 60, ("b", "y"): 140, ("c", "x"): 20, ("c", "y"): 80}
    frame = spark.createDataFrame([(*k, "t", n) for k, n in tokens.items()], "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 60, "b": 20, "c": 20}, "lang": {"x": 1, "y": 1}}
    cells = mixing.calibrate(mixing.rake(frame, wanted, sample_share=0.75), 0.75).collect()
    drawn = {(r["source"], r["lang"]): r["tokens"] * r["probability"] for r in cells}
    # All of c makes 100 of the 750 tokens; a and b share the rest 3 to 1.
    for i, value, share in ((0, "a", 487.5), (0, "b", 162.5), (0, "c", 100), (1, "x", 375), (1, "y", 375)):
        assert sum(n for key, n in drawn.items() if key[i] == value) == pytest.approx(share, rel=1e-3)
    assert {r["source"]: r["source_target"] for r in cells} == pytest.approx({"a": 0.6, "b": 0.2, "c": 0.2})


def test_cells_with_equal_ratios_are_sampled_alike(spark):
    cells = [(f"s{i}", "x", "t", 10 * i, i / 10) for i in range(1, 5)]
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long, weight double")
    assert [r["probability"] for r in mixing.calibrate(frame, 0.5).collect()] == pytest.approx([0.5] * 4)


def test_languages_of_textless_rows_are_undetermined(spark, folder):
    found = rows_by_id(languages.document_languages(spark, folder))
    assert {found[i]["lang_pred"] for i in (1_003, 1_004, 1_005)} == {"und"}
    assert found[1_006]["lang_pred"] in {"en", "de"}


def test_signs_without_letters_are_undetermined(spark, folder):
    names, matrix = languages.language_model(spark.read.parquet(f"{folder}/documents.parquet"))
    texts = spark.createDataFrame([("½ ² ③ ½",), ("12 _ !",), ("½ a",)], "text string")
    told = texts.select(languages.predict_language(spark, texts["text"], names, matrix).alias("t")).collect()
    assert [r.t.lang_pred == "und" for r in told] == [True, True, False]


def test_shared_passages_of_any_script_equal_brute_force(spark):
    """Made-up texts of few words in several scripts, so that many runs of ten words are shared."""
    import random
    import re

    draw = random.Random(6)
    words = ["ΟΔΟΣ", "ΣΑΣ", "οδος", "The", "the", "STRASSE", "straße", "İstanbul", "ﬁsh", "мир", "水"]
    joined = lambda n: "".join(draw.choice(words) + draw.choice([" ", ".", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, joined(draw.choice([3, 10, 14, 30]))) for i in range(25)] + [(99, "ΟΔΟΣ.ΣΑΣ." * 5)]
    texts = [joined(25) + items[i % 26][1].replace(".", " ") + joined(9) for i in range(40)] + ["ΟΔΟΣ ΣΑΣ " * 5, None, ""]

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    want = {}
    for doc_id, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(10, len(passage))
            runs = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    found.add(item)
        if hit:
            want[doc_id] = (len(hit), found)
    got = decontamination.benchmark_hits(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r.doc_id: (r.n_hit, set(r["items"])) for r in got} == want
    assert want[40][0] == 10
