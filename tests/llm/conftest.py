"""Small tables that the corpus tests write; all texts and pages are made up."""

import random

import pytest

GOOD = "river mill spring autumn valley record church committee survey slope north village market harvest winter bridge".split()


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(GOOD) + draw.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """Documents with labels: clean, toxic and poor ones, copies, a benchmark passage and odd rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    documents, labels = [], []
    for i in range(240):
        text, quality, toxic = prose(i), 1, 0
        if i % 6 == 1:
            text, toxic = text.replace(" ", " idiot ", 3).replace("mill", "scumbag"), 1
        if i % 6 == 2:
            text, quality = " ".join(f"{w}$$$" for w in text.upper().split()), 0
        documents.append((i, text, "en" if i % 3 else "de", f"src{i % 3}", len(text), "x"))
        labels.append((i, quality, toxic))
    passage = prose(9_001, 14)
    documents += [
        (1_000, prose(3), "en", "src0", 1, "x"),
        (1_001, prose(3) + " more", "en", "src0", 1, "x"),
        (1_002, prose(9_002) + " " + passage + " end", "en", "src1", 1, "x"),
        (1_003, None, None, None, None, None),
        (1_004, "", "en", "src1", 0, "x"),
        (1_005, " \n ?! ", "en", "src1", 6, "x"),
        (1_006, "word " * 120_000, "en", "src1", 6, "x"),
        (1_007, "Short one.", "en", "src1", 6, "x"),
        (1_007, "Short one.", "en", "src1", 6, "x"),
    ]
    names = "doc_id long, text string, lang string, source string, n_chars int, score string"
    spark.createDataFrame(documents, names).write.parquet(f"{root}/documents.parquet")
    labels += [(5_000, None, None), (1_003, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(1, passage), (2, "never seen anywhere"), (3, None), (4, "Short ONE"), (5, "?!")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    article = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>The <b>old</b>  mill.</p></article><footer>Imprint</footer>"
    pages = [(1, "https://www.Online-Casino.example.com/x?y", article), (2, "http://a.example.net/en/1#t", article),
             (3, None, None), (4, "no address", ""), (5, "https://example.com/de/", "<p>broken <b")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.fixture(scope="session")
def empty_folder(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root
