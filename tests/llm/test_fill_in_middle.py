import hashlib
import random
import re

from pyspark.sql import functions as F

from nudgeflow.llm.fill_in_middle import BLOCK, document_middles, fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, form string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """The document's result by plain splitting of the text into lines."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    draws = [int(sha(f"7:{doc_id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (doc_id, n, "plain", None, None, sha(text), sha(text))
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if draws[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, len(prefix), len(middle), sha(output), sha(text))


def documents():
    """Made-up texts: short, long, without line ends, with wide characters on block borders and with markers."""
    draw = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "one line", "a<P>b\nc", "half <P\n>marker<\nS>", "é" * BLOCK + "\n" + "😀" * BLOCK]
    texts += ["\n" * (3 * BLOCK), "x" * 300_000, "ab\n" * 100_000]
    for n in (1, 2, 5, 40, 900, 9000):
        texts += ["".join(draw.choice("ab é😀\n\r<") for _ in range(n)) for _ in range(12)]
    return [(i, text, "z") for i, text in enumerate(texts)]


def test_equals_splitting_into_lines(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_middles(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [expected(i, text) for i, text, _ in rows]


def test_texts_are_restored_and_shares_hold(spark):
    rows = [(i, f"first {i}\nsecond\nthird", "z") for i in range(600)] + [(None, "no id\n", "z"), (1, "same id\n", "z")]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA), share=50, suffix_first=20)
    made = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(r.restored for r in made) == sorted(text for _, text, _ in rows)
    forms = [r.form for r in made]
    assert 240 < forms.count("plain") < 360 and 30 < forms.count("spm") < 95
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
