"""Url rules, page text, web archives and token files."""

import base64
import hashlib
import re
import time
import zipfile

import numpy as np
import pytest

from nudgeflow.llm import page_text, token_counts, token_files, url_filter, web_archives
from nudgeflow.llm.files import open_ranges
from nudgeflow.llm.zip_reader import stored_members


def test_url_rules_go_before_the_model(spark, folder, empty_folder):
    found = {r["page_id"]: r for r in url_filter.page_url_verdicts(spark, folder).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["verdict"]) == ("www.online-casino.example.com", "/x", "block")
    assert (found[2]["rule"], found[2]["verdict"]) == ("example.net/en/", "allow")
    assert (found[5]["rule"], found[5]["verdict"]) == ("example.com/de/", "block")
    assert (found[3]["host"], found[3]["path"], found[4]["host"]) == ("", "", "")
    assert url_filter.page_url_verdicts(spark, empty_folder).count() == 0


def test_main_text_of_pages(spark, folder):
    found = {r["page_id"]: r for r in page_text.page_texts(spark, folder).collect()}
    assert found[1]["text"] == "A & B The old mill." and found[1]["n_chars"] == 19
    assert (found[3]["text"], found[3]["n_chars"], found[4]["text"]) == ("", 0, "")


@pytest.mark.parametrize(
    "markup, shown",
    [
        ("<svg width='1' />", ""),
        ("<svg><svg><text>x</text></svg><text>y</text></svg>", ""),
        ("<math/>", ""),
        ("<video src=a.mp4>", ""),
        ("<video src=a.mp4><video src=b.mp4>Not supported</video>", ""),
        ("<video-player src='a'></video-player>", ""),
        ("<script src=/a/>var a = '<p>';</script>", ""),
        ("<iframe srcdoc='<br/>x'>y</iframe>", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x = 1"),
        ("<noscript>a chart</noscript>", "a chart"),
        ("<object data='a.pdf'>a <b>plan</b></object>", "a plan"),
    ],
)
def test_hidden_elements_hide_only_their_own_content(markup, shown):
    page = f"<article><p>The old mill {markup} stood idle.</p><p>Nobody kept the records.</p></article>"
    texts = [block.text for block in page_text.page_blocks(page)]
    assert " ".join(" ".join(texts).split()) == " ".join(f"The old mill {shown} stood idle. Nobody kept the records.".split())


@pytest.mark.parametrize(
    "markup, shown",
    [
        ("<span title=don't>was</span>", "was"),
        ("<span title=\"a > 'b\" lang='en'>was</span>", "was"),
        ("<!-->was", "was"),
        ("<!--->was", "was"),
        ("<!-- a --!>was<!-- > b -->", "was"),
        ("<img alt = 'x > y'>was", "was"),
    ],
)
def test_odd_tags_and_comments_cut_nothing_off(markup, shown):
    blocks = page_text.page_blocks(f"<p>The mill {markup} old.</p><p>It isn't now.</p>")
    assert [block.text for block in blocks] == [f"The mill {shown} old.", "It isn't now."]


def test_long_pages_take_seconds():
    weights = page_text.train_block_weights()
    items = "".join(f"<li><a href='/{i}'>Item {i}</a> and some words</li>" for i in range(50_000))
    pages = [f"<div class=content><h1>List</h1><ul>{items}</ul></div>", "<div>x" * 50_000 + "</p>" * 50_000]
    began = time.time()
    for page in pages:
        page_text.main_text(page, weights)
    assert time.time() - began < 60


def test_an_unclosed_script_runs_to_the_end():
    assert [block.text for block in page_text.page_blocks("<p>The mill.</p><script>var a = 1; <p>b</p>")] == ["The mill."]


def test_labelled_pages_are_extracted_as_marked():
    weights = page_text.train_block_weights()
    for page in page_text.EXAMPLES:
        marked = " ".join(block.text for block in page_text.page_blocks(page) if block.main)
        assert page_text.main_text(page, weights) == marked


def test_the_cut_is_the_cheapest_labelling():
    draw = np.random.default_rng(2)
    for _ in range(40):
        n = 7
        gains, edges = draw.normal(0, 1, n).tolist(), {i: {} for i in range(n)}
        for i in range(n):
            for j in range(i):
                if draw.random() < 0.5:
                    edges[i][j] = edges[j][i] = float(draw.random())

        def cost(labels):
            cut = sum(c for i in range(n) for j, c in edges[i].items() if j < i and labels[i] != labels[j])
            return cut - sum(g for g, label in zip(gains, labels) if label)

        best = min(cost([code >> i & 1 for i in range(n)]) for code in range(1 << n))
        assert cost(page_text.cheapest_labels(gains, edges)) == pytest.approx(best)


def test_archives_return_every_page(spark, folder, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 300)
    found = {r["page_id"]: r for r in web_archives.archived_pages(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
    }
    assert found[1]["payload_bytes"] == found[2]["payload_bytes"] > 0
    assert found[4]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_records_are_dated_and_equal_brute_force(spark, tmp_path):
    """Made-up pages with equal payloads, a repeated row and a long one."""
    htmls = ["<p>é</p>", "x", None, "", "x", "y" * 3_000_000, "x"]
    rows = [(i, f"http://example.com/{i}", html) for i, html in enumerate(htmls)] + [(5, "http://example.com/5", htmls[5])]
    pages = web_archives.with_first_copies(spark.createDataFrame(rows, "page_id long, url string, html string"))
    archives = web_archives.write_archives(pages, str(tmp_path))
    for row in archives.collect():
        with zipfile.ZipFile(row.archive) as archive:
            heads = re.findall(rb"WARC/1.1\r\n.*?\r\n\r\n", archive.read(web_archives.DATA), re.S)
            assert heads and all(re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head) for head in heads)
    found = [tuple(r)[:1] + tuple(r)[2:] for r in web_archives.read_archives(archives).collect()]
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        last = max(j for j, _, other in rows if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = (i, len(data), digest)
        want.append((*first, "response", None, data) if i == last else (*first, "revisit", last, None))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_archives_of_other_tools_are_read(spark, tmp_path, monkeypatch):
    """A made-up archive without an index, with a record that has no digest and one that isn't a page."""
    monkeypatch.setattr(web_archives, "HEAD_BYTES", 16)
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>old mill</p>"
    records = b""
    for kind, block in (("warcinfo", b"software: other"), ("response", http), ("request", b"GET / HTTP/1.1\r\n\r\n")):
        head = f"WARC/1.0\r\nwarc-type:{kind}\r\nWARC-Record-ID: <urn:uuid:1-2>\r\nWARC-Target-URI: http://a.example\r\n"
        records += f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as archive:
        archive.writestr("pages/pages.jsonl", "{}")
        archive.writestr("archive/rec-0.warc", records)
    frame = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "archive string")
    (row,) = web_archives.read_archives(frame).collect()
    assert (row.page_id, row.url, row.payload_bytes, bytes(row.payload)) == (None, "http://a.example", 15, b"<p>old mill</p>")
    assert row.payload_digest == base64.b32encode(hashlib.sha1(b"<p>old mill</p>").digest()).decode()


def test_token_counts_of_documents(spark, folder, empty_folder, tmp_path, monkeypatch):
    """A small vocabulary of single bytes and a few pairs; blanks come in runs far beyond any text's."""
    tokens = [bytes([b]) for b in range(256)] + [b"th", b" t", b"  ", b"    ", b"er"]
    lines = [f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(tokens)]
    (tmp_path / "byte_bpe_50k.tiktoken").write_text("\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    encode = token_files.encoder({token: rank for rank, token in enumerate(tokens)})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = token_files.document_token_counts(spark, folder).collect()
    assert len(got) == len(texts) + 1  # one document is there twice
    assert all(r.n_tokens == len(encode(texts[r.doc_id])) for r in got)
    assert token_files.document_token_counts(spark, empty_folder).count() == 0

    monkeypatch.setattr(token_files, "LONG_SPACE", re.compile(r"(?!)"))
    plain = {text: encode(text) for text in (" " * 1500, "a" + " \n" * 900 + "b  c", "\t" * 1200 + "'s", "a\x1c" + " " * 1100 + "1")}
    monkeypatch.undo()
    for text, ids in plain.items():
        assert encode(text) == ids
    assert len(encode(" " * 2_000_000 + "a")) >= 500_000


def test_zip64_members_are_located(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # forces the wide fields on a small file
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        for i in range(3):
            with archive.open(f"m{i}", "w", force_zip64=True) as out:
                out.write(bytes([65 + i]) * 80)
    with open_ranges(str(tmp_path / "a.zip")) as file:
        assert [file.read_at(m.size, m.start)[:1] for m in stored_members(file)] == [b"A", b"B", b"C"]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 7, 0, 0, 8, 9, 9, 9, 9], "b": [0], "c": [], "d": [1, 2, 3, 4, 0]}
    rows = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        rows.append((str(tmp_path / name), 2 * len(ids)))
    frame = spark.createDataFrame(rows, "file string, n_bytes long")
    found = sorted((r["file"][-1], r["document"], r["start"], r["n_tokens"]) for r in token_counts.count_tokens(frame, 0, 2, block).collect())
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 1), ("a", 2, 5, 0), ("a", 3, 6, 5), ("b", 0, 0, 0), ("d", 0, 0, 4)]
