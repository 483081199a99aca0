"""Find passwords, keys and other credentials in texts.

Some spans give themselves away: a value assigned to a telling name, an access key
id, a long hexadecimal string. Others are weak: a user name, a random-looking
string or a server's address is harmless alone. These are reported only as parts of
one credential. Identifiers and secrets are joined when they lie near each other in
one paragraph, and addresses when such a pair is near.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import table

#: Characters between parts of one credential, at most.
REACH = 300

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = re.compile(rf"(password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Kinds of spans that are reported always, with the least length of the match (of its value for assigned ones).
CERTAIN = {"assign": 6, "access": 20, "hex": 24}

#: Weak candidates: the first group is the span, where there is one.
IDENTIFIER = re.compile(
    rf"(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key(?:_?id)?){VALUE}([^\s\"',;]{{3,}})"
    r"|://([^\s/:@\"']+)(?=:[^\s/:@\"']+@)",
    re.A | re.I,
)
SECRET = re.compile(
    rf"(?<![a-z0-9])(?:pwd|pass|passphrase|private_?key|credentials?|auth|key){VALUE}([^\s\"',;]{{6,}})"
    r"|://[^\s/:@\"']+:([^\s/:@\"']+)(?=@)"
    r"|(?<![a-z0-9+/=_-])([a-z0-9+/]{40})(?![a-z0-9+/=_-])",
    re.A | re.I,
)
ENDPOINT = re.compile(
    rf"(?<![a-z0-9])(?:host(?:_?name)?|server|endpoint|database_?url){VALUE}([^\s\"',;]{{3,}})"
    r"|(?<![a-z0-9])([a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+)",
    re.A | re.I,
)
PARAGRAPH_END = re.compile(r"\n[\x20\t\r]*\n")
WEAK = {"identifier": IDENTIFIER, "secret": SECRET, "endpoint": ENDPOINT}
KINDS = [*CERTAIN, *WEAK]


def _certain(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of the spans that need no company."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end() - m.start(2) >= CERTAIN["assign"]]
    for kind, (name, pattern) in enumerate((("access", ACCESS), ("hex", HEX)), 1):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end() - m.start() >= CERTAIN[name]]
    return found


def _random_looking(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)


def _weak(text: str, kind: str) -> np.ndarray:
    found = []
    for m in WEAK[kind].finditer(text):
        if kind != "secret" or m.lastindex != 3 or _random_looking(m.group(3)):
            found.append(m.span(m.lastindex))
    return np.array(found, np.int64).reshape(-1, 2)


def _near(spans: np.ndarray, others: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """Which spans have one of ``others``, sorted by start, within reach in their paragraph.

    The join takes two binary searches a span, however many others lie near.
    """
    at = np.searchsorted(paragraphs, spans[:, 0], side="right")
    bounds = np.concatenate([[0], paragraphs, [np.iinfo(np.int64).max]])
    low = np.maximum(spans[:, 0] - REACH, bounds[at])
    high = np.minimum(spans[:, 1] + REACH, bounds[at + 1] - 1)
    return np.searchsorted(others[:, 0], high, side="right") > np.searchsorted(others[:, 0], low)


def _sorted(*spans: np.ndarray) -> np.ndarray:
    joined = np.concatenate(spans)
    return joined[np.argsort(joined[:, 0], kind="stable")]


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all reported spans, by start and then kind."""
    text = text or ""
    certain = _certain(text)
    identifiers, secrets = _weak(text, "identifier"), _weak(text, "secret")
    if len(identifiers) or (len(secrets) and any(kind == 1 for _, _, kind in certain)):
        paragraphs = np.array([m.end() for m in PARAGRAPH_END.finditer(text)], np.int64)
        taken = np.array(sorted(certain), np.int64).reshape(-1, 3)
        all_identifiers = _sorted(identifiers, taken[taken[:, 2] == 1, :2])
        all_secrets = _sorted(secrets, taken[taken[:, 2] != 1, :2])
        linked = all_secrets[_near(all_secrets, all_identifiers, paragraphs)]
        endpoints = _weak(text, "endpoint")
        parts = {
            3: identifiers[_near(identifiers, all_secrets, paragraphs)],
            4: secrets[_near(secrets, all_identifiers, paragraphs)],
            5: endpoints[_near(endpoints, linked, paragraphs)],
        }
        # Spans of certain kinds may overlap each other, so compare with the furthest end so far.
        furthest = np.maximum.accumulate(np.concatenate([[0], taken[:, 1]]))
        for kind, spans in parts.items():
            free = furthest[np.searchsorted(taken[:, 0], spans[:, 1])] <= spans[:, 0]
            certain += [(int(start), int(end), kind) for start, end in spans[free]]
    return sorted(certain, key=lambda span: (span[0], span[2]))


def find_secrets(text: Column) -> Column:
    """Array of structs ``(kind, start, end)`` in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` spans are always reported; ``identifier``,
    ``secret`` and ``endpoint`` spans only as parts of one credential, and only
    outside the others. Null and empty texts have none; each row counts alone.
    """

    def scan(texts: pd.Series) -> pd.Series:
        found = [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in secret_spans(text)] for text in texts
        ]
        return pd.Series(found, dtype=object)

    return F.pandas_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def _listed(spans: Column) -> Column:
    each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(each, ",")


def _of_kind(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def document_secrets(spark, folder: str) -> DataFrame:
    """Counts of each document's certain spans, a digest of them, and the list of all its spans."""
    found = table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    certain = F.filter("found", _of_kind(*CERTAIN))
    counts = [F.size(F.filter("found", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
