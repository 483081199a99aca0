"""Keep web pages as WARC records inside ZIP archives, and read them back by range.

An archive holds one stored WARC file and an index of its records. Reading
parses the ZIP directories, reads the indexes, and then fetches runs of records
by their byte ranges; nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.files import create, open_ranges
from nudgeflow.llm.storage import broadcast_if_small, spread, stored, table
from nudgeflow.llm.zip_reader import stored_members
from nudgeflow.session import new_run_dir

DATA, INDEX = "archive/data.warc", "indexes/records.jsonl"
#: An archive is closed once its records exceed this size.
ARCHIVE_BYTES = 256 << 20
#: Bytes read first to find the end of a record's head.
HEAD_BYTES = 4096
#: Records are read in runs of about this many bytes.
RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 4
#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 0


def with_first_copies(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``refers_to``: for a payload that a larger ``page_id`` also has, the largest such id.

    Only ids and digests are shuffled. Rows that repeat an id count as one page.
    """
    payload = F.coalesce("html", F.lit(""))
    named = pages.filter("page_id is not null").select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    named = stored(named.filter(F.col("size") >= least_bytes).distinct(), "web-archives")
    copies = named.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    later = named.join(copies, "digest").filter("page_id <> refers_to").select("page_id", "refers_to")
    later = broadcast_if_small(stored(later, "web-archives"))
    return pages.select("page_id", "url", "html").join(later, "page_id", "left")


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    address = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _number(value):
    return None if pd.isna(value) else int(value)


def write_archives(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, captured: datetime | None = None
) -> DataFrame:
    """Write every page as a record and return the ``archive`` files, one row each.

    Records are dated ``captured``, by default now.

    Each task writes files with names of its own; only those of finished tasks
    are returned, so a repeated task leaves no record twice. Records go straight
    to the shared folder, one at a time.
    """

    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            index, size = [], 0
            with create(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and size < archive_bytes:
                        payload = (row.html or "").encode("utf-8", "surrogatepass")
                        record = _record(_number(row.page_id), row.url, payload, _number(row.refers_to), date)
                        data.write(record)
                        index.append(json.dumps({"offset": size, "length": len(record)}))
                        size += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"archive": [path]})

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "archive string"), "web-archives")


def _places(file, members: dict) -> Iterator[tuple[int, int]]:
    """Start and end of every record: from this library's index, or else from the heads of the records."""
    if INDEX in members:
        first = members[DATA].start
        for line in file.read_at(members[INDEX].size, members[INDEX].start).splitlines():
            entry = json.loads(line)
            yield first + entry["offset"], first + entry["offset"] + entry["length"]
        return
    for member in members.values():
        at, end = member.start, member.start + member.size
        while member.name.endswith(".warc") and at < end:
            size = HEAD_BYTES
            while (body := (head := file.read_at(min(size, end - at), at)).find(b"\r\n\r\n")) < 0:
                if size >= end - at:
                    raise ValueError(f"damaged record in {member.name}")
                size *= 2
            next_at = at + body + 4 + int(_fields(head[:body])["content-length"]) + 4
            yield at, next_at
            at = next_at


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of whole records that lie side by side."""
    for path in (path for batch in batches for path in batch["archive"]):
        found = []
        with open_ranges(path) as file:
            start = end = 0
            for first, last in _places(file, {member.name: member for member in stored_members(file)}):
                if first != end or last - start > RANGE_BYTES:
                    found.append((path, start, end - start))
                    start = first
                end = last
            found.append((path, start, end - start))
        yield pd.DataFrame([run for run in found if run[2]], columns=["archive", "start", "length"])


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by name in lower case; names are the same in any case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _page_number(urn: str | None) -> int | None:
    known = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(known.group(1)) if known else None


def _content(warc: dict[str, str], block: bytes, path: str) -> tuple:
    """A record's page, url, full size, digest, type, original and own payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    size = _fields(head).get("content-length") if blank else None
    digest = warc.get("warc-payload-digest", "").removeprefix("sha1:")
    own = warc["warc-type"] == "response"
    if own:
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if "warc-payload-digest" in warc and ":" not in digest and found != digest:
            raise ValueError(f"damaged record in {path}")
        digest, size = found, len(payload)
    return (
        _page_number(warc.get("warc-record-id")),
        warc.get("warc-target-uri"),
        None if size is None else int(size),
        digest or None,
        warc["warc-type"],
        _page_number(warc.get("warc-refers-to")),
        payload if own else None,
    )


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, length in batch.itertuples(index=False):
            with open_ranges(path) as file:
                data = file.read_at(length, start)
            at, out = 0, []
            while at < len(data):
                body = data.index(b"\r\n\r\n", at) + 4
                warc = _fields(data[at : body - 4])
                end = body + int(warc["content-length"])
                if warc["warc-type"] in ("response", "revisit"):
                    out.append(_content(warc, data[body:end], path))
                at = end + 4
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            yield pd.DataFrame(out, columns=names).astype(
                {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"}
            )


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the files in column ``archive``.

    A revisit has no ``payload`` of its own, but the size and digest of the full one.
    Archives of other tools need stored, uncompressed WARC files. Their records
    have a ``page_id`` only if the record id is one that this library writes, and
    need no digest; requests and other kinds of records are left out.
    """
    archives = spread(archives.select("archive"), 1)
    ranges = stored(archives.mapInPandas(_ranges, "archive string, start long, length long"), "web-archives")
    kind = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return spread(ranges, RANGES_PER_TASK).mapInPandas(_records, kind)


def archived_pages(spark, folder: str) -> DataFrame:
    """Write every page to archives and return what reading them back finds."""
    pages = with_first_copies(table(spark, folder, "pages"))
    archives = write_archives(pages, new_run_dir(spark, "web-archives"))
    return read_archives(archives).drop("payload")
