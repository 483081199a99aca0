"""Locate stored members of ZIP archives, also beyond 4 GB, without unpacking them."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

END, ZIP64_PLACE, ZIP64_END, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
#: The end record with the longest comment it can carry.
TAIL = 22 + 65_535
FULL_32, FULL_16 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    name: str
    start: int  #: first byte of the stored data
    size: int


def _directory(file) -> tuple[int, int]:
    """Start and size of the central directory."""
    tail_start = max(0, file.size() - TAIL)
    tail = file.read_at(file.size() - tail_start, tail_start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no ZIP end record")
    entries, size, start = struct.unpack_from("<HII", tail, at + 10)
    place = at - 20
    if FULL_16 in (entries,) or FULL_32 in (size, start):
        if place < 0 or tail[place : place + 4] != ZIP64_PLACE:
            raise ValueError("no ZIP64 locator")
        (end,) = struct.unpack_from("<Q", tail, place + 8)
        record = file.read_at(56, end)
        if record[:4] != ZIP64_END:
            raise ValueError("no ZIP64 end record")
        size, start = struct.unpack_from("<QQ", record, 40)
    return start, size


def stored_members(file) -> Iterator[Member]:
    """All members, from the central directory; compressed ones cannot be read by range and are an error."""
    start, size = _directory(file)
    entries, at = file.read_at(size, start), 0
    while at < len(entries):
        if entries[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", entries, at + 20)
        (header,) = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + name_size].decode("utf-8")
        extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
        if method:
            raise ValueError(f"{name} is compressed")
        wide = _wide_fields(extra)
        full = next(wide) if full == FULL_32 else full
        packed = next(wide) if packed == FULL_32 else packed
        header = next(wide) if header == FULL_32 else header
        local = file.read_at(30, header)
        yield Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + note_size


def _wide_fields(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers that replace full 32-bit ones, in the directory's order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size
