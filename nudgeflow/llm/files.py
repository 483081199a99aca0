"""Open files of any store that Spark's executors share, from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path inside it; Hadoop's ``file:/x`` and plain paths are local."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def create(path: str):
    """A new file to write; folders above it are made."""
    system, inside = located(path)
    system.create_dir(inside.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inside, compression=None)


def open_ranges(path: str):
    """A file of which any range can be read, with ``size()`` and ``read_at(length, start)``."""
    system, inside = located(path)
    return system.open_input_file(inside)
