"""Object-path helpers for landed files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name pattern of the files that belong to the person feed.
FEED_FILE_GLOB = "personrec-*1k.snappy.avro"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a file-name glob (``*`` any characters, ``?`` one)."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def last_segment(path: Column | str) -> Column:
    """The part of an object path after its last ``/``."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def matches_name_glob(path: Column | str, glob: str = FEED_FILE_GLOB) -> Column:
    """True where the last path segment matches ``glob``."""
    return last_segment(path).rlike(glob_to_regex(glob))


def origin_path(path: Column | str) -> Column:
    """Path of the original upload: a re-sent file's ``-r<digits>`` marker before
    ``-1k.snappy.avro`` is removed; other paths are unchanged."""
    return F.regexp_replace(_col(path), r"-r[0-9]+(?=-1k\.snappy\.avro)", "")
