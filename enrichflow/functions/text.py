"""Text and payload functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(body: Column | str) -> Column:
    """Decode a binary payload as UTF-8 without failing.

    Each maximal ill-formed subsequence becomes one U+FFFD, as the Unicode
    standard recommends; valid characters (U+0000 too) are kept.  Null stays
    null and empty bytes give ``''``.
    """
    return F.make_valid_utf8(_col(body).cast("string"))


def is_utf8(body: Column | str) -> Column:
    """True where a binary payload is well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(body).cast("string"))


def matches_any(text: Column | str, patterns: Sequence[str]) -> Column:
    """True where any regular expression matches anywhere in ``text`` (case-sensitive)."""
    if not patterns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [_col(text).rlike(p) for p in patterns])


def message_template(message: Column | str) -> Column:
    """The message with every maximal run of ASCII digits replaced by one ``#``."""
    return F.regexp_replace(_col(message), "[0-9]+", "#")


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing blanks and tabs."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")
