"""Column functions: numbers, text, paths and time, all built from Spark's built-in expressions."""

from enrichflow.functions.numbers import is_even, is_odd, remainder_is
from enrichflow.functions.paths import glob_to_regex, last_segment, matches_name_glob, origin_path
from enrichflow.functions.text import (is_utf8, matches_any, message_template, payload_text,
                                       strip_blanks)
from enrichflow.functions.time import seconds_between, utc_date, utc_hour

__all__ = ["is_even", "is_odd", "remainder_is", "glob_to_regex", "last_segment",
           "matches_name_glob", "origin_path", "is_utf8", "matches_any", "message_template",
           "payload_text", "strip_blanks", "seconds_between", "utc_date", "utc_hour"]
