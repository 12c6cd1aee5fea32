"""Erasure: only files that hold the people are rewritten, and the switch to them is all or nothing.

All names and payloads are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest
from enrichflow.plans.erasure import erase_people, folded, read_remaining
from enrichflow.sinks import fs

FILES = {
    "dt=1/a +b": [("Ann  Lee", b"1"), ("Bo", b"2"), (None, b"3"), ("  ", b"4"), ("Bo", b"2")],
    "dt=1/c": [("Cy", b"5"), ("", None)],
    "dt=2/[d]": [("ann\tlee ", b"6"), ("ANN LEE", None)],
}
TABLE = [("Ann Lee", b"7", "l1"), ("Bo", b"8", "l1"), ("Bo", b"8", "l1")]


def erase(spark, root, *names):
    people = spark.createDataFrame([(n, 1) for n in names], "name string, person int")
    return erase_people(spark, people, f"{root}/in/*/*/*.avro", root, f"{root}/table", f"{root}/store")


def remaining(spark, root):
    landed = read_remaining(spark, f"{root}/store", "landed").collect()
    return Counter((r.file_path.rsplit("/", 1)[0].removeprefix("in/"), r.name, r.body and bytes(r.body)) for r in landed)


def expected(*gone):
    return Counter((folder, name, body) for folder, rows in FILES.items() for name, body in rows if " ".join((name or "").upper().split()) not in gone)


def test_folded_names(spark):
    df = spark.createDataFrame([(" a \t b ", "A B"), ("é x", "É X"), (None, None), ("\t", "")], "name string, want string")
    assert df.where(~folded("name").eqNullSafe(df.want)).count() == 0
