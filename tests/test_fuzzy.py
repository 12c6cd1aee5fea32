"""Close names equal a comparison of every pair."""

from __future__ import annotations

import random
import re

from enrichflow.operators.fuzzy import close_names


def fold(name):
    return re.sub("[ \t]+", " ", name.upper()).strip(" ")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    # Names are made up for the test.
    rng = random.Random(3)
    names = {"", " ", "a", "B\t b", "é", "Ana  Lu", "ana lu ", "x" * 300, "x" * 299 + "é", "😀na"}
    names |= {"".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(150)}
    names = sorted(names)
    left, right = names[::2], names[1::2]
    got = {(r.name, r.known_name): r.distance for r in close_names(
        spark.createDataFrame([(n,) for n in left], "name string"),
        spark.createDataFrame([(n,) for n in right], "name string")).collect()}
    assert got == {(a, b): d for a in left for b in right if (d := distance(fold(a), fold(b))) <= 2}
