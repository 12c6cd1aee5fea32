"""As-of join against a search through all rows, with ties, nulls and one very busy key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from enrichflow.operators.asof import asof_join

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("bucket", [60, 3600, 10**7])
def test_equals_brute_force(spark, bucket):
    rng = random.Random(bucket)

    def rows(n, busy):
        return [(rng.choice(["busy"] * busy + ["a", "b", None]), rng.choice(["x", None]) if rng.random() < 0.1 else "x",
                 None if rng.random() < 0.05 else START + timedelta(seconds=rng.randrange(0, 40_000, 200))) for _ in range(n)]
    left = [(*r, i) for i, r in enumerate(rows(600, 3))]
    right = [(*r, rng.choice([None, 1, 2]), rng.choice("pq")) for r in rows(60, 1)]
    left += left[:20]  # repeated rows stay repeated
    expected = Counter()
    for key, part, ts, i in left:
        held = [(t, order or 0, state, order) for k, p, t, order, state in right if None not in (key, part, ts, t) and (k, p) == (key, part) and t <= ts]
        best = max(held, default=(None, None, None, None))
        expected[key, part, ts, i, best[0], best[3], best[2]] += 1
    got = asof_join(spark.createDataFrame(left, "k string, p string, ts timestamp, i int").repartition(4),
                    spark.createDataFrame(right, "k string, p string, since timestamp, seen int, state string"),
                    ["k", "p"], "ts", "since", order=["seen"], bucket_seconds=bucket)
    assert got.columns == ["k", "p", "ts", "i", "since", "seen", "state"]
    assert Counter(map(tuple, got.collect())) == expected


def test_empty_sides_and_clashing_names(spark):
    left = spark.createDataFrame([("a", START)], "k string, ts timestamp")
    right = spark.createDataFrame([], "k string, since timestamp, state string")
    assert [tuple(r) for r in asof_join(left, right, ["k"], "ts", "since").collect()] == [("a", START, None, None)]
    assert asof_join(left.where("false"), right, ["k"], "ts", "since").count() == 0
    with pytest.raises(ValueError, match="ts"):
        asof_join(left, right.withColumnRenamed("since", "ts"), ["k"], "ts", "ts")
