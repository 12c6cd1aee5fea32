"""Tables that hold literal rows or a range of integers."""

from __future__ import annotations

from enrichflow.sources.tables import inline_table, sequence


def test_inline_table_keeps_rows_and_nulls(spark):
    rows = [("a", 1), (None, None), ("a", 1)]
    table = inline_table(spark, iter(rows), "code string, size int")
    assert table.dtypes == [("code", "string"), ("size", "int")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    assert inline_table(spark, [], "code string").count() == 0


def test_sequence_includes_both_ends(spark):
    assert [r.n for r in sequence(spark, -2, 3).orderBy("n").collect()] == [-2, -1, 0, 1, 2, 3]
    assert sequence(spark, 7, 7, "k").collect() == [(7,)]
    assert sequence(spark, 4, 3).count() == 0
