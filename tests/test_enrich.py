"""Joins and lookups: null keys, duplicate keys, misses, defaults and row counts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from enrichflow.operators.enrich import broadcast_join, build_lookup, hit_flag, lookup, lookup_values

# Staff lists made up for the test: three people share a town, one town has nobody, one is not listed.
STAFF = "name string, town string"
REGIONS = "town string, region string"


def test_left_join_null_safe_and_duplicates(spark):
    staff = spark.createDataFrame([("Ines", "Oakport"), ("Rolf", "Oakport"), ("Juno", "Oakport"), ("Sem", "Farside"), ("Kai", None)], STAFF)
    regions = spark.createDataFrame([("Emptyham", "South"), ("Oakport", "East"), (None, "Remote"), ("Oakport", "Coast")], REGIONS)
    out = broadcast_join(staff, regions, "town", how="left", null_safe=True)
    assert out.columns == ["name", "town", "region"]
    shared = {(name, "Oakport", region) for name in ("Ines", "Rolf", "Juno") for region in ("East", "Coast")}
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 8 and set(rows) == shared | {("Sem", "Farside", None), ("Kai", None, "Remote")}


def test_inner_using_join_drops_null_keys_and_puts_key_first(spark):
    staff = spark.createDataFrame([("Kai", None), ("Pia", "Lowfield"), ("Sem", "Farside"), ("Uma", "Lowfield")], STAFF)
    regions = spark.createDataFrame([(None, "Remote"), ("Lowfield", "South"), ("Emptyham", "South")], REGIONS)
    out = broadcast_join(staff, regions, "town", how="inner", null_safe=False)
    assert out.columns == ["town", "name", "region"]
    assert {tuple(r) for r in out.collect()} == {("Lowfield", "Pia", "South"), ("Lowfield", "Uma", "South")}


def test_literal_map_lookup_defaults_absent_keys(spark):
    staff = spark.createDataFrame([(f"worker {i}", town) for i, town in enumerate(["Lowfield", "Farside", "Lowfield", None])], STAFF)
    out = lookup_values(spark, staff, "town", {"Lowfield": "South", "Emptyham": "South"}, "region")
    assert [r.region for r in out.orderBy("name").collect()] == ["South", "UNKNOWN", "South", "UNKNOWN"]


def test_last_row_wins_and_stored_null_is_not_defaulted(spark):
    table = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("b", "z", 3), ("b", None, 4), (None, "n", 5)],
        "k string, v string, seq int")
    probe = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    out = lookup(probe, table, "k", "v", order_by="seq")
    got = {r.k: r.v for r in out.collect()}
    assert got == {"a": "y", "b": None, "c": "UNKNOWN", None: "n"}
    assert build_lookup(table, "k", "v", order_by="seq").count() == 3


def test_lookup_without_null_safety_defaults_null_keys(spark):
    table = spark.createDataFrame([(None, "n"), ("a", "x")], "k string, v string")
    probe = spark.createDataFrame([("a",), (None,)], "k string")
    got = {r.k: r.v for r in lookup(probe, table, "k", "v", null_safe=False).collect()}
    assert got == {"a": "x", None: "UNKNOWN"}


def test_empty_lookup_gives_default_everywhere(spark):
    table = spark.createDataFrame([], "k string, v string")
    probe = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.v for r in lookup(probe, table, "k", "v").collect()] == ["UNKNOWN", "UNKNOWN"]


def test_hit_flag(spark):
    table = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    probe = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    got = {r.k: r.in_lookup for r in hit_flag(probe, table, "k").collect()}
    assert got == {"a": True, "b": False, None: True}


KEYS = st.sampled_from(["a", "b", "c", "Ä", " a", None])


@settings(max_examples=15, deadline=None)
@given(table=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.text(max_size=3))), max_size=8),
       probe=st.lists(KEYS, max_size=10))
def test_lookup_keeps_rows_and_equals_dict_get(spark, table, probe):
    seq_table = [(k, v, i) for i, (k, v) in enumerate(table)]
    mapping = {k: v for k, v, _ in seq_table}
    tdf = spark.createDataFrame(seq_table, "k string, v string, seq int")
    pdf = spark.createDataFrame([(i, k) for i, k in enumerate(probe)], "i int, k string")
    out = lookup(pdf, tdf, "k", "v", order_by="seq").collect()
    assert len(out) == len(probe)
    for row in out:
        assert row.v == mapping.get(row.k, "UNKNOWN")


def test_the_join_follows_the_stored_size_with_the_same_rows(spark):
    table = spark.createDataFrame([("a", "x"), ("b", None), (None, "n")], "k string, v string")
    probe = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")

    def planned(threshold):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            df = lookup(probe, table, "k", "v")
            return df._jdf.queryExecution().sparkPlan().toString(), sorted(map(tuple, df.collect()), key=str)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    small, large = planned("10MB"), planned("1")
    assert "BroadcastHashJoin" in small[0] and "SortMergeJoin" in large[0]
    assert small[1] == large[1]
