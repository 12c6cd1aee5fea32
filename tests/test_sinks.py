"""Appends, staged loads, overwrites and merged state tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from enrichflow.plans.logs import archive_log_lines, archive_partition_counts
from enrichflow.session import work_dir
from enrichflow.sinks.state import insert_new, merge_latest, read_state, state_changes
from enrichflow.sinks.tables import append_table, overwrite_table, staged_append
from enrichflow.sources.tables import read_table

# Rows in these tests are made up for the test.


def _table_name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_append_twice_doubles_and_matches_by_name(spark):
    table, loc = _table_name(), work_dir(spark, "test_append")
    df = spark.createDataFrame([("a", b"1"), (None, None)], "name string, body binary")
    append_table(df, table, loc)
    append_table(df.select("body", "name"), table, loc)
    rows = spark.table(table).collect()
    assert len(rows) == 4
    assert sorted((r.name or "", r.body or b"") for r in rows) == [("", b""), ("", b""),
                                                                    ("a", b"1"), ("a", b"1")]


def test_append_rejects_extra_column(spark):
    table, loc = _table_name(), work_dir(spark, "test_append_extra")
    append_table(spark.createDataFrame([("a",)], "name string"), table, loc)
    with pytest.raises(Exception):
        append_table(spark.createDataFrame([("a", 1)], "name string, extra int"), table, loc)


def test_failed_staging_leaves_target_unchanged(spark):
    table, work = _table_name(), work_dir(spark, "test_staged")
    ok = spark.createDataFrame([("a",)], "name string")
    staged_append(ok, table, f"{work}/staging", f"{work}/table")
    boom = spark.createDataFrame([("1",), ("x",)], "v string").select(
        F.assert_true(F.col("v") != "x").cast("string").alias("name"))
    with pytest.raises(Exception):
        staged_append(boom, table, f"{work}/staging", f"{work}/table")
    assert [r.name for r in spark.table(table).collect()] == ["a"]


def test_overwrite_replaces(spark):
    path = work_dir(spark, "test_overwrite")
    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, country string")
    overwrite_table(df, path, ["country"])
    back = overwrite_table(df.where("id = 2"), path, ["country"])
    assert [tuple(r) for r in back.collect()] == [(2, None)]


def test_merge_latest_ignores_older_and_repeated_rows(spark):
    root = work_dir(spark, "test_merge")
    schema = "k string, v string, t int"
    merge_latest(spark.createDataFrame([("a", "new", 5), ("b", "b1", 1)], schema), root, ["k"], ["t"])
    merge_latest(spark.createDataFrame([("a", "old", 3), ("c", "c1", 1), (None, "n", 1)], schema),
                 root, ["k"], ["t"])
    state = merge_latest(spark.createDataFrame([("b", "b2", 2), ("a", "new", 5)], schema),
                         root, ["k"], ["t"])
    assert sorted((r.k or "", r.v) for r in state.collect()) == [
        ("", "n"), ("a", "new"), ("b", "b2"), ("c", "c1")]
    assert read_state(spark, root).count() == 4


def test_insert_new_adds_only_new_keys(spark):
    root = work_dir(spark, "test_insert_new")
    schema = "name string, uname string"
    insert_new(spark.createDataFrame([("a", "A"), (None, None)], schema), root, ["name"])
    again = insert_new(spark.createDataFrame([("a", "A"), (None, None), ("b", "B")], schema),
                       root, ["name"])
    assert sorted((r.name or "", r.uname or "") for r in again.collect()) == [
        ("", ""), ("a", "A"), ("b", "B")]
    assert insert_new(spark.createDataFrame([("b", "B")], schema), root, ["name"]).count() == 3


def test_person_upsert_keeps_latest_and_is_idempotent(spark):
    import datetime as dt

    from enrichflow.plans.warehouse import refresh_name_lookup, upsert_current_persons
    t = [dt.datetime(2026, 11, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    schema = "name string, body binary, load_job string, loaded_at timestamp"
    root = work_dir(spark, "test_person_upsert")
    first = spark.createDataFrame([("Ann", b"a2", "l2", t[2]), (None, b"n", "l1", t[1]),
                                   ("Bob", b"b1", "l1", t[1])], schema)
    older = spark.createDataFrame([("Ann", b"a1", "l1", t[1]), ("Cy", None, "l0", t[0])], schema)
    upsert_current_persons(first, root)
    upsert_current_persons(older, root)
    state = upsert_current_persons(first, root)
    got = {r.name: (r.body, r.load_job) for r in state.collect()}
    assert got == {"Ann": (b"a2", "l2"), None: (b"n", "l1"), "Bob": (b"b1", "l1"), "Cy": (None, "l0")}

    lookup_root = work_dir(spark, "test_lookup_refresh")
    refresh_name_lookup(first, lookup_root)
    again = refresh_name_lookup(first.unionByName(older), lookup_root)
    assert sorted((r.name or "", r.uname or "") for r in again.collect()) == [
        ("", ""), ("Ann", "ANN"), ("Bob", "BOB"), ("Cy", "CY")]
    assert refresh_name_lookup(older, lookup_root).count() == 4


def test_merge_agrees_with_and_without_broadcasts(spark):
    schema = "k string, v string, t int"
    batches = [[("a", "a1", 1), ("b", "b1", 1), (None, "n1", 1)],
               [("a", "a0", 0), ("b", "b2", 2), ("c", "c1", 1)],
               [("a", "a0", 0), (None, "n2", 2), ("c", "c1", 1)]]
    results = []
    for threshold in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        root = work_dir(spark, "test_merge_paths")
        state = None
        for rows in batches:
            state = merge_latest(spark.createDataFrame(rows, schema), root, ["k"], ["t"])
        results.append(sorted((r.k or "", r.v, r.t) for r in state.collect()))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert results[0] == results[1] == [("", "n2", 2), ("a", "a1", 1), ("b", "b2", 2), ("c", "c1", 1)]


def test_insert_new_agrees_with_and_without_broadcasts(spark):
    schema = "name string, uname string"
    batches = [[("a", "A"), (None, None)], [("a", "A"), ("b", "B"), (None, None)], [("c", "C")]]
    results = []
    for threshold in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        root = work_dir(spark, "test_insert_paths")
        table = None
        for rows in batches:
            table = insert_new(spark.createDataFrame(rows, schema), root, ["name"])
        results.append(sorted((r.name or "", r.uname or "") for r in table.collect()))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert results[0] == results[1] == [("", ""), ("a", "A"), ("b", "B"), ("c", "C")]


def test_writes_continue_after_a_killed_one(spark):
    from enrichflow.session import work_dir
    from enrichflow.sinks.state import insert_new, merge_latest
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    newer = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n int")
    for name, write in (("v=", lambda df, root: merge_latest(df, root, ["k"], "n")),
                        ("part=", lambda df, root: insert_new(df, root, ["k"]))):
        root = work_dir(spark, "test_killed_write")
        write(rows, root)
        # A folder without Spark's marker is what a killed write leaves.
        spark.createDataFrame([("lost", 9)], "k string, n int").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/{name}{'2' if name == 'v=' else '000002'}")
        held = {r.k: r.n for r in write(newer, root).collect()}
        assert held == ({"a": 2, "b": 1} if name == "v=" else {"a": 1, "b": 1})


def test_a_repeated_batch_leaves_one_version(spark):
    from enrichflow.sinks import fs
    root = work_dir(spark, "test_repeated_batch")
    for _ in range(3):
        merge_latest(spark.createDataFrame([("a", 1), (None, 2)], "k string, t int"), root, ["k"], ["t"])
    assert fs.list_names(spark, root) == ["v=1"]


def test_a_merge_rewrites_only_the_buckets_it_changes(spark):
    from enrichflow.sinks import fs
    root = work_dir(spark, "test_partial_merge")
    rows = spark.range(500).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1).alias("t"))
    before = merge_latest(rows, root, ["k"], ["t"])
    after = merge_latest(spark.createDataFrame([("k7", 2)], "k string, t int"), root, ["k"], ["t"])
    assert len(fs.list_names(spark, f"{root}/v=2/data")) == 2  # one bucket and Spark's marker
    assert len(set(before.inputFiles()) - set(after.inputFiles())) == 1
    assert {r.k: r.t for r in after.collect()} == {f"k{i}": 2 if i == 7 else 1 for i in range(500)}


def test_merging_nothing(spark):
    root = work_dir(spark, "test_empty_merge")
    empty = spark.createDataFrame([], "k string, t int")
    assert merge_latest(empty, root, ["k"], ["t"]).count() == 0
    merge_latest(spark.createDataFrame([("a", 1)], "k string, t int"), root, ["k"], ["t"])
    assert [tuple(r) for r in merge_latest(empty, root, ["k"], ["t"]).collect()] == [("a", 1)]


def test_append_adds_columns_that_the_table_lacks(spark):
    table, work = _table_name(), work_dir(spark, "test_add_columns")
    append_table(spark.createDataFrame([("a",)], "name string"), table, f"{work}/table")
    newer = spark.createDataFrame([(1, "b")], "size int, name string")
    staged_append(newer, table, f"{work}/staging", add_columns=True)
    assert sorted(tuple(r) for r in spark.table(table).select("name", "size").collect()) == [("a", None), ("b", 1)]


def test_changes_between_versions_read_changed_buckets_only(spark):
    root = work_dir(spark, "test_state_changes")
    schema = "k string, v int, at int"
    first = [(f"k{i}", i, 1) for i in range(40)] + [(None, 0, 1)]
    merge_latest(spark.createDataFrame(first, schema), root, ["k"], "at")
    merge_latest(spark.createDataFrame([("k5", 6, 2)], schema), root, ["k"], "at", bucket_bytes=100)
    merge_latest(spark.createDataFrame([("k3", None, 2), (None, 5, 2), ("new", 1, 1), ("k4", 9, 0)], schema), root, ["k"], "at", bucket_bytes=10**9)
    changes = state_changes(spark, root, ["k"], 2, 3)
    got = {(r.k, r.v, r.change, r.before and r.before.v) for r in changes.collect()}
    assert got == {("k3", None, "updated", 3), (None, 5, "updated", 0), ("new", 1, "inserted", None)}
    assert len({path.rsplit("/", 2)[1] for path in changes.inputFiles()}) <= 3
    assert state_changes(spark, root, ["k"], 3, 3).count() == 0
    # The number of buckets changed between these two, so all are compared.
    assert [(r.k, r.before.v) for r in state_changes(spark, root, ["k"], 1, 2).collect()] == [("k5", 5)]


def test_merged_tables_get_more_buckets_as_they_grow(spark):
    root, schema = work_dir(spark, "test_buckets"), "k int, v int, at int"
    for first in (0, 500, 1000):
        state = merge_latest(spark.range(first, first + 700).selectExpr("int(id) k", f"{first} v", f"{first} at"), root, ["k"], "at", bucket_bytes=2000)
    assert {r.k: r.v for r in state.collect()} == {k: max(first for first in (0, 500, 1000) if first <= k < first + 700) for k in range(1700)}
    buckets = {path.rsplit("/", 2)[1] for path in state.inputFiles()}
    assert len(buckets) > 2
    state = merge_latest(spark.createDataFrame([(3, 9, 9)], schema), root, ["k"], "at")
    assert state.count() == 1700 and state.where("k = 3").first().v == 9


def test_empty_partition_values_come_back(spark):
    rows = [("", 1), (None, 2), ("__empty__", 3), ("a b/c", 4)]
    stored = overwrite_table(spark.createDataFrame(rows, "country string, n int"), work_dir(spark, "test_partitions"), ["country"])
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_lines_of_a_cluster_without_name_are_archived_once(spark, odd_dir):
    log = read_table(spark, odd_dir, "job_logs").limit(50).withColumn("cluster_name", F.lit(""))
    root = work_dir(spark, "test_archive")
    for _ in range(2):
        archive_log_lines(log, root)
    counts = archive_partition_counts(spark, root).collect()
    assert {r.cluster_name for r in counts} == {""} and sum(r.lines for r in counts) == log.select("insert_id").distinct().count()
