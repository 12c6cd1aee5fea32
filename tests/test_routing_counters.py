"""Routing and counting, including negative numbers, nulls and empty input."""

from __future__ import annotations

from pyspark.sql import functions as F

from enrichflow.operators.counters import branch_counts, count_rows, counter_report, with_counters
from enrichflow.operators.routing import route, shared, tag_branches, trace, write_branches
from enrichflow.plans.numbers import parity_branches
from enrichflow.session import work_dir


def _numbers(spark, values, batches=None):
    batches = batches or [0] * len(values)
    return spark.createDataFrame(list(zip(range(len(values)), batches, values)),
                                 "seq long, batch_id int, n int")


def test_branch_counts_skip_negative_odd_and_null(spark):
    df = _numbers(spark, [-3, -2, 0, 1, None])
    row = branch_counts(df, parity_branches()).first()
    assert (row.even, row.odd) == (2, 1)


def test_counts_are_zero_on_empty_input(spark):
    df = _numbers(spark, [])
    assert tuple(branch_counts(df, parity_branches()).first()) == (0, 0)
    assert count_rows(df).first().n_rows == 0
    report = counter_report(df, parity_branches(), by="batch_id",
                            sums={"all_count": ["even", "odd"]}).collect()
    assert [tuple(r) for r in report] == [(None, 0, 0, 0)]


def test_counter_report_per_unit_and_total(spark):
    df = _numbers(spark, [1, 2, -3, 4, None, 5], batches=[0, 0, 0, 1, 1, 1])
    rows = counter_report(df, parity_branches(), by="batch_id",
                          sums={"all_count": ["even", "odd"]}).collect()
    got = {r.batch_id: (r.even, r.odd, r.all_count) for r in rows}
    assert got == {0: (1, 1, 2), 1: (1, 1, 2), None: (2, 2, 4)}


def test_counter_report_by_partition_sums_to_total(spark):
    df = _numbers(spark, list(range(-50, 50))).repartition(4)
    rows = counter_report(df, parity_branches()).collect()
    total = [r for r in rows if r.unit is None][0]
    parts = [r for r in rows if r.unit is not None]
    assert sum(r.even for r in parts) == total.even == 50
    assert sum(r.odd for r in parts) == total.odd == 25


def test_route_and_tag_agree(spark):
    df = _numbers(spark, [-3, -2, 0, 1, None, 7])
    branches = {"even": F.col("n") % 2 == 0, "small": F.col("n") < 1}
    routed = route(df, branches)
    tagged = tag_branches(df, branches).collect()
    for name in branches:
        assert sorted(r.seq for r in routed[name].collect()) == \
            sorted(r.seq for r in tagged if r.branch == name)
    assert sum(1 for r in tagged if r.seq == 1) == 2


def test_write_branches_one_folder_per_branch(spark):
    df = _numbers(spark, [-3, -2, 0, 1, None, 7])
    path = write_branches(df, parity_branches(), work_dir(spark, "test_branches"))
    back = spark.read.parquet(path)
    assert sorted((r.branch, r.n) for r in back.collect()) == [
        ("even", -2), ("even", 0), ("odd", 1), ("odd", 7)]
    assert set(back.columns) == {"seq", "batch_id", "n", "branch"}


def test_trace_lines_and_observed_total(spark):
    df = _numbers(spark, [5, -12, None])
    traced, obs = with_counters(trace(df, "all", "n", keep_cols=("seq",)), {"total": F.lit(True)})
    rows = sorted(traced.collect())
    assert [r.message for r in rows] == ["all element=5", "all element=-12", "all element=null"]
    assert obs.get["total"] == 3


def test_shared_input_is_released(spark):
    df = _numbers(spark, [1, 2, 3])
    with shared(df) as d:
        assert d.is_cached
        assert d.where(F.col("n") > 1).count() == 2
    assert not df.is_cached
