"""Edge cases on small hand-built tables: snapshots, field order, ties and inclusive bounds."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from enrichflow.operators.counters import branch_counts
from enrichflow.plans import logs, runs
from enrichflow.plans.numbers import parity_branches
from enrichflow.session import work_dir
from enrichflow.sinks import fs
from enrichflow.sources.query import materialize, read_query

# Names, jobs and log lines in these tests are made up for the test.
T0 = dt.datetime(2026, 12, 10, tzinfo=dt.timezone.utc)


def test_materialized_query_is_a_snapshot(spark):
    work = work_dir(spark, "test_snapshot")
    spark.createDataFrame([("a",), ("b",)], "name string").write.parquet(f"{work}/src")
    source = spark.read.parquet(f"{work}/src")
    snap = materialize(read_query(spark, "SELECT name, upper(name) AS uname FROM {t}", t=source),
                       f"{work}/snap")
    spark.createDataFrame([("c",)], "name string").write.mode("overwrite").parquet(f"{work}/src")
    assert sorted(r.uname for r in snap.collect()) == ["A", "B"]


RUNS = ("job_id string, cluster_name string, job_name string, main_class string, state string, "
        "state_start timestamp, listed_at timestamp")
LOGS = ("insert_id string, ts timestamp, received_at timestamp, resource_type string, "
        "cluster_name string, job_id string, severity string, logger string, message string")


def _tables(spark, run_rows, log_rows):
    data_dir = work_dir(spark, "test_tables")
    spark.createDataFrame(run_rows, RUNS).write.parquet(f"{data_dir}/job_runs.parquet")
    spark.createDataFrame(log_rows, LOGS).write.parquet(f"{data_dir}/job_logs.parquet")
    return data_dir


def test_latest_run_ties_and_inclusive_bounds(spark):
    t = [T0 + dt.timedelta(minutes=m) for m in range(10)]
    run_rows = [
        ("j1", "c", "L", "m", "RUNNING", t[1], t[2]),
        ("j2", "c", "L", "m", "RUNNING", t[1], t[2]),   # ties with j1 on start: larger id wins
        ("j0", "c", "L", "m", "DONE", t[0], t[3]),
        ("j3", "c", None, "m", "RUNNING", t[5], t[5]),   # unlabelled jobs are not candidates
    ]
    lo, hi = t[2], t[4]
    log_rows = [
        ("a", lo, lo, "spark_job", "c", "j2", "INFO", "org.x.A", "at lower bound"),
        ("b", hi, hi, "spark_job", "c", "j2", "INFO", "com.y.B", None),
        ("b", hi, hi, "spark_job", "c", "j2", "INFO", "com.y.B", None),          # exported twice
        ("c", t[5], t[5], "spark_job", "c", "j2", "INFO", "org.x.A", "after upper bound"),
        ("d", t[3], t[3], "spark_job", "c", "j2", "INFO", "io.netty.X", "class not matched"),
        ("e", t[3], t[3], "spark_cluster", "c", "j2", "INFO", "org.x.A", "cluster line"),
        ("f", t[3], t[3], "spark_job", "c", "j1", "INFO", "org.x.A", "other job"),
    ]
    data_dir = _tables(spark, run_rows, log_rows)
    latest = {(r.cluster_name, r.job_name): r.job_id
              for r in runs.latest_run_per_label(spark, data_dir).collect()}
    assert latest == {("c", "L"): "j2"}
    found = logs.latest_run_log_search(spark, data_dir, "c", "L", lo, hi).collect()
    assert [(r.insert_id, r.message) for r in found] == [("a", "at lower bound"), ("b", None)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), max_size=40))
def test_branch_counts_equal_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    row = branch_counts(df, parity_branches()).first()
    assert row.even == sum(1 for v in values if v is not None and v % 2 == 0)
    # Python's % is a floored modulo; the signed remainder of a negative odd number is -1.
    assert row.odd == sum(1 for v in values if v is not None and v > 0 and v % 2 == 1)
