"""Streaming jobs on small hand-built files: restarts, in-batch copies, stale snapshots,
duplicates and late lines."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from enrichflow.session import work_dir
from enrichflow.sinks import fs
from enrichflow.sinks.state import read_state
from enrichflow.streaming import jobs

_counter = itertools.count()
# Records, jobs and log lines in these tests are made up for the test.
T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _drop(spark, rows, schema, folder):
    """Add one file of ``rows`` to a watched folder."""
    staging = f"{folder}_staging/{next(_counter)}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in fs.list_names(spark, staging):
        if name.endswith(".parquet"):
            n = next(_counter)
            target = f"{folder}/{n:05d}.parquet"
            fs.rename(spark, f"{staging}/{name}", target)
            path = jvm.org.apache.hadoop.fs.Path(target)
            path.getFileSystem(conf).setTimes(path, 1_000_000 + n * 1000, -1)


NUMBERS = "seq long, batch_id int, n int, arrived_at timestamp"


def test_number_counters_survive_restart(spark):
    work = work_dir(spark, "test_stream_numbers")
    watched, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    schema = spark.createDataFrame([], NUMBERS).schema
    _drop(spark, [(1, 0, 2, T0), (2, 0, -3, T0), (3, 0, None, T0)], NUMBERS, watched)
    jobs.run_number_counters(jobs.read_stream(spark, watched, schema), ck, out)
    _drop(spark, [(4, 1, 1, T0), (5, 1, -2, T0)], NUMBERS, watched)
    jobs.run_number_counters(jobs.read_stream(spark, watched, schema), ck, out)
    row = read_state(spark, out).first()
    assert (row.even, row.odd, row.all_count) == (2, 1, 3)


RECORDS = ("file_path string, file_row int, name string, body binary, written_at timestamp, "
           "landed_at timestamp")


def test_landing_dedup_keeps_first_landed_copy(spark):
    work = work_dir(spark, "test_stream_dedup")
    watched, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    schema = spark.createDataFrame([], RECORDS).schema
    base = "landing/dt=2026-10-01/personrec-1"
    late = T0 + dt.timedelta(hours=5)
    # The original and its re-sent copy arrive in one batch; a listing repeat comes later.
    _drop(spark, [(f"{base}-r1-1k.snappy.avro", 0, "a", b"x", T0, late),
                  (f"{base}-1k.snappy.avro", 0, "a", b"x", T0, T0),
                  (f"{base}-1k.snappy.avro", 1, None, None, T0, T0)], RECORDS, watched)
    jobs.run_landing_dedup(jobs.read_stream(spark, watched, schema), ck, out)
    _drop(spark, [(f"{base}-1k.snappy.avro", 0, "a", b"x", T0, T0),
                  (f"{base}-r2-1k.snappy.avro", 1, None, None, T0, late)], RECORDS, watched)
    jobs.run_landing_dedup(jobs.read_stream(spark, watched, schema), ck, out)
    rows = sorted(jobs.read_landing_dedup(spark, out).collect(), key=lambda r: r.file_row)
    assert [(r.origin_path, r.file_row, r.landed_at) for r in rows] == [
        (f"{base}-1k.snappy.avro", 0, T0.replace(tzinfo=None)),
        (f"{base}-1k.snappy.avro", 1, T0.replace(tzinfo=None))]


RUNS = ("job_id string, cluster_name string, job_name string, main_class string, state string, "
        "state_start timestamp, listed_at timestamp")


def test_state_upsert_ignores_older_snapshot(spark):
    work = work_dir(spark, "test_stream_upsert")
    watched, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    schema = spark.createDataFrame([], RUNS).schema
    t = [T0 + dt.timedelta(minutes=m) for m in range(4)]
    _drop(spark, [("j1", "c", "l", "m", "RUNNING", t[0], t[1]),
                  ("j1", "c", "l", "m", "DONE", t[1], t[3])], RUNS, watched)
    jobs.run_state_upsert(jobs.read_stream(spark, watched, schema), ck, out)
    _drop(spark, [("j1", "c", "l", "m", "PENDING", t[0], t[2]),
                  ("j2", "c", None, "m", "PENDING", t[0], t[0])], RUNS, watched)
    jobs.run_state_upsert(jobs.read_stream(spark, watched, schema), ck, out)
    got = {r.job_id: r.state for r in read_state(spark, out).collect()}
    assert got == {"j1": "DONE", "j2": "PENDING"}


LOGS = ("insert_id string, ts timestamp, received_at timestamp, resource_type string, "
        "cluster_name string, job_id string, severity string, logger string, message string")


def _line(i, minute, cluster="c1", severity="ERROR"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (f"id{i}", ts, ts, "spark_job", cluster, "j1", severity, "org.x.Y", "boom")


def test_error_windows_count_distinct_lines_and_keep_late_ones(spark):
    work = work_dir(spark, "test_stream_windows")
    watched, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    schema = spark.createDataFrame([], LOGS).schema
    _drop(spark, [_line(1, 1), _line(1, 1), _line(2, 9), _line(3, 12, severity="INFO")], LOGS, watched)
    jobs.run_error_windows(jobs.read_stream(spark, watched, schema), ck, out)
    _drop(spark, [_line(4, 200), _line(5, 3)], LOGS, watched)
    jobs.run_error_windows(jobs.read_stream(spark, watched, schema), ck, out)
    got = {(r.window_start.minute, r.window_start.hour): r.errors
           for r in read_state(spark, out).collect()}
    assert got == {(0, 0): 3, (20, 3): 1}


def test_watermarked_windows_drop_lines_arriving_too_late(spark):
    work = work_dir(spark, "test_stream_late")
    watched, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    schema = spark.createDataFrame([], LOGS).schema
    _drop(spark, [_line(1, 1), _line(2, 2)], LOGS, watched)
    _drop(spark, [_line(3, 200)], LOGS, watched)
    # A row counts as late against the watermark of the previous micro-batch.
    _drop(spark, [_line(6, 250)], LOGS, watched)
    _drop(spark, [_line(4, 3), _line(5, 400)], LOGS, watched)
    q = jobs.run_late_dropping_error_windows(
        jobs.read_stream(spark, watched, schema, max_files_per_trigger=1), ck, out)
    got = {r.window_start.replace(tzinfo=None): r.errors for r in spark.read.parquet(out).collect()}
    assert got[T0.replace(tzinfo=None)] == 2
    assert jobs.dropped_by_watermark(q) >= 1


def test_output_of_another_checkpoint_is_refused(spark):
    work = work_dir(spark, "test_stream_claim")
    watched, out = f"{work}/in", f"{work}/out"
    schema = spark.createDataFrame([], RECORDS).schema
    _drop(spark, [("landing/personrec-1-1k.snappy.avro", 0, "a", b"x", T0, T0)], RECORDS, watched)
    for _ in range(2):
        jobs.run_landing_dedup(jobs.read_stream(spark, watched, schema), f"{work}/ck", out)
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.run_landing_dedup(jobs.read_stream(spark, watched, schema), f"{work}/new", out)
    assert jobs.read_landing_dedup(spark, out).count() == 1


def test_late_lines_join_bursts(spark):
    work = work_dir(spark, "test_bursts")
    schema = "insert_id string, ts timestamp, cluster_name string, severity string, job_id string"

    def at(minutes, extra=0):
        return T0 + dt.timedelta(minutes=minutes, microseconds=extra)

    def bursts(*lines):
        _drop(spark, [(name, ts, "c", severity, job) for name, ts, severity, job in lines], schema, f"{work}/in")
        jobs.run_error_bursts(jobs.read_stream(spark, f"{work}/in", spark.createDataFrame([], schema).schema), f"{work}/ck", f"{work}/out")
        found = jobs.read_latest_version(spark, f"{work}/out").orderBy("started_at").collect()
        return [((r.started_at - T0.replace(tzinfo=None)).total_seconds() / 60, r.errors, r.jobs) for r in found]
    # Exactly ten minutes apart is one burst, a microsecond more is two.
    assert bursts(("a", at(0), "ERROR", "j"), ("b", at(10), "ERROR", None), ("c", at(20, 1), "ERROR", "j"), ("d", at(15), "WARN", "j")) == [
        (0, 2, 1), (pytest.approx(20), 1, 1)]
    assert bursts(("e", at(900), "ERROR", "k"), ("a", at(0), "ERROR", "j")) == [(0, 2, 1), (pytest.approx(20), 1, 1), (900, 1, 1)]
    assert bursts(("f", at(15), "ERROR", "k")) == [(0, 4, 2), (900, 1, 1)]


def test_silent_starts_are_reported_once(spark):
    work = work_dir(spark, "test_silent")
    runs = "job_id string, state string, state_start timestamp, listed_at timestamp, cluster_name string, job_name string"
    logs = "job_id string, ts timestamp, received_at timestamp"
    hour, schemas = dt.timedelta(hours=1), [spark.createDataFrame([], s).schema for s in (runs, logs)]

    def advance():
        streams = [jobs.read_stream(spark, f"{work}/{name}", schema) for name, schema in zip(("runs", "logs"), schemas)]
        jobs.run_silent_starts(*streams, f"{work}/ck", f"{work}/out")
        return sorted((r.job_id, r.job_name) for r in jobs.read_silent_starts(spark, f"{work}/out").collect())
    minute = dt.timedelta(seconds=60)
    _drop(spark, [(j, "RUNNING", T0, T0 + k * hour, "c", f"{j}{k}") for j in ("silent", "loud", "late", "slow") for k in (1, 0, 1)]
          + [("old", "RUNNING", T0, T0 + 25 * hour, "c", "x"), ("ended", "DONE", T0, T0, "c", "x")], runs, f"{work}/runs")
    _drop(spark, [("loud", T0 + minute, T0 + hour), ("slow", T0 + minute + dt.timedelta(microseconds=1), T0 + hour), (None, T0, T0)], logs, f"{work}/logs")
    assert advance() == []
    _drop(spark, [("late", T0, T0 + 23 * hour)], logs, f"{work}/logs")
    assert advance() == []
    for name, rows, schema in zip(("runs", "logs"), jobs.closing_rows(spark, *schemas, T0 + 100 * hour), (runs, logs)):
        _drop(spark, [tuple(r) for r in rows.collect()], schema, f"{work}/{name}")
    assert advance() == [("silent", "silent0"), ("slow", "slow0")]
    assert advance() == [("silent", "silent0"), ("slow", "slow0")]


LOG_LINES = ("insert_id string, ts timestamp, received_at timestamp, cluster_name string, job_id string, severity string, "
             "logger string, resource_type string, message string")
LISTED = "job_id string, cluster_name string, job_name string, state string, state_start timestamp, listed_at timestamp"


def _silent_starts(spark, logs, work):
    _drop(spark, [("j", "c", "l", "RUNNING", T0, T0)], LISTED, f"{work}/runs")
    listed = jobs.read_stream(spark, f"{work}/runs", spark.createDataFrame([], LISTED).schema)
    jobs.run_silent_starts(listed, logs, f"{work}/ck", f"{work}/out")


def _on_logs(run):
    return lambda spark, logs, work: run(logs, f"{work}/ck", f"{work}/out")


@pytest.mark.parametrize("run", [
    _silent_starts,
    _on_logs(jobs.run_error_windows),
    _on_logs(jobs.run_error_bursts),
    _on_logs(jobs.run_late_dropping_error_windows),
    _on_logs(lambda logs, *to: jobs.run_tail_search(jobs._distinct_log_lines(logs), *to)),
], ids=["silent_starts", "error_windows", "error_bursts", "late_drops", "tail_search"])
def test_state_is_dealt_over_few_partitions(spark, monkeypatch, run):
    monkeypatch.setattr(jobs, "STATE_PARTITIONS", 2)
    work, before = work_dir(spark, "test_state_partitions"), spark.conf.get("spark.sql.shuffle.partitions")
    _drop(spark, [("i", T0, T0, "c", "j", "ERROR", "x", "spark_job", "m")], LOG_LINES, f"{work}/in")
    run(spark, jobs.read_stream(spark, f"{work}/in", spark.createDataFrame([], LOG_LINES).schema), work)
    assert [n for n in fs.list_names(spark, f"{work}/ck/state/0") if n.isdigit()] == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
