"""Physical plans: broadcast lookups, single scans, pushed filters, no Python in the row path."""

from __future__ import annotations

import pytest

from enrichflow.plans import landing, logs, models, numbers, people, runs, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


@pytest.mark.parametrize("job", [people.people_country_lookup, people.people_country_join,
                                 logs.log_label_enrich, landing.daily_feed_summary,
                                 logs.orphan_log_lines])
def test_small_sides_are_broadcast(spark, sf001, job):
    df = job(spark, sf001, show=0) if job in (people.people_country_lookup,
                                               people.people_country_join) else job(spark, sf001)
    plan = _final_plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [numbers.even_odd_branch_counts, numbers.even_odd_counter_report])
def test_counters_scan_once(spark, sf001, job):
    plan = _final_plan(job(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_search_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(logs.latest_run_log_search(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "job_logs" in line and "FileScan" in line][0]
    assert "EqualTo(cluster_name,etl-main)" in scan
    assert "EqualTo(resource_type,spark_job)" in scan
    assert "GreaterThanOrEqual(ts," in scan and "LessThanOrEqual(ts," in scan


def test_scans_read_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(logs.log_counts_per_run(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "message" not in scan and "logger" not in scan


@pytest.mark.parametrize("job", [
    landing.daily_feed_summary, landing.file_record_stats, landing.landing_dedup,
    landing.payload_text_decode, landing.top_names, logs.log_counts_per_run,
    logs.message_template_counts, logs.latest_runs_log_search_all, logs.run_log_gaps,
    runs.run_durations, runs.latest_run_per_label, numbers.even_odd_counter_report,
    people.persons_per_country, people.unmatched_cities, warehouse.warehouse_name_lookup,
    warehouse.lookup_duplicate_keys, models.log_anomaly_scores])
def test_no_python_in_the_row_path(spark, sf001, job):
    plan = _final_plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_archive_check_reads_only_touched_partitions(spark, sf001):
    from pyspark.sql import functions as F

    from enrichflow.session import work_dir
    root = work_dir(spark, "test_archive_pruning")
    log = spark.read.parquet(f"{sf001}/job_logs.parquet")
    logs.archive_log_lines(log.where(F.col("ts") < F.lit("2026-11-01").cast("timestamp")), root)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        late = log.where(F.col("ts") >= F.lit("2026-12-20").cast("timestamp"))
        logs.archive_log_lines(late, root)
        result = logs.archive_partition_counts(spark, root)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert result.agg(F.sum("lines")).first()[0] == \
        logs.distinct_lines(log.where((F.col("ts") < F.lit("2026-11-01").cast("timestamp"))
                                      | (F.col("ts") >= F.lit("2026-12-20").cast("timestamp")))).count()


@pytest.mark.parametrize("job", [
    lambda s, d: landing.dedup_landed(s.read.parquet(f"{d}/person_records.parquet")),
    landing.payload_text_decode, lambda s, d: logs.distinct_lines(s.read.parquet(f"{d}/job_logs.parquet"))])
def test_payloads_are_sorted_and_shuffled_once(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("Exchange") == 1
    assert plan.count("- Sort [") == 1
