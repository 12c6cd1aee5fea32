"""Jobs whose results are approximate or learned, checked against exact computations."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from enrichflow.plans import daily_names, landing, logs, models, runs
from enrichflow.session import work_dir
from tests.compare import duckdb_rows


def _close(estimate: int, exact: int) -> bool:
    if exact < 10:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_name_estimates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, exact = duckdb_rows(data_dir, landing.APPROX_DISTINCT_NAMES_PER_DAY_SQL)
    exact = dict(exact)
    got = {r.day: r.names for r in landing.approx_distinct_names_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[d], exact[d]) for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_job_estimates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, exact = duckdb_rows(data_dir, logs.APPROX_DISTINCT_JOBS_PER_CLUSTER_DAY_SQL)
    exact = {(c, d): n for c, d, n in exact}
    got = {(r.cluster_name, r.day): r.jobs
           for r in logs.approx_distinct_jobs_per_cluster_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_duration_quantile_ranks(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    done = (runs.run_durations(spark, data_dir)
            .where((F.col("final_state") == "DONE") & F.col("run_seconds").isNotNull()
                   & F.col("job_name").isNotNull()))
    values = {}
    for r in done.collect():
        values.setdefault(r.job_name, []).append(r.run_seconds)
    result = runs.approx_run_duration_quantiles(spark, data_dir).collect()
    assert {r.job_name for r in result} == set(values)
    for r in result:
        xs = sorted(values[r.job_name])
        n = len(xs)
        assert r.jobs == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sample_size_and_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sample = landing.sampled_record_preview(spark, data_dir)
    n = landing._feed_records(spark, data_dir, []).count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.select("file_path", "file_row").distinct().count() == k
    feed = landing.feed_only(landing._records(spark, data_dir)).select(
        "file_path", "file_row", "name", "body")
    assert sample.join(feed, ["file_path", "file_row"], "left_anti").count() == 0


def test_failure_classifier_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = models.run_failure_classifier(spark, data_dir)
    labels = models.labelled_jobs(spark.read.parquet(f"{data_dir}/job_runs.parquet"))
    joined = scored.join(labels.select("job_id", "label"), "job_id")
    assert scored.count() == labels.count() == joined.count()
    assert joined.where((F.col("p_error") < 0) | (F.col("p_error") > 1)).count() == 0
    held = joined.where(models.is_held_out(F.col("job_id")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_error", labelCol="label").evaluate(held)
    assert auc >= 0.8


def test_anomaly_scores_one_row_per_logging_job(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = models.log_anomaly_scores(spark, data_dir)
    jobs = spark.read.parquet(f"{data_dir}/job_logs.parquet").where("job_id is not null") \
        .select("job_id").distinct().count()
    assert scores.count() == jobs
    assert scores.where(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_delay_quantiles(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    feed = landing.distinct_records(landing.feed_only(landing._records(spark, data_dir)))
    files = {}
    for r in feed.select("file_path", "written_at", "landed_at").distinct().collect():
        files[r.file_path] = (r.landed_at.date(), (r.landed_at - r.written_at).total_seconds())
    records = {r.file_path: r["count"] for r in feed.groupBy("file_path").count().collect()}
    result = landing.landing_delay_by_day(spark, data_dir).collect()
    days = {}
    for path, (day, delay) in files.items():
        days.setdefault(day, []).append((delay, records[path]))
    assert {r.day for r in result} == set(days)
    for r in result:
        delays = sorted(d for d, _ in days[r.day])
        n = len(delays)
        assert r.files == n and r.records == sum(c for _, c in days[r.day])
        assert r.late_files == sum(1 for d in delays if d > 3600)
        for q, v in ((0.5, r.p50_delay_seconds), (0.95, r.p95_delay_seconds)):
            ranks = [i + 1 for i, x in enumerate(delays) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_anomaly_scores_rank_failed_runs_as_unusual(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = models.log_anomaly_scores(spark, data_dir)
    labels = models.labelled_jobs(spark.read.parquet(f"{data_dir}/job_runs.parquet"))
    joined = scores.join(labels.select("job_id", "label"), "job_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="anomaly_score",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_volume_gaps_against_python(spark, data_root, folder):
    import datetime as dt
    data_dir = f"{data_root}/{folder}"
    feed = landing.distinct_records(landing.feed_only(landing._records(spark, data_dir)))
    per_day, files = {}, {}
    for r in feed.select("file_path", "landed_at").collect():
        day = r.landed_at.date()
        per_day[day] = per_day.get(day, 0) + 1
        files.setdefault(day, set()).add(r.file_path)
    first, last = min(per_day), max(per_day)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    result = {r.day: r for r in landing.landing_volume_gaps(spark, data_dir).collect()}
    assert sorted(result) == days
    for i, day in enumerate(days):
        r = result[day]
        assert r.records == per_day.get(day, 0) and r.files == len(files.get(day, ()))
        history = [per_day.get(d, 0) for d in days[max(0, i - 7):i]]
        if not history:
            assert r.trailing_median is None
            continue
        # The approximate median is an element of the window within one rank of the middle.
        ranked = sorted(history)
        middle = max(1, -(-len(ranked) // 2))
        ranks = [k + 1 for k, x in enumerate(ranked) if x == r.trailing_median]
        assert ranks and min(abs(k - middle) for k in ranks) <= 1
        expect_gap = r.records == 0 or r.records < 0.5 * r.trailing_median
        assert r.gap == expect_gap


def test_empty_strings_count_as_a_value(spark):
    from enrichflow.operators.sketches import approx_distinct
    df = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert df.agg(approx_distinct("s")).first()[0] == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_in_ranges_of_days(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(day, days): n for day, days, n in duckdb_rows(data_dir, daily_names.NAMES_LANDED_IN_RANGE_SQL)[1]}
    got = {(r.last_day, r.days): r.names for r in daily_names.names_landed_in_range(spark, data_dir).collect()}
    assert set(got) == set(exact) and all(_close(got[k], exact[k]) for k in exact)


def test_daily_names_stored_in_parts_and_twice(spark):
    root = work_dir(spark, "test_daily_names")
    days = [datetime(2026, 10, d, 23, tzinfo=timezone.utc) for d in (1, 2, 9)]
    rows = [("a", days[0]), ("b", days[0]), (None, days[1]), ("", days[1]), ("a", days[2])]
    for part in (rows[:1], rows, rows[1:]):
        daily_names.store_daily_names(spark.createDataFrame(part, "name string, landed_at timestamp"), root)
    got = {(r.last_day.day, r.days): r.names for r in daily_names.names_landed(spark, root, lengths=(1, 8)).collect()}
    assert got == {(1, 1): 2, (2, 1): 1, (9, 1): 1, (1, 8): 2, (2, 8): 3, (9, 8): 2}
