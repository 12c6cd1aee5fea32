"""The archive by job keeps every line once and reads few files for one job."""

from __future__ import annotations

from pyspark.sql import functions as F

from enrichflow.plans.job_archive import archive_by_job, archive_index, job_lines
from enrichflow.plans.logs import distinct_lines
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table


def test_lookups_equal_the_log(spark, odd_dir):
    log, root = read_table(spark, odd_dir, "job_logs"), work_dir(spark, "test_job_archive")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, though the table is small
    try:
        cut = F.lit("2026-11-15").cast("timestamp")
        added = [archive_by_job(part, root) for part in (log.where(F.col("ts") < cut), log, log)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    clean = distinct_lines(log)
    assert sum(added) == clean.count() and added[2] == 0 and min(added[:2]) > 0
    assert archive_index(spark, root).agg(F.sum("lines")).first()[0] == sum(added)
    busiest = clean.where("job_id is not null").groupBy("job_id").count().orderBy(F.desc("count")).limit(3).collect()
    for job in [r.job_id for r in busiest] + ["no such job"]:
        found, files = job_lines(spark, root, job)
        assert sorted(map(str, found.collect())) == sorted(map(str, clean.where(F.col("job_id") == job).select(*found.columns).collect()))
        assert len(found.inputFiles()) == files["files_read"] < files["files"] / 2
    assert archive_by_job(log.where("false"), root) == 0
