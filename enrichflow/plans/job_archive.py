"""An archive of log lines in which all lines of one job lie in few files.

Every run adds one part: its new lines, dealt out by ranges of ``job_id``, and an index of the
least and greatest job and time in each file.  A look-up reads the index and then only files that may
hold the job.  A run looks for lines it already holds only in files whose times overlap its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators.enrich import stored_side
from enrichflow.plans.logs import LOG_COLUMNS, distinct_lines
from enrichflow.sinks import fs

_INDEX = "file string, first_job string, last_job string, first_ts timestamp, last_ts timestamp, lines long"


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived file: where it is, its range of jobs and times, and its lines."""
    parts = [name for name in fs.list_names(spark, root) if name.startswith("part=")]
    if not parts:
        return spark.createDataFrame([], _INDEX).withColumn("path", F.col("file"))
    found = spark.read.schema(_INDEX).parquet(*[f"{root}/{name}/index" for name in parts])
    part = F.regexp_extract("_metadata.file_path", "/(part=[0-9a-f]+)/index/", 1)
    return found.select("*", F.concat(F.lit(f"{root}/"), part, F.lit("/lines/"), "file").alias("path"))


def archive_by_job(lines: DataFrame, root: str) -> int:
    """Add the ``lines`` (columns of a log table) that the archive at ``root`` lacks; returns how many.

    Each ``insert_id`` is kept once; lines without a job are archived too.  The part appears with
    one rename, so an interrupted run adds nothing.  Runs over one archive must follow one another.
    """
    spark = lines.sparkSession
    batch = distinct_lines(lines)
    schema = batch.schema
    times = lines.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    held = archive_index(spark, root).where((F.col("first_ts") <= F.lit(times.last)) & (F.col("last_ts") >= F.lit(times.first)))
    paths = [r.path for r in held.select("path").collect()]
    if paths:
        known = spark.read.schema("insert_id string").parquet(*paths)
        batch = stored_side(batch).join(known, "insert_id", "left_anti")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    # A job with very many lines fills several files.
    batch.repartitionByRange("job_id", "insert_id").sortWithinPartitions("job_id", "ts").write.parquet(f"{staging}/lines")
    written = spark.read.schema(schema).parquet(f"{staging}/lines").groupBy(
        F.regexp_extract("_metadata.file_path", "([^/]*)$", 1).alias("file")).agg(
        F.min("job_id").alias("first_job"), F.max("job_id").alias("last_job"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("lines"))
    written.coalesce(1).write.parquet(f"{staging}/index")
    added = spark.read.parquet(f"{staging}/index").agg(F.sum("lines")).first()[0] or 0
    if added:
        fs.rename(spark, staging, f"{root}/part={uuid.uuid4().hex}")
    return added


def job_lines(spark: SparkSession, root: str, job_id: str) -> tuple[DataFrame, dict[str, int]]:
    """All archived lines of a job, and how many ``files_read`` of all ``files`` that takes."""
    index = archive_index(spark, root)
    files = index.count()
    paths = [r.path for r in index.where((F.col("first_job") <= job_id) & (F.col("last_job") >= job_id)).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c in ('ts', 'received_at') else 'string'}" for c in LOG_COLUMNS)), {
            "files_read": 0, "files": files}
    return spark.read.parquet(*paths).where(F.col("job_id") == job_id).select(*LOG_COLUMNS), {"files_read": len(paths), "files": files}
