"""Job-log analytics (``job_logs``).

A log entry exported twice shares its ``insert_id`` (the copies are
identical), so every count first keeps one row per ``insert_id``.  Each job
selects only the columns it needs before that deduplication, so the shuffle
carries narrow rows; jobs that take a minimum or maximum need no
deduplication at all, because copies cannot change an extreme.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.text import matches_any, message_template
from enrichflow.functions.time import seconds_between, utc_date, utc_hour
from pyspark.sql.window import Window
from enrichflow.operators.asof import asof_join
from enrichflow.operators.enrich import lookup, stored_side
from enrichflow.operators.sketches import approx_distinct
from enrichflow.plans.runs import (CURRENT_RUNS_CTE, LATEST_PER_LABEL_CTE, current_runs,
                                   latest_per_label)
from enrichflow.session import work_dir
from enrichflow.sinks import fs
from enrichflow.sinks.tables import from_partition, to_partition
from enrichflow.sources.tables import read_table

LOG_COLUMNS = ["insert_id", "ts", "received_at", "resource_type", "cluster_name", "job_id",
               "severity", "logger", "message"]
#: Logger patterns of the run log search: application and engine classes.
DEFAULT_LOGGER_PATTERNS = ("com.*", "org.*")
#: Defaults of the run log search: the busiest cluster and label, over December 2026.
DEFAULT_SEARCH_CLUSTER = "etl-main"
DEFAULT_SEARCH_LABEL = "team-halfa-job"
DEFAULT_SEARCH_FROM = datetime(2026, 12, 1, tzinfo=timezone.utc)
DEFAULT_SEARCH_TO = datetime(2026, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
#: A line is late when it reached the logging service more than this many seconds after ts.
LATE_AFTER_SECONDS = 60


def distinct_lines(logs: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """One row per insert_id with ``columns`` (insert_id is always kept).

    Repeats are few, so lines are dealt out by id first and sorted once, after the shuffle.
    """
    cols = ["insert_id", *[c for c in columns if c != "insert_id"]]
    return logs.select(*cols).repartition("insert_id").dropDuplicates(["insert_id"])


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_logs")


def log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop entries exported more than once and write the clean log table; read it back."""
    path = out_dir or work_dir(spark, "log_dedup")
    distinct_lines(_logs(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


LOG_DEDUP_SQL = "SELECT DISTINCT ON (insert_id) * FROM job_logs"


def log_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: line counts by severity and the first and last line times."""
    lines = distinct_lines(_logs(spark, data_dir).where(F.col("job_id").isNotNull()),
                           ["job_id", "severity", "ts"])
    sev = F.col("severity")
    return lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(sev == level.upper()).alias(level) for level in ("debug", "info", "warn", "error")],
        F.count_if(sev.isNull()).alias("no_severity"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


LOG_COUNTS_PER_RUN_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) * FROM job_logs WHERE job_id IS NOT NULL)
SELECT job_id, count(*) AS lines,
       count(*) FILTER (WHERE severity = 'DEBUG') AS debug,
       count(*) FILTER (WHERE severity = 'INFO') AS info,
       count(*) FILTER (WHERE severity = 'WARN') AS warn,
       count(*) FILTER (WHERE severity = 'ERROR') AS error,
       count(*) FILTER (WHERE severity IS NULL) AS no_severity,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM lines GROUP BY job_id
"""


def hourly_logger_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and error lines per UTC hour and emitting class."""
    lines = distinct_lines(_logs(spark, data_dir), ["ts", "logger", "severity"])
    return (lines.groupBy(utc_hour("ts").alias("hour"), "logger")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("severity") == "ERROR").alias("errors")))


HOURLY_LOGGER_VOLUME_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) * FROM job_logs)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, logger,
       count(*) AS lines, count(*) FILTER (WHERE severity = 'ERROR') AS errors
FROM lines GROUP BY ALL
"""


def first_error_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest ERROR line of each job (ties: least insert_id); message kept whole."""
    errors = _logs(spark, data_dir).where((F.col("severity") == "ERROR") & F.col("job_id").isNotNull())
    first = errors.groupBy("job_id").agg(
        F.min(F.struct("ts", "insert_id", "logger", "message")).alias("first"))
    return first.select("job_id", "first.insert_id", "first.ts", "first.logger", "first.message")


FIRST_ERROR_PER_RUN_SQL = """
SELECT job_id, insert_id, ts, logger, message
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts, insert_id) AS rn
      FROM job_logs WHERE severity = 'ERROR' AND job_id IS NOT NULL)
WHERE rn = 1
"""


def orphan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs named by log lines but absent from the job listing, with line counts and time range.

    Lines of listed jobs are removed (anti-join) before deduplication, so only
    orphan lines are shuffled.
    """
    known = read_table(spark, data_dir, "job_runs").select("job_id").distinct()
    lines = (_logs(spark, data_dir).where(F.col("job_id").isNotNull())
             .select("insert_id", "job_id", "ts")
             .join(stored_side(known), "job_id", "left_anti"))
    return (lines.dropDuplicates(["insert_id"]).groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


ORPHAN_LOG_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) * FROM job_logs WHERE job_id IS NOT NULL)
SELECT job_id, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM lines WHERE job_id NOT IN (SELECT job_id FROM job_runs)
GROUP BY job_id
"""


def message_template_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and first time per (logger, message template with digit runs masked as '#')."""
    lines = distinct_lines(_logs(spark, data_dir), ["logger", "message", "ts"])
    return (lines.groupBy("logger", message_template("message").alias("template"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts")))


MESSAGE_TEMPLATE_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) * FROM job_logs)
SELECT logger, regexp_replace(message, '[0-9]+', '#', 'g') AS template,
       count(*) AS lines, min(ts) AS first_ts
FROM lines GROUP BY ALL
"""


def log_delivery_lag(spark: SparkSession, data_dir: str,
                     late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per cluster and UTC day of ts: lines, late lines and the worst delivery delay."""
    lines = distinct_lines(_logs(spark, data_dir), ["cluster_name", "ts", "received_at"])
    lag = seconds_between("received_at", "ts")
    return (lines.withColumn("lag", lag)
            .groupBy("cluster_name", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lag") > late_after).alias("late"),
                 F.max("lag").alias("max_lag_seconds")))


LOG_DELIVERY_LAG_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) *,
                      (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM job_logs)
SELECT cluster_name, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE lag > 60) AS late, max(lag) AS max_lag_seconds
FROM lines GROUP BY ALL
"""


def logger_pattern_filter(spark: SparkSession, data_dir: str,
                          patterns: Sequence[str] = DEFAULT_LOGGER_PATTERNS) -> DataFrame:
    """Lines whose logger any pattern matches anywhere (case-sensitive), filtered before dedup."""
    logs = _logs(spark, data_dir).select("insert_id", "logger")
    return logs.where(matches_any("logger", patterns)).dropDuplicates(["insert_id"])


LOGGER_PATTERN_FILTER_SQL = """
SELECT DISTINCT ON (insert_id) insert_id, logger FROM job_logs
WHERE regexp_matches(logger, 'com.*') OR regexp_matches(logger, 'org.*')
"""


def approx_distinct_jobs_per_cluster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct jobs that logged per cluster and UTC day (HLL sketch per group)."""
    logs = _logs(spark, data_dir).where(F.col("job_id").isNotNull())
    return (logs.groupBy("cluster_name", utc_date("ts").alias("day"))
            .agg(approx_distinct("job_id").alias("jobs")))


APPROX_DISTINCT_JOBS_PER_CLUSTER_DAY_SQL = """
SELECT cluster_name, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT job_id) AS jobs
FROM job_logs WHERE job_id IS NOT NULL GROUP BY ALL
"""


def log_label_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log line with its job's label from the listing; 'UNKNOWN' when the
    job_id is null or not listed, a stored null label kept null."""
    lines = distinct_lines(_logs(spark, data_dir), ["job_id"])
    labels = current_runs(read_table(spark, data_dir, "job_runs")).select("job_id", "job_name")
    return lookup(lines, labels, "job_id", "job_name", default="UNKNOWN", null_safe=False,
                  unique=True)


LOG_LABEL_ENRICH_SQL = f"""
WITH {CURRENT_RUNS_CTE},
lines AS (SELECT DISTINCT ON (insert_id) insert_id, job_id FROM job_logs),
labels AS (SELECT job_id, job_name, true AS hit FROM current_runs)
SELECT l.insert_id, l.job_id, CASE WHEN m.hit THEN m.job_name ELSE 'UNKNOWN' END AS job_name
FROM lines l LEFT JOIN labels m ON l.job_id = m.job_id
"""


def search_lines(logs: DataFrame, lo: datetime, hi: datetime, patterns: Sequence[str],
                 cluster: str | None = None) -> DataFrame:
    """Job lines (``spark_job``) with ``lo <= ts <= hi`` whose logger matches a pattern.

    The cluster, resource type and time bounds reach the Parquet scan as pushed filters.
    """
    cond = ((F.col("resource_type") == "spark_job") & F.col("ts").between(F.lit(lo), F.lit(hi))
            & F.col("job_id").isNotNull())
    if cluster is not None:
        cond = cond & (F.col("cluster_name") == cluster)
    return logs.where(cond).where(matches_any("logger", patterns))


def latest_run_log_search(spark: SparkSession, data_dir: str,
                          cluster: str = DEFAULT_SEARCH_CLUSTER, label: str = DEFAULT_SEARCH_LABEL,
                          lo: datetime = DEFAULT_SEARCH_FROM, hi: datetime = DEFAULT_SEARCH_TO,
                          patterns: Sequence[str] = DEFAULT_LOGGER_PATTERNS) -> DataFrame:
    """Lines of the latest run of (cluster, label) in ``[lo, hi]`` whose logger matches
    any pattern, one per insert_id, oldest first."""
    latest = latest_per_label(current_runs(read_table(spark, data_dir, "job_runs")))
    run = latest.where((F.col("cluster_name") == cluster) & (F.col("job_name") == label))
    lines = search_lines(_logs(spark, data_dir), lo, hi, patterns, cluster)
    # At most one run per (cluster, label): a proven one-row broadcast.
    picked = lines.join(F.broadcast(run.select("job_id", "cluster_name")),
                        ["job_id", "cluster_name"], "left_semi")
    return (picked.select("insert_id", "ts", "message").dropDuplicates(["insert_id"])
            .orderBy("ts", "insert_id"))


LATEST_RUN_LOG_SEARCH_SQL = f"""
WITH {LATEST_PER_LABEL_CTE}
SELECT DISTINCT ON (insert_id) insert_id, ts, message
FROM job_logs l
WHERE l.cluster_name = 'etl-main' AND l.resource_type = 'spark_job'
  AND l.ts BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 23:59:59+00'
  AND (regexp_matches(l.logger, 'com.*') OR regexp_matches(l.logger, 'org.*'))
  AND l.job_id IN (SELECT job_id FROM latest_per_label
                   WHERE cluster_name = 'etl-main' AND job_name = 'team-halfa-job')
ORDER BY ts, insert_id
"""


def latest_runs_log_search_all(spark: SparkSession, data_dir: str,
                               lo: datetime = DEFAULT_SEARCH_FROM, hi: datetime = DEFAULT_SEARCH_TO,
                               patterns: Sequence[str] = DEFAULT_LOGGER_PATTERNS) -> DataFrame:
    """The run log search for every (cluster, label) at once, tagged with the pair and job."""
    latest = latest_per_label(current_runs(read_table(spark, data_dir, "job_runs")))
    runs = stored_side(latest.select("job_id", "cluster_name", "job_name"))
    lines = search_lines(_logs(spark, data_dir), lo, hi, patterns)
    tagged = lines.join(runs, ["job_id", "cluster_name"], "inner")
    return (tagged.select("cluster_name", "job_name", "job_id", "insert_id", "ts", "message")
            .dropDuplicates(["insert_id"]))


LATEST_RUNS_LOG_SEARCH_ALL_SQL = f"""
WITH {LATEST_PER_LABEL_CTE}
SELECT DISTINCT ON (l.insert_id) p.cluster_name, p.job_name, p.job_id, l.insert_id, l.ts, l.message
FROM job_logs l JOIN latest_per_label p ON l.job_id = p.job_id AND l.cluster_name = p.cluster_name
WHERE l.resource_type = 'spark_job'
  AND l.ts BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 23:59:59+00'
  AND (regexp_matches(l.logger, 'com.*') OR regexp_matches(l.logger, 'org.*'))
"""


ARCHIVE_SCHEMA = ("insert_id string, ts timestamp, received_at timestamp, resource_type string, "
                  "cluster_name string, job_id string, severity string, logger string, "
                  "message string, day date")


def archive_log_lines(lines: DataFrame, archive_root: str) -> None:
    """Append log lines to an archive partitioned by (cluster_name, UTC day of ts),
    skipping insert_ids already archived; a rerun adds nothing.

    The check reads only the archive partitions this batch touches: the batch's
    (cluster, day) pairs - one row per partition, a bounded list - become
    partition filters on the archive scan.
    """
    spark = lines.sparkSession
    # An empty cluster name would come back as null from the folder that is named after it.
    lines = lines.withColumn("cluster_name", to_partition(F.col("cluster_name")))
    batch = distinct_lines(lines).withColumn("day", utc_date("ts"))
    schema = batch.schema
    if fs.exists(spark, archive_root):
        touched = lines.select("cluster_name", utc_date("ts").alias("day")).distinct().collect()
        archived = spark.read.schema(schema).parquet(archive_root).select(
            "cluster_name", "day", "insert_id")
        archived = archived.where(
            F.col("cluster_name").isin(sorted({r.cluster_name for r in touched}))
            & F.col("day").isin(sorted({r.day for r in touched})))
        batch = batch.join(archived, ["cluster_name", "day", "insert_id"], "left_anti")
    # Group rows by partition before writing so each partition gets a few files, not
    # one per task; adaptive execution splits a partition that holds too many rows.
    batch = batch.hint("rebalance", "cluster_name", "day")
    batch.write.mode("append").partitionBy("cluster_name", "day").parquet(archive_root)


def archive_partition_counts(spark: SparkSession, archive_root: str) -> DataFrame:
    """Lines stored per (cluster_name, day) partition of the log archive."""
    stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_root)
    return stored.groupBy(from_partition(F.col("cluster_name")).alias("cluster_name"), "day").agg(F.count(F.lit(1)).alias("lines"))


def log_archive_by_day(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive the whole log into day partitions (a rerun over the same lines adds nothing);
    return the lines stored per partition."""
    root = archive_root or work_dir(spark, "log_archive_by_day")
    archive_log_lines(_logs(spark, data_dir), root)
    return archive_partition_counts(spark, root)


LOG_ARCHIVE_BY_DAY_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) * FROM job_logs)
SELECT cluster_name, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS lines
FROM lines GROUP BY ALL
"""


def run_log_gaps(spark: SparkSession, data_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Per job: distinct log lines, first and last line, and the longest silence between
    two consecutive lines (null for a single line).

    Consecutive-line gaps are found inside (job, time bucket) groups of
    ``bucket_seconds``; the gaps across bucket boundaries then come from one row
    per (job, bucket).  No job's lines are sorted in one task however many it
    has: a group is at most one bucket of one job.
    """
    bucket_micros = bucket_seconds * 1_000_000
    lines = distinct_lines(_logs(spark, data_dir).where(F.col("job_id").isNotNull()),
                           ["job_id", "ts"])
    lines = lines.withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_micros)))
    within = Window.partitionBy("job_id", "bucket").orderBy("ts")
    gaps = lines.withColumn("gap", seconds_between("ts", F.lag("ts").over(within)))
    buckets = gaps.groupBy("job_id", "bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max("gap").alias("gap"))
    across = Window.partitionBy("job_id").orderBy("bucket")
    buckets = buckets.withColumn("gap", F.greatest(
        F.col("gap"), seconds_between("first_ts", F.lag("last_ts").over(across))))
    return buckets.groupBy("job_id").agg(
        F.sum("lines").cast("long").alias("lines"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.max("gap").alias("max_gap_seconds"))


RUN_LOG_GAPS_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) job_id, ts FROM job_logs WHERE job_id IS NOT NULL),
gaps AS (SELECT job_id, ts,
                (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY job_id ORDER BY ts))) / 1e6 AS gap
         FROM lines)
SELECT job_id, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts, max(gap) AS max_gap_seconds
FROM gaps GROUP BY job_id
"""


def logger_errors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job label (from the listing's current state, 'UNKNOWN' when the job is not listed
    or the line has no job) and emitting class: distinct lines, ERROR lines and their share.

    Shows which classes produce a label's errors.  Lines are counted per
    (job_id, logger) first, so the label lookup joins one row per job and class.
    """
    lines = distinct_lines(_logs(spark, data_dir), ["job_id", "logger", "severity"])
    per_job = lines.groupBy("job_id", "logger").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("severity") == "ERROR").alias("errors"))
    labels = current_runs(read_table(spark, data_dir, "job_runs")).select("job_id", "job_name")
    labelled = lookup(per_job, labels, "job_id", "job_name", default="UNKNOWN", null_safe=False,
                      unique=True)
    totals = labelled.groupBy("job_name", "logger").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("errors").cast("long").alias("errors"))
    return totals.withColumn("error_share", F.col("errors") / F.col("lines"))


LOGGER_ERRORS_BY_LABEL_SQL = f"""
WITH {CURRENT_RUNS_CTE},
lines AS (SELECT DISTINCT ON (insert_id) insert_id, job_id, logger, severity FROM job_logs),
labels AS (SELECT job_id, job_name, true AS hit FROM current_runs),
labelled AS (
  SELECT CASE WHEN m.hit THEN m.job_name ELSE 'UNKNOWN' END AS job_name, l.logger, l.severity
  FROM lines l LEFT JOIN labels m ON l.job_id = m.job_id)
SELECT job_name, logger, count(*) AS lines, count(*) FILTER (WHERE severity = 'ERROR') AS errors,
       count(*) FILTER (WHERE severity = 'ERROR') / count(*) AS error_share
FROM labelled GROUP BY ALL
"""


def log_lines_with_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log line with the state its job was in at that time, null if none is known.

    A state counts from its very start; of states that start together, the last listed one.
    """
    states = read_table(spark, data_dir, "job_runs").select("job_id", "state_start", "state", "listed_at")
    lines = distinct_lines(_logs(spark, data_dir), ["ts", "job_id"])
    found = asof_join(lines, states, ["job_id"], "ts", "state_start", order=["listed_at"])
    return found.select("insert_id", "ts", "job_id", "state", "state_start")


LOG_LINES_WITH_RUN_STATE_SQL = """
WITH lines AS (SELECT DISTINCT ON (insert_id) insert_id, ts, job_id FROM job_logs),
states AS (SELECT job_id, state_start, arg_max(state, listed_at) AS state FROM job_runs GROUP BY ALL)
SELECT l.insert_id, l.ts, l.job_id, s.state, s.state_start
FROM lines l ASOF LEFT JOIN states s ON l.job_id = s.job_id AND l.ts >= s.state_start
"""
