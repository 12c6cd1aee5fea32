"""Job-run listings (``job_runs``): current state, durations, failures and latest runs.

A listing snapshot is one row per job and state seen; a job's current status
is its row with the greatest ``listed_at``.  Every reduction here is an
aggregation per key (``max`` of a struct), which Spark combines map-side, so a
cluster holding 40% of all jobs does not become one oversized task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrichflow.functions.time import seconds_between, utc_date
from enrichflow.operators.enrich import stored_side
from enrichflow.operators.latest import keep_latest
from enrichflow.operators.sketches import approx_quantiles
from enrichflow.session import work_dir
from enrichflow.sinks.state import merge_latest, state_changes
from enrichflow.sources.tables import read_table

RUN_COLUMNS = ["job_id", "cluster_name", "job_name", "main_class", "state", "state_start",
               "listed_at"]
FINAL_STATES = ["DONE", "ERROR", "CANCELLED"]
#: Default cut-off for stalled runs: the start of the last day of the activity span.
DEFAULT_STALL_CUTOFF = datetime(2026, 12, 31, tzinfo=timezone.utc)


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per job_id: its row with the greatest listed_at."""
    return keep_latest(runs, ["job_id"], ["listed_at"], RUN_COLUMNS[1:]).select(*RUN_COLUMNS)


def run_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status of every job from repeated listing snapshots."""
    return current_runs(read_table(spark, data_dir, "job_runs"))


CURRENT_RUNS_CTE = """
current_runs AS (
  SELECT job_id, cluster_name, job_name, main_class, state, state_start, listed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_at DESC) AS rn
        FROM job_runs)
  WHERE rn = 1)
"""

RUN_CURRENT_STATE_SQL = f"WITH {CURRENT_RUNS_CTE} SELECT * FROM current_runs"


def merge_run_snapshots(snapshots: DataFrame, state_root: str) -> DataFrame:
    """Upsert listing snapshots into the current-state table at ``state_root`` by job_id;
    a stored row is replaced only by one with a greater listed_at.  Returns the new state."""
    return merge_latest(snapshots.select(*RUN_COLUMNS), state_root, ["job_id"], ["listed_at"])


def run_state_merge(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge the whole listing into a current-state table, then again (a no-op)."""
    root = state_root or work_dir(spark, "run_state_merge")
    listing = read_table(spark, data_dir, "job_runs")
    merge_run_snapshots(listing, root)
    return merge_run_snapshots(listing, root)


RUN_STATE_MERGE_SQL = RUN_CURRENT_STATE_SQL


def durations(runs: DataFrame) -> DataFrame:
    """Per finished job: final state, submit/start/end times, queue and run seconds.

    The final row is the DONE/ERROR/CANCELLED row with the greatest listed_at;
    submitted_at and started_at come from the PENDING and RUNNING rows (null if
    the listing missed them).  One aggregation over the job's rows.
    """
    state = F.col("state")
    final = F.max(F.when(state.isin(FINAL_STATES),
                         F.struct("listed_at", "state", "state_start", "cluster_name", "job_name")))
    pending = F.max(F.when(state == "PENDING", F.struct("listed_at", "state_start")))
    running = F.max(F.when(state == "RUNNING", F.struct("listed_at", "state_start")))
    per_job = (runs.groupBy("job_id")
               .agg(final.alias("final"), pending.alias("pending"), running.alias("running"))
               .where(F.col("final").isNotNull()))
    return per_job.select(
        "job_id",
        F.col("final.cluster_name").alias("cluster_name"),
        F.col("final.job_name").alias("job_name"),
        F.col("final.state").alias("final_state"),
        F.col("pending.state_start").alias("submitted_at"),
        F.col("running.state_start").alias("started_at"),
        F.col("final.state_start").alias("ended_at"),
    ).select("*",
             seconds_between("started_at", "submitted_at").alias("queue_seconds"),
             seconds_between("ended_at", "started_at").alias("run_seconds"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue time and run time of each finished job from its state history."""
    return durations(read_table(spark, data_dir, "job_runs"))


DURATIONS_CTE = """
finals AS (
  SELECT job_id, cluster_name, job_name, state AS final_state, state_start AS ended_at
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_at DESC) AS rn
        FROM job_runs WHERE state IN ('DONE', 'ERROR', 'CANCELLED'))
  WHERE rn = 1),
pendings AS (SELECT job_id, arg_max(state_start, listed_at) AS submitted_at
             FROM job_runs WHERE state = 'PENDING' GROUP BY job_id),
runnings AS (SELECT job_id, arg_max(state_start, listed_at) AS started_at
             FROM job_runs WHERE state = 'RUNNING' GROUP BY job_id),
durations AS (
  SELECT f.job_id, f.cluster_name, f.job_name, f.final_state, p.submitted_at, r.started_at,
         f.ended_at,
         (epoch_us(r.started_at) - epoch_us(p.submitted_at)) / 1e6 AS queue_seconds,
         (epoch_us(f.ended_at) - epoch_us(r.started_at)) / 1e6 AS run_seconds
  FROM finals f LEFT JOIN pendings p ON f.job_id = p.job_id
  LEFT JOIN runnings r ON f.job_id = r.job_id)
"""

RUN_DURATIONS_SQL = f"WITH {DURATIONS_CTE} SELECT * FROM durations"


def failed_runs_by_label_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster, job label and UTC day of the final state: ended, failed and cancelled jobs."""
    d = durations(read_table(spark, data_dir, "job_runs"))
    return (d.groupBy("cluster_name", "job_name", utc_date("ended_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"),
                 F.count_if(F.col("final_state") == "ERROR").alias("errors"),
                 F.count_if(F.col("final_state") == "CANCELLED").alias("cancelled")))


FAILED_RUNS_BY_LABEL_DAY_SQL = f"""
WITH {DURATIONS_CTE}
SELECT cluster_name, job_name, CAST(timezone('UTC', ended_at) AS DATE) AS day,
       count(*) AS ended,
       count(*) FILTER (WHERE final_state = 'ERROR') AS errors,
       count(*) FILTER (WHERE final_state = 'CANCELLED') AS cancelled
FROM durations GROUP BY ALL
"""


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str,
                                  quantiles: tuple[float, float, float] = (0.5, 0.9, 0.99)
                                  ) -> DataFrame:
    """Approximate median, 90th and 99th percentile run time of DONE jobs per label."""
    d = durations(read_table(spark, data_dir, "job_runs"))
    done = d.where((F.col("final_state") == "DONE") & F.col("run_seconds").isNotNull()
                   & F.col("job_name").isNotNull())
    q = (done.groupBy("job_name")
         .agg(F.count(F.lit(1)).alias("jobs"), approx_quantiles("run_seconds", quantiles).alias("q")))
    return q.select("job_name", "jobs", *[F.col("q")[i].alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])])


APPROX_RUN_DURATION_QUANTILES_SQL = f"""
WITH {DURATIONS_CTE},
ranked AS (
  SELECT job_name, run_seconds,
         row_number() OVER (PARTITION BY job_name ORDER BY run_seconds) AS r,
         count(*) OVER (PARTITION BY job_name) AS n
  FROM durations
  WHERE final_state = 'DONE' AND run_seconds IS NOT NULL AND job_name IS NOT NULL)
SELECT job_name, max(n) AS jobs,
       max(run_seconds) FILTER (WHERE r = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS p50,
       max(run_seconds) FILTER (WHERE r = greatest(1, CAST(ceil(0.9 * n) AS BIGINT))) AS p90,
       max(run_seconds) FILTER (WHERE r = greatest(1, CAST(ceil(0.99 * n) AS BIGINT))) AS p99
FROM ranked GROUP BY job_name
"""


def latest_per_label(current: DataFrame) -> DataFrame:
    """Per (cluster_name, job_name), labels not null: the job whose current state_start
    is greatest (ties go to the greatest job_id)."""
    labelled = current.where(F.col("job_name").isNotNull())
    latest = keep_latest(labelled, ["cluster_name", "job_name"], ["state_start", "job_id"],
                         ["job_id", "state", "state_start"])
    return latest.select("cluster_name", "job_name", "job_id", "state", "state_start")


def latest_run_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent job run for each cluster and job label."""
    return latest_per_label(current_runs(read_table(spark, data_dir, "job_runs")))


LATEST_PER_LABEL_CTE = CURRENT_RUNS_CTE + """,
latest_per_label AS (
  SELECT cluster_name, job_name, job_id, state, state_start
  FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name, job_name
                                     ORDER BY state_start DESC, job_id DESC) AS rn
        FROM current_runs WHERE job_name IS NOT NULL)
  WHERE rn = 1)
"""

LATEST_RUN_PER_LABEL_SQL = f"WITH {LATEST_PER_LABEL_CTE} SELECT * FROM latest_per_label"


def stalled_runs(spark: SparkSession, data_dir: str,
                 cutoff: datetime = DEFAULT_STALL_CUTOFF) -> DataFrame:
    """Jobs currently PENDING or RUNNING with no log line at or after ``cutoff``.

    Only the candidate jobs' log lines are aggregated: the logs are first
    semi-joined to the (small) set of unfinished jobs.
    """
    current = current_runs(read_table(spark, data_dir, "job_runs"))
    # The unfinished jobs are used three times (size check, log filter, result), so
    # they are computed once and kept in the checkpoint folder.
    open_jobs = (current.where(F.col("state").isin("PENDING", "RUNNING"))
                 .select("job_id", "cluster_name", "job_name", "state").checkpoint(eager=True))
    logs = read_table(spark, data_dir, "job_logs").select("job_id", "ts")
    candidate_lines = logs.join(stored_side(open_jobs.select("job_id")), "job_id", "left_semi")
    last = candidate_lines.groupBy("job_id").agg(F.max("ts").alias("last_log_ts"))
    joined = open_jobs.join(last, "job_id", "left")
    return joined.where(F.col("last_log_ts").isNull() | (F.col("last_log_ts") < F.lit(cutoff)))


STALLED_RUNS_SQL = f"""
WITH {CURRENT_RUNS_CTE},
last_lines AS (SELECT job_id, max(ts) AS last_log_ts FROM job_logs
               WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT c.job_id, c.cluster_name, c.job_name, c.state, l.last_log_ts
FROM current_runs c LEFT JOIN last_lines l ON c.job_id = l.job_id
WHERE c.state IN ('PENDING', 'RUNNING')
  AND (l.last_log_ts IS NULL OR l.last_log_ts < TIMESTAMPTZ '2026-12-31 00:00:00+00')
"""


def outages(runs: DataFrame) -> DataFrame:
    """Per (cluster, label), each unbroken series of failed jobs and when a run next succeeded.

    A job's series is the number of successes before it.  Successes are counted within an
    hour first and then over hours, so that no task sorts all jobs of a label.
    """
    label = ["cluster_name", "job_name"]
    ended = (durations(runs).where(F.col("final_state").isin("ERROR", "DONE") & F.col("job_name").isNotNull())
             .select("job_id", *label, "ended_at", (F.col("final_state") == "DONE").alias("done"),
                     F.floor(F.unix_micros("ended_at") / F.lit(3_600_000_000)).alias("hour")))
    hours = ended.groupBy(*label, "hour").agg(F.count_if("done").alias("dones"))
    before = Window.partitionBy(*label).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.struct(*label, "hour").alias("slot"), F.coalesce(F.sum("dones").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*label, "hour").orderBy("ended_at", "job_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ended.withColumn("own", F.coalesce(F.sum(F.col("done").cast("long")).over(within), F.lit(0)))
              .join(hours, F.struct(*label, "hour").eqNullSafe(F.col("slot")))
              .withColumn("series", F.col("earlier") + F.col("own")))
    failed = F.when(~F.col("done"), F.struct("ended_at", "job_id"))
    found = placed.groupBy(*label, "series").agg(
        F.min(failed).alias("first"), F.count_if(~F.col("done")).alias("failures"),
        F.max(F.when(F.col("done"), F.col("ended_at"))).alias("recovered_at"))
    return found.where("failures > 0").select(
        F.col("first.job_id").alias("first_job_id"), *label, F.col("first.ended_at").alias("failed_since"),
        "failures", "recovered_at", seconds_between("recovered_at", "first.ended_at").alias("outage_seconds"))


def label_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of every job label: how many runs failed in a row and how long until one succeeded."""
    return outages(read_table(spark, data_dir, "job_runs"))


LABEL_OUTAGES_SQL = f"""
WITH {DURATIONS_CTE},
placed AS (
  SELECT *, coalesce(count(*) FILTER (WHERE final_state = 'DONE') OVER (
           PARTITION BY cluster_name, job_name ORDER BY ended_at, job_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS series
  FROM durations WHERE final_state IN ('ERROR', 'DONE') AND job_name IS NOT NULL),
outages AS (
  SELECT cluster_name, job_name, count(*) FILTER (WHERE final_state = 'ERROR') AS failures,
         min((ended_at, job_id)) FILTER (WHERE final_state = 'ERROR') AS first,
         max(ended_at) FILTER (WHERE final_state = 'DONE') AS recovered_at
  FROM placed GROUP BY cluster_name, job_name, series)
SELECT first[2] AS first_job_id, cluster_name, job_name, first[1] AS failed_since, failures, recovered_at,
       (epoch_us(recovered_at) - epoch_us(first[1])) / 1e6 AS outage_seconds
FROM outages WHERE failures > 0
"""

HOUR_MICROS = 3_600_000_000


def active_spans(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """``(job_id, cluster_name, start, end)`` in microseconds of every job that ran.

    A job starts when it was first seen running, else with its first log line, and one that
    never ended lasts until the last listing.
    """
    last = runs.agg(F.max(F.unix_micros("listed_at"))).first()[0]
    started = runs.groupBy("job_id").agg(
        F.min(F.when(F.col("state") == "RUNNING", F.unix_micros("state_start"))).alias("running"))
    logged = logs.where("job_id is not null").groupBy("job_id").agg(F.min(F.unix_micros("ts")).alias("logged"))
    ended = durations(runs).select("job_id", F.unix_micros("ended_at").alias("ended"))
    return (current_runs(runs).select("job_id", "cluster_name").join(started, "job_id")
            .join(logged, "job_id", "left").join(ended, "job_id", "left")
            .select("job_id", "cluster_name", F.coalesce("running", "logged").alias("start"),
                    F.coalesce("ended", F.lit(last)).alias("end"))
            .where("start < end"))


def hourly_load(spans: DataFrame) -> DataFrame:
    """Per cluster and UTC hour: jobs active in it, the most at one moment, and their seconds in it.

    Starts and ends are summed per moment before they are put in order, so a busy hour sorts
    moments, not jobs.
    """
    hours = spans.select("cluster_name", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / HOUR_MICROS), F.floor((F.col("end") - 1) / HOUR_MICROS))).alias("hour"))
    parts = hours.select("cluster_name", "hour", F.greatest("start", F.col("hour") * HOUR_MICROS).alias("start"),
                         F.least("end", (F.col("hour") + 1) * HOUR_MICROS).alias("end"))
    steps = parts.select("cluster_name", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), (F.col("end") - F.col("start")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("busy")))).alias("e"))
    moments = steps.groupBy("cluster_name", "hour", "e.at").agg(
        F.sum("e.step").alias("step"), F.count_if(F.col("e.step") > 0).alias("jobs"), F.sum("e.busy").alias("busy"))
    active = F.sum("step").over(Window.partitionBy("cluster_name", "hour").orderBy("at"))
    return (moments.withColumn("active", active).groupBy("cluster_name", "hour")
            .agg(F.sum("jobs").alias("jobs"), F.max("active").alias("peak"), (F.sum("busy") / 1e6).alias("busy_seconds"))
            .withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR_MICROS)))


def cluster_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many jobs each cluster ran per hour, how many at once and for how long, to size clusters."""
    return hourly_load(active_spans(read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "job_logs")))


CLUSTER_LOAD_BY_HOUR_SQL = f"""
WITH {CURRENT_RUNS_CTE}, {DURATIONS_CTE},
spans AS (
  SELECT c.job_id, c.cluster_name,
         coalesce((SELECT min(state_start) FROM job_runs r WHERE r.job_id = c.job_id AND r.state = 'RUNNING'),
                  (SELECT min(ts) FROM job_logs l WHERE l.job_id = c.job_id)) AS a,
         coalesce(d.ended_at, (SELECT max(listed_at) FROM job_runs)) AS b
  FROM current_runs c LEFT JOIN durations d ON c.job_id = d.job_id),
hours AS (
  SELECT cluster_name, h AS hour, greatest(epoch_us(a), h * 3600000000) AS a, least(epoch_us(b), (h + 1) * 3600000000) AS b
  FROM (SELECT *, unnest(range(epoch_us(a) // 3600000000, (epoch_us(b) - 1) // 3600000000 + 1)) AS h FROM spans WHERE a < b)),
events AS (SELECT cluster_name, hour, a AS t, 1 AS step FROM hours UNION ALL SELECT cluster_name, hour, b, -1 FROM hours),
peaks AS (
  SELECT cluster_name, hour, max(active) AS peak
  FROM (SELECT *, sum(step) OVER (PARTITION BY cluster_name, hour ORDER BY t, step ROWS UNBOUNDED PRECEDING) AS active FROM events)
  GROUP BY ALL)
SELECT h.cluster_name, make_timestamptz(h.hour * 3600000000) AS hour, count(*) AS jobs, CAST(max(p.peak) AS BIGINT) AS peak,
       CAST(sum(b - a) AS DOUBLE) / 1e6 AS busy_seconds
FROM hours h JOIN peaks p ON h.cluster_name IS NOT DISTINCT FROM p.cluster_name AND h.hour = p.hour GROUP BY h.cluster_name, h.hour
"""


def run_changes(spark: SparkSession, state_root: str, old: int, new: int) -> DataFrame:
    """What happened to jobs between two versions of their stored state: inserted and updated
    ones with their ``old_state``, read from the changed parts of the table only."""
    found = state_changes(spark, state_root, ["job_id"], old, new)
    return found.select("job_id", "change", F.col("before.state").alias("old_state"), *RUN_COLUMNS[1:])


def run_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job label, the share of runs that last longer than each time at which any ended.

    Runs that have not ended count as running until the last listing, and leave the estimate
    after that (the product-limit estimate), so long runs still going do not bend it.  A label's rows are reduced
    to one per whole second before they are put in order.
    """
    listing = read_table(spark, data_dir, "job_runs")
    started = listing.where("state = 'RUNNING'").groupBy("job_id").agg(F.min("state_start").alias("start"))
    labels = current_runs(listing).where("job_name is not null").select("job_id", "job_name")
    last = listing.agg(F.max("listed_at")).first()[0]
    runs = started.join(labels, "job_id").join(durations(listing).select("job_id", "ended_at"), "job_id", "left")
    micros = F.unix_micros(F.coalesce("ended_at", F.lit(last).cast("timestamp"))) - F.unix_micros("start")
    times = runs.where(micros >= 0).groupBy("job_name", F.floor(micros / 1_000_000).alias("seconds")).agg(
        F.count(F.lit(1)).alias("runs"), F.count("ended_at").alias("ended"))
    order = Window.partitionBy("job_name").orderBy("seconds")
    at_risk = times.withColumn("at_risk", F.sum("runs").over(order.rowsBetween(0, Window.unboundedFollowing))).where("ended > 0")
    return at_risk.select("job_name", "seconds", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(order).alias("survival"))


RUN_TIME_SURVIVAL_SQL = f"""
WITH {CURRENT_RUNS_CTE}, {DURATIONS_CTE},
runs AS (
  SELECT c.job_name, d.ended_at,
         epoch_us(coalesce(d.ended_at, (SELECT max(listed_at) FROM job_runs))) - epoch_us(s.start) AS micros
  FROM (SELECT job_id, min(state_start) AS start FROM job_runs WHERE state = 'RUNNING' GROUP BY 1) s
  JOIN current_runs c ON s.job_id = c.job_id LEFT JOIN durations d ON s.job_id = d.job_id WHERE c.job_name IS NOT NULL),
times AS (SELECT job_name, micros // 1000000 AS seconds, count(*) AS runs, count(ended_at) AS ended FROM runs WHERE micros >= 0 GROUP BY ALL),
risks AS (SELECT *, sum(runs) OVER (PARTITION BY job_name ORDER BY seconds DESC)::BIGINT AS at_risk FROM times)
SELECT job_name, seconds, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY job_name ORDER BY seconds) AS survival
FROM risks WHERE ended > 0
"""
