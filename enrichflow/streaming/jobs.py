"""Streaming jobs.

Every job reads files as they arrive in a folder (``readStream``), keeps its
progress and state in ``checkpoint`` and writes through a sink that tolerates a
replayed micro-batch: Spark's file sink, or a ``foreachBatch`` writer keyed by
the batch id.  ``available_now=True`` processes everything present and stops,
which suits scheduled runs; otherwise the query keeps running and the caller
owns it.  An output folder belongs to one checkpoint; a second one is refused.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from enrichflow.functions.paths import FEED_FILE_GLOB
from enrichflow.functions.text import matches_any
from enrichflow.operators.enrich import stored_side
from enrichflow.plans.ingest import LOADED_COLUMNS, enrich_records, with_file_position
from enrichflow.plans.landing import dedup_landed
from enrichflow.plans.logs import DEFAULT_LOGGER_PATTERNS
from enrichflow.plans.numbers import parity_branches
from enrichflow.plans.runs import current_runs, latest_per_label
from enrichflow.plans.warehouse import name_lookup
from enrichflow.session import few_listing_tasks, setting
from enrichflow.sinks import fs
from enrichflow.sinks.state import merge_latest, read_state
from enrichflow.sources.avro import AVRO_FORMAT
from enrichflow.sources.query import materialize

#: Width of the error-count windows and the lateness allowed before a window closes.
WINDOW = "10 minutes"
WATERMARK = "10 minutes"
#: The longest silence within a burst of errors.
BURST_GAP = "10 minutes"
#: A started job should log something within this time.
SILENCE = "60 seconds"
#: Most partitions that the state of a new checkpoint is dealt over; a checkpoint keeps its number.
#: Each partition's task reports on the stores of all partitions, in every micro-batch, so what the
#: driver receives grows with the square of this number.
STATE_PARTITIONS = 32


def _distinct_log_lines(logs: DataFrame) -> DataFrame:
    """One row per insert_id, however late a copy or a new line arrives.

    The ids seen stay in the state store, as no line may be dropped for its lateness; callers
    filter first, so only the ids of lines they need are kept.
    """
    return logs.dropDuplicates(["insert_id"])


def read_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Files arriving in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def _claim(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Tie an output folder to the checkpoint that fills it.

    Batches are numbered per checkpoint.  Under a new checkpoint the numbers start again, and
    batches whose number the output already holds would be skipped, so that raises instead.
    """
    own = fs.list_names(spark, f"{checkpoint}/output_id")
    held = fs.list_names(spark, f"{output}/_output_id")
    if held and held != own:
        raise ValueError(f"{output} holds the output of another checkpoint than {checkpoint}; "
                         "start a new checkpoint with a new output folder")
    token = own[0] if own else uuid.uuid4().hex
    fs.make_folder(spark, f"{checkpoint}/output_id/{token}")
    fs.make_folder(spark, f"{output}/_output_id/{token}")


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _start_stateful(writer, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query that keeps state, over at most ``STATE_PARTITIONS`` partitions."""
    wanted = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS)
    with setting(spark, "spark.sql.shuffle.partitions", wanted):  # the query takes it over as it starts
        query = _trigger(writer, available_now).start()
    return _finish(query, available_now)


def _versioned_writer(root: str):
    """foreachBatch writer: batch ``n`` becomes version ``<root>/v=<n>`` (a replay rewrites it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    return write


# Integer feed -----------------------------------------------------------------

def number_counters(feed: DataFrame) -> DataFrame:
    """Running even, odd and all counters (signed remainder; all = even + odd)."""
    counts = feed.agg(*[F.count_if(p).alias(n) for n, p in parity_branches().items()])
    return counts.withColumn("all_count", F.col("even") + F.col("odd"))


def run_number_counters(feed: DataFrame, checkpoint: str, out_root: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the running counters; each micro-batch publishes them as a new version."""
    _claim(feed.sparkSession, checkpoint, out_root)
    writer = (number_counters(feed).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_versioned_writer(out_root)))
    return _start_stateful(writer, feed.sparkSession, available_now)


# Job logs ---------------------------------------------------------------------

def error_windows(logs: DataFrame) -> DataFrame:
    """Distinct ERROR lines per cluster in epoch-aligned windows of ``ts``, no line dropped.

    Lines are filtered to errors before deduplication, so the dedup state holds
    only error insert_ids; window counts are kept
    for all windows (one row per window and cluster).
    """
    errors = (logs.where(F.col("severity") == "ERROR")
              .select("insert_id", "ts", "received_at", "cluster_name"))
    distinct = _distinct_log_lines(errors)
    counted = distinct.groupBy(F.window("ts", WINDOW), "cluster_name").agg(
        F.count(F.lit(1)).alias("errors"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "cluster_name", "errors")


def run_error_windows(logs: DataFrame, checkpoint: str, out_root: str,
                      available_now: bool = True) -> StreamingQuery:
    """Maintain the error-window counts; each micro-batch publishes the full table."""
    _claim(logs.sparkSession, checkpoint, out_root)
    writer = (error_windows(logs).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_versioned_writer(out_root)))
    return _start_stateful(writer, logs.sparkSession, available_now)


def late_dropping_error_windows(logs: DataFrame) -> DataFrame:
    """Error counts per cluster and window that close once the watermark (latest ts seen
    minus ``WATERMARK``) passes their end; lines arriving after that are dropped."""
    errors = (logs.where(F.col("severity") == "ERROR").select("insert_id", "ts", "cluster_name")
              .withWatermark("ts", WATERMARK))
    distinct = errors.dropDuplicatesWithinWatermark(["insert_id"])
    counted = distinct.groupBy(F.window("ts", WINDOW), "cluster_name").agg(
        F.count(F.lit(1)).alias("errors"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "cluster_name", "errors")


def error_bursts(logs: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Error lines of each cluster in bursts: series in which no line is more than ``gap`` after the one before.

    Bursts are session windows kept in the stream's state, however old: a late line extends a
    burst or joins two.  The state also holds the ids of error lines and of each burst's jobs.
    """
    errors = logs.where(F.col("severity") == "ERROR").select("insert_id", "ts", "cluster_name", "job_id")
    # A line exactly at the end of a window still joins it.
    session = F.session_window("ts", gap)
    found = _distinct_log_lines(errors).groupBy(session, "cluster_name").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("errors"),
        F.size(F.collect_set("job_id")).cast("long").alias("jobs"))
    return found.select("cluster_name", "started_at", "ended_at", "errors", "jobs")


def run_error_bursts(logs: DataFrame, checkpoint: str, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the bursts; each micro-batch publishes the full table."""
    _claim(logs.sparkSession, checkpoint, out_root)
    writer = (error_bursts(logs).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_versioned_writer(out_root)))
    return _start_stateful(writer, logs.sparkSession, available_now)


def run_late_dropping_error_windows(logs: DataFrame, checkpoint: str, out_path: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Append each closed window to Parquet files at ``out_path`` (exactly once); log how
    many lines arrived too late and were dropped."""
    _claim(logs.sparkSession, checkpoint, out_path)
    writer = (late_dropping_error_windows(logs).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    query = _start_stateful(writer, logs.sparkSession, available_now)
    if available_now:
        logging.getLogger("enrichflow").info("lines dropped as late: %d", dropped_by_watermark(query))
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


def tail_search(logs: DataFrame, runs: DataFrame, cluster: str, label: str, lo: datetime,
                hi: datetime, patterns: Sequence[str] = DEFAULT_LOGGER_PATTERNS) -> DataFrame:
    """Matching lines of the latest run of (cluster, label) as they arrive, once per insert_id.

    ``runs`` is the (static) job listing; the latest run is joined to the stream.
    """
    latest = latest_per_label(current_runs(runs))
    run = latest.where((F.col("cluster_name") == cluster) & (F.col("job_name") == label))
    lines = logs.where((F.col("cluster_name") == cluster) & (F.col("resource_type") == "spark_job")
                       & F.col("ts").between(F.lit(lo), F.lit(hi)) & F.col("job_id").isNotNull()
                       & matches_any("logger", patterns))
    picked = lines.join(F.broadcast(run.select("job_id")), "job_id", "left_semi")
    return _distinct_log_lines(picked).select("insert_id", "ts", "message")


def run_tail_search(lines: DataFrame, checkpoint: str, out_path: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append matching lines to Parquet files at ``out_path``; a restart emits no line twice."""
    _claim(lines.sparkSession, checkpoint, out_path)
    writer = (lines.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _start_stateful(writer, lines.sparkSession, available_now)


# Job listings -----------------------------------------------------------------

def run_state_upsert(runs: DataFrame, checkpoint: str, state_root: str,
                     available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of listing snapshots into the current-state table by job_id;
    a row replaces the stored one only if its listed_at is greater."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, state_root, ["job_id"], ["listed_at"])
    writer = runs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _finish(_trigger(writer, available_now).start(), available_now)


# Landed records ---------------------------------------------------------------

DEDUP_COLUMNS = ["origin_path", "file_row", "name", "body", "written_at", "landed_at"]


def run_landing_dedup(records: DataFrame, checkpoint: str, out_root: str,
                      available_now: bool = True) -> StreamingQuery:
    """Emit each record origin (origin_path, file_row) the first time it is seen, never again.

    Each micro-batch is reduced to the earliest-landed copy per origin (an
    aggregation, so copies that share a batch are resolved exactly), then the
    origins already seen are removed.  The seen origins are kept under the
    checkpoint folder as one key table per batch id (``<checkpoint>/seen``),
    written before the batch's rows are published with one rename to
    ``<out_root>/batch=<n>``; a replayed batch ignores its own earlier keys and
    skips publishing if its rows are already there, so output is exactly once.
    Seen keys are partitioned by the origin's folder, and the check filters on the
    folders the batch touches (a bounded list), so it reads only their seen keys.
    """
    spark = records.sparkSession
    seen_root = f"{checkpoint.rstrip('/')}/seen"
    _claim(spark, checkpoint, out_root)

    def emit(batch: DataFrame, batch_id: int) -> None:
        final = f"{out_root}/batch={batch_id}"
        if fs.exists(spark, final):
            return
        # Stored once: the folders, the probe of seen keys and the output all read it.
        firsts = stored_side(dedup_landed_keys(batch).withColumn("origin_dir", _folder("origin_path")))
        if fs.list_names(spark, seen_root):
            # Partition filters: only the seen keys of the folders this batch touches.
            folders = sorted(r.origin_dir for r in firsts.select("origin_dir").distinct().collect())
            seen = (spark.read.schema(_SEEN_SCHEMA).parquet(seen_root)
                    .where((F.col("batch") < batch_id) & F.col("origin_dir").isin(folders))
                    .select("origin_dir", "origin_path", "file_row"))
            origin = ["origin_dir", "origin_path", "file_row"]
            # Spark broadcasts a small batch to the seen keys instead of shuffling them.
            known = seen.join(firsts.select(*origin), origin, "left_semi")
            firsts = firsts.join(known, origin, "left_anti")
        staging = f"{out_root}/_staging/{batch_id}"
        firsts.drop("origin_dir").write.mode("overwrite").parquet(staging)
        fresh = spark.read.parquet(staging)
        (fresh.select(_folder("origin_path").alias("origin_dir"), "origin_path", "file_row")
         .write.mode("overwrite").partitionBy("origin_dir").parquet(f"{seen_root}/batch={batch_id}"))
        fs.rename(spark, staging, final)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _finish(_trigger(writer, available_now).start(), available_now)


_SEEN_SCHEMA = "origin_path string, file_row int, batch long, origin_dir string"


def _folder(path: str) -> F.Column:
    """The folder of a path; '.' for a file directly under the root, as an empty value would be stored as null."""
    return F.when(F.instr(path, "/") > 1, F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)).otherwise(".")


def dedup_landed_keys(batch: DataFrame) -> DataFrame:
    """The earliest-landed copy of each origin within one batch of landed records."""
    return dedup_landed(batch).select(*DEDUP_COLUMNS)


def read_landing_dedup(spark: SparkSession, out_root: str) -> DataFrame:
    """All records emitted by :func:`run_landing_dedup`."""
    return spark.read.parquet(f"{out_root}/batch=*").select(*DEDUP_COLUMNS)


def landing_files_stream(spark: SparkSession, landing_root: str, schema: StructType,
                         name_glob: str = FEED_FILE_GLOB,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed Avro files appearing anywhere under ``landing_root``, oldest first, with
    their file metadata (``_metadata``) kept as a column for positioning records."""
    files = read_stream(spark, landing_root, schema, fmt=AVRO_FORMAT,
                        max_files_per_trigger=max_files_per_trigger,
                        pathGlobFilter=name_glob, recursiveFileLookup="true")
    return files.select("*", "_metadata")


def run_landing_enrich_load(files: DataFrame, person_table: DataFrame, checkpoint: str,
                            target_root: str, landing_root: str | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Enrich each micro-batch of landed files and append it to the target table.

    Batch ``n`` is written to a staging folder and published with one rename as
    ``<target_root>/batches/<n>``; a replayed batch that was already published
    is skipped, so every record of every file lands exactly once.  The record
    count of each batch is written beside it (``count``).  The name lookup is
    stored once when the query starts, with one row per name; a
    restart picks up a newer person table.
    """
    spark = files.sparkSession
    _claim(spark, checkpoint, target_root)
    scratch = f"{target_root}/_scratch/{uuid.uuid4().hex}"
    names = materialize(name_lookup(person_table, f"{scratch}/query"), f"{scratch}/map")

    def load(batch: DataFrame, batch_id: int) -> None:
        final = f"{target_root}/batches/{batch_id}"
        if fs.exists(spark, final):
            return
        staging = f"{target_root}/_staging/{batch_id}"
        rows = enrich_records(with_file_position(batch, landing_root), names,
                              broadcast=False, unique=True).select(*LOADED_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{staging}/data")
        written = spark.read.parquet(f"{staging}/data")
        counted = written.agg(F.count(F.lit(1)).alias("processed")).withColumn(
            "batch_id", F.lit(batch_id))
        counted.write.mode("overwrite").parquet(f"{staging}/count")
        fs.rename(spark, staging, final)
        processed = spark.read.parquet(f"{final}/count").first()["processed"]
        logging.getLogger("enrichflow").info("batch %d loaded %d record(s)", batch_id, processed)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    with few_listing_tasks(spark):  # each micro-batch lists its files; the query takes the setting over as it starts
        query = _trigger(writer, available_now).start()
    return _finish(query, available_now)


def read_stream_loads(spark: SparkSession, target_root: str) -> DataFrame:
    """The target table of :func:`run_landing_enrich_load`."""
    return spark.read.parquet(f"{target_root}/batches/*/data").select(*LOADED_COLUMNS)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version written by a versioned streaming sink."""
    return read_state(spark, root)


__all__ = ["read_stream", "number_counters", "run_number_counters", "error_windows",
           "run_error_windows", "late_dropping_error_windows", "run_late_dropping_error_windows",
           "dropped_by_watermark", "tail_search", "run_tail_search", "run_state_upsert",
           "run_landing_dedup", "read_landing_dedup", "landing_files_stream",
           "run_landing_enrich_load", "read_stream_loads", "read_latest_version"]


# Jobs and their log lines together ----------------------------------------------

def silent_starts(runs: DataFrame, logs: DataFrame, within: str = SILENCE) -> DataFrame:
    """Starts of jobs with the log lines that follow ``within`` that time, or with a null ``ts`` if none came.

    Rows that reached the listing or the log more than a day before or after their own time are
    ignored.  All others lie less than two days behind the newest one seen, so that is how long
    a start waits for its lines, in both streams.
    """
    def on_time(arrived: str, at: str) -> Column:
        return F.expr(f"{arrived} between {at} - interval 24 hours and {at} + interval 24 hours")
    starts = runs.where(on_time("listed_at", "state_start") & (F.col("state") == "RUNNING")).select(
        "job_id", F.col("state_start").alias("started_at"), "cluster_name", "job_name", "listed_at").withWatermark("started_at", "48 hours")
    lines = logs.where(on_time("received_at", "ts") & F.col("job_id").isNotNull()).select(
        F.col("job_id").alias("line_job"), "ts").withWatermark("ts", "48 hours")
    return starts.join(lines, F.expr(f"job_id = line_job and ts >= started_at and ts <= started_at + interval {within}"), "left_outer")


def run_silent_starts(runs: DataFrame, logs: DataFrame, checkpoint: str, out_root: str,
                      available_now: bool = True) -> StreamingQuery:
    """Report each job start without a log line in its first minute once, as soon as that is certain.

    Starts of the last two days stay undecided until newer rows arrive.  At the end of both
    streams :func:`closing_rows` decide them.
    """
    _claim(runs.sparkSession, checkpoint, out_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        # All rows of one start become certain in the same batch; the first listed one describes it.
        silent = batch.where("ts is null and job_id <> ''").groupBy("job_id", "started_at").agg(
            F.min(F.struct("listed_at", "cluster_name", "job_name")).alias("first"))
        silent.select("job_id", "started_at", "first.cluster_name", "first.job_name").write.mode("overwrite").parquet(f"{out_root}/v={batch_id}")
    writer = silent_starts(runs, logs).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start_stateful(writer, runs.sparkSession, available_now)


def closing_rows(spark: SparkSession, runs: StructType, logs: StructType, at: datetime) -> tuple[DataFrame, DataFrame]:
    """A row for each stream of :func:`run_silent_starts` that names no job and only moves its clock to ``at``."""
    values = {"job_id": "", "state": "RUNNING", **dict.fromkeys(("state_start", "listed_at", "ts", "received_at"), at)}
    return tuple(spark.createDataFrame([tuple(values.get(name) for name in schema.names)], schema) for schema in (runs, logs))


def read_silent_starts(spark: SparkSession, out_root: str) -> DataFrame:
    """All silent starts reported so far."""
    return spark.read.schema("job_id string, started_at timestamp, cluster_name string, job_name string").parquet(f"{out_root}/v=*")
