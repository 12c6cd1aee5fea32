"""Sequences of warnings that failed runs show far more often than good ones.

Only the first and last time of each text in a run decide what it can begin and end, so runs
of any length shrink to a few rows before texts are put together.  Sequences grow from those
that enough failed runs contain: a longer one cannot be in more runs than its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.text import message_template
from enrichflow.operators.enrich import stored_side
from enrichflow.plans.runs import DURATIONS_CTE, durations
from enrichflow.sources.tables import read_table


def frequent_sequences(events: DataFrame, runs: DataFrame, least_percent: int = 10) -> DataFrame:
    """``texts``, ``failed_runs``, ``good_runs`` for all sequences of one to three texts that at least
    ``least_percent`` of the failed ``runs`` (``job_id``, ``failed``) contain in this order.

    ``events`` has ``job_id``, ``text`` and ``at``, a sortable value that no two events of a run share
    unless they are copies; other events may lie between those of a sequence.
    """
    total = runs.where("failed").count()
    known = stored_side(events.join(runs, "job_id").select("job_id", "failed", "text", "at"))

    def counted(found: DataFrame, *texts: str) -> DataFrame:
        """Each sequence with the runs that contain it, one row per run and sequence given."""
        return stored_side(found.groupBy(*texts).agg(F.count_if("failed").alias("failed_runs"), F.count_if(~F.col("failed")).alias("good_runs"))
                           .where((F.col("failed_runs") > 0) & (F.col("failed_runs") * 100 >= least_percent * total)))
    spans = known.groupBy("job_id", "failed", "text").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    single = counted(spans, "text")
    spans = stored_side(spans.join(single.select("text"), "text"))
    # Of a text's times in a run, only the first one after each text's first time can matter.
    firsts = spans.groupBy("job_id").agg(F.collect_list("first").alias("firsts"))
    later = known.join(single.select("text"), "text").join(firsts, "job_id").groupBy(
        "job_id", "text", F.size(F.filter("firsts", lambda f: f < F.col("at"))).alias("after")).agg(F.min("at").alias("at"))
    pairs = spans.select("job_id", "failed", F.col("text").alias("a"), "first").join(
        later.select("job_id", F.col("text").alias("b"), "at"), "job_id").where("at > first").groupBy("job_id", "failed", "a", "b").agg(F.min("at").alias("at"))
    pairs = stored_side(pairs)
    double = counted(pairs, "a", "b")
    triples = pairs.join(double.select("a", "b"), ["a", "b"]).join(
        spans.select("job_id", F.col("text").alias("c"), "last"), "job_id").where("last > at")
    triple = counted(triples, "a", "b", "c")
    counts = ["failed_runs", "good_runs"]
    return (single.select(F.array("text").alias("texts"), *counts)
            .union(double.select(F.array("a", "b"), *counts)).union(triple.select(F.array("a", "b", "c"), *counts)))


def failure_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of warnings in a tenth of the failed runs that are at least twice as common there as in good ones."""
    ended = durations(read_table(spark, data_dir, "job_runs")).where("final_state in ('ERROR', 'DONE')")
    ended = stored_side(ended.select("job_id", "ended_at", (F.col("final_state") == "ERROR").alias("failed")))
    text = message_template(F.substring_index("message", "\n", 1))
    events = read_table(spark, data_dir, "job_logs").where("severity in ('WARN', 'ERROR') and message is not null").join(
        ended.select("job_id", "ended_at"), "job_id").where("ts < ended_at").select(
        "job_id", text.alias("text"), F.struct("ts", "insert_id").alias("at"))
    found = frequent_sequences(events, ended.select("job_id", "failed"))
    totals = ended.agg(F.count_if("failed").alias("failed"), F.count_if(~F.col("failed")).alias("good")).first()
    return found.where(F.col("failed_runs") * totals.good >= 2 * F.col("good_runs") * totals.failed).select(
        F.array_join("texts", "\n").alias("sequence"), "failed_runs", "good_runs")


FAILURE_PRECURSORS_SQL = f"""
WITH {DURATIONS_CTE},
ended AS (SELECT job_id, ended_at, final_state = 'ERROR' AS failed FROM durations WHERE final_state IN ('ERROR', 'DONE')),
events AS (
  SELECT DISTINCT ON (insert_id) job_id, failed, ts, insert_id,
         regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS text
  FROM job_logs JOIN ended USING (job_id)
  WHERE severity IN ('WARN', 'ERROR') AND message IS NOT NULL AND ts < ended_at),
placed AS (SELECT job_id, failed, text, row_number() OVER (PARTITION BY job_id ORDER BY ts, insert_id) AS at FROM events),
sequences AS (
  SELECT DISTINCT job_id, failed, text AS sequence FROM placed
  UNION ALL SELECT DISTINCT a.job_id, a.failed, a.text || chr(10) || b.text FROM placed a JOIN placed b ON a.job_id = b.job_id AND a.at < b.at
  UNION ALL SELECT DISTINCT a.job_id, a.failed, a.text || chr(10) || b.text || chr(10) || c.text
  FROM placed a JOIN placed b ON a.job_id = b.job_id AND a.at < b.at JOIN placed c ON b.job_id = c.job_id AND b.at < c.at),
totals AS (SELECT count(*) FILTER (failed) AS f, count(*) FILTER (NOT failed) AS g FROM ended)
SELECT sequence, count(*) FILTER (failed) AS failed_runs, count(*) FILTER (NOT failed) AS good_runs
FROM sequences, totals GROUP BY sequence, f, g
HAVING failed_runs > 0 AND failed_runs * 10 >= f AND failed_runs * g >= 2 * good_runs * f
"""
