"""Counting and splitting the integer feed (``number_feed``).

Parity is the signed remainder: negative odd numbers and nulls reach neither
branch, and the ``all`` counter is ``even + odd``, not the row count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.numbers import is_even, is_odd
from enrichflow.operators.counters import branch_counts, counter_report, with_counters
from enrichflow.operators.routing import trace, write_branches
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table


def parity_branches(col: str = "n") -> dict:
    """The even and odd branch predicates, each tested on its own."""
    return {"even": is_even(col), "odd": is_odd(col)}


def even_odd_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd branch sizes from one read of the feed (one row, zeros on empty input)."""
    feed = read_table(spark, data_dir, "number_feed").select("n")
    return branch_counts(feed, parity_branches())


EVEN_ODD_BRANCH_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE n % 2 = 0) AS even,
       count(*) FILTER (WHERE n % 2 = 1) AS odd
FROM number_feed
"""


def even_odd_counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even, odd and all counters per batch_id plus a job-total row (batch_id null)."""
    feed = read_table(spark, data_dir, "number_feed").select("batch_id", "n")
    report = counter_report(feed, parity_branches(), by="batch_id",
                            sums={"all_count": ["even", "odd"]})
    return report.select("batch_id", "even", "odd", "all_count")


EVEN_ODD_COUNTER_REPORT_SQL = """
WITH per_batch AS (
  SELECT batch_id,
         count(*) FILTER (WHERE n % 2 = 0) AS even,
         count(*) FILTER (WHERE n % 2 = 1) AS odd
  FROM number_feed GROUP BY batch_id)
SELECT batch_id, even, odd, even + odd AS all_count FROM per_batch
UNION ALL
SELECT NULL, CAST(coalesce(sum(even), 0) AS BIGINT), CAST(coalesce(sum(odd), 0) AS BIGINT),
       CAST(coalesce(sum(even + odd), 0) AS BIGINT)
FROM per_batch
"""


def route_to_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the even and odd branches, full rows, to their own folders in one pass.

    Returns one row per written row: ``branch``, ``seq``, ``n`` read back from
    ``<out_dir>/branch=even`` and ``<out_dir>/branch=odd``.
    """
    feed = read_table(spark, data_dir, "number_feed")
    path = out_dir or work_dir(spark, "route_to_outputs")
    write_branches(feed, parity_branches(), path)
    return spark.read.parquet(path).select("branch", "seq", "n")


ROUTE_TO_OUTPUTS_SQL = """
SELECT 'even' AS branch, seq, n FROM number_feed WHERE n % 2 = 0
UNION ALL
SELECT 'odd' AS branch, seq, n FROM number_feed WHERE n % 2 = 1
"""


def simple_count_traced(spark: SparkSession, data_dir: str):
    """One trace line per feed row through stage ``all``, with the total row count
    observed as a side output of whichever action consumes the result.

    Returns the trace DataFrame; its ``observation`` attribute holds the
    ``total`` counter once an action has run; :func:`report_total` logs it.
    """
    feed = read_table(spark, data_dir, "number_feed").select("seq", "n")
    traced = trace(feed, "all", "n", keep_cols=("seq",))
    observed, observation = with_counters(traced, {"total": F.lit(True)})
    observed.observation = observation
    return observed


SIMPLE_COUNT_TRACED_SQL = """
SELECT seq, 'all' AS stage, 'all element=' || coalesce(CAST(n AS VARCHAR), 'null') AS message
FROM number_feed
"""


def report_total(traced: DataFrame) -> int:
    """Log and return the total counted by :func:`simple_count_traced` (after an action)."""
    total = int(traced.observation.get["total"])
    logging.getLogger("enrichflow").info("all counter: %d", total)
    return total
