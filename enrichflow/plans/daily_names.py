"""Distinct names landed in any range of days, from one small stored sketch per day.

Sketches of the same size can be merged, and merging one twice changes nothing.  So a run only
appends the sketches of the records it gets, and days may be stored in parts or again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.time import utc_date
from enrichflow.operators.sketches import distinct_sketch
from enrichflow.plans.landing import feed_only
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table

_SKETCHES = "day date, names binary"


def store_daily_names(records: DataFrame, root: str) -> None:
    """Add a sketch of the distinct ``name`` per UTC day of ``landed_at`` to the store at ``root``."""
    days = records.groupBy(utc_date("landed_at").alias("day")).agg(distinct_sketch("name").alias("names"))
    days.write.mode("errorifexists").parquet(f"{root}/run={uuid.uuid4().hex}")


def names_landed(spark: SparkSession, root: str, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct names of the ranges of ``lengths`` days that end on a stored day: ``last_day, days, names``."""
    stored = spark.read.schema(_SKETCHES).parquet(f"{root}/run=*").groupBy("day").agg(F.hll_union_agg("names").alias("names"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    reached = stored.select("names", "day", length.alias("days")).select(
        F.explode(F.sequence("day", F.expr("date_add(day, days - 1)"))).alias("last_day"), "days", "names")
    return reached.join(stored.select(F.col("day").alias("last_day")), "last_day", "left_semi").groupBy("last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("names"))


def names_landed_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names of the feed in the 7 and the 30 days up to each day on which any landed."""
    root = work_dir(spark, "daily_names")
    store_daily_names(feed_only(read_table(spark, data_dir, "person_records")), root)
    return names_landed(spark, root)


NAMES_LANDED_IN_RANGE_SQL = r"""
WITH feed AS (
  SELECT name, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM person_records
  WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^personrec-.*1k\.snappy\.avro$')),
ends AS (SELECT DISTINCT day AS last_day, unnest([7, 30]) AS days FROM feed)
SELECT last_day, days, count(DISTINCT name) AS names
FROM ends JOIN feed ON day BETWEEN last_day - days + 1 AND last_day GROUP BY ALL
"""
