"""The warehouse person table (``person_table``): the name lookup and its upkeep.

The lookup is the result of a query run where the table lives (name and its
upper-case form, for every row), materialized in a scratch table and reduced to
one row per name.  Names compare exactly; null is a name like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators.enrich import build_lookup, stored_side
from enrichflow.session import work_dir
from enrichflow.sinks.state import insert_new, merge_latest
from enrichflow.sources.query import materialize, read_query
from enrichflow.sources.tables import read_table

#: The lookup query run against the warehouse person table.
NAME_LOOKUP_QUERY = "SELECT name, upper(name) AS uname FROM {person_table}"
PERSON_TABLE_COLUMNS = ["name", "body", "load_job", "loaded_at"]


def name_lookup_rows(person_table: DataFrame) -> DataFrame:
    """The lookup query's rows: (name, upper-case name) for every person_table row."""
    return read_query(person_table.sparkSession, NAME_LOOKUP_QUERY, person_table=person_table)


def name_lookup(person_table: DataFrame, scratch_path: str) -> DataFrame:
    """Run the lookup query, materialize its result at ``scratch_path`` and reduce the
    scratch table to one row per name (the name-to-upper-name map)."""
    scratch = materialize(name_lookup_rows(person_table), scratch_path)
    return build_lookup(scratch, "name", "uname")


def warehouse_name_lookup(spark: SparkSession, data_dir: str, scratch_path: str | None = None) -> DataFrame:
    """The name-to-upper-name map from the warehouse person table."""
    person_table = read_table(spark, data_dir, "person_table").select("name")
    return name_lookup(person_table, scratch_path or work_dir(spark, "name_lookup"))


WAREHOUSE_NAME_LOOKUP_SQL = "SELECT DISTINCT name, upper(name) AS uname FROM person_table"


def refresh_name_lookup(person_table: DataFrame, lookup_root: str) -> DataFrame:
    """Add to the lookup table at ``lookup_root`` only names it does not hold yet.

    ``person_table`` may be any snapshot of the growing table; a rerun adds nothing.
    Returns the refreshed lookup table.
    """
    return insert_new(name_lookup_rows(person_table.select("name")), lookup_root, ["name"])


def name_lookup_refresh(spark: SparkSession, data_dir: str, lookup_root: str | None = None) -> DataFrame:
    """Refresh the lookup table from the current person table, then once more (a no-op)."""
    root = lookup_root or work_dir(spark, "name_lookup_refresh")
    person_table = read_table(spark, data_dir, "person_table")
    refresh_name_lookup(person_table, root)
    return refresh_name_lookup(person_table, root)


NAME_LOOKUP_REFRESH_SQL = WAREHOUSE_NAME_LOOKUP_SQL


def lookup_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with more than one row, with their rows, distinct loads and distinct bodies."""
    table = read_table(spark, data_dir, "person_table")
    grouped = table.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("load_job").alias("loads"),
        F.count_distinct("body").alias("bodies"))
    return grouped.where(F.col("rows") > 1)


LOOKUP_DUPLICATE_KEYS_SQL = """
SELECT name, count(*) AS rows, count(DISTINCT load_job) AS loads, count(DISTINCT body) AS bodies
FROM person_table GROUP BY name HAVING count(*) > 1
"""


def upsert_current_persons(rows: DataFrame, state_root: str) -> DataFrame:
    """Merge person rows into the current-state table by name: the most recently
    loaded row per name wins; applying the same rows again changes nothing."""
    return merge_latest(rows.select(*PERSON_TABLE_COLUMNS), state_root, ["name"], ["loaded_at"])


def person_current_upsert(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """One current row per name from the warehouse person table, kept by upsert."""
    root = state_root or work_dir(spark, "person_current")
    return upsert_current_persons(read_table(spark, data_dir, "person_table"), root)


PERSON_CURRENT_UPSERT_SQL = """
SELECT name, body, load_job, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY name
                                   ORDER BY loaded_at DESC, body DESC, load_job DESC) AS rn
      FROM person_table)
WHERE rn = 1
"""


def load_audit(table: DataFrame) -> DataFrame:
    """Per load of a person table: its time, rows, null names, distinct names and names no earlier load has."""
    loads = stored_side(table.groupBy("load_job").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("name").isNull()).alias("null_names")))
    names = table.where(F.col("name").isNotNull()).select("load_job", "name").distinct()
    times = loads.select(F.col("load_job").alias("of"), F.col("loaded_at").alias("at"))
    first = (names.join(times, F.col("load_job").eqNullSafe(F.col("of")))
             .groupBy("name").agg(F.min(F.struct("at", "load_job")).alias("first")))
    counts = (names.select("load_job", F.lit(1).alias("names"), F.lit(0).alias("new_names"))
              .union(first.select("first.load_job", F.lit(0), F.lit(1)))
              .groupBy(F.col("load_job").alias("of")).agg(F.sum("names").alias("names"), F.sum("new_names").alias("new_names")))
    return (loads.join(counts, F.col("load_job").eqNullSafe(F.col("of")), "left").drop("of")
            .fillna(0, subset=["names", "new_names"]))


def warehouse_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load added to the warehouse person table, to spot empty, repeated or odd loads."""
    return load_audit(read_table(spark, data_dir, "person_table").select("name", "load_job", "loaded_at"))


WAREHOUSE_LOAD_AUDIT_SQL = """
WITH loads AS (SELECT load_job, min(loaded_at) AS loaded_at, count(*) AS rows,
                      count(*) FILTER (WHERE name IS NULL) AS null_names, count(DISTINCT name) AS names
               FROM person_table GROUP BY load_job),
firsts AS (SELECT name, l.load_job,
                  row_number() OVER (PARTITION BY name ORDER BY l.loaded_at, l.load_job) AS rn
           FROM person_table p JOIN loads l ON p.load_job IS NOT DISTINCT FROM l.load_job WHERE name IS NOT NULL)
SELECT load_job, loaded_at, rows, null_names, names,
       (SELECT count(*) FROM firsts f WHERE f.rn = 1 AND f.load_job IS NOT DISTINCT FROM loads.load_job) AS new_names
FROM loads
"""
