"""Erasing people from landed files and the warehouse table without changing a file in place.

A store folder keeps, per run, a list of the files that are current (``v=<n>``).  A run looks
for the people in the names alone, rewrites only the files that hold them, and then publishes
the next list with one rename, for the landed files and the table together.  Until then all
readers see the old files, so an interrupted run loses nothing and can simply be repeated.
Replaced files stay where they are; :func:`replaced_files` lists them for deletion.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators.enrich import stored_side
from enrichflow.plans.ingest import qualified, relative_path
from enrichflow.session import few_listing_tasks
from enrichflow.sinks import fs
from enrichflow.sources.avro import AVRO_FORMAT
from enrichflow.sources.query import materialize

_FORMATS = {"landed": AVRO_FORMAT, "table": "parquet"}
_FILE_LIST = "source string, file_path string, location string, replaced string, erased long"


def folded(name: Column | str) -> Column:
    """A name without differences of case and blanks: upper case, runs of blanks and tabs as one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.upper(name), "[ \t]+", " "))


def _location() -> Column:
    """The plain path of a row's file; Spark reports it as URI, in which a plus sign stands for itself."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _read(spark: SparkSession, source: str, locations: list[str], schema: str | None) -> DataFrame:
    reader = spark.read.format(_FORMATS[source])
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", str(source == "table").lower())
    # Each path is one file: characters that Hadoop's patterns use are taken literally, and
    # folders like dt=2026-01-31 add no column.
    with few_listing_tasks(spark):
        return reader.option("recursiveFileLookup", "true").load([re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in locations])


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name[2:]) for name in fs.list_names(spark, store) if re.fullmatch(r"v=\d+", name))


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """The latest file list: ``source`` (landed or table), ``file_path`` as landed, ``location`` of
    the file that holds it now (null once all its rows are erased), and what the last run
    ``replaced`` and how many rows it ``erased`` there."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], _FILE_LIST)
    return spark.read.schema(_FILE_LIST).parquet(f"{store}/v={versions[-1]}")


def replaced_files(spark: SparkSession, store: str) -> DataFrame:
    """Files that no list names any more and that still hold erased people: delete these."""
    paths = [f"{store}/v={n}" for n in _versions(spark, store)]
    found = spark.read.schema(_FILE_LIST).parquet(*paths) if paths else spark.createDataFrame([], _FILE_LIST)
    return found.where("replaced is not null").select("source", "file_path", F.col("replaced").alias("location"), "erased")


def _rewrite(spark: SparkSession, source: str, locations: list[str], people: DataFrame, folder: str,
             schema: str | None) -> DataFrame:
    """Rewrite those files that hold ``people``: ``replaced``, ``erased`` rows and the new ``location``."""
    names = _read(spark, source, locations, schema).select(_location().alias("replaced"), folded("name").alias("person"))
    counts = names.join(people.withColumn("known", F.lit(True)), "person", "left").groupBy("replaced").agg(
        F.count(F.lit(1)).alias("records"), F.count("known").alias("erased")).where("erased > 0")
    counts = materialize(counts, f"{folder}/{source}_counts")
    holding = [r.replaced for r in counts.select("replaced").collect()]  # one path per file, as any scan needs
    if not holding:
        return counts.select("replaced", "erased", F.lit(None).cast("string").alias("location"))
    rows = _read(spark, source, holding, schema)
    kept = rows.select("*", F.concat(F.lit("f"), F.md5(_location().cast("binary"))).alias("__file"), folded("name").alias("__person"),
                       F.col("_metadata.file_block_start").alias("__block"), F.monotonically_increasing_id().alias("__at"))
    kept = kept.join(people, F.col("__person") == F.col("person"), "left_anti")
    (kept.repartition("__file").sortWithinPartitions("__file", "__block", "__at").drop("__person", "__block", "__at")
     .write.format(_FORMATS[source]).option("compression", "snappy").partitionBy("__file").save(f"{folder}/{source}"))
    with few_listing_tasks(spark):
        written = spark.read.format(_FORMATS[source]).schema("name string, __file string").load(f"{folder}/{source}")
    written = written.groupBy("__file", _location().alias("location")).agg(F.count(F.lit(1)).alias("written"))
    found = stored_side(counts.withColumn("__file", F.concat(F.lit("f"), F.md5(F.col("replaced").cast("binary")))).join(written, "__file", "left"))
    wrong = found.where("records - erased <> coalesce(written, 0)").select("replaced").take(5)
    if wrong:
        raise ValueError(f"rewritten files lack records or hold too many, among others {[r.replaced for r in wrong]}")
    return found.select("replaced", "erased", "location")


def erase_people(spark: SparkSession, requests: DataFrame, landed: str, landing_root: str, person_table: str,
                 store: str, schema: str | None = None) -> DataFrame:
    """Erase everyone named in ``requests`` (column ``name``) from the current files of ``store``.

    Current are the files of its latest list and any that landed since: Avro files matching
    the pattern ``landed``, whose ``file_path`` is relative to ``landing_root``, and the Parquet
    files of ``person_table``.  Names count as equal if :func:`folded` makes them so; null and
    blank names request nothing and are never erased.  Give ``schema`` with all fields if the
    landed files differ in theirs.  Runs over one store must follow one another.

    Returns :func:`current_files` after the run, which says what was erased where.  If there is
    nothing to erase and no new file, no list is published.
    """
    people = stored_side(requests.select(folded("name").alias("person")).where("person <> ''").distinct())
    known = current_files(spark, store)
    with few_listing_tasks(spark):
        listed = [spark.read.format("binaryFile").load(path).select(F.lit(source).alias("source"), _location().alias("location"))
                  for source, path in (("landed", landed), ("table", person_table))]
    names = listed[0].union(listed[1]).withColumn("file_path", relative_path(F.col("location"), qualified(spark, landing_root)))
    new = names.join(known, ["source", "file_path"], "left_anti")
    folder = f"{store}/files/{uuid.uuid4().hex}"
    files = materialize(known.select("source", "file_path", "location").unionByName(new), f"{folder}/before")
    changes = None
    for source in _FORMATS:
        locations = [r.location for r in files.where((F.col("source") == source) & F.col("location").isNotNull()).select("location").collect()]
        if locations:
            found = _rewrite(spark, source, locations, people, folder, schema if source == "landed" else None)
            changes = found if changes is None else changes.union(found)
    if changes is None or (changes.isEmpty() and new.isEmpty()):
        return known
    now = files.join(changes.withColumnRenamed("location", "rewritten"), F.col("location") == F.col("replaced"), "left").select(
        "source", "file_path", F.expr("if(replaced is null, location, rewritten)").alias("location"), "replaced",
        F.coalesce("erased", F.lit(0)).cast("long").alias("erased"))
    now.write.parquet(f"{folder}/after")
    fs.rename(spark, f"{folder}/after", f"{store}/v={max(_versions(spark, store), default=0) + 1}")
    return current_files(spark, store)


def read_remaining(spark: SparkSession, store: str, source: str, schema: str | None = None) -> DataFrame:
    """All rows of the current ``landed`` or ``table`` files, with the ``file_path`` they landed under."""
    files = current_files(spark, store).where((F.col("source") == source) & F.col("location").isNotNull()).select("file_path", "location")
    locations = [r.location for r in files.select("location").collect()]
    if not locations:
        return spark.createDataFrame([], schema or "name string, body binary").select(F.lit(None).cast("string").alias("file_path"), "*")
    rows = _read(spark, source, locations, schema)
    return rows.select("*", _location().alias("location")).join(files, "location").select("file_path", *[c for c in rows.columns if c != "file_path"])
