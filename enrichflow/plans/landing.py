"""Landed person records (``person_records``): feed statistics, validation and deduplication.

A record is identified by (file_path, file_row); a row listed twice is a copy.
Feed files are those whose last path segment matches ``personrec-*1k.snappy.avro``
(unfinished ``.tmp`` uploads and ``-sample`` files are not part of the feed).
One file may hold a third of all records, so nothing here groups by file alone
before rows are combined map-side: deduplication shuffles on (file_path,
file_row), which spreads a hot file over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrichflow.functions.paths import FEED_FILE_GLOB, matches_name_glob, origin_path
from enrichflow.functions.text import is_utf8, payload_text
from enrichflow.functions.time import seconds_between, utc_date
from enrichflow.operators.enrich import hit_flag, stored_side
from enrichflow.operators.fuzzy import close_names
from enrichflow.operators.latest import keep_earliest
from enrichflow.operators.sketches import approx_distinct, approx_quantiles
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table

RECORD_KEY = ["file_path", "file_row"]
#: Files landing more than this many seconds after they were written are late.
LATE_FILE_SECONDS = 3600
#: Fraction of feed records kept by the sampled preview.
SAMPLE_FRACTION = 0.01
#: Top names reported by the top-names report.
TOP_NAMES = 20


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records")


def feed_only(records: DataFrame, glob: str = FEED_FILE_GLOB) -> DataFrame:
    """Records of feed files only."""
    return records.where(matches_name_glob("file_path", glob))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (file_path, file_row): listing repeats removed.

    Repeats are few, so rows are dealt out by key first: they are sorted once, after the
    shuffle, and not before it as well.
    """
    return records.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def _feed_records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    cols = [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
    return distinct_records(feed_only(_records(spark, data_dir)).select(*cols))


FEED_RECORDS_CTE = """
feed AS (SELECT DISTINCT ON (file_path, file_row) * FROM person_records
         WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0),
                              '^personrec-.*1k\\.snappy\\.avro$'))
"""


def approx_distinct_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null names of feed records per UTC landing day.

    Copies do not change a distinct count, so no deduplication is needed.
    """
    feed = feed_only(_records(spark, data_dir)).select("name", "landed_at")
    return feed.groupBy(utc_date("landed_at").alias("day")).agg(approx_distinct("name").alias("names"))


APPROX_DISTINCT_NAMES_PER_DAY_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(DISTINCT name) AS names
FROM feed GROUP BY 1
"""


def daily_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: files, records, distinct names and records whose name the
    warehouse person table does not hold (null equal to null)."""
    day = utc_date("landed_at").alias("day")
    zero = F.lit(0).cast("long")
    per_name = (_feed_records(spark, data_dir, ["name", "landed_at"]).groupBy(day, "name")
                .agg(F.count(F.lit(1)).alias("records")))
    known = read_table(spark, data_dir, "person_table").select("name")
    by_name = hit_flag(per_name, known, "name", out="known").select(
        "day", zero.alias("files"), "records", F.col("name").isNotNull().cast("long").alias("names"),
        F.when(F.col("known"), zero).otherwise(F.col("records")).alias("unknown"))
    # Repeated rows do not change which files landed on a day.
    by_file = (feed_only(_records(spark, data_dir)).select(day, "file_path").distinct()
               .select("day", F.lit(1).cast("long"), zero, zero, zero))
    counts = ["files", "records", "names", "unknown"]
    return by_name.union(by_file).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])


DAILY_FEED_SUMMARY_SQL = f"""
WITH {FEED_RECORDS_CTE},
known AS (SELECT DISTINCT name, true AS hit FROM person_table)
SELECT CAST(timezone('UTC', f.landed_at) AS DATE) AS day, count(DISTINCT f.file_path) AS files,
       count(*) AS records, count(DISTINCT f.name) AS names,
       count(*) FILTER (WHERE k.hit IS NULL) AS unknown
FROM feed f LEFT JOIN known k ON f.name IS NOT DISTINCT FROM k.name
GROUP BY 1
"""


def file_record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records, null names and bodies, payload bytes, feed membership, times."""
    records = distinct_records(_records(spark, data_dir).select(
        *RECORD_KEY, F.col("name").isNull().alias("no_name"), F.octet_length("body").alias("size"),
        "written_at", "landed_at"))
    stats = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("no_name").alias("null_names"),
        F.count_if(F.col("size").isNull()).alias("null_bodies"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("body_bytes"),
        F.min("written_at").alias("written_at"), F.min("landed_at").alias("landed_at"))
    return stats.select("file_path", "records", "null_names", "null_bodies", "body_bytes",
                        matches_name_glob("file_path").alias("in_feed"), "written_at", "landed_at")


FILE_RECORD_STATS_SQL = """
WITH records AS (SELECT DISTINCT ON (file_path, file_row) * FROM person_records)
SELECT file_path, count(*) AS records,
       count(*) FILTER (WHERE name IS NULL) AS null_names,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^personrec-.*1k\\.snappy\\.avro$')
         AS in_feed,
       min(written_at) AS written_at, min(landed_at) AS landed_at
FROM records GROUP BY file_path
"""


def dedup_landed(records: DataFrame) -> DataFrame:
    """One row per origin (origin_path, file_row): the copy that landed first.

    Listing repeats and re-sent files collapse; ties on landed_at go to the
    least file_path.  Rows are dealt out by origin first, so payloads are sorted once.
    """
    with_origin = (records.withColumn("origin_path", origin_path("file_path"))
                   .repartition("origin_path", "file_row"))
    kept = keep_earliest(with_origin, ["origin_path", "file_row"], ["landed_at", "file_path"],
                         ["name", "body", "written_at", "landed_at", "file_path"])
    return kept.select("origin_path", "file_row", "name", "body", "written_at", "landed_at")


def landing_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated records table and return it read back."""
    path = out_dir or work_dir(spark, "landing_dedup")
    dedup_landed(_records(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


LANDING_DEDUP_SQL = """
SELECT origin_path, file_row, name, body, written_at, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY origin_path, file_row
                                   ORDER BY landed_at, file_path) AS rn
      FROM (SELECT *, regexp_replace(file_path, '-r[0-9]+(-1k\\.snappy\\.avro)', '\\1') AS origin_path
            FROM person_records))
WHERE rn = 1
"""


def quarantine_reason() -> F.Column:
    """Why a record is rejected, or null when it is good: the first rule that applies."""
    name, body = F.col("name"), F.col("body")
    return (F.when(name.isNull() | (name == ""), F.lit("name_null"))
            .when(body.isNull(), F.lit("body_null"))
            .when(~is_utf8(body), F.lit("body_not_utf8")))


def validate_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Route each record to ``<out_dir>/outcome=good`` or, with its reason, to
    ``<out_dir>/outcome=quarantine`` in one pass; return (file_path, file_row, reason)."""
    spark = records.sparkSession
    tagged = records.withColumn("reason", quarantine_reason())
    tagged = tagged.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine")))
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return spark.read.parquet(out_dir).select("file_path", "file_row", "reason")


def landing_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate feed records into a good table and a quarantine table with reasons."""
    feed = _feed_records(spark, data_dir, ["name", "body", "written_at", "landed_at"])
    return validate_records(feed, out_dir or work_dir(spark, "landing_quarantine"))


LANDING_QUARANTINE_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT file_path, file_row,
       CASE WHEN name IS NULL OR name = '' THEN 'name_null'
            WHEN body IS NULL THEN 'body_null'
            WHEN NOT utf8_ok THEN 'body_not_utf8' END AS reason
FROM (SELECT *, try(decode(body)) IS NOT NULL OR body IS NULL AS utf8_ok FROM feed)
"""


def late_files(spark: SparkSession, data_dir: str, delay: float = LATE_FILE_SECONDS) -> DataFrame:
    """Files that landed more than ``delay`` seconds after they were written."""
    records = _records(spark, data_dir).select("file_path", "written_at", "landed_at")
    lag = seconds_between("landed_at", "written_at")
    late = records.where(lag > delay).groupBy("file_path").agg(
        F.min("written_at").alias("written_at"), F.min("landed_at").alias("landed_at"))
    return late.withColumn("delay_seconds", seconds_between("landed_at", "written_at"))


LATE_FILES_SQL = """
SELECT file_path, min(written_at) AS written_at, min(landed_at) AS landed_at,
       (epoch_us(min(landed_at)) - epoch_us(min(written_at))) / 1e6 AS delay_seconds
FROM person_records
WHERE (epoch_us(landed_at) - epoch_us(written_at)) / 1e6 > 3600
GROUP BY file_path
"""


def name_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed name (null included): records, and whether the warehouse table holds the name.

    Records are counted per name first, so the lookup check runs once per name.
    """
    feed = _feed_records(spark, data_dir, ["name"])
    per_name = feed.groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    names = read_table(spark, data_dir, "person_table").select("name")
    return hit_flag(per_name, names, "name", out="in_lookup")


NAME_LOOKUP_COVERAGE_SQL = f"""
WITH {FEED_RECORDS_CTE},
known AS (SELECT DISTINCT name, true AS hit FROM person_table)
SELECT f.name, count(*) AS records, coalesce(bool_or(k.hit), false) AS in_lookup
FROM feed f LEFT JOIN known k ON f.name IS NOT DISTINCT FROM k.name
GROUP BY f.name
"""


def payload_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as text, malformed UTF-8 replaced by U+FFFD instead of failing."""
    records = distinct_records(_records(spark, data_dir).select(*RECORD_KEY, "body"))
    return records.select(*RECORD_KEY, payload_text("body").alias("text"))


def sample_records(records: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Keep each distinct record independently with probability ``fraction``.

    The choice is a hash of (file_path, file_row, seed), so every copy of a
    record is kept or dropped together and deduplication only shuffles the sample.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64("file_path", "file_row", F.lit(seed)), F.lit(buckets))
    return distinct_records(records.where(draw < F.lit(int(round(fraction * buckets)))))


def sampled_record_preview(spark: SparkSession, data_dir: str,
                           fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A random sample of feed records (about ``fraction`` of them) for inspection."""
    feed = feed_only(_records(spark, data_dir)).select(*RECORD_KEY, "name", "body")
    return sample_records(feed, fraction)


def top_names(spark: SparkSession, data_dir: str, n: int = TOP_NAMES) -> DataFrame:
    """The ``n`` names with most feed records (ties by name) and their share of named records."""
    feed = _feed_records(spark, data_dir, ["name"]).where(F.col("name").isNotNull())
    # One row per name, stored once in the checkpoint folder: the top-n and the
    # total both read it instead of deduplicating the records twice.
    per_name = feed.groupBy("name").agg(F.count(F.lit(1)).alias("records")).checkpoint(eager=True)
    total = per_name.agg(F.sum("records")).scalar()
    top = per_name.orderBy(F.desc("records"), F.asc("name")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("name")))
    return top.select(rank.cast("int").alias("rank"), "name", "records",
                      (F.col("records") / total).alias("share"))


TOP_NAMES_SQL = f"""
WITH {FEED_RECORDS_CTE},
per_name AS (SELECT name, count(*) AS records FROM feed WHERE name IS NOT NULL GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY records DESC, name) AS INTEGER) AS rank, name, records,
       records / (SELECT sum(records) FROM per_name) AS share
FROM per_name ORDER BY records DESC, name LIMIT 20
"""


def landing_delay_by_day(spark: SparkSession, data_dir: str,
                         delay: float = LATE_FILE_SECONDS) -> DataFrame:
    """Per UTC landing day of feed files: files, records, approximate median and 95th
    percentile of the write-to-land delay of its files, and files later than ``delay``.

    Records are counted once per (file_path, file_row); delays are per file.
    """
    feed = distinct_records(feed_only(_records(spark, data_dir)).select(
        *RECORD_KEY, "written_at", "landed_at"))
    files = feed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.min("written_at").alias("written_at"),
        F.min("landed_at").alias("landed_at"))
    files = files.withColumn("delay_seconds", seconds_between("landed_at", "written_at"))
    quantiles = approx_quantiles("delay_seconds", [0.5, 0.95])
    per_day = files.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").cast("long").alias("records"),
        quantiles.alias("q"), F.count_if(F.col("delay_seconds") > delay).alias("late_files"))
    return per_day.select("day", "files", "records", F.col("q")[0].alias("p50_delay_seconds"),
                          F.col("q")[1].alias("p95_delay_seconds"), "late_files")


#: A day is a gap when its records fall below this share of the trailing median.
GAP_SHARE = 0.5
#: Days of history the trailing median looks back over.
GAP_LOOKBACK_DAYS = 7


def landing_volume_gaps(spark: SparkSession, data_dir: str, share: float = GAP_SHARE,
                        lookback: int = GAP_LOOKBACK_DAYS) -> DataFrame:
    """Every UTC day from the first to the last feed landing: files and records landed,
    the median records of the previous ``lookback`` days, and ``gap`` when nothing
    landed or the day has fewer than ``share`` of that median - stalled or partial uploads.

    Records are counted per day first (one row per day), so the calendar and the
    trailing window work on a table as long as the span in days.
    """
    feed = distinct_records(feed_only(_records(spark, data_dir)).select(*RECORD_KEY, "landed_at"))
    per_day = feed.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("records"))
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = (calendar.join(per_day, "day", "left")
            .fillna(0, subset=["files", "records"]))
    trailing = Window.orderBy("day").rowsBetween(-lookback, -1)
    with_median = days.withColumn(
        "trailing_median", F.percentile_approx("records", 0.5).over(trailing).cast("double"))
    gap = (F.col("records") == 0) | (
        F.col("trailing_median").isNotNull()
        & (F.col("records") < F.lit(share) * F.col("trailing_median")))
    return with_median.select("day", F.col("files").cast("long").alias("files"),
                              F.col("records").cast("long").alias("records"),
                              "trailing_median", gap.alias("gap"))


def unknown_name_matches(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """Feed names the warehouse table lacks, with the names there that they may be misspellings of."""
    unknown = stored_side(name_lookup_coverage(spark, data_dir).where("not in_lookup and name is not null")
                          .select("name", "records"))
    known = read_table(spark, data_dir, "person_table").select("name").where("name is not null").distinct()
    return close_names(unknown, known, edits).join(unknown, "name").select("name", "known_name", "distance", "records")
