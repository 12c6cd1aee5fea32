"""Enriching people with their country (``persons``, ``cities``).

``cities`` is a fixed dimension table (hundreds of rows), so it is broadcast
after a size check and the people side is never shuffled for a join.  City
names compare exactly: case, blanks and accents matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.text import strip_blanks
from enrichflow.operators.enrich import broadcast_join, lookup, stored_side
from enrichflow.operators.preview import log_preview
from enrichflow.session import work_dir
from enrichflow.sinks.tables import overwrite_table
from enrichflow.sources.tables import read_table

PERSON_COLUMNS = ["person_id", "name", "city"]


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons").select(*PERSON_COLUMNS)


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities").select("city", "country")


def join_people_to_cities(persons: DataFrame, cities: DataFrame) -> DataFrame:
    """Left join people to cities on city, null matching null; the cities copy of the key
    is dropped.  A city listed twice gives its people two rows."""
    return broadcast_join(persons, cities, "city", how="left", null_safe=True)


def people_country_join(spark: SparkSession, data_dir: str, show: int = 20) -> DataFrame:
    """People with their country by null-safe left join; logs the first ``show`` rows."""
    joined = join_people_to_cities(_persons(spark, data_dir), _cities(spark, data_dir))
    if show:
        log_preview(joined, show)
    return joined


PEOPLE_COUNTRY_JOIN_SQL = """
SELECT p.person_id, p.name, p.city, c.country
FROM persons p LEFT JOIN cities c ON p.city IS NOT DISTINCT FROM c.city
"""


def people_country_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose city is listed, joined to each matching cities row; city first, once."""
    joined = broadcast_join(_persons(spark, data_dir), _cities(spark, data_dir), "city",
                            how="inner", null_safe=False)
    return joined.select("city", "person_id", "name", "country")


PEOPLE_COUNTRY_INNER_JOIN_SQL = """
SELECT p.city, p.person_id, p.name, c.country FROM persons p JOIN cities c ON p.city = c.city
"""


def enrich_people(persons: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per person with ``country`` from the city map; 'UNKNOWN' for unlisted cities,
    a stored null country kept.  A city with several countries gets the greatest one."""
    return lookup(persons, cities, "city", "country", default="UNKNOWN", null_safe=True)


def people_country_lookup(spark: SparkSession, data_dir: str, show: int = 20) -> DataFrame:
    """Each person's country from the city-to-country map, 'UNKNOWN' when absent; logs
    the first ``show`` rows."""
    enriched = enrich_people(_persons(spark, data_dir), _cities(spark, data_dir))
    if show:
        log_preview(enriched, show)
    return enriched


PEOPLE_COUNTRY_LOOKUP_SQL = """
WITH city_map AS (SELECT city, max(country) AS country, true AS hit FROM cities GROUP BY city)
SELECT p.person_id, p.name, p.city, CASE WHEN m.hit THEN m.country ELSE 'UNKNOWN' END AS country
FROM persons p LEFT JOIN city_map m ON p.city IS NOT DISTINCT FROM m.city
"""


def people_enrich_to_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the enriched people to a table partitioned by country (a rerun replaces it)
    and return the table read back."""
    path = table_path or work_dir(spark, "people_enrich_to_table")
    enriched = enrich_people(_persons(spark, data_dir), _cities(spark, data_dir))
    stored = overwrite_table(enriched, path, partition_by=["country"])
    return stored.select("person_id", "name", "city", "country")


PEOPLE_ENRICH_TO_TABLE_SQL = PEOPLE_COUNTRY_LOOKUP_SQL


def persons_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per country: once per distinct country their city has, 'UNKNOWN' if unlisted.

    People are first counted per city (map-side combined), so the join and the
    final count work on one row per distinct city.
    """
    per_city = _persons(spark, data_dir).groupBy("city").agg(F.count(F.lit(1)).alias("persons"))
    pairs = _cities(spark, data_dir).distinct()
    joined = broadcast_join(per_city, pairs.withColumn("hit", F.lit(True)), "city",
                            how="left", null_safe=True)
    country = F.when(F.col("hit"), F.col("country")).otherwise(F.lit("UNKNOWN"))
    return (joined.groupBy(country.alias("country"))
            .agg(F.sum("persons").cast("long").alias("persons")))


PERSONS_PER_COUNTRY_SQL = """
WITH pairs AS (SELECT DISTINCT city, country, true AS hit FROM cities)
SELECT CASE WHEN c.hit THEN c.country ELSE 'UNKNOWN' END AS country, count(*) AS persons
FROM persons p LEFT JOIN pairs c ON p.city IS NOT DISTINCT FROM c.city
GROUP BY 1
"""


def loose_city(col) -> F.Column:
    """City compared loosely: surrounding blanks and tabs removed, lower case."""
    return F.lower(strip_blanks(col))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null city values of people that cities does not list exactly, with how many
    people carry each and whether a loose (trimmed, lower-case) match exists.

    People are counted per city first; one broadcast table of (listed city, loose
    key) pairs then answers both questions, since an exact match is also a loose one.
    """
    listed = (_cities(spark, data_dir).where(F.col("city").isNotNull())
              .select(F.col("city").alias("listed"), loose_city("city").alias("loose")).distinct())
    per_city = (_persons(spark, data_dir).where(F.col("city").isNotNull())
                .groupBy("city").agg(F.count(F.lit(1)).alias("persons")))
    joined = per_city.withColumn("loose", loose_city("city")).join(
        stored_side(listed), "loose", "left")
    flags = joined.groupBy("city", "persons").agg(
        F.bool_or(F.col("listed") == F.col("city")).alias("exact"),
        F.bool_or(F.col("listed").isNotNull()).alias("loose_match"))
    return (flags.where(~F.coalesce(F.col("exact"), F.lit(False)))
            .select("city", "persons", "loose_match"))


UNMATCHED_CITIES_SQL = """
WITH loose AS (SELECT DISTINCT lower(regexp_replace(city, '^[ \\t]+|[ \\t]+$', '', 'g')) AS k
               FROM cities WHERE city IS NOT NULL)
SELECT p.city, count(*) AS persons,
       bool_or(lower(regexp_replace(p.city, '^[ \\t]+|[ \\t]+$', '', 'g')) IN (SELECT k FROM loose))
         AS loose_match
FROM persons p
WHERE p.city IS NOT NULL AND p.city NOT IN (SELECT city FROM cities WHERE city IS NOT NULL)
GROUP BY p.city
"""


def city_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities (null included) that cities maps to two or more distinct countries, sorted."""
    cities = _cities(spark, data_dir)
    countries = F.array_sort(F.collect_set("country")).cast("array<string>")
    grouped = cities.groupBy("city").agg(countries.alias("countries"))
    return grouped.where(F.size("countries") >= 2)


CITY_COUNTRY_CONFLICTS_SQL = """
SELECT city, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries
FROM cities GROUP BY city HAVING count(DISTINCT country) >= 2
"""
