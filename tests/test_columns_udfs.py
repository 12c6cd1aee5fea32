"""Column reshaping and the user-function forms, checked against the native lookup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrichflow.operators.columns import derive, drop_right_keys, rename_all
from enrichflow.operators.enrich import lookup
from enrichflow.operators.udfs import map_rows, side_input_udf


def test_rename_derive_and_drop_right_key(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    renamed = rename_all(df, ["id", "name"])
    assert renamed.columns == ["id", "name"]
    with pytest.raises(ValueError):
        rename_all(df, ["only"])
    derived = derive(renamed, name=F.upper("name"), twice=F.col("id") * 2)
    assert tuple(derived.first()) == (1, "A", 2)
    right = spark.createDataFrame([(1, "r")], "id int, v string")
    joined = drop_right_keys(renamed.join(right, renamed["id"] == right["id"]), right, ["id"])
    assert joined.columns == ["id", "name", "v"]


def test_udf_forms_equal_native_lookup(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    persons = spark.read.parquet(f"{data_dir}/persons.parquet").select("person_id", "city")
    cities = spark.read.parquet(f"{data_dir}/cities.parquet")
    native = {r.person_id: r.country
              for r in lookup(persons, cities, "city", "country").collect()}
    mapping = {r.city: r.country
               for r in cities.groupBy("city").agg(F.max("country").alias("country")).collect()}
    country_of = side_input_udf(spark, lambda side, city: side.get(city, "UNKNOWN") if city in side
                                else "UNKNOWN", mapping, "string")
    by_udf = {r.person_id: r.country
              for r in persons.select("person_id", country_of("city").alias("country")).collect()}
    assert by_udf == native

    def enrich(row):
        city = row["city"]
        return {"person_id": row["person_id"], "city": city,
                "country": mapping[city] if city in mapping else "UNKNOWN"}

    mapped = map_rows(persons, enrich, "person_id long, city string, country string")
    assert {r.person_id: r.country for r in mapped.collect()} == native


def test_user_functions_keep_nulls_and_long_integers(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    same = side_input_udf(spark, lambda side, n: side.get(n, n), {None: -1}, "long")
    assert [r.n for r in df.select(same("n").alias("n")).collect()] == [9007199254740993, -1]
    assert [r.n for r in map_rows(df, lambda row: row, "n long").collect()] == [9007199254740993, None]
