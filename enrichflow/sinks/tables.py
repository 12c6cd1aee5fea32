"""Table writers.

* :func:`append_table` appends to a catalog table, creating it from the
  DataFrame's schema if missing.  Columns match by name; an extra column fails.
* :func:`staged_append` first writes every row to a staging Parquet folder and
  only then appends the staged rows, so a failure while computing the rows
  leaves the target untouched.
* :func:`overwrite_table` replaces a (partitioned) path table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def append_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append ``df`` to catalog table ``table``; create it (at ``location``) if missing.

    A rerun appends the same rows again: appends are not deduplicated.
    """
    writer = df.write.mode("append").format("parquet")
    if location and not _table_exists(df.sparkSession, table):
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def add_missing_columns(df: DataFrame, table: str) -> None:
    """Add to ``table`` the columns of ``df`` that it lacks; they are null in the rows it holds."""
    spark = df.sparkSession
    held = {c.lower() for c in spark.table(table).columns}
    missing = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in held]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def staged_append(df: DataFrame, table: str, staging_dir: str,
                  location: str | None = None, add_columns: bool = False) -> DataFrame:
    """Stage all rows of ``df`` as Snappy Parquet, then append the staged rows to ``table``.

    Returns the staged rows: exactly the rows this run added.  The staging
    folder is a fresh sub-folder of ``staging_dir`` and is kept so the returned
    DataFrame stays readable.  With ``add_columns``, columns that an existing table lacks
    are added to it once the rows are staged.
    """
    spark = df.sparkSession
    staged_path = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if add_columns and _table_exists(spark, table):
        add_missing_columns(staged, table)
    append_table(staged, table, location)
    return staged


#: Marks partition values that are empty: Spark stores an empty string as null.
_EMPTY = "__empty__"


def to_partition(value: Column) -> Column:
    """A string partition value as stored; only empty ones (and any that look like their mark) differ."""
    return F.when((value == "") | value.startswith(_EMPTY), F.concat(F.lit(_EMPTY), value)).otherwise(value)


def from_partition(value: Column) -> Column:
    """The string that :func:`to_partition` stored."""
    return F.when(value.startswith(_EMPTY), F.substring(value, len(_EMPTY) + 1, 2**31 - 1)).otherwise(value)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` (a rerun replaces, never adds); read it back.

    Empty strings in partition columns are stored under a mark of their own (:func:`to_partition`),
    as Spark would return them as null.
    """
    schema, texts = df.schema, [c for c in partition_by if dict(df.dtypes)[c] == "string"]
    for name in texts:
        df = df.withColumn(name, to_partition(F.col(name)))
    if partition_by:
        # Rows of one partition value go to few tasks (a few files per folder);
        # adaptive execution splits a value that holds too many rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # Read back with the written schema so partition values keep their types.
    stored = df.sparkSession.read.schema(schema).format(fmt).load(path)
    return stored.select(*[from_partition(F.col(c)).alias(c) if c in texts else c for c in schema.names])
