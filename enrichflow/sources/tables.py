"""Table sources: named Parquet tables, literal dimension tables and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small dimension table from literal rows (for dimension data held in code)."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, name: str = "n") -> DataFrame:
    """The integers ``first..last`` inclusive as one ``int`` column, generated on the executors."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))
