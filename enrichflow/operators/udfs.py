"""User functions for logic that no built-in expression covers.

Both run in Python workers on Arrow batches: :func:`side_input_udf` applies a
scalar function that reads a broadcast side input (a small mapping shipped once
per executor), and :func:`map_rows` maps whole rows to new rows batch by batch.
Prefer built-in expressions and joins wherever they can state the logic: they
stay in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string


def side_input_udf(spark: SparkSession, fn: Callable[[Mapping, object], object], side: Mapping,
                   return_type: DataType | str):
    """A vectorized UDF computing ``fn(side, value)`` for each value of its argument.

    ``side`` is broadcast once to every executor; nulls reach ``fn`` as ``None``.
    """
    shared = spark.sparkContext.broadcast(dict(side))
    kind = _parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    arrow = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([fn(shared.value, value) for value in values.to_pylist()], arrow)

    return apply


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    """Map every row (a dict of its fields, read by name) to a new row of ``schema``."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(row) for row in batch.to_pylist()], arrow)

    return df.mapInArrow(run, out_schema)
