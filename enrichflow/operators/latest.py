"""One row per key: the latest or earliest version of each key.

These are aggregations (``max``/``min`` of a struct whose first fields are the
ordering columns), not windows: Spark combines rows map-side before the
shuffle, so a key holding a third of all rows costs one partial row per task
instead of one sorted partition.  Ties on the ordering columns are broken by
the remaining columns, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None,
          agg) -> DataFrame:
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order]
    packed = agg(F.struct(*order, *rest)).alias("__picked")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"__picked.{c}").alias(c) for c in columns]))


def keep_latest(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order``; output is keys then ``columns``."""
    return _pick(df, keys, order, columns, F.max)


def keep_earliest(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the least ``order``; output is keys then ``columns``."""
    return _pick(df, keys, order, columns, F.min)
