"""Column-level reshaping: positional renames, derived columns, dropping a join's right key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the number of names must match the columns."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Append computed columns, or replace columns of the same name."""
    return df.withColumns(exprs)


def drop_right_keys(joined: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """After ``left.join(right, cond)``, drop the right side's copy of each key and keep the
    left's (dropping by name would remove both)."""
    for key in keys:
        joined = joined.drop(right[key])
    return joined
