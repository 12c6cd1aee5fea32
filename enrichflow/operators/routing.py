"""Routing one input to several named outputs, and tracing records through a stage."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, branches: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One DataFrame per branch; each predicate is tested on its own, so a row may
    reach none, one or several branches."""
    return {name: df.where(pred) for name, pred in branches.items()}


def tag_branches(df: DataFrame, branches: Mapping[str, Column], col: str = "branch") -> DataFrame:
    """Single-scan routing: one output row per (row, branch it reaches), tagged ``col``.

    A row reaching no branch disappears; one reaching two appears twice.
    """
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in branches.items()])
    return df.withColumn(col, F.explode(F.array_compact(names)))


def write_branches(df: DataFrame, branches: Mapping[str, Column], path: str,
                   col: str = "branch", fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write every branch to its own folder ``<path>/<col>=<name>`` in one pass over ``df``."""
    tag_branches(df, branches, col).write.format(fmt).mode(mode).partitionBy(col).save(path)
    return path


@contextmanager
def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Compute ``df`` once for several actions inside the ``with`` block, then release it.

    Only for inputs that fit the cluster's memory and disk; a single action over
    all branches (:func:`tag_branches`, ``count_if``) needs no cache at all.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def trace(df: DataFrame, stage: str, value: str, keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """One trace row per record passing ``stage``: ``"<stage> element=<value>"``.

    The value is printed in plain decimal (``null`` for null); the data is not
    changed.  This is a table of trace lines rather than executor log lines, so
    it can be counted, searched and stored.
    """
    text = F.coalesce(F.col(value).cast("string"), F.lit("null"))
    return df.select(*keep_cols, F.lit(stage).alias("stage"),
                     F.concat(F.lit(f"{stage} element="), text).alias("message"))
