"""Counting records: totals, per-branch counts, counters observed during a write,
and per-unit counter reports with a job total.

Counters are ordinary aggregates (``count_if``), so they are computed with
partial aggregation on every executor and are exact; none uses accumulators
updated inside transformations, which over-count when work is recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row with the number of rows of ``df`` (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def branch_counts(df: DataFrame, branches: Mapping[str, Column]) -> DataFrame:
    """One row, one column per branch: rows whose predicate is true, from one scan."""
    return df.agg(*[F.count_if(pred).alias(name) for name, pred in branches.items()])


def with_counters(df: DataFrame, counters: Mapping[str, Column],
                  name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach named counters gathered as a by-product of the next action on the result.

    Attach directly before the write: the counters then run in the write's
    final stage, where Spark applies each partition's update once even when a
    task is retried.  Read ``observation.get`` only after the action.
    """
    obs = Observation(name) if name else Observation()
    observed = df.observe(obs, *[F.count_if(pred).alias(n) for n, pred in counters.items()])
    return observed, obs


def counter_report(df: DataFrame, counters: Mapping[str, Column], by: str | None = None,
                   unit: str = "unit", sums: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Counters per unit of work plus one job-total row whose unit is null.

    The unit is column ``by``, or the Spark partition that processed the row.
    ``sums`` adds derived counters, e.g. ``{"all_count": ["even", "odd"]}``.
    One pass over ``df``: a rollup yields the per-unit rows and the total
    together, and a constant zero row is merged into the total so that it exists
    even on empty input (all zeros).
    """
    unit_name = by or unit
    base = df if by else df.withColumn(unit_name, F.spark_partition_id())
    rolled = base.rollup(unit_name).agg(
        *[F.count_if(pred).alias(n) for n, pred in counters.items()],
        F.grouping(unit_name).cast("int").alias("__total"))
    unit_type = rolled.schema[unit_name].dataType
    zero = df.sparkSession.range(1).select(
        F.lit(None).cast(unit_type).alias(unit_name),
        *[F.lit(0).cast("long").alias(n) for n in counters], F.lit(1).alias("__total"))
    merged = rolled.unionByName(zero).groupBy(unit_name, "__total").agg(
        *[F.sum(n).cast("long").alias(n) for n in counters])
    report = merged.drop("__total")
    for name, parts in (sums or {}).items():
        expr = None
        for p in parts:
            expr = F.col(p) if expr is None else expr + F.col(p)
        report = report.withColumn(name, expr)
    return report
