"""Mergeable approximate aggregates.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task keeps
a fixed-size sketch per group, so a group holding a third of all rows costs the
same as any other.  Small groups stay in the sketch's exact list mode.
Quantiles use ``percentile_approx`` (a mergeable quantile summary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sketch size 2**14: relative standard error about 0.8%.
DEFAULT_LG_K = 14
#: Rank error of ``percentile_approx`` is about ``1 / accuracy`` of the group size.
DEFAULT_ACCURACY = 10_000


def distinct_sketch(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """A mergeable sketch of the distinct non-null values, to be stored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)


def approx_distinct(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Approximate number of distinct non-null values (a long).

    The sketch takes hashes of the values, since it would skip empty strings.
    """
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k))


def approx_quantiles(col: Column | str, quantiles: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles of ``col``, non-decreasing in ``quantiles``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(quantiles), accuracy)
