"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.session import checkpointed, no_shuffle_files_left


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    The component is named by its smallest node.  Alternating large-star and small-star
    steps hook every node to ever smaller neighbours, so the number of steps grows with
    the logarithm of the longest chain.  A node's neighbours are never gathered in one
    place: their minimum is combined map-side and joined back, and adaptive execution
    splits the join of a node that has very many.  Loops, repeated edges and nulls are
    harmless; no edges give no rows.
    """
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v and a is not null and b is not null")
             .distinct().transform(checkpointed))
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hooked = large.join(least, "u")
        links = (hooked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct().transform(checkpointed))
        with no_shuffle_files_left(links.sparkSession):
            state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
