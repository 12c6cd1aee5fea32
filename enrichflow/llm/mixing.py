"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents.  A document's virtual finish time is the
words its source has sent up to its end, divided by what the source is to contribute, so all
sources progress at the same virtual pace; taking documents in order of finish time until the
budget is full leaves each source at its target.  A source that must give more than it has
starts over, for up to ``passes`` rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.session import checkpointed
from enrichflow.sources.tables import read_table

#: Each source's shuffled order, and the range of finish times, is cut into this many parts, so
#: that no task has to add up a whole source.
PARTS = 1024


def shared_targets(sizes: Sequence[int], weights: Sequence[float], passes: int) -> list[float]:
    """Split ``sum(sizes)`` by weight; a share stops at ``passes`` times its size and the rest is split anew."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= passes * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(passes * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _sized(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """Size and place in the shuffled order of every row; rows without an id are shuffled by their text."""
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed))).alias("turn"),
        *more).withColumn("part", F.pmod("turn", F.lit(PARTS)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts the words of the text (0 for null).  Sources take the ``weights`` in order of
    their names, null last, over and over; together they are to fill as many words as ``docs``
    has.  Documents are taken whole, so a source can miss its target by about one document.
    The result depends only on ids, sources and sizes, and on the texts of rows without an id.
    Every row counts on its own, also if it repeats another.  One row per source comes to the
    driver.  Empty documents are taken with their neighbours and add nothing.
    """
    return _mix(docs, weights, passes, seed)


def _mix(docs: DataFrame, weights: Sequence[float], passes: int, seed: int, *more: Column) -> DataFrame:
    """The rows of :func:`mix_sources` with the columns ``more`` of their documents."""
    sized = _sized(docs, seed).transform(checkpointed)
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("sum")).transform(checkpointed)
    totals = parts.groupBy("source").agg(F.sum("sum").alias("sum")).orderBy(F.asc_nulls_last("source")).collect()
    targets = shared_targets([r["sum"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], passes)
    # As an Arrow table the rows go straight to the JVM; from a list, executors would start Python workers for them.
    sources = docs.sparkSession.createDataFrame(pa.table({
        "of": pa.array([r.source for r in totals], pa.string()), "source_size": pa.array([r["sum"] for r in totals], pa.int64()),
        "target": pa.array(targets, pa.float64())}))
    budget = sum(r["sum"] for r in totals)

    before = Window.partitionBy("source").orderBy("part")
    starts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), (F.sum("sum").over(before) - F.col("sum")).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)

    def place(rows):
        return (rows.withColumn("end", F.sum("size").over(within))
                .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
                .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of")))
                .withColumn("end", F.col("start") + F.col("end")).drop("s", "p", "start", "of", "part"))

    placed = place(sized).transform(checkpointed)

    def finish(turn):
        """Finish time of the document's copy in round ``turn``; null if it starts beyond 1, where the budget is full."""
        done = turn * F.col("source_size") + F.col("end")
        return F.when(done - F.col("size") < F.col("target"), done / F.col("target"))

    copies = (placed.where("size > 0").select("size", "turn", "doc_id", F.explode(F.array(*[finish(F.lit(k)) for k in range(passes)])).alias("at"))
              .where("at is not null").withColumn("slot", F.least(F.floor(F.col("at") * PARTS), F.lit(PARTS))).transform(checkpointed))
    slots = copies.groupBy("slot").agg(F.sum("size").alias("sum"))
    ahead = slots.select("slot", (F.sum("sum").over(Window.orderBy("slot")) - F.col("sum")).alias("ahead"), "sum")
    last = ahead.where(F.col("ahead") < budget).orderBy(F.desc("slot")).first()
    # Rows that tie in the order have the same size, so placing them anew takes as many of them.
    result = place(_sized(docs, seed, *more)) if more else placed
    if last is None:
        return result.withColumn("copies", F.lit(0)).drop("turn", "end")
    order = Window.orderBy("at", "turn", "doc_id")
    # Only the slot in which the budget fills up is added up row by row.
    cut = (copies.where(F.col("slot") == last.slot).withColumn("used", F.lit(last.ahead) + F.sum("size").over(order))
           .where(F.col("used") <= budget).agg(F.max(F.struct("at", "turn", "doc_id")).alias("cut")).first().cut)
    at, turn, doc_id = cut if cut else (last.slot / PARTS, -2**63, None)

    def taken(k):
        time = finish(F.lit(k))
        first = F.col("doc_id").isNull() if doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= doc_id)
        tie = (F.col("turn") < turn) | ((F.col("turn") == turn) & first)
        return F.when((time < at) | ((time == at) & tie), 1).otherwise(0)

    return result.withColumn("copies", sum((taken(k) for k in range(passes)), F.lit(0))).drop("turn", "end")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: some rows not at all, some up to ``passes`` times."""
    taken = _mix(docs, weights, passes, seed, F.struct(*docs.columns).alias("document")).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix as large as all documents together takes from each of them."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
