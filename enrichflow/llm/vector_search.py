"""Exact top-k search by inner product with a vector-approximation file.

The file holds a byte per component: the cell that the value lies in.  A search scans these
cells only.  They bound each score from both sides, and a vector whose upper bound is below
the k-th best lower bound of a query cannot be among its results.  Exact vectors are read for
the few that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.sources.tables import read_table

#: Vectors and queries meet in blocks of about this many rows.
BLOCK_ROWS = 4096
#: Cells per dimension, as many as a byte can name.
CELLS = 256

_BLOCK = "dims int, block int, ids binary, low binary, width binary, cells binary"
_QUERIES = "dims int, block int, ids binary, vectors binary"


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _block(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """One row that stands for all of ``table``."""
    return pa.table({"dims": table["dims"][:1], "block": table["block"][:1], "ids": [table["vec_id"].to_numpy().tobytes()],
                     **{name: [values.tobytes()] for name, values in columns.items()}})


def _encode(table: pa.Table) -> pa.Table:
    """The cells of a block of vectors and where they lie."""
    exact = _matrix(table)
    low = exact.min(0)
    width = (exact.max(0) - low) // CELLS + 1
    return _block(table, low=low, width=width, cells=((exact - low) // width).astype(np.uint8))


def _keep(table: pa.Table) -> pa.Table:
    return _block(table, vectors=_matrix(table))


def _scan(k: int):
    """Per query and block, the vectors that can be among the ``k`` best of the block, with bounds of their scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, low, width, query_ids, queries = (
                    np.frombuffer(row[name], np.int64) for name in ("ids", "low", "width", "query_ids", "queries"))
                cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1).T.astype(float)
                queries = queries.reshape(len(query_ids), -1).astype(float)
                for first in range(0, len(queries), 256):
                    asked, names = queries[first:first + 256], query_ids[first:first + 256]
                    least = (asked * width) @ cells + (asked @ low + (np.minimum(asked, 0) * (width - 1)).sum(1))[:, None]
                    # What the position inside the cells can add, and room for rounding.
                    size = np.abs(asked) @ (np.abs(low) + width * CELLS)
                    room, slack = np.abs(asked) @ (width - 1), size * len(width) * 1e-15
                    least[names[:, None] == ids] = -np.inf
                    best = np.partition(least, -k, 1)[:, -k] if len(ids) >= k else np.full(len(asked), -np.inf)
                    of, at = np.nonzero((least >= (best - room - 2 * slack)[:, None]) & (least > -np.inf))
                    yield pa.record_batch({
                        "query_id": pa.array(names[of]), "vec_id": pa.array(ids[at]),
                        "least": pa.array(least[of, at] - slack[of]), "most": pa.array(least[of, at] + room[of] + slack[of])})
    return run


def _usable(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")


def candidates(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, vec_id)``: all that can be among the ``k`` best of a query, judged by cells alone."""
    def blocks(rows: DataFrame, write, schema: str) -> DataFrame:
        count = max(1, -(-rows.count() // BLOCK_ROWS))
        return rows.select("vec_id", "vector", F.size("vector").alias("dims"),
                           F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int").alias("block")
                           ).groupBy("dims", "block").applyInArrow(write, schema)

    stored = blocks(vectors, _encode, _BLOCK).checkpoint()
    asked = blocks(queries, _keep, _QUERIES).select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Each block of queries visits every block of cells of its length.
    visits = asked.join(stored.select("dims", "block"), "dims")
    bounded = visits.join(stored, ["dims", "block"]).mapInArrow(
        _scan(k), "query_id long, vec_id long, least double, most double").checkpoint()
    # With fewer than k others, all of them are results.
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least")))
    reached = (bounded.withColumn("place", place).where(F.col("place") <= k).groupBy("query_id")
               .agg(F.when(F.count("*") == k, F.min("least")).alias("reached")))
    return bounded.join(reached, "query_id").where("reached is null or most >= reached").select("query_id", "vec_id").distinct()


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query, exactly.

    Both inputs hold ``vec_id`` and ``vector``, an array of whole numbers.  Ties go to the
    smaller ``vec_id``; a query never finds its own id, and finds only vectors of its own
    length.  Null vectors, vectors with null components and null ids take no part; of rows that
    repeat an id, all can be found and one is searched for.  Fewer than ``k`` others give
    fewer rows.
    """
    stored = _usable(vectors)
    # The checkpoint fixes which of the rows that repeat an id is searched for.
    asked = _usable(queries).dropDuplicates(["vec_id"]).checkpoint()
    scored = (candidates(stored, asked, k).join(stored, "vec_id")
              .join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
              .where(F.size("vector") == F.size("query"))
              .select("query_id", "vec_id", F.aggregate(F.zip_with("vector", "query", lambda v, q: v * q), F.lit(0).cast("long"), lambda total, v: total + v).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest others of every 50th embedding, in steps of 1/256 per component."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        "not exists(x, v -> v is null or isnan(v) or abs(v) = double('infinity'))")
    whole = rows.select("vec_id", F.transform("x", lambda v: F.floor(v * 256)).alias("vector"))
    return top_k(whole, whole.where("vec_id % 50 = 0"))
