"""Packing documents into training sequences by patterns of lengths.

How to pack depends only on how many pieces there are of each length, at most as many numbers
as a sequence has tokens.  All ways to fill a sequence exactly with few pieces are the
patterns; non-negative least squares fits how often to repeat each so that together they use
up the histogram; the repeats are rounded, and best-fit-decreasing packs what they leave.  Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.llm.tokens import encoder, piece_starts, read_definition
from enrichflow.sources.tables import read_table

#: Pieces of one length are ranked in this many parts.
PARTS = 256


def _pieces(definition: str, longest: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows: list[tuple[int, int, int, int, int]] = []
                part = batch.slice(first, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    starts = piece_starts(len(ids), longest)
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                columns = list(zip(*rows))
                yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                       *(pa.array(c, pa.int64()) for c in columns[2:])],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, definition: str, longest: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut if over ``longest``.

    Null and empty texts consist of ``end_id`` alone.  No id is lost: a document's pieces are
    gapless, and only the first may be shorter than ``longest`` where it was cut.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pieces(definition, longest, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_patterns(capacity: int) -> np.ndarray:
    """All ways to add up one to three lengths to ``capacity``, in descending order; 0 fills up."""
    a, b = np.meshgrid(np.arange(1, capacity + 1), np.arange(capacity + 1), indexing="ij")
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], 1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats x >= 0 of the patterns for which the lengths they use come closest to ``counts``.

    Multiplicative updates keep x non-negative and never worsen the squared distance.
    """
    used = patterns > 0
    ready = (np.where(used, counts[patterns], 1) > 0).all(1)
    rows, used = patterns[ready], used[ready]
    wanted = np.where(used, counts[rows], 0).sum(1).astype(float)
    x = np.where(used, counts[rows], np.inf).min(1, initial=np.inf) / max(1, len(rows)) if len(rows) else np.zeros(0)
    for _ in range(steps if len(rows) else 0):
        made = sum(np.bincount(rows[:, k], x * used[:, k], len(counts)) for k in range(3))
        x = x * wanted / np.maximum(np.where(used, made[rows], 0).sum(1), 1e-12)
    out = np.zeros(len(patterns))
    out[ready] = x
    return out


def plan_packing(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, how many such sequences) that use up ``counts``.

    ``counts[n]`` pieces have length n; the last index is a sequence's capacity.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], most: int) -> None:
        need = {n: lengths.count(n) for n in lengths}
        times = min(most, *(int(left[n]) // k for n, k in need.items()))
        if times > 0:
            plan.append((lengths, times))
            for n, k in need.items():
                left[n] -= k * times

    take((capacity,), int(left[capacity]))
    patterns = exact_patterns(capacity)
    repeats = fit_repeats(patterns, left)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        take(tuple(int(n) for n in patterns[i] if n), int(repeats[i] + 0.5))
    # Best fit, longest first; sequences filled alike are handled together.
    open_: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not open_[room]:
                room += 1
            if room > capacity:
                each = capacity // length
                full, rest = divmod(int(left[length]), each)
                for k, times in ((each, full), (rest, 1)):
                    if k and times:
                        group = open_[capacity - k * length]
                        group[(length,) * k] = group.get((length,) * k, 0) + times
                left[length] = 0
                break
            lengths, times = open_[room].popitem()
            each = min(room // length, int(left[length]))
            now = min(times, int(left[length]) // each)
            if times > now:
                open_[room][lengths] = times - now
            more = lengths + (length,) * each
            group = open_[room - each * length]
            group[more] = group.get(more, 0) + now
            left[length] -= each * now
            room = length
    return plan + [(lengths, times) for group in open_ for lengths, times in group.items()]


@dataclass(frozen=True)
class _Slots:
    """Places in order of (length, first rank): a run of ranks of one length, each in its own sequence."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


def _slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> _Slots:
    rank, rows, sequence = [0] * (capacity + 1), [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append(((n << 48) + rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    keys, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return _Slots(keys, sequences, offsets)


def _placed(slots: _Slots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy()
                at = np.searchsorted(slots.keys, keys, "right") - 1
                yield pa.record_batch([*batch.columns[:-1], pa.array(slots.sequences[at] + keys - slots.keys[at]), pa.array(slots.offsets[at])],
                                      [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``capacity``, any others) with ``sequence_id`` and ``offset``.

    Each sequence holds at most ``capacity`` tokens, without gaps from offset 0.  Only the
    number of pieces of each length reaches the driver.  Repeated rows are packed each on its
    own; no rows give no rows.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    before = by_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = (pieces.withColumn("within", within).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within") - 1)
              .select(*[c for c in pieces.columns if c != "part"], "rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return ranked.mapInArrow(_placed(_slots(plan_packing(counts), capacity)), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every piece of every document goes; ``tokenizer`` is a file for the ``tokenizers`` library."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(docs, read_definition(path), capacity, end_id).checkpoint(), capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
