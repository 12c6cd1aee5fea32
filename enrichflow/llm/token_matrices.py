"""Packed token ids in binary form, ready to be read into training batches.

Documents are packed best fit, longest first.  A segment tree over the room left in open rows
finds the fullest row that still takes a piece in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.tokens import encoder, largest_id, piece_starts, read_definition
from enrichflow.sources.tables import read_table

#: Documents are packed in groups of about this many tokens, which bounds a task's memory.
GROUP_TOKENS = 8_000_000


class RoomTree:
    """Open rows by the room they have left; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """(room, row) of a row with the least room of at least ``least``, which is closed."""
        node = self.leaves + least
        while not self.open[node]:
            while node & 1:  # a right child: what follows it hangs from a node further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers, each row of at most ``capacity`` in total."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, row = tree.take(length) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > length:
            tree.add(room - length, row)
    return rows


_SEGMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64())])
SCHEMA = "ids binary, positions binary, cumulative_lengths array<int>, segments array<struct<doc_id: long, start: long>>"


def _matrix_rows(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, pad_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    rows = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), capacity)
    for first in range(0, len(rows), 1000):
        part = rows[first:first + 1000]
        ids = np.full((len(part), capacity), pad_id, kind)
        positions = np.zeros((len(part), capacity), kind)
        ends = []
        for i, row in enumerate(part):
            at = [0]
            for piece in row:
                own = pieces[piece][2]
                ids[i, at[-1]:at[-1] + len(own)] = own
                positions[i, at[-1]:at[-1] + len(own)] = np.arange(len(own))
                at.append(at[-1] + len(own))
            ends.append(at)
        yield pa.record_batch({
            "ids": pa.array([r.tobytes() for r in ids], pa.binary()), "positions": pa.array([r.tobytes() for r in positions], pa.binary()),
            "cumulative_lengths": pa.array(ends, pa.list_(pa.int32())),
            "segments": pa.array([[{"doc_id": pieces[p][0], "start": pieces[p][1]} for p in row] for row in part], pa.list_(_SEGMENT))})


def _packed(definition: str, capacity: int, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, held = encoder(definition), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype(kind)
                starts = piece_starts(len(ids), capacity)
                pieces += [(doc_id, start, ids[start:end]) for start, end in zip(starts, [*starts[1:], len(ids)])]
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from _matrix_rows(pieces, capacity, end_id, kind)
                    pieces, held = [], 0
        if pieces:
            yield from _matrix_rows(pieces, capacity, end_id, kind)
    return run


def token_matrix(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 50256) -> DataFrame:
    """One row of a packed id matrix per row.

    * ``ids``: ``capacity`` little-endian ids, filled up with ``end_id``.  They take 2 bytes
      each, or 4 if the tokenizer has an id (or ``capacity`` is) beyond 65,535.
    * ``positions``: as many numbers of that size that start again from 0 with every segment.
    * ``cumulative_lengths``: 0, then the end of each segment, as attention kernels for
      variable lengths take them.
    * ``segments``: the document of each segment and where in its ids it starts.

    A document is its ids and ``end_id``; a longer one than ``capacity`` is cut without loss.
    Null and empty texts consist of ``end_id`` alone.  Documents are packed with others of
    the same input split, so nothing is shuffled.  No rows give no rows.
    """
    definition = read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    kind = "<u2" if max(largest_id(definition), end_id, capacity) < 1 << 16 else "<u4"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _packed(definition, capacity, end_id, kind), SCHEMA)


def document_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 ids."""
    return token_matrix(read_table(spark, data_dir, "documents"))
