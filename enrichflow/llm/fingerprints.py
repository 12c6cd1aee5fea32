"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often each occurs.  Each of the samples draws, for
every word, gamma-distributed numbers that depend only on the word and the sample, and keeps
the word with the smallest score.  Two texts agree on a sample with a probability equal to
their generalised Jaccard similarity: the sum of the lesser weights over that of the greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.textarrays import mix, text_chunks, words
from enrichflow.sources.tables import read_table

SAMPLES = 64
_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(1, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
#: Draws that a word's hash picks from: r and c from Gamma(2, 1), beta uniform.
_R = _RNG.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_RNG.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _RNG.random(1 << 16, np.float32)
_LOW = np.uint64(0xFFFF)


def sample_scores(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each weighted term in each sample, (terms, SAMPLES); the smallest wins."""
    hashes = terms[:, None] * _FACTORS
    hashes ^= hashes >> np.uint64(32)
    r, beta = _R[hashes & _LOW], _BETA[hashes >> np.uint64(16) & _LOW]
    steps = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
    return _LOG_C[hashes >> np.uint64(32) & _LOW] - r * (steps - beta + 1)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """(texts, SAMPLES) numbers of 16 bits; equal texts have equal rows, texts without words zeros."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for first, data, offsets in text_chunks(texts, 8_000_000):
        found = words(data, offsets)
        terms, counts, bounds = [], [], [0]
        for i in range(len(offsets) - 1):
            own, count = np.unique(found.hashes[found.bounds[i]:found.bounds[i + 1]], return_counts=True)
            terms.append(own)
            counts.append(count)
            bounds.append(bounds[-1] + len(own))
        terms, counts, bounds = np.concatenate(terms), np.concatenate(counts).astype(np.uint64), np.array(bounds)
        # A word that many texts hold equally often is scored once.
        keys, rows, which = np.unique(mix(terms + counts), return_index=True, return_inverse=True)
        scores = np.concatenate([sample_scores(terms[part], counts[part]) for part in np.array_split(rows, len(rows) // 50_000 + 1)])
        at = 0
        while at < len(offsets) - 1:
            end = min(max(at + 1, int(np.searchsorted(bounds, bounds[at] + 100_000, "right")) - 1), len(offsets) - 1)
            full = at + np.flatnonzero(np.diff(bounds[at:end + 1]))
            if len(full):
                least = np.minimum.reduceat(scores[which[bounds[at]:bounds[end]]], bounds[full] - bounds[at])
                out[first + full] = mix(least.view(np.uint32).astype(np.uint64)) & _LOW
            at = end
    return out


def _with_next(rows: list[tuple[int | None, str, str]], own: np.ndarray, following: np.ndarray) -> dict[str, pa.Array]:
    """Results for (doc_id, text, next text) with the fingerprints of text and next text."""
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for _, text, after in rows]
    prints = fingerprints(pa.array(edited, pa.string()))
    return {"doc_id": pa.array([doc_id for doc_id, _, _ in rows], pa.int64()), "n_chars": pa.array([len(text) for _, text, _ in rows], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
            "fingerprint": pa.array([p.tobytes() for p in own], pa.binary()), "edited_fingerprint": pa.array([p.tobytes() for p in prints], pa.binary()),
            "near_edited": pa.array((own == prints).mean(1)), "near_next": pa.array((own == following).mean(1))}


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next; its first and last text go along."""
    task = TaskContext.get().partitionId()
    before: tuple[int | None, str] | None = None
    before_print = np.zeros((0, SAMPLES), np.uint16)
    for batch in batches:
        for first, _, offsets in text_chunks(batch.column(1), 8_000_000):
            part = batch.slice(first, len(offsets) - 1)
            texts = part.column(1).fill_null("")
            rows = list(zip(part.column(0).to_pylist(), texts.to_pylist()))
            prints = np.concatenate([before_print, fingerprints(texts)])
            if before is None:
                yield _end(task, True, rows[0])
            else:
                rows = [before, *rows]
            if len(rows) > 1:
                done = _with_next([(*a, b[1]) for a, b in zip(rows, rows[1:])], prints[:-1], prints[1:])
                n = len(rows) - 1
                yield pa.record_batch({**done, "task": pa.nulls(n, pa.int32()), "head": pa.nulls(n, pa.bool_()), "text": pa.nulls(n, pa.string())})
            before, before_print = rows[-1], prints[-1:]
    if before is not None:
        yield _end(task, False, before)


def _end(task: int, head: bool, row: tuple[int | None, str]) -> pa.RecordBatch:
    empty = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.binary(), "edited_fingerprint": pa.binary(), "near_edited": pa.float64(), "near_next": pa.float64()}
    return pa.record_batch({"doc_id": pa.array([row[0]], pa.int64()), **{name: pa.nulls(1, kind) for name, kind in empty.items()},
                            "task": pa.array([task], pa.int32()), "head": pa.array([head]), "text": pa.array([row[1]], pa.string())})


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch(_with_next(list(zip(*(c.to_pylist() for c in batch.columns))), fingerprints(batch.column(1)), fingerprints(batch.column(2))))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and say how near they and the next text are.

    The edited text replaces the last half of the characters (rounded down) by the first as
    many of the next document in order of ``doc_id``, or all it has; the first follows the
    last.  Likeness is the part of equal samples, 0 to 1.  Null texts count as empty; texts
    without words are all alike.  Null ids come first, rows that repeat an id in order of
    their text; a single row is its own next.  No rows give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (rows.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
           .mapInArrow(_in_order, f"{_RESULT}, task int, head boolean, text string").checkpoint())
    done = out.where("task is null").drop("task", "head", "text")
    # The last text of each sorted partition continues with the first of the next one that has rows.
    filled = [r.task for r in out.where("head").select("task").orderBy("task").collect()]
    if not filled:
        return done
    after = spark.createDataFrame(list(zip(filled, filled[1:] + filled[:1])), "task int, next int")
    heads = out.where("head").select(F.col("task").alias("next"), F.col("text").alias("after"))
    seams = out.where("not head").join(after, "task").join(heads, "next").select("doc_id", "text", "after")
    return done.union(seams.mapInArrow(_pairs, _RESULT))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, in hexadecimal."""
    found = fingerprint_edits(read_table(spark, data_dir, "documents"))
    return found.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})
