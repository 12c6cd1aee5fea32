"""Toxicity scores from a factorisation machine over hashed terms.

Besides a weight per term the machine learns a short vector per term; the product of two
vectors says what the pair adds, so an insult next to the mention of a group can weigh more
than both alone, which additive weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.language_id import held_out
from enrichflow.llm.textarrays import PUNCTUATION, sums, text_chunks, words
from enrichflow.sources.tables import read_table

#: Terms are hashed to this many slots.
SLOTS = 1 << 20


def _terms(data: np.ndarray, offsets: np.ndarray, of_slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term slots per text, ascending, and their bounds; ``of_slot`` keeps those >= 0, renumbered."""
    found = words(data, offsets, PUNCTUATION)
    slots = (found.hashes % np.uint64(SLOTS)).astype(np.int64)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    if of_slot is not None:
        slots = of_slot[slots]
        texts, slots = texts[slots >= 0], slots[slots >= 0]
    keys = np.unique(texts * SLOTS + slots)
    return keys % SLOTS, np.searchsorted(keys, np.arange(len(offsets)) * SLOTS)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            slots, bounds = _terms(data, offsets)
            yield pa.record_batch({"label": batch.column(0).slice(first, len(bounds) - 1),
                                   "slots": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(slots.astype(np.int32)))})


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the terms that carry signal; ``of_slot`` maps a slot to its row, or -1."""

    bias: float
    of_slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        vectors = self.factors[rows]
        pairs = sums(vectors, bounds) ** 2 - sums(vectors ** 2, bounds)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums(self.weights[rows], bounds) + pairs.sum(1) / 2, -30, 30)))


def _dense(slots: np.ndarray, text: np.ndarray, of_slot: np.ndarray, n: int, width: int) -> np.ndarray:
    """A row per text that marks its terms among the ``width`` chosen ones."""
    x = np.zeros((n, max(1, width)), np.float32)
    rows = of_slot[slots]
    x[text[rows >= 0], rows[rows >= 0]] = 1
    return x


def _in_pairs(toxic: np.ndarray, slots: np.ndarray, text: np.ndarray, seen: np.ndarray, frequent: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent slots and, for each, how much its best pair tells beyond both terms alone.

    The measure is in standard deviations of a pair without such an effect.
    """
    slots_of = np.argsort(-seen, kind="stable")[:frequent]
    slots_of = slots_of[seen[slots_of] > 0]
    of_slot = np.full(SLOTS, -1, np.int64)
    of_slot[slots_of] = np.arange(len(slots_of))
    x = _dense(slots, text, of_slot, len(toxic), len(slots_of))
    together, toxic_together = x.T @ x, x[toxic].T @ x[toxic]
    rate, alone = toxic.mean(), np.diag(toxic_together) / np.diag(together)
    beyond = np.abs(toxic_together - together * (alone[:, None] + alone - rate)) / np.sqrt(rate * (1 - rate) * together + 1)
    np.fill_diagonal(beyond, 0)
    return slots_of, beyond.max(1)


def train(labels: np.ndarray, slots: np.ndarray, bounds: np.ndarray, terms: int = 768, factors: int = 4,
          steps: int = 250, decay: float = 2e-5, surprise_least: float = 2.5, pair_surprise_least: float = 7.0,
          seed: int = 11) -> FactorizationMachine:
    """Fit on texts given as distinct term slots.

    Up to ``terms`` slots count: those that tell the labels apart by ``surprise_least`` standard
    deviations, or that do so in a pair with another one by ``pair_surprise_least`` more than both
    alone.  Pairs need the higher bar because there are millions of them.
    """
    n, toxic = len(labels), labels.astype(bool)
    rate = toxic.mean() if n else 0.0
    of_slot = np.full(SLOTS, -1, np.int64)
    if not 0 < rate < 1:
        return FactorizationMachine(float(np.log((rate * n + 0.5) / (n - rate * n + 0.5))), of_slot, np.zeros(1), np.zeros((1, factors)))
    text = np.repeat(np.arange(n), np.diff(bounds))
    seen = np.bincount(slots, minlength=SLOTS)
    with_label = np.bincount(slots[toxic[text]], minlength=SLOTS)
    # Distance from the count that chance would give, in standard deviations.
    surprise = np.abs(with_label - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1)
    strength = surprise / surprise_least
    paired, beyond = _in_pairs(toxic, slots, text, seen)
    strength[paired] = np.maximum(strength[paired], beyond / pair_surprise_least)
    chosen = np.argsort(-strength, kind="stable")[:terms]
    chosen = chosen[strength[chosen] >= 1]
    of_slot[chosen] = np.arange(len(chosen))
    x = _dense(slots, text, of_slot, n, len(chosen))
    rng = np.random.default_rng(seed)
    w = np.concatenate([np.zeros((x.shape[1], 1)), rng.normal(0, 0.02, (x.shape[1], factors))], 1).astype(np.float32)
    bias = np.log(rate / (1 - rate))
    mean, var = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        out = x @ np.concatenate([w, w[:, 1:] ** 2], 1)
        inner = out[:, 1:factors + 1]
        p = 1 / (1 + np.exp(-np.clip(bias + out[:, 0] + (inner ** 2 - out[:, factors + 1:]).sum(1) / 2, -30, 30)))
        error = ((p - labels) / n).astype(np.float32)
        back = x.T @ np.concatenate([error[:, None], error[:, None] * inner], 1)
        back[:, 1:] -= w[:, 1:] * back[:, :1]
        back += decay * w * np.array([1] + [5] * factors, np.float32)
        mean, var = 0.9 * mean + 0.1 * back, 0.999 * var + 0.001 * back ** 2
        w = w - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(var / (1 - 0.999 ** step)) + 1e-8)
        bias -= 2.0 * float(error.sum())
    return FactorizationMachine(float(bias), of_slot, w[:, 0], w[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> FactorizationMachine:
    """Learn from about ``sample_rows`` rows of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    Labels or texts that are null are ignored; without both kinds of label the machine gives
    everything the same score.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("doc_id is not null and toxic in (0, 1)")
    share = min(1.0, sample_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("label", "text").mapInArrow(_term_lists, "label int, slots array<int>").toArrow())
    lists = rows.column("slots").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return train(rows.column("label").to_numpy(), lists.flatten().to_numpy().astype(np.int64), bounds)


def _score(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                scores = model.scores(*_terms(data, offsets, model.of_slot))
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(scores)), "score": pa.array(scores.astype(np.float64))})
    return run


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` for every row from its whole text; null and empty texts get the score of no terms."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_score(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out(4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
