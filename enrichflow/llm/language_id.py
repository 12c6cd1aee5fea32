"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter is one array of bit masks with a bit per language.  Looking an n-gram up reads a
few masks and combines them with AND, which yields all languages that list the n-gram at
once.  A text's hits per language, less the share that false positives explain, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.textarrays import PUNCTUATION, WIDE_CHUNK_BYTES, lower, mix, sums, text_chunks
from enrichflow.sources.tables import read_table

#: Bytes of an n-gram (accented letters take two).
GRAM = 5
#: Masks are looked up at this many places per n-gram.
LOOKUPS = 3
UNKNOWN = "und"
#: A text with fewer n-grams than this may lack known ones by chance.
TELLING_GRAMS = 40

_FOLD = lower(np.arange(256, dtype=np.uint8))
_FOLD[PUNCTUATION] = 32
_FOLD[48:58] = 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as integers, and their bounds per text; none crosses texts."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = _FOLD[data]
    n = len(data) - GRAM + 1
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM):
        codes = (codes << np.uint64(8)) | folded[k:n + k]
    inside = np.ones(n, bool)
    for cut in offsets[1:-1]:
        inside[max(0, cut - GRAM + 1):cut] = False
    # An n-gram that begins with two blanks says nothing that its neighbour does not.
    inside &= (codes >> np.uint64(8 * GRAM - 16)) != np.uint64(0x2020)
    places = np.flatnonzero(inside)
    return codes[places], np.searchsorted(places, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """What :func:`fit_languages` learns; small enough to go to every task."""

    languages: list[str]
    masks: np.ndarray            # (slots, 64-bit words of language bits)
    false_positives: np.ndarray  # per language, chance that an unlisted n-gram hits


def _places(codes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    hashes = mix(codes)
    for _ in range(LOOKUPS):
        yield hashes % np.uint64(slots)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))


def build_model(listed: dict[str, np.ndarray], slots: int = 1 << 18) -> LanguageModel:
    """A filter over the n-gram codes that each language lists."""
    languages = sorted(listed)
    masks = np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64)
    for i, language in enumerate(languages):
        for places in _places(listed[language], slots):
            masks[places, i // 64] |= np.uint64(1 << i % 64)
    filled = np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) / slots
                       for i in range(len(languages))])
    return LanguageModel(languages, masks, filled ** LOOKUPS)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and language: each n-gram and how many texts of the batch hold it."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        found: dict[str, list[np.ndarray]] = {}
        for first, data, offsets in text_chunks(batch.column(1), WIDE_CHUNK_BYTES):
            codes, bounds = _grams(data, offsets)
            for i in range(len(bounds) - 1):
                found.setdefault(languages[first + i], []).append(np.unique(codes[bounds[i]:bounds[i + 1]]))
        for language, codes in found.items():
            grams, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch({"lang": pa.array([language] * len(grams), pa.string()),
                                   "gram": pa.array(grams.view(np.int64)), "n": pa.array(counts)})


def fit_languages(labelled: DataFrame, sample_rows: int = 6_000, grams_per_language: int = 3_000) -> LanguageModel:
    """Learn the n-grams that most texts of a language hold from rows with ``text`` and ``lang``.

    About ``sample_rows`` rows are read, as many of each language as far as it has them and 50
    at least, chosen by a hash of the text so that reruns agree; each language lists its ``grams_per_language`` most widespread n-grams, so what reaches
    the driver is bounded.  Rows without text or language are ignored.
    """
    usable = (labelled.select("lang", "text").where("lang is not null and text is not null")
              .withColumn("turn", F.pmod(F.xxhash64("text"), F.lit(1_000_000))))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"), F.min("turn").alias("least")).checkpoint()
    each = max(50, sample_rows // max(1, sizes.count()))
    # The text that comes first is always read, so no language is left out by chance.
    ends = sizes.select("lang", F.greatest(F.lit(each * 1_000_000) / F.col("rows"), F.col("least") + 1).alias("end"))
    chosen = usable.join(F.broadcast(ends), "lang").where("turn < end").select("lang", "text")
    counts = chosen.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    listed = {}
    for row in counts.select("lang").distinct().collect():
        top = (counts.where(F.col("lang") == row.lang).orderBy(F.desc("n"), "gram").limit(grams_per_language).collect())
        listed[row.lang] = np.array([r.gram for r in top], np.int64).view(np.uint64)
    return build_model(listed)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = sums(_LETTER[data], offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _decide(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    codes, bounds = _grams(data, offsets)
    hits = None
    for places in _places(codes, len(model.masks)):
        found = model.masks[places]
        hits = found if hits is None else hits & found
    n = np.maximum(np.diff(bounds), 1)
    shares = np.zeros((len(n), max(1, len(model.languages))))
    for i, wrong in enumerate(model.false_positives):
        seen = sums((hits[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), bounds) / n
        shares[:, i] = np.clip((seen - wrong) / (1 - wrong), 0, 1)
    readable = _has_letter(data, offsets) & bool(model.languages)
    names = np.array(model.languages or [UNKNOWN], object)[shares.argmax(1)]
    return np.where(readable, names, UNKNOWN), np.where(readable, shares.max(1) / np.maximum(shares.sum(1), 1e-9), 0.0)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), WIDE_CHUNK_BYTES):
                names, scores = _decide(model, data, offsets)
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(names)), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text alone.

    ``lang_pred`` is a learned language, or ``und`` if the text is null or has no letter or
    nothing was learned; ``score`` is the winner's part of all languages' corrected hits (0
    to 1; 0 if no n-gram is known, where the first language stands in).  Ties go to the
    first language in order.  Other columns are ignored; no rows give no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double")


def _filter(model: LanguageModel, text: int, lang: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(text), WIDE_CHUNK_BYTES):
                names, scores = _decide(model, data, offsets)
                foreign = scores == 0
                for i in np.flatnonzero(foreign):
                    own = data[offsets[i]:offsets[i + 1]]
                    foreign[i] = len(_grams(own, np.array([0, len(own)]))[0]) >= TELLING_GRAMS
                part = batch.slice(first, len(names))
                filled = part.column(lang).fill_null("").to_numpy(zero_copy_only=False)
                known = pa.array(np.where(part.column(lang).is_null().to_numpy(zero_copy_only=False), names, filled), batch.schema.field(lang).type)
                yield part.set_column(lang, batch.schema.field(lang), known).filter(pa.array((names != UNKNOWN) & ~foreign))
    return run


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows in no learned language; a null ``lang`` takes the language found.

    Dropped are rows whose language is ``und``, and those of at least ``TELLING_GRAMS`` n-grams
    in which no language has more hits than false positives explain.  A model that learned no
    language, as from a corpus without labels, can reject nothing: all rows stay as they are.
    """
    if not model.languages:
        return docs
    return docs.mapInArrow(_filter(model, docs.columns.index("text"), docs.columns.index("lang")), docs.schema)


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document's id puts it into the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(5, 0)))
    return identify_languages(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
