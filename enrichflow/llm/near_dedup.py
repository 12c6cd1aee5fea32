"""Near-duplicate documents by min-max hashing of word shingles, with exact confirmation.

Each permutation of the shingle hashes yields two signature values, its minimum and its
maximum, so 64 permutations fill 32 bands of 4 values.  Two documents at the threshold of
0.8 miss each other in all bands with a probability of about 5e-8.

Work inside a bucket stays far below all pairs, however large the bucket:

1. Documents with equal shingle sets are one representative from the start.
2. Every member is compared with one leader of its bucket, the member that has the fewest
   shingles seen in no other candidate: the one nearest to what a group of copies shares.
3. Members that the leaders did not bring together are compared only if they share one of
   their rarest shingles.  Similar sets always do, so no link is lost by it, and documents
   that have nothing but frequent passages in common are not compared.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.components import connected_components
from enrichflow.llm.textarrays import WIDE_CHUNK_BYTES, mix, shingles, text_chunks, words
from enrichflow.session import checkpointed
from enrichflow.sources.tables import read_table

PERMUTATIONS = 64
ROWS_PER_BAND = 4
#: Up to so many keys are sent to every task; for more of them the texts are shuffled.
SENT_KEYS = 1_000_000
_FACTORS = np.random.default_rng(7).integers(1, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(len(bounds) - 1):
        yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def min_max_bands(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of band keys per text; ``hashes[bounds[i]:bounds[i + 1]]`` must not be empty."""
    signature = np.empty((len(bounds) - 1, 2 * PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = hashes * factor
        signature[:, 2 * k] = np.minimum.reduceat(permuted, bounds[:-1])
        signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, bounds[:-1])
    rows = signature.reshape(len(signature), -1, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS_PER_BAND):
        keys = mix(keys + rows[:, :, k])
    return keys


def _key() -> Column:
    """What tells documents apart: rows that repeat both id and text are one document."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _sent(keys: DataFrame) -> DataFrame:
    """``keys`` for a join with texts, which then stay where they are if the keys are few."""
    keys = keys.transform(checkpointed)
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(2)
            for first, data, offsets in text_chunks(batch.column(1), WIDE_CHUNK_BYTES):
                hashes, bounds = shingles(words(data, offsets), size)
                n = len(bounds) - 1
                counts, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
                for i, own in enumerate(_distinct(hashes, bounds)):
                    counts[i] = len(own)
                    prints[i] = mix(own).sum(dtype=np.uint64), mix(own ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)
                full = np.flatnonzero(counts)
                bands = np.zeros((0, 1), np.uint64)
                if len(full):
                    bands = min_max_bands(hashes, np.append(bounds[full], bounds[-1]))
                lengths = np.where(counts > 0, bands.shape[1], 0)
                # A document without shingles equals no other one.
                prints[:, 0] = np.where(counts > 0, prints[:, 0], keys.slice(first, n).to_numpy().view(np.uint64))
                yield pa.record_batch({
                    "doc_id": ids.slice(first, n), "key": keys.slice(first, n), "n_shingles": pa.array(counts),
                    "set_a": pa.array(prints[:, 0].view(np.int64)), "set_b": pa.array(prints[:, 1].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                        pa.array(bands.reshape(-1).view(np.int64)))})
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), WIDE_CHUNK_BYTES):
                sets = list(_distinct(*shingles(words(data, offsets), size)))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(sets)),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))})
    return run


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of both shingle sets and of their intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"),
        F.size(F.array_intersect("of_a", "of_b")).alias("common"))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, component, shingles) in different components that may be similar.

    With each set's shingles ordered from rare to frequent, two similar sets share one of the
    first ones: the larger set among its first ``100 - percent`` percent, the smaller one among
    about half as many.  No similar pair is left out, and sets that share only what very many
    others hold as well do not meet.
    """
    held = sets.select("id", F.explode("shingles").alias("s"))
    shared = held.groupBy("s").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of a single set come first in its order, but nothing can meet there.
    ordered = held.join(shared, "s").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "s"))).alias("ordered"))
    first = (ordered.join(sets.select("id", "component", F.size("shingles").alias("size")), "id")
             .select("id", "component", "size", (F.col("size") - F.size("ordered")).alias("alone"), F.posexplode("ordered"))
             .select("id", "component", "size", "col.s", (F.col("alone") + F.col("pos")).alias("before"))
             .where(100 * F.col("before") <= (100 - percent) * F.col("size")).transform(checkpointed))
    x = first.where((100 + percent) * F.col("before") <= (100 - percent) * F.col("size")).alias("x")
    y = first.alias("y")
    most = F.least(F.col("x.size") - F.col("x.before"), F.col("y.size") - F.col("y.before"))
    return (x.join(y, (F.col("x.s") == F.col("y.s")) & (F.col("x.component") != F.col("y.component"))
                   & (F.struct("x.size", "x.id") < F.struct("y.size", "y.id"))
                   # The first shingle that a pair shares leaves room for so many more.
                   & _similar(most, F.col("x.size"), F.col("y.size"), percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def _links(texts: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all representatives which similar pairs connect."""
    banded = groups.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1")
    members = banded.join(shared, "bucket", "left_semi").transform(checkpointed)
    wanted = groups.join(members.select("id").distinct(), "id", "left_semi").select("id", F.col("first.key").alias("key"))
    sets = (texts.join(_sent(wanted), "key").select("id", "text")
            .mapInArrow(_shingle_sets(size), "id long, shingles array<long>")
            .dropDuplicates(["id"]).transform(checkpointed))
    own = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s")
           .agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    facts = (sets.select("id", F.size("shingles").alias("size")).join(own, "id", "left")
             .select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("seen")))
    members = members.join(facts, "id").transform(checkpointed)
    leaders = (members.groupBy("bucket")
               .agg(F.max(F.struct(F.col("seen") / F.col("size"), -F.col("id"))).alias("best"))
               .select("bucket", (-F.col("best.col2")).alias("leader")))
    led = members.join(leaders, "bucket").transform(checkpointed)
    star = _overlaps(led.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
                     .distinct(), sets).transform(checkpointed)
    near = _similar(F.col("common"), F.col("size_a"), F.col("size_b"), percent)
    links = star.where(near).select("a", "b")
    found = connected_components(links).transform(checkpointed)

    placed = (led.join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    split = placed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("split")).where("split")
    open_ = placed.join(split, "bucket", "left_semi").select("id", "component").distinct()
    bands = groups.select("id", "bands")
    rest = (_candidates(open_.join(sets, "id"), percent)
            .join(bands.select(F.col("id").alias("a"), F.col("bands").alias("of_a")), "a")
            .join(bands.select(F.col("id").alias("b"), F.col("bands").alias("of_b")), "b")
            .where(F.arrays_overlap("of_a", "of_b")).select("a", "b"))
    return links.union(_overlaps(rest, sets).where(near).select("a", "b"))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with the key of their document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _key().alias("key"))
    signed = texts.mapInArrow(
        _signatures(size),
        "doc_id long, key long, n_shingles long, set_a long, set_b long, bands array<long>").transform(checkpointed)
    # The checkpoint fixes the ids, which only tell the groups apart.
    groups = (signed.groupBy("set_a", "set_b")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"),
                   F.any_value("bands").alias("bands"))
              .withColumn("id", F.monotonically_increasing_id()).transform(checkpointed))
    found = connected_components(_links(texts, groups, size, percent)).withColumnRenamed("node", "id")
    placed = (groups.select("set_a", "set_b", "first", "id").join(found, "id", "left")
              .withColumn("component", F.coalesce("component", "id")).transform(checkpointed))
    firsts = placed.groupBy("component").agg(F.min("first").alias("kept"))
    named = placed.join(firsts, "component").select(
        "set_a", "set_b", F.col("kept.doc_id").alias("component_id"), F.col("kept.key").alias("kept_key"))
    return signed.join(named, ["set_a", "set_b"]).select(
        "key", "doc_id", "n_shingles", "component_id", (F.col("key") == F.col("kept_key")).alias("kept"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its shingle count, the group it belongs to and whether it stays.

    Documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of
    shingles (A-Z in lower case, words separated by ASCII white space); a document with
    fewer words than a shingle has its whole word sequence as its only one.  Linked
    documents, directly or through others, form a group named by its smallest ``doc_id``,
    which is the one kept.

    Null, empty and blank texts have no shingles and stand alone.  A null ``doc_id`` comes
    after all others, so a group has a null name only if none of its documents has an id.
    Rows that repeat a ``doc_id`` with another text are documents of their own; rows that
    repeat both are one document and stay or go together.  Other columns of ``docs`` are
    ignored; an empty table gives no rows.
    """
    return _grouped(docs, words_per_shingle, percent).drop("key")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Of rows that repeat both id and text, the one with the smallest other columns stays.
    """
    rows = _grouped(docs, words_per_shingle, percent).select("key", "kept").transform(checkpointed)
    repeated = rows.where("kept").groupBy("key").count().where("count > 1").select("key").transform(checkpointed)
    keyed = docs.select(F.struct(*docs.columns).alias("document"), _key().alias("key"))
    gone = _sent(rows.where("not kept").select("key").union(repeated).distinct())
    kept = keyed.join(gone, "key", "left_anti").select("document.*")
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.min("document").alias("document")).select("document.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words at 80 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=4, percent=80)
