"""Removing passages that an earlier document holds, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id.  Sorting all suffixes of a large corpus at once is out of reach, so texts first
meet by anchors: of all short substrings in a string, the one with the least hash.  Equal
strings have the same anchor in the same place, so only the surroundings of anchors need to be
compared:

1. Every anchor travels as a few numbers: its hash, a hash of its surroundings and the document.
   Where an earlier document has the same surroundings, all strings around the anchor go.
2. Where earlier documents have the anchor in other surroundings, as at the edges of a passage,
   a suffix array of the distinct surroundings shows which strings they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.suffix_array import suffix_array
from enrichflow.llm.textarrays import mix, prefix_hashes, text_chunks
from enrichflow.sources.tables import read_table

#: Length of the substrings that anchors are chosen from.
GRAM = 20


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position and hash of every anchor, and the bounds of its surroundings within its text.

    The surroundings cover every string of ``length`` bytes whose anchor this is.
    """
    spare = length - GRAM
    windows = len(data) - length + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    hashed = prefix_hashes(data)
    grams = np.arange(len(data) - GRAM + 1)
    values = hashed(grams, grams + GRAM)
    # The upper half orders the substrings, the lower one finds the first of equal ones.
    least = (values >> np.uint64(32) << np.uint64(32)) | grams.astype(np.uint64)
    width = 1
    while width < spare + 1:
        step = min(width, spare + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(windows, bool)
    for cut in offsets[1:-1]:
        inside[max(0, cut - length + 1):cut] = False
    at = (least[:windows][inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    text = np.searchsorted(offsets, at, "right") - 1
    return at, values[at], np.maximum(at - spare, offsets[text]), np.minimum(at + length, offsets[text + 1])


def _surroundings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors as (text, hash, hash with surroundings, first and last byte of the surroundings)."""
    at, values, first, last = anchors(data, offsets, length)
    whole = mix(prefix_hashes(data)(first, last) + (at - first).astype(np.uint64)) if len(at) else values
    return np.searchsorted(offsets, at, "right") - 1, values, whole, first, last


def _anchor_blocks(length: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                ids = batch.column(0).slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
                text, values, whole, _, _ = _surroundings(data, offsets, length)
                block = (values % np.uint64(blocks)).astype(np.int32)
                order = np.argsort(block, kind="stable")
                cuts = np.searchsorted(block[order], np.arange(blocks + 1))
                columns = [c[order] for c in ((values >> np.uint64(32)).astype(np.uint32), whole, ids[text])]
                full = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch({"block": pa.array(full.astype(np.int32)), **{
                    name: pa.array([pack(column[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())
                    for name, column, pack in zip(("anchors", "surroundings", "ids"), columns, (np.ndarray.tobytes, np.ndarray.tobytes, _pack_ids))}})
    return run


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ids as compressed differences: anchors of one text follow one another, so most are 0."""
    return pa.compress(np.diff(ids, prepend=0).tobytes(), "zstd", asbytes=True)


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 8 * count, "zstd", asbytes=True), np.int64))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _compare(blocks: int):
    """Of one block's anchors, those that other documents share, dealt out by document."""
    def run(table: pa.Table) -> pa.Table:
        # Half of an anchor's hash can mistake a few anchors for shared; their surroundings tell them apart.
        anchor, whole = _joined(table["anchors"], np.uint32), _joined(table["surroundings"], np.uint64)
        ids = np.concatenate([_unpack_ids(packed, n // 4) for packed, n in zip(
            table["ids"].to_pylist(), pc.binary_length(table["anchors"]).to_pylist())])
        order = np.lexsort((ids, whole, anchor))
        anchor, whole, ids = anchor[order], whole[order], ids[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_whole = new_anchor | np.concatenate([[True], whole[1:] != whole[:-1]])
        starts = np.flatnonzero(new_anchor)
        group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_whole) - 1
        shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        varied = np.add.reduceat(new_whole.astype(np.int64), starts) > 1
        copied = ids[np.flatnonzero(new_whole)][kind] < ids
        # One document stands for each kind of surroundings in the suffix array.
        told = copied | (new_whole & varied[group] & shared[group])
        ids, whole, copied = ids[told], whole[told], copied[told]
        part = (mix(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"part": pa.array(full.astype(np.int32)), **{
            name: pa.array([column[order][cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())
            for name, column in (("ids", ids), ("surroundings", whole), ("copied", copied))}})
    return run


def _pack(blocks: int):
    """Texts compressed for their way, with their size and the part of their document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            yield pa.record_batch({
                "doc_id": batch.column(0), "print": batch.column(1), "part": pa.array((mix(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)),
                "size": pa.array([len(t) for t in texts], pa.int64()), "packed": pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())})
    return run


def _unpack(packed: pa.Array | pa.ChunkedArray, size: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [pa.decompress(p, n, "zstd", asbytes=True) if n else b"" for p, n in zip(packed.to_pylist(), size.to_pylist())]


_MARKED = "doc_id long, version int, print long, gone binary, open array<struct<anchor: long, start: long, piece: binary>>"


def _versions(ids: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the texts that share an id."""
    order = np.argsort(ids, kind="stable")
    out = np.zeros(len(ids), np.int32)
    out[order] = np.arange(len(ids)) - np.searchsorted(ids[order], ids[order])
    return out


def _mark(length: int):
    """Mark in the texts of one part what is copied with its surroundings, and list what is still open."""
    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        ids, whole, copied = _joined(told["ids"], np.int64), _joined(told["surroundings"], np.uint64), _joined(told["copied"], bool)
        keys = mix(whole + mix(ids.view(np.uint64)))
        order = np.argsort(keys)
        keys, copied = keys[order], copied[order]
        out: dict[str, list] = {"gone": [], "open": []}
        for first, data, offsets in text_chunks(pa.array(_unpack(texts["packed"], texts["size"]), pa.large_binary()).cast(pa.large_string())):
            own = texts["doc_id"].slice(first, len(offsets) - 1).to_numpy()
            text, anchor, whole, start, end = _surroundings(data, offsets, length)
            key = mix(whole + mix(own[text].view(np.uint64)))
            at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
            known = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            gone = known & copied[at] if len(keys) else known
            steps = np.bincount(start[gone], minlength=len(data) + 1) - np.bincount(end[gone], minlength=len(data) + 1)
            cover = np.cumsum(steps)[:-1] > 0
            still = known & ~gone
            rows = np.searchsorted(text[still], np.arange(len(offsets)))
            asked = [{"anchor": k, "start": a - b, "piece": data[a:e].tobytes()} for k, a, b, e in zip(
                anchor[still].view(np.int64).tolist(), start[still].tolist(), offsets[text[still]].tolist(), end[still].tolist())]
            for i in range(len(offsets) - 1):
                a, b = offsets[i], offsets[i + 1]
                out["gone"].append(np.packbits(cover[a:b]).tobytes() if cover[a:b].any() else None)
                out["open"].append(asked[rows[i]:rows[i + 1]])
        pair = pa.struct([("anchor", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])
        return pa.table({"doc_id": texts["doc_id"].combine_chunks(), "version": pa.array(_versions(texts["doc_id"].to_numpy())), "print": texts["print"].combine_chunks(), "gone": pa.array(out["gone"], pa.binary()), "open": pa.array(out["open"], pa.list_(pair))})
    return run


def _holders(texts: list[bytes], length: int) -> tuple[list[bytes], np.ndarray]:
    """Texts that together contain all of ``texts``, and the (holder, start) at which each one is found."""
    holders: list[bytes] = []
    places = np.zeros((len(texts), 2), np.int64)
    seen: dict[bytes, tuple[int, int]] = {}
    for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        text = texts[k]
        holder, start = seen.get(text[:length], (len(holders), 0))
        if holder == len(holders) or holders[holder][start:start + len(text)] != text:
            holder, start = len(holders), 0
            holders.append(text)
            for i in range(len(text) - length + 1):
                seen.setdefault(text[i:i + length], (holder, i))
        places[k] = holder, start
    return holders, places


def shared_strings(texts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of all that strings of ``length`` bytes cover which texts with smaller ids hold.

    No text may be shorter than ``length``.  Most of them lie within another, so the suffix
    array is built over those that do not.
    """
    if not texts:
        return (np.zeros(0, np.int64),) * 3
    holders, places = _holders(texts, length)
    ends = np.cumsum([len(t) + 1 for t in holders])
    joined = np.frombuffer(b"\xff".join(holders) + b"\xff", np.uint8)  # 0xFF is in no UTF-8 text
    order = np.array(suffix_array(joined))
    order = order[order + length < ends[np.searchsorted(ends, order, "right")]]
    same = np.ones(len(order) - 1, bool)
    for k in range(length):
        same &= joined[order[1:] + k] == joined[order[:-1] + k]
    string = np.zeros(len(joined), np.int64)
    string[order] = np.concatenate([[0], np.cumsum(~same)])

    count = np.array([len(t) - length + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    held = string[np.concatenate([[0], ends])[places[text, 0]] + places[text, 1] + start]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, held, ids[text])
    hit = least[held] < ids[text]
    text, start = text[hit], start[hit]
    new = np.ones(len(text) + 1, bool)
    new[1:-1] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    return text[new[:-1]], start[new[:-1]], start[new[1:]] + length


def _meeting(pieces: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces with a string that, by its hash, a piece of another document holds; where those strings begin and end."""
    ends = np.cumsum([len(p) for p in pieces])
    begins = ends - [len(p) for p in pieces]
    fits = np.maximum(ends - begins - length + 1, 0)
    owner = np.repeat(np.arange(len(pieces)), fits)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(fits) - fits, fits) + begins[owner]
    hashes = prefix_hashes(np.frombuffer(b"".join(pieces), np.uint8))(at, at + length)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
    own = ids[owner[order]]
    lone = np.minimum.reduceat(own, starts) == np.maximum.reduceat(own, starts) if len(order) else np.zeros(0, bool)
    met = np.sort(order[~np.repeat(lone, np.diff(np.append(starts, len(order))))])
    which, first = np.unique(owner[met], return_index=True)
    last = np.append(first, len(met))[1:] - 1
    return which, at[met[first]] - begins[which], at[met[last]] - begins[which] + length


def _sort(length: int):
    def run(table: pa.Table) -> pa.Table:
        ids, at, pieces = table["doc_id"].to_numpy(), table["start"].to_numpy(), table["piece"].to_pylist()
        which, first, last = _meeting(pieces, ids, length)
        met = [pieces[i][a:b] for i, a, b in zip(which.tolist(), first.tolist(), last.tolist())]
        piece, start, end = shared_strings(met, ids[which], length)
        begin = at[which[piece]] + first[piece]
        return pa.table({"doc_id": ids[which[piece]], "version": table["version"].to_numpy()[which[piece]], "start": begin + start, "end": begin + end})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, gone, more in zip(_unpack(batch.column(1), batch.column(2)), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            mask = np.zeros(len(text), bool)
            if gone is not None:
                mask |= np.unpackbits(np.frombuffer(gone, np.uint8), count=len(text)).astype(bool)
            for span in more or ():
                mask[span["start"]:span["end"]] = True
            kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes())
            removed.append(int(mask.sum()))
            spans.append(int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()))
        yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array([len(t) + r for t, r in zip(kept, removed)], pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every text without what earlier documents hold.

    Texts are taken as UTF-8 bytes, and ``kept`` can end or begin inside a character.  What goes
    is judged on the texts as given: a byte covered by any string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``.  ``n_spans`` counts the gaps.  A document's
    own repeats stay.  Null texts count as empty; texts shorter than ``length`` stay whole, and
    so do rows with a null id, which no other row is compared with.  Texts that share an id are
    judged one by one, and not against each other.
    """
    spark = docs.sparkSession
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = texts.where("doc_id is not null")
    told = (named.mapInArrow(_anchor_blocks(length, blocks), "block int, anchors binary, surroundings binary, ids binary")
            .groupBy("block").applyInArrow(_compare(blocks), "part int, ids binary, surroundings binary, copied binary"))
    packed = "doc_id long, print long, part int, size long, packed binary"
    ways = texts.select("doc_id", F.xxhash64("text").alias("print"), "text").mapInArrow(_pack(blocks), packed)
    marked = (ways.where("doc_id is not null").groupBy("part").cogroup(told.groupBy("part"))
              .applyInArrow(_mark(length), _MARKED).checkpoint())
    pieces = marked.select("doc_id", "version", F.explode("open").alias("o")).select(
        "doc_id", "version", F.pmod("o.anchor", F.lit(4 * blocks)).alias("group"), "o.start", "o.piece")
    more = (pieces.groupBy("group").applyInArrow(_sort(length), "doc_id long, version int, start long, end long")
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("more")))
    gone = marked.select("doc_id", "version", "print", "gone").dropDuplicates(["doc_id", "print"]).join(more, ["doc_id", "version"], "left").drop("version").where("gone is not null or more is not null")
    return ways.join(gone, ["doc_id", "print"], "left").select("doc_id", "packed", "size", "gone", "more").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that earlier ones hold."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
