"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows.

All secrets, insults and texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from enrichflow.llm import (fingerprints, language_id, mixing, near_dedup, pattern_packing, repeats, secrets,
                            suffix_array, token_matrices, tokens, toxicity, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, size string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    near = []
    for text in base[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        near.append(" ".join(words))
    odd = [None, "", " \n\t", "x", "Ein Wort", "word " * 3000, base[0], base[0].upper(), "<|endoftext|> 😀 end"]
    return [*base, *near, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that clash with names the operators use come along."""
    rows = [(3 * i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        3 * i: (len(sets[i]), 3 * group[i], group[i] == i) for i in range(len(texts))}
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one, "x"), *[(2, two, "x")] * 50, (2, two, "w"),  # a row listed many times
            (3, one + " end", "x"), (3, three, "x"),              # one id with two texts, of which one is a copy
            (None, three + " end", "x"), (None, "no other is like this", "x"), (4, None, "x"), (4, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = near_dedup.drop_near_duplicates(df).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one, "x"), (2, two, "w"), (3, three, "x"), (None, "no other is like this", "x"), (4, None, "x")])


def test_suffix_array_equals_sorting():
    rng = random.Random(8)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(25))] * rng.randint(1, 3)
        assert suffix_array.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_sorts_a_large_text_in_seconds():
    text = np.random.default_rng(8).integers(97, 123, 1_000_000)
    text = np.concatenate([text, text])  # every suffix of one half is a prefix match of the other
    start = time.process_time()
    order = suffix_array.suffix_array(text)
    assert time.process_time() - start < 5
    assert sorted(order) == list(range(len(text)))


def test_repeats_equal_brute_force(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        expected[3 * i] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), bytes(c for c, g in zip(data, gone) if not g))
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_secrets_and_redaction(spark, empty):
    rows = ['é password: "abcdefghijklmnop" x', "TOKEN=short", "AKIA" + "Z9" * 8, "0123456789abcdef0", "-----BEGIN RSA PRIVATE KEY-----", "clean text", None, ""]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(df).collect()}
    assert found == {0: [("assign", 2, 29)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 17)], 4: [("private_key", 0, 31)], 5: [], 6: [], 7: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(df).collect()}
    assert clean == {0: 'é [secret]" x', 1: rows[1], 2: "[secret]", 3: "[secret]", 4: "[secret]", 5: "clean text", 6: None, 7: ""}
    assert secrets.find_secrets(empty).count() == 0
    assert secrets.mandatory_trigrams("[0-9a-f]+") == [frozenset()]
    assert set(secrets.mandatory_trigrams("(abc|xyz)d")) == {frozenset({"abc", "bcd"}), frozenset({"xyz", "yzd"})}


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and max(r.copies for r in rows) <= 3
    assert {r.doc_id: r.size for r in rows} == {3 * i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    taken = sum(r.size * r.copies for r in rows)
    assert taken <= sum(r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.shared_targets([10, 1000], [5, 1], 3) == [30.0, 980.0]
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_mix_takes_rows_without_id_and_repeated_rows(spark):
    rows = [(None if i % 2 else i // 8, f"w{i} " * (i % 5 + 1), f"s{i % 3}") for i in range(600)] + [(7, "same text", "s1")] * 200
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    planned = Counter()
    for r in mixing.mix_sources(df).collect():
        planned[r.doc_id, r.source, r.size] += r.copies
    mixed = mixing.mixed_documents(df).collect()
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in mixed) == +planned
    budget = sum(len(text.split()) for _, text, _ in rows)
    assert budget - 5 <= sum(len(r.text.split()) for r in mixed) <= budget
    assert {r.source for r in mixed if r.doc_id is None} == {"s0", "s1", "s2"}


def test_mix_starts_no_python_workers_for_its_sources(docs, monkeypatch):
    monkeypatch.setattr(type(docs.sparkSession.sparkContext), "parallelize", None)  # what turns lists into tasks in Python
    assert mixing.mix_sources(docs).count() == docs.count()


@pytest.mark.parametrize("step", ["languages", "shingles"])
def test_memory_of_a_task_stays_far_below_its_texts_hashes(step):
    vocabulary = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(900)]
    texts = [" ".join(random.Random(i).choices(vocabulary, k=300)) for i in range(2000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": texts, "key": pa.array(range(len(texts)))})
    model = language_id.build_model({"en": np.arange(3000, dtype=np.uint64)})
    run = language_id._predict(model) if step == "languages" else near_dedup._signatures(5)
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in run(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and most < 45e6  # 4.2 MB of text; one 64-bit number per byte takes 34 MB


@pytest.mark.parametrize("largest", [90, 40_000])
def test_top_k_equals_brute_force(spark, largest):
    rng = np.random.default_rng(2)
    x = rng.integers(-largest, largest, (400, 8))
    x[7] = x[9]
    rows = [*[(i, v.tolist()) for i, v in enumerate(x)], (9, x[9].tolist()), (900, None), (950, [1, None]), (None, [1] * 8)]
    short = [(1000, [3, 4]), (1001, [1, 1]), (1003, [2, 0])]  # fewer of this length than are asked for
    df = spark.createDataFrame(rows + short, "vec_id long, vector array<long>")
    queries = df.where("vec_id % 50 = 0")
    got = sorted(map(tuple, vector_search.top_k(df, queries, 5).collect()))
    ids = np.append(np.arange(400), 9)
    stored = np.vstack([x, x[9]])
    expected = [(1000, 1, 1001, 7), (1000, 2, 1003, 6)]
    for q in range(0, 400, 50):
        scores = stored @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == sorted(expected)
    whole = df.where("vec_id < 400")
    assert vector_search.candidates(whole, whole.where("vec_id % 50 = 0"), 5).count() < 8 * 12  # of 8 * 399
    assert vector_search.top_k(df.where("false"), queries).count() == vector_search.top_k(df, df.where("false")).count() == 0


def weighted_jaccard(a, b):
    words = set(a) | set(b)
    return sum(min(a.count(w), b.count(w)) for w in words) / sum(max(a.count(w), b.count(w)) for w in words)


def test_fingerprints_estimate_similarity(docs, texts, empty):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    errors = []
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = got[3 * i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if text.split() and edited.split():
            errors.append(row.near_edited - weighted_jaccard(text.encode().lower().split(), edited.encode().lower().split()))
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12
    assert got[3 * texts.index(texts[0])].fingerprint == got[3 * (len(texts) - 3)].fingerprint
    assert fingerprints.fingerprint_edits(empty).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_places_every_id_once(docs, texts, tokenizer, empty):
    rows = pattern_packing.pack_documents(docs, capacity=64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == 3 * i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(tokens.piece_starts(len(ids), 64)) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert pattern_packing.pack_documents(empty).count() == 0


def test_token_matrix_round_trip(docs, texts, tokenizer, empty):
    found = {}
    for row in token_matrices.token_matrix(docs, capacity=64).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        for segment, start, end in zip(row.segments, row.cumulative_lengths, row.cumulative_lengths[1:]):
            found.setdefault(segment.doc_id, []).append((segment.start, ids[start:end].tolist()))
            assert positions[start:end].tolist() == list(range(end - start))
    assert {i: sum((ids for _, ids in sorted(own)), []) for i, own in found.items()} == {
        3 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 50256] for i, t in enumerate(texts)}
    assert token_matrices.token_matrix(empty).count() == 0


def test_languages_and_toxicity_on_held_out_rows(spark, data_root, empty):
    folder = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    model = language_id.build_model({})
    assert language_id.identify_languages(empty, model).count() == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97


def test_pairs_of_terms_count():
    """Either word alone is harmless, both together are not: no sum of weights can tell."""
    rng = np.random.default_rng(3)
    labels, slots, bounds = [], [], [0]
    for _ in range(2000):
        a, b = rng.random(2) < 0.5
        own = [s for s, has in ((5, a), (9, b)) if has] + sorted(set((20 + rng.integers(0, 50, 8)).tolist()))
        slots += own
        bounds.append(len(slots))
        labels.append(int(a == b))
    model = toxicity.train(np.array(labels), np.array(slots), np.array(bounds))
    rows = model.of_slot[np.array(slots)]
    counted = np.concatenate([[0], np.cumsum(rows >= 0)])[np.array(bounds)]
    assert np.mean((model.scores(rows[rows >= 0], counted) > 0.5) == np.array(labels)) > 0.95


def test_unlettered_texts_have_no_language(spark):
    model = language_id.build_model({"en": np.array([1], np.uint64)})
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "Жук"), (5, "a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(df, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_rare_languages_are_learned(spark):
    rows = [("en", f"the house number {i} stands by the river") for i in range(5000)] + [("fi", f"koira juoksee metsässä {i}") for i in range(3)]
    df = spark.createDataFrame(rows, "lang string, text string")
    assert language_id.fit_languages(df, sample_rows=100).languages == ["en", "fi"]


def test_texts_in_no_learned_language_are_dropped(spark):
    english = "the dog runs through the forest and barks at the moon all night"
    model = language_id.fit_languages(spark.createDataFrame([("en", english)], "lang string, text string"))
    rows = [(1, english, None), (2, "Собака бежит по лесу и всю ночь лает на луну", None), (3, "Собака бежит по лесу и всю ночь лает на луну", "ru"),
            (4, "Re.", "en"), (5, "12 %", "en"), (6, english, "en")]
    kept = language_id.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "en"), (4, "en"), (6, "en")]
