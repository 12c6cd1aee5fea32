"""Jobs over whole tables against plain Python, on small tables that the tests write.

All secrets and texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from enrichflow.llm import mixing, near_dedup, pattern_packing, repeats, secrets, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(rng: random.Random) -> str:
    """Words, some of them made-up credentials or something close to one, in odd company."""
    letters = "abcdefXYZ0123456789+/_.=-"

    def some(alphabet, least, most):
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    parts = []
    for _ in range(rng.randint(1, 30)):
        kind = rng.randrange(6)
        if kind == 0:
            name = rng.choice(["password", "PassWd", "secret", "token", "api_key", "APIKEY", "mytoken"])
            parts.append(name + rng.choice(["", '"', "'"]) + " " * rng.randint(0, 2) + rng.choice([":", "=", ""]) + rng.choice(["", " ", ' "']) + some(letters, 8, 20))
        elif kind == 1:
            parts.append(rng.choice(["", "x"]) + "AKIA" + some("AKIZ019", 10, 20) + rng.choice(["", "a"]))
        elif kind == 2:
            parts.append(some("0123456789abcdef", 12, 40) + rng.choice(["", "G", "é"]))
        else:
            parts.append(rng.choice(["river", "house", "Über", "😀", "the", "and\n", "a\tb"]))
    return rng.choice([" ", " ", ",", ""]).join(parts)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    found = [made_up_text(rng) for _ in range(250)]
    found += [found[3], found[5] + " end", None, "", " \n", "one two three", "word " * 5000 + "token=abcdefabcdef"]
    found += [" ".join(t.split()[:-1]) for t in found[20:60]]
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(2 * i + 1, t, None if i % 9 == 0 else f"source {i * i % 5}", "x", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string, part int").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_secrets_of_a_table(spark, folder, texts):
    rules = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, folder).collect()}
    total = 0
    for i, text in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, rule, group, least) in enumerate(rules)
                 for m in rule.finditer(text or "") if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = rows[2 * i + 1]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == kind for s in spans) for kind, *_ in rules]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
        total += len(spans)
    assert len(rows) == len(texts) and total > 300


def test_near_duplicates_of_a_table(spark, folder, texts):
    def shingles(text):
        words = [w.lower() for w in WORD.findall(text or "")]  # the made-up letters beyond A-Z agree in case
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.document_near_duplicates(spark, folder).collect()}
    assert got == {2 * i + 1: (len(s), 2 * group[i] + 1, group[i] == i) for i, s in enumerate(sets)}


def test_mix_of_a_table_meets_every_target(spark, folder, texts):
    rows = mixing.document_mix(spark, folder).collect()
    names = {2 * i + 1: None if i % 9 == 0 else f"source {i * i % 5}" for i in range(len(texts))}
    sizes, largest, taken, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        name = names[r.doc_id]
        assert r.size == len(WORD.findall(texts[r.doc_id // 2] or "")) and r.taken <= 3 * r.size
        sizes[name] += r.size
        largest[name] = max(largest[name], r.size)
        taken[name] += r.taken
        targets[name] = r.target
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    expected, free, left = {}, list(order), float(sum(sizes.values()))
    while free:  # what a full source can't take goes to the others by their weights
        share = left / sum(weights[name] for name in free)
        full = [name for name in free if share * weights[name] > 3 * sizes[name]]
        expected |= {name: 3.0 * sizes[name] for name in full} if full else {name: share * weights[name] for name in free}
        left -= sum(3 * sizes[name] for name in full)
        free = [name for name in free if name not in full] if full else []
    assert targets == pytest.approx(expected)
    for name in order:
        # A source is off by a document of its own at most, and by the one at which the budget ends.
        assert abs(taken[name] - targets[name]) <= largest[name] + max(largest.values())
    assert len(rows) == len(texts)


def test_repeats_of_a_table(spark, folder, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[2 * i + 1] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.document_repeats(spark, folder).collect()}
    assert got == expected and any(removed for _, removed, *_ in got.values())


def test_packing_of_a_table(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, ends = defaultdict(list), defaultdict(int)
    rows = pattern_packing.document_packing(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        pieces[r.doc_id].append(r)
    assert max(ends.values()) <= 1024 and len(ends) <= math.ceil(1.02 * sum(ends.values()) / 1024) + 1
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[2 * i + 1], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024))) and all(r.length == 1024 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(b"".join(v.to_bytes(4, "little") for v in ids[r.start:r.start + r.length]))


def test_neighbours_of_a_table(spark, tmp_path):
    rng = random.Random(1)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(6)] for i in range(220)}
    vectors |= {50: [math.nan] + [0.5] * 5, 51: [math.inf] + [0.9] * 5, 52: [None] + [0.9] * 5, 53: None, 60: vectors[61]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (0, 100, 150, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    got = vector_search.embedding_neighbours(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == expected
