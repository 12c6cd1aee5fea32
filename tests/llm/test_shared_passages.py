"""Near duplicates among documents that share long passages.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from enrichflow.llm import near_dedup

PASSAGE = [f"common{i}" for i in range(80)]


def texts_with_passage(own_words):
    """One text for each number: the shared passage between that many words of its own."""
    texts = []
    for i, own in enumerate(own_words):
        words = [f"own{i}x{k}" for k in range(own)]
        texts.append(words[:own // 2] + PASSAGE + words[own // 2:])
    return texts


def shingle_set(words, size):
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


@pytest.mark.parametrize("size", [4, 5])
def test_links_around_the_threshold_equal_brute_force(spark, size):
    rng = random.Random(size)
    texts = texts_with_passage([rng.randint(0, 30) for _ in range(120)])
    texts += [[w if rng.random() > 0.02 else "edited" for w in rng.choice(texts)] for _ in range(120)]
    rng.shuffle(texts)
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df, words_per_shingle=size).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)


def test_candidates_share_more_than_what_everyone_has(spark):
    """Texts of which four fifths are one passage are not compared with each other, only with their copies."""
    texts = texts_with_passage([20] * 300)
    texts.append([*texts[7][:-1], "edited"])
    rows = [(i, i, [hash(s) for s in shingle_set(t, 5)]) for i, t in enumerate(texts)]
    sets = spark.createDataFrame(rows, "id long, component long, shingles array<long>")
    assert [sorted(r) for r in near_dedup._candidates(sets, 80).collect()] == [[7, 300]]
    same = sets.withColumn("component", F.lit(1))
    assert near_dedup._candidates(same, 80).isEmpty()
