"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random

from enrichflow.llm.spelling import pivots, rare_grams, spelling_forms, text_words, vocabulary


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:]))


def brute_force(n: dict[str, int]) -> set[tuple]:
    gaps: dict[str, set[str]] = {}
    for word in n:  # near words share a string with one letter less, or one is that string
        for short in {word[:i] + word[i + 1:] for i in range(len(word))} | {word}:
            gaps.setdefault(short, set()).add(word)
    near = {w: set() for w in n}
    for group in gaps.values():
        for a in group:
            near[a] |= {b for b in group if one_edit(a, b)}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best is not None and n[best] >= 10 * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def test_vocabulary_of_texts(spark):
    docs = [(1, "Éclair É×A éclair ab1Ab\u0100abc"), (None, "AB ab-AB"), (2, None), (3, "")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string")
    assert sorted(map(tuple, vocabulary(text_words(df), 2, 2).collect())) == [("ab", 5)]
    assert {r.word for r in text_words(df, 3).collect()} == {"Éclair", "É×a", "éclair", "abc"}


def test_every_near_pair_is_found(spark):
    """Few letters and long runs of one letter, so that bigrams repeat within words and tie."""
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(1500)} | {"a" * k for k in (4, 5, 6, 9, 3000, 3001)} | {"日本語の文", "日本語文", "aaaa😀a", "aaaa😀b"}
    n = {w: rng.choice([1, 2, 9, 10, 95, 1000]) for w in words}
    df = spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n int, near string").repartition(5)
    assert set(map(tuple, spelling_forms(df).collect())) == brute_force(n)
    assert spelling_forms(df.where("false")).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(7)
    for _ in range(500):
        word = "".join(rng.choices("abc", k=rng.randint(4, 10)))
        counts = {(ord(a) * 257 + ord(b)) % 65536: rng.randint(1, 9) for a in "abc" for b in "abc"}
        rare = rare_grams(word, counts)
        cost = lambda i: counts[(ord(word[i]) * 257 + ord(word[i + 1])) % 65536]
        i, j = pivots(word, rare, counts)
        assert cost(i) + cost(j) == min(cost(a) + cost(b) for a in rare for b in rare if b >= a + 2) and j >= i + 2
