"""Words one edit apart in the vocabulary of a corpus, by pivotal grams.

One edit changes at most one of two disjoint bigrams, so the other is found unchanged in the
edited word.  Each word gives two of its rarest bigrams as pivots, which are looked up among
the three rarest bigrams of all other words; one of the two look-ups between two near words
always succeeds.

The edit lies on one side of the unchanged bigram.  On the other side the words agree, and
the bigram has the same position counted from that end.  Where that leaves few letters in
common, the side with the edit is halved: one of its halves agrees as well.  The index holds
all that has to agree as one key, so words that merely share a frequent bigram never meet.
Those that do meet are compared letter by letter only if they use nearly the same letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.session import work_dir
from enrichflow.sources.query import materialize

#: Bigrams are counted in so many groups, whatever the alphabet.
GRAM_GROUPS = 1 << 16
_PRIME = (1 << 61) - 1


def _group(gram: str) -> int:
    return (ord(gram[0]) * 257 + ord(gram[1])) % GRAM_GROUPS


def rare_grams(word: str, counts: dict[int, int]) -> list[int]:
    """Positions of the three rarest bigrams, and of all others equal to the third."""
    order = sorted((counts.get(_group(word[i:i + 2]), 0), word[i:i + 2], i) for i in range(len(word) - 1))
    last = order[:3][-1][:2] if order else None
    return sorted(i for count, gram, i in order if (count, gram) <= last)


def pivots(word: str, rare: list[int], counts: dict[int, int]) -> list[int]:
    """The two disjoint positions among ``rare`` (rising) whose bigrams are rarest in total.

    Going from left to right, the best partner of a position is the cheapest one that ends
    before it, which is kept up to date on the way.
    """
    best, partner, waiting = (math.inf, []), (math.inf, -1), 0
    for at in rare:
        while rare[waiting] <= at - 2:
            partner = min(partner, (counts.get(_group(word[rare[waiting]:rare[waiting] + 2]), 0), rare[waiting]))
            waiting += 1
        if partner[1] >= 0:
            best = min(best, (partner[0] + counts.get(_group(word[at:at + 2]), 0), [partner[1], at]))
    return best[1]


def _start_hashes(word: str) -> list[int]:
    """A hash of ``word[:i]`` for every i."""
    out = [1]
    for letter in word:
        out.append((out[-1] * 1_000_003 + ord(letter)) % _PRIME)
    return out


def match_keys(at: int, size: int, starts: list[int], ends: list[int]) -> set[int]:
    """What a near word must share if the bigram at ``at`` is unchanged, as hashes of which one agrees.

    ``starts[i]`` and ``ends[i]`` stand for the first and last i of the word's ``size`` letters.
    A near word may have one letter less, so both lengths of the edited side are tried.
    """
    keys = set()
    for side, same, near, far in ((0, at + 2, starts, ends), (1, size - at, ends, starts)):
        for edited in (size - same, size - same - 1):
            if edited <= same:
                keys.add(hash((side, near[same])))
            else:
                half = edited // 2
                keys.add(hash((side + 2, same, edited, near[same + half])))
                keys.add(hash((side + 4, same, edited, near[same], far[edited - half])))
    return keys


def letters_used(word: str) -> int:
    """A bit per letter (modulo 64) that occurs an odd number of times; one edit flips two at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


_KEYS = "word string, letters long, key long, pivot boolean"


def _keys(counts: dict[int, int]):
    """A row for all that a word is indexed (and, if ``pivot``, looked up) by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, letters, keys, chosen = [], [], [], []
            for word in batch.column(0).to_pylist():
                rare = rare_grams(word, counts)
                starts, ends, pivot, other = _start_hashes(word), _start_hashes(word[::-1]), set(), set()
                asked = pivots(word, rare, counts)
                for at in rare:
                    (pivot if at in asked else other).update(match_keys(at, len(word), starts, ends))
                other -= pivot
                words += [word] * (len(pivot) + len(other))
                letters += [letters_used(word)] * (len(pivot) + len(other))
                keys += [*pivot, *other]
                chosen += [True] * len(pivot) + [False] * len(other)
            yield pa.record_batch({"word": pa.array(words, pa.string()), "letters": pa.array(letters, pa.int64()),
                                   "key": pa.array(keys, pa.int64()), "pivot": pa.array(chosen, pa.bool_())})
    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: all pairs of distinct words that differ by one inserted, deleted or
    replaced code point, in both orders.

    ``words`` holds each ``word`` once, of at least 4 code points; it is read several times,
    so give a stored table.
    """
    gram = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    grams = words.select("word", gram.alias("at")).select(F.expr("substring(word, at, 2)").alias("gram"))
    group = F.pmod(F.ascii(F.substring("gram", 1, 1)) * 257 + F.ascii(F.substring("gram", 2, 1)), F.lit(GRAM_GROUPS))
    counts = dict(grams.groupBy(group.alias("gram_group")).count().collect())  # at most GRAM_GROUPS rows
    keys = materialize(words.select("word").mapInArrow(_keys(counts), _KEYS), work_dir(words.sparkSession, "word_keys"))
    asked = keys.where("pivot").select(F.col("word").alias("a"), F.col("letters").alias("used"), "key")
    met = asked.join(keys.select(F.col("word").alias("b"), "letters", "key"), "key").where("bit_count(used ^ letters) <= 2 and a <> b")
    near = met.where(F.levenshtein("a", "b", 1) == 1).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return near.select(F.inline(both))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of each word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has one row per ``word`` (see :func:`vocabulary`) of at least 4 code points with its count ``n``.  A
    word's ``form`` is the most frequent word one edit away (ties: the first in code-point
    order), if it is at least ``ratio`` times as frequent, else null; ``root`` is where the
    forms of forms end.  Words without neighbours are returned too; no words give no rows.
    """
    spark = words.sparkSession
    counted = materialize(words.select("word", F.col("n").cast("long").alias("n")), work_dir(spark, "vocabulary"))
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = counted.join(best, "word", "left").withColumn("form_n", -F.col("best.col1")).withColumn(
        "form", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("best.near")))
    found = materialize(found.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")), work_dir(spark, "forms"))
    # Every form is ``ratio`` times as frequent, which bounds the chains; each join doubles the part followed.
    most = found.agg(F.max("n")).first()[0] or 1
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(most, max(ratio, 2)) + 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``least_length`` Latin letters in ``text``.

    A-Z become lower case and other letters stay as they are.  Null texts have no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0)))
    return docs.select("doc_id", run.alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def vocabulary(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Each distinct ``word`` of at least ``least_length`` code points with its count ``n``, if that is ``least_count`` or more."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
