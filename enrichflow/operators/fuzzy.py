"""Finding names that are a few edits apart, without comparing every pair.

A name within ``d`` edits of another holds at least one of the other's ``d + 1`` pieces
unchanged, shifted by at most ``d`` places.  Names therefore meet on such pieces, and only
those that meet have their distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(name: str | Column) -> Column:
    """Upper case, each run of blanks and tabs as one blank, none at either end; accents stay."""
    return F.btrim(F.regexp_replace(F.upper(name), r"[ \t]+", " "))


def _begin(piece, length, pieces: int):
    return F.floor(piece * length / F.lit(pieces)).cast("int")


def _pieces(text: Column, edits: int) -> Column:
    """The pieces of a known name, each with the name's length and the piece's number."""
    length, n = F.char_length(text), edits + 1
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(
        text, _begin(F.lit(i), length, n) + 1, _begin(F.lit(i + 1), length, n) - _begin(F.lit(i), length, n)).alias("text"))
        for i in range(n)])


def _probes(text: Column, edits: int) -> Column:
    """Every piece that a name within ``edits`` of ``text`` could share with it."""
    own, n = F.char_length(text), edits + 1

    def of_piece(length: Column, i: int) -> Column:
        begin = _begin(F.lit(i), length, n)
        size = _begin(F.lit(i + 1), length, n) - begin
        return F.transform(F.sequence(F.greatest(begin - edits, F.lit(0)), begin + edits), lambda at: F.struct(
            length.alias("length"), F.lit(i).alias("piece"), F.substring(text, at + 1, size).alias("text")))

    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.greatest(own - edits, F.lit(0)), own + edits),
        lambda length: F.concat(*[of_piece(length, i) for i in range(n)]))))


def close_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``(name, known_name, distance)`` for all pairs at most ``edits`` apart in folded form.

    Both inputs have a column ``name`` of distinct, non-null names.
    """
    left = names.select("name", folded("name").alias("folded"))
    left = left.select("name", "folded", F.explode(_probes(F.col("folded"), edits)).alias("key"))
    right = known.select(F.col("name").alias("known_name"), folded("name").alias("known_folded"))
    right = right.select("known_name", "known_folded", F.explode(_pieces(F.col("known_folded"), edits)).alias("key"))
    distance = F.levenshtein("folded", "known_folded", edits)
    return (left.join(right, "key").select("name", "known_name", distance.alias("distance"))
            .where(F.col("distance") >= 0).distinct())
