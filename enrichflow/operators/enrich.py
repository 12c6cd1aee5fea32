"""Enrichment: joins to small tables and key lookups with a default.

A *join* (:func:`broadcast_join`) multiplies rows when the right side repeats
a key and gives null on a miss.  A *lookup* (:func:`lookup`) first reduces the
table to one value per key (:func:`build_lookup`), so it never changes the row
count, and gives ``default`` only for keys absent from the table: a key that is
present with a null value keeps the null.

A reduced side is stored once and read back (:func:`stored_side`), so Spark plans
the join on its real size: below ``spark.sql.autoBroadcastJoinThreshold`` it is
broadcast and the fact side is not shuffled; a larger one gets a shuffle join, whose
hot keys adaptive execution splits (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.session import work_dir
from enrichflow.sources.query import materialize


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's work folder, with its real size."""
    return materialize(df, work_dir(df.sparkSession, "join_side"))


def _small_side(df: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return stored_side(df)
    return F.broadcast(df) if broadcast else df


def broadcast_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left",
                   null_safe: bool = True, broadcast: bool | None = None) -> DataFrame:
    """Equi-join ``left`` to a small ``right`` table.

    With ``null_safe`` a null key matches a null key (``<=>``); the output has
    ``left``'s columns (its copy of the key) followed by ``right``'s non-key
    columns.  Without it, the join is the usual ``USING`` join: null keys match
    nothing and the key comes first, once.  ``broadcast=None`` stores ``right``
    first, ``False`` joins it as it is, and ``True`` is for sides of a known, small size.
    """
    keys = _keys(on)
    small = _small_side(right, broadcast)
    if not null_safe:
        return left.join(small, keys, how)
    renamed = small.select(*[F.col(k).alias(f"__right_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__right_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__right_{k}" for k in keys])


def build_lookup(table: DataFrame, key: str | Sequence[str], value: str,
                 order_by: str | None = None) -> DataFrame:
    """Reduce a key/value table to one value per key.

    With ``order_by`` the value of the row with the greatest ``order_by`` wins
    (the last written, if ``order_by`` is a load time or sequence).  Without it
    the greatest non-null value wins, which is deterministic and suits tables
    whose value is a function of the key.  Null is a key like any other.
    """
    keys = _keys(key)
    agg = F.max_by(value, order_by) if order_by else F.max(value)
    return table.groupBy(*keys).agg(agg.alias(value))


def lookup(df: DataFrame, table: DataFrame, on: str | Sequence[str], value: str,
           out: str | None = None, default: str | None = "UNKNOWN", null_safe: bool = True,
           order_by: str | None = None, table_key: str | Sequence[str] | None = None,
           broadcast: bool | None = None, hit_col: str | None = None, unique: bool = False) -> DataFrame:
    """Add ``out`` = the value ``table`` holds for each row's key, or ``default`` if absent.

    Exactly one output row per input row.  ``table_key`` names the key in
    ``table`` when it differs from ``on``.  With ``null_safe`` a null key finds
    the table's null key; without it a null key is always absent.  ``hit_col``
    keeps a boolean column telling whether the key was found.  ``unique=True``
    skips the reduction for a table already holding one row per key.
    """
    keys = _keys(on)
    tkeys = _keys(table_key) if table_key is not None else keys
    out = out or value
    ref = table if unique else build_lookup(table, tkeys, value, order_by)
    ref = ref.select(*[F.col(t).alias(f"__lookup_key_{i}") for i, t in enumerate(tkeys)],
                     F.col(value).alias("__lookup_value"), F.lit(True).alias("__lookup_hit"))
    ref = _small_side(ref, broadcast)
    cond = None
    for i, k in enumerate(keys):
        rk = ref[f"__lookup_key_{i}"]
        term = df[k].eqNullSafe(rk) if null_safe else df[k] == rk
        cond = term if cond is None else cond & term
    joined = df.join(ref, cond, "left")
    result = F.when(F.col("__lookup_hit"), F.col("__lookup_value")).otherwise(F.lit(default))
    joined = joined.withColumn(out, result)
    if hit_col:
        joined = joined.withColumn(hit_col, F.coalesce(F.col("__lookup_hit"), F.lit(False)))
    return joined.drop(*[f"__lookup_key_{i}" for i in range(len(keys))], "__lookup_value",
                       "__lookup_hit")


def lookup_values(spark: SparkSession, df: DataFrame, on: str, mapping: Mapping, out: str,
                  default: str | None = "UNKNOWN", value_type: str = "string") -> DataFrame:
    """:func:`lookup` from a literal key/value mapping held in code (null keys allowed)."""
    key_type = dict(df.dtypes)[on]
    table = spark.createDataFrame(list(mapping.items()), f"k {key_type}, v {value_type}")
    return lookup(df, table, on, "v", out=out, default=default, table_key="k", broadcast=True)


def hit_flag(df: DataFrame, table: DataFrame, on: str, table_key: str | None = None,
             out: str = "in_lookup", null_safe: bool = True,
             broadcast: bool | None = None) -> DataFrame:
    """Add boolean ``out``: whether each row's key occurs in ``table`` (null equals null)."""
    keys = table.select(F.col(table_key or on).alias("__flag_key")).distinct()
    keys = _small_side(keys.withColumn("__flag_hit", F.lit(True)), broadcast)
    cond = df[on].eqNullSafe(keys["__flag_key"]) if null_safe else df[on] == keys["__flag_key"]
    joined = df.join(keys, cond, "left")
    return (joined.withColumn(out, F.coalesce(F.col("__flag_hit"), F.lit(False)))
            .drop("__flag_key", "__flag_hit"))
