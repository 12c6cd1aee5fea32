"""Current-state tables kept as numbered, immutable Parquet versions.

Plain Parquet folders cannot update rows in place, so every change writes the next
version folder ``<root>/v=<n>`` and readers take the highest complete one.  A version is
either a whole table, or, for merged tables, the buckets of keys that the merge changed
(``data``) with the list of which version holds each bucket (``buckets.json``, written last).
A merge of a few keys thus rewrites a few buckets and leaves the files of the others in
place.  A failed merge leaves an incomplete folder that readers ignore.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.operators.enrich import stored_side
from enrichflow.operators.latest import keep_latest
from enrichflow.sinks import fs


#: A merged table gets twice as many buckets whenever they hold more than this on average.
BUCKET_BYTES = 128 * 1024 * 1024


def _next_number(spark: SparkSession, root: str, prefix: str) -> int:
    """One more than the highest number of a folder, complete or left by a failed write."""
    names = [n.removeprefix(prefix) for n in fs.list_names(spark, root) if n.startswith(prefix)]
    return max((int(n) for n in names if n.isdigit()), default=0) + 1


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest complete version; older ones are not looked at."""
    numbers = (int(name[2:]) for name in fs.list_names(spark, root) if name.startswith("v=") and name[2:].isdigit())
    return next((n for n in sorted(numbers, reverse=True) if any(
        fs.exists(spark, f"{root}/v={n}/{marker}") for marker in ("buckets.json", "_SUCCESS"))), None)


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version of the state table at ``root`` (None if there is none)."""
    version = current_version(spark, root)
    if version is None:
        return None
    if fs.exists(spark, f"{root}/v={version}/buckets.json"):
        return _read_buckets(spark, root, _holders(spark, root, version))
    return spark.read.parquet(f"{root}/v={version}")


def _holders(spark: SparkSession, root: str, version: int) -> dict[int, int]:
    """Per bucket of a merged table, the version that holds it, or 0 while it has no rows."""
    return dict(enumerate(json.loads(fs.read_text(spark, f"{root}/v={version}/buckets.json"))))


def _read_buckets(spark: SparkSession, root: str, holders: dict[int, int],
                  schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{root}/v={v}/data/__bucket={b}" for b, v in holders.items() if v])


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets)).cast("int")


def _wanted_buckets(spark: SparkSession, root: str, holders: dict[int, int], bucket_bytes: int) -> int:
    """How many buckets suit the table's present size; never fewer than it has."""
    held = sum(fs.size(spark, f"{root}/v={v}/data/__bucket={b}") for b, v in holders.items() if v)
    wanted = len(holders)
    while held > wanted * bucket_bytes:
        wanted *= 2
    return wanted


def _distinct_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    return [r[0] for r in df.select(_bucket(keys, buckets)).distinct().collect()]


def _commit_buckets(rows: DataFrame, root: str, keys: Sequence[str], holders: dict[int, int],
                    changed: Sequence[int]) -> DataFrame:
    """Write ``rows``, all that the ``changed`` buckets hold now, as the next version; return the table."""
    spark = rows.sparkSession
    number = _next_number(spark, root, "v=")
    path = f"{root}/v={number}"
    (rows.withColumn("__bucket", _bucket(keys, len(holders))).hint("rebalance", "__bucket")
     .write.mode("errorifexists").partitionBy("__bucket").parquet(f"{path}/data"))
    holders = holders | {b: number for b in changed}
    fs.write_text(spark, f"{path}/buckets.json", json.dumps([holders[b] for b in range(len(holders))]))
    return _read_buckets(spark, root, holders, rows.schema)


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = term if cond is None else cond & term
    return cond


def merge_latest(updates: DataFrame, root: str, keys: Sequence[str], order: str | Sequence[str],
                 columns: Sequence[str] | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Upsert ``updates`` into the state table: per key keep the row with the greatest ``order``.

    Known keys are updated only by a strictly newer row (an older or repeated
    row changes nothing, so applying a batch twice is harmless and commits no
    new version); rows tied on ``order`` are ranked by their remaining columns,
    as in :func:`keep_latest`; new keys are inserted; null is a key like any other.

    The reduced batch is stored first.  Only the buckets it touches are read: once to drop
    incoming rows that are not newer than the stored ones, and once more to rewrite those
    whose keys change; as Spark knows the batch's size, it broadcasts a small one and leaves
    the state unshuffled.  A table starts with one bucket and is dealt out anew over more
    whenever they hold over ``bucket_bytes`` on average, so a merge rewrites about that much
    per touched bucket at any size.  Returns the current state; an empty batch on no state is returned as it is.
    """
    spark = updates.sparkSession
    keys = list(keys)
    columns = list(columns) if columns is not None else list(updates.columns)
    order = [order] if isinstance(order, str) else list(order)
    value_cols = [c for c in columns if c not in keys]
    rest = [c for c in value_cols if c not in order]
    latest = stored_side(keep_latest(updates.select(*columns), keys, order, value_cols).select(*columns))
    version = current_version(spark, root)
    holders = {0: 0} if version is None else _holders(spark, root, version)
    touched = _distinct_buckets(latest, keys, len(holders))
    stored_in = {b: holders[b] for b in touched if holders[b]}
    if not touched:
        return latest if version is None else _read_buckets(spark, root, holders, latest.schema)
    if not stored_in:
        return _commit_buckets(latest, root, keys, holders, touched)
    state = _read_buckets(spark, root, stored_in, latest.schema)
    rank = F.struct(*order, *rest)
    incoming = latest.select(*[F.col(k).alias(f"__in_{k}") for k in keys],
                             rank.alias("__in_rank"))
    stored = state.select(*keys, rank.alias("__rank"))
    # Incoming rows whose key is stored with an equal or later version change nothing.
    stale = (stored.join(incoming, _null_safe_match(stored, incoming, keys, "__in_"))
             .where(F.col("__in_rank") <= F.col("__rank"))
             .select(*[F.col(f"__in_{k}").alias(f"__stale_{k}") for k in keys]))
    changes = latest.join(stale, _null_safe_match(latest, stale, keys, "__stale_"),
                          "left_anti")
    changes = stored_side(changes)
    changed = _distinct_buckets(changes, keys, len(holders))
    if not changed:
        return _read_buckets(spark, root, holders, latest.schema)
    wanted = _wanted_buckets(spark, root, holders, bucket_bytes)
    if wanted > len(holders):
        changed = list(holders)
    rewritten = {b: holders[b] for b in changed if holders[b]}
    if rewritten:
        state = _read_buckets(spark, root, rewritten, latest.schema)
        replaced = changes.select(*[F.col(k).alias(f"__new_{k}") for k in keys])
        kept = state.join(replaced, _null_safe_match(state, replaced, keys, "__new_"), "left_anti")
        changes = kept.unionByName(changes)
    if wanted > len(holders):
        holders = dict.fromkeys(range(wanted), 0)
        changed = _distinct_buckets(changes, keys, wanted)
    return _commit_buckets(changes, root, keys, holders, changed)


def state_changes(spark: SparkSession, root: str, keys: Sequence[str], old: int, new: int) -> DataFrame:
    """Rows of version ``new`` of a merged table that version ``old`` lacks or holds differently.

    Adds ``change`` (``inserted`` or ``updated``) and ``before``, the old row as a struct (null if
    inserted); nulls count as equal.  Buckets that both versions share are not read.  Merges
    delete no key, so putting the result into the old version gives the new one.
    """
    before, after = _holders(spark, root, old), _holders(spark, root, new)
    if len(before) == len(after):
        changed = [b for b in after if after[b] != before[b]]
        before, after = ({b: held[b] for b in changed} for held in (before, after))
    columns = spark.read.parquet(f"{root}/v={new}/data").drop("__bucket").schema
    empty = spark.createDataFrame([], columns)
    now, then = (_read_buckets(spark, root, held, columns) if any(held.values()) else empty for held in (after, before))
    then = then.select(*[F.col(k).alias(f"__old_{k}") for k in keys], F.struct(*columns.names).alias("before"))
    both = now.join(then, _null_safe_match(now, then, keys, "__old_"), "left")
    change = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    return both.where(~F.struct(*columns.names).eqNullSafe(F.col("before"))).select(*columns.names, change.alias("change"), "before")


def _parts(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{name}" for name in fs.list_names(spark, root)
            if name.startswith("part=") and fs.exists(spark, f"{root}/{name}/_SUCCESS")]


def read_parts(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All complete parts of an append-only table (None if it has none)."""
    parts = _parts(spark, root)
    if not parts:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*parts)


def insert_new(rows: DataFrame, root: str, keys: Sequence[str]) -> DataFrame:
    """Add to the append-only table at ``root`` only rows whose key (null equal to null)
    it does not hold yet, as a new part; return the whole table.

    Rows with a key repeated inside ``rows`` keep one of them.  A rerun with the
    same rows adds nothing.  Each run writes only its new rows; the stored parts
    are read for their key columns only, and not shuffled if Spark can broadcast the
    stored batch.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(keys))
    held = read_parts(spark, root, rows.schema)
    if held is not None:
        fresh = stored_side(fresh)
        held = held.select(*keys)
        probe = fresh.select(*[F.col(k).alias(f"__in_{k}") for k in keys])
        # Only the batch's keys that are already held; at most the batch's size.
        known = (held.join(probe, _null_safe_match(held, probe, keys, "__in_"))
                 .select(*[F.col(f"__in_{k}").alias(f"__held_{k}") for k in keys]))
        fresh = fresh.join(known, _null_safe_match(fresh, known, keys, "__held_"), "left_anti")
    number = _next_number(spark, root, "part=")
    fresh.write.mode("errorifexists").parquet(f"{root}/part={number:06d}")
    return read_parts(spark, root, rows.schema)
