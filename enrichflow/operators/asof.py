"""As-of join: each row with the latest earlier row of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
              order: Sequence[str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """``left`` with the columns of the ``right`` row that has the same key and the latest
    ``right_time`` not after ``left_time``; null where there is none, or where a key or time is null.

    Of right rows at the same time, the one with the greatest ``order`` counts, then the one
    with the greatest other columns.  Every left row is kept once.

    Rows meet per key and ``bucket_seconds`` of time, so the rows of one busy key are sorted by
    many tasks.  What holds at the start of a bucket is carried in from the last earlier one
    that has any, found in a table of one row per key and bucket.
    """
    keys, values = list(on), [c for c in right.columns if c not in on]
    clash = set(values) & set(left.columns)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}")

    def bucket(time: str):
        return F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000)).alias("__bucket")
    usable = F.lit(True)
    for name in keys:
        usable &= F.col(name).isNotNull()
    rank = F.struct(F.unix_micros(right_time).alias("time"), F.struct(*order, *[c for c in values if c not in order]).alias("row"))
    known = right.where(usable & F.col(right_time).isNotNull())
    changes = known.groupBy(*keys, right_time).agg(F.max(rank).alias("__held")).select(*keys, bucket(right_time), "__held")
    timed = left.where(usable & F.col(left_time).isNotNull()).select("*", bucket(left_time))
    # Per key and bucket: the last change in it, and whether left rows ask for it.
    lasts = changes.groupBy(*keys, "__bucket").agg(F.max("__held").alias("__held"))
    asked = timed.select(*keys, "__bucket").distinct().withColumn("__asked", F.lit(True))
    before = Window.partitionBy(*keys).orderBy("__bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = lasts.unionByName(asked, allowMissingColumns=True).withColumn("__held", F.last("__held", True).over(before)).where(
        "__asked and __held is not null").drop("__asked")
    events = timed.withColumn("__time", F.unix_micros(left_time)).withColumn("__left", F.lit(True)).unionByName(
        changes.union(carried).select(*keys, "__bucket", "__held", F.col("__held.time").alias("__time"), F.lit(False).alias("__left")),
        allowMissingColumns=True)
    until = Window.partitionBy(*keys, "__bucket").orderBy("__time", "__left").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("__held", F.last("__held", True).over(until)).where("__left").select(
        *left.columns, *[F.col(f"__held.row.{c}").alias(c) for c in values])
    rest = left.where(~usable | F.col(left_time).isNull())
    return found.unionByName(rest, allowMissingColumns=True)
