"""A key holding a third of all rows: results stay exact, and beyond the broadcast bound
adaptive execution splits the hot partition of the lookup join."""

from __future__ import annotations

from pyspark.sql import functions as F

from enrichflow.operators.enrich import lookup
from enrichflow.operators.latest import keep_latest


def _skewed(spark, n=6000):
    # Keys and values are made up for the test: "hot" holds a third of the rows.
    return spark.range(0, n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        F.col("id").alias("t"), (F.col("id") * 7 % 1000).cast("string").alias("v"))


def test_latest_per_key_with_a_hot_key(spark):
    df = _skewed(spark)
    rows = df.collect()
    want = {}
    for r in rows:
        if r.k not in want or r.t > want[r.k][0]:
            want[r.k] = (r.t, r.v)
    got = {r.k: (r.t, r.v) for r in keep_latest(df, ["k"], ["t"], ["t", "v"]).collect()}
    assert got == want


def test_lookup_beyond_the_bound_splits_the_hot_partition(spark):
    facts = _skewed(spark).repartition(8)
    table = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(0, 97, 2)],
                                  "k string, label string")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        enriched = lookup(facts, table, "k", "label")
        rows = enriched.collect()
        plan = enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    mapping = {r.k: r.label for r in table.collect()}
    assert len(rows) == 6000
    assert all(r.label == mapping.get(r.k, "UNKNOWN") for r in rows)
    assert "skew=true" in plan
