"""Query sources: SQL evaluated where the table lives, and materialized query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, sql: str, jdbc_url: str | None = None,
               properties: dict[str, str] | None = None, **tables: DataFrame) -> DataFrame:
    """The result of ``sql``.

    With ``jdbc_url`` the whole query runs in the database (JDBC ``query``
    option); ``properties`` are passed on as reader options, e.g. ``user``,
    ``password`` or ``fetchsize``.  A large result is read in parallel by giving
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    (Spark then needs the query as a subquery in ``dbtable``, which this function
    sets instead of ``query``).  Otherwise Spark runs the query; ``tables`` binds
    ``{name}`` placeholders in ``sql`` to DataFrames, so no session-wide view
    names are needed.
    """
    if jdbc_url:
        options = dict(properties or {})
        reader = spark.read.format("jdbc").option("url", jdbc_url)
        if "partitionColumn" in options:
            reader = reader.option("dbtable", f"({sql}) query_result")
        else:
            reader = reader.option("query", sql)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.sql(sql, **tables)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a query result in a scratch Parquet table and scan that table.

    Later reads see the stored rows even if the source changes, and the
    lineage back to the source is cut.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
