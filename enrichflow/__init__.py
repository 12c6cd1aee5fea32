"""enrichflow: batch ingestion, enrichment, routing, counting and job-log analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a job that
reads and writes paths) built from Spark's own DataFrame API, so Catalyst
prunes columns, pushes filters into the Parquet/Avro scans and plans joins and
aggregations; nothing is collected to the driver.
"""

__version__ = "0.1.0"
