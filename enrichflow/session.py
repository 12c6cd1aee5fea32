"""Session and shared-folder helpers.

The caller owns the ``SparkSession``.  Jobs that write intermediate or output
tables place them under the session's ``spark.checkpoint.dir`` (a folder every
executor can reach on a cluster); :func:`work_dir` gives each run its own
sub-folder there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit the library's jobs; :func:`build_session` applies them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Shuffles start wide and adaptive execution merges them to ~128 MB partitions, so
    # one setting serves small and very large inputs; hot partitions are split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Many small landed files are packed into read tasks of up to 256 MB.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (dedup keys, window counts) lives in RocksDB, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Tasks that list the files of one read.
LISTING_TASKS = 64


def build_session(app_name: str = "enrichflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside the block and what it was before after it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside the block, reads of many files or folders list them in ``LISTING_TASKS`` tasks, not in one task each."""
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)


def no_shuffle_files_left(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that are built and run inside the block remove their shuffle files as they end.

    Otherwise the files stay until the JVM of Spark's driver collects its garbage, so a job of many
    steps holds those of all its steps at once.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` that leaves no shuffle files, which nothing reads once the rows are stored."""
    with no_shuffle_files_left(df.sparkSession):
        # Spark looks at the setting when a query is built, so this has to be a new one.
        return df.select("*").checkpoint()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: writing to a machine-local temporary
    folder would lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/enrichflow/{name}/{uuid.uuid4().hex}"
