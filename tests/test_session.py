"""Shared folders for job output, and what jobs leave on the executors' disks."""

from __future__ import annotations

import time

from enrichflow.llm.components import connected_components
from enrichflow.llm.mixing import mix_sources
from enrichflow.llm.near_dedup import near_duplicates
from enrichflow.session import checkpointed, shared_root, work_dir


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/enrichflow/job/") and second.startswith(f"{root}/enrichflow/job/")


def _shuffles_on_disk(spark) -> set[str]:
    """Numbers of the shuffles that have files on this machine."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [path.rpartition("/")[2] for path in files.mkString("\n").split("\n")]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


def _left_by(spark, job) -> int:
    """How many shuffles ``job`` leaves on disk; Spark removes files in the background, so this waits for it."""
    before = _shuffles_on_disk(spark)
    result = job()
    left, until = _shuffles_on_disk(spark) - before, time.time() + 5
    while left and time.time() < until:
        time.sleep(0.2)
        left = _shuffles_on_disk(spark) - before
    assert result is not None
    return len(left)


def test_checkpointed_rows_are_whole_and_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    counted = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    stored = []
    assert _left_by(spark, lambda: stored.append(checkpointed(counted)) or stored) == 0
    assert spark.conf.get(setting) == before
    for _ in range(2):
        assert sorted(map(tuple, stored[0].collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]


def test_jobs_of_many_steps_do_not_keep_the_shuffle_files_of_all_of_them(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert _left_by(spark, lambda: connected_components(chain)) == 0
    # Made-up texts: runs of the same words that begin one word later each time.
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i, i + 40)), "web") for i in range(60)],
                                 "doc_id long, text string, source string")
    # Counts and sums that go to the driver may stay.
    assert _left_by(spark, lambda: near_duplicates(docs)) <= 1
    assert _left_by(spark, lambda: mix_sources(docs)) <= 4
