"""Hadoop file-system calls the jobs need: existence checks, listing and atomic renames.

They go through the JVM's Hadoop ``FileSystem``, so they work for every path
scheme the cluster supports (HDFS, object stores, local files).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, jpath = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents; an existing folder stays as it is."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a single rename: atomic on HDFS and local disks)."""
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it appears under ``path`` only when complete."""
    fs, jpath = _fs(spark, f"{path}.part")
    out = fs.create(jpath, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    rename(spark, f"{path}.part", path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
