"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before it kept.  Its result is written as Parquet under the
session's ``spark.checkpoint.dir`` and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichflow.llm.language_id import fit_languages, keep_identified
from enrichflow.llm.mixing import mixed_documents
from enrichflow.llm.near_dedup import drop_near_duplicates
from enrichflow.llm.pattern_packing import pack_documents
from enrichflow.llm.secrets import redact_secrets
from enrichflow.session import work_dir
from enrichflow.sources.query import materialize
from enrichflow.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: without text or letters, or in none that was learned."""
    return keep_identified(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs, words_per_shingle=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify),
    ("near_dedup", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
