"""Prepare a training corpus: the corpus operators in a row.

Each stage takes ``(spark, docs, root)`` and returns documents with the columns
it got; the last one returns what a trainer reads.  Every stage's result is
written to the shared folder and read again, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.llm import bpe, exact_dedup, jaccard_join, mixing, quality_rules
from geopulse.llm.common import materialise
from geopulse.session import table_path


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality policy keeps."""
    return quality_rules.keep_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn to the target weights, repeated as often as they are taken."""
    return mixing.mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("mixing to target weights", mixture),
    ("BPE encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, root), f"stage-{i}")
    return docs
