"""Turn raw documents into packed training sequences using the ``plantroom.llm`` operators.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantroom.llm.language_id import filter_by_language_score, train_language_model
from plantroom.llm.near_duplicates import drop_near_duplicates
from plantroom.llm.quality_rules import filter_by_quality
from plantroom.llm.queries import pack_into_pieces, read_table
from plantroom.runtime.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_by_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop texts that clearly fit no language.

    Unlabelled rows are scored like any other. If no row is labelled, only texts without letters
    are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id per cluster. Rows with null ids are dropped."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the pieces with their ids."""
    return pack_into_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
