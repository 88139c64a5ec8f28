"""The corpus pipeline: from raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet and
read again, so that a stage that fails starts anew from its input. All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow.llm import decontaminate, exact_copies, mixing, near_copies, quality
from demandflow.llm.tables import read_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with the same text but for white space."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group linked by a similarity of 0.8 or more."""
    return near_copies.drop_near_copies(docs)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a test item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the training mix takes, with words taken and training positions, in training order."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("leaked items", drop_leaked_items),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
