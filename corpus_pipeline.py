"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it has kept; the results in between are
written as Parquet, which cuts the lineage and keeps the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opswatch.llm import curriculum, language, line_dedup, near_duplicates, packing
from opswatch.llm.common import documents, fresh, shared_folder, with_stored_order, write_once


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one already has."""
    return line_dedup.without_repeated_lines(docs).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources uses it."""
    return curriculum.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the packed training sequences, which follow the training order."""
    position = fresh(docs, "position")
    return packing.pack(with_stored_order(docs, position), position=F.col(position))


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the packed sequences."""
    docs, folder = documents(spark, sf_dir), shared_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        write_once(stage(spark, docs, sf_dir), f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
