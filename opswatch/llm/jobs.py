"""The corpus jobs: one function of (spark, folder of tables) for each operator, run over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opswatch.llm import cotraining, curriculum, language, licenses, line_dedup, near_duplicates, packing, pseudonyms, quality_rules, token_archive, vector_search
from opswatch.llm.common import documents, shared_folder


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return cotraining.score_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token ids, and report what the files hold for each document."""
    folder = shared_folder(spark, "token-archive")
    token_archive.write_archive(documents(spark, root), folder)
    return token_archive.read_archive(spark, folder)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often, and when, every document is used in a training run that mixes the sources by weight."""
    return curriculum.schedule(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(documents(spark, root))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules.judge(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat or resemble an earlier line."""
    return line_dedup.without_repeated_lines(documents(spark, root))


def pseudonymous_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for personal values.

    The secret key comes from PSEUDONYM_KEY; without it, from a fixed value fit for trials only.
    """
    return pseudonyms.pseudonymize(documents(spark, root), os.environ.get("PSEUDONYM_KEY", "trial"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_licenses(documents(spark, root))
