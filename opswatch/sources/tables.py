"""Scans of the telemetry sources.

A source location is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Each reader declares
the table's schema, so Catalyst sees exact types, prunes columns and nested
fields, and pushes time predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opswatch.session import apply_job_conf
from opswatch.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    apply_job_conf(spark)
    return spark.read.schema(schemas.SOURCES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one location: ``Tables(spark, root).gateway``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def gateway(self) -> DataFrame:
        return self["gateway_usage"]

    @property
    def audit(self) -> DataFrame:
        return self["audit_log"]

    @property
    def history(self) -> DataFrame:
        return self["query_history"]

    @property
    def billing(self) -> DataFrame:
        return self["billing_usage"]

    @property
    def scores(self) -> DataFrame:
        return self["judge_scores"]

    @property
    def replies(self) -> DataFrame:
        return self["model_replies"]

    @property
    def workspaces(self) -> DataFrame:
        return self["workspaces"]

    @property
    def prices(self) -> DataFrame:
        return self["list_prices"]

    @property
    def conversations(self) -> DataFrame:
        return self["conversations"]

    @property
    def performance_results(self) -> DataFrame:
        return self["performance_results"]

    @property
    def security_results(self) -> DataFrame:
        return self["security_results"]

    @property
    def anomaly_results(self) -> DataFrame:
        return self["anomaly_results"]

    @property
    def cost_results(self) -> DataFrame:
        return self["cost_results"]

    @property
    def quality_results(self) -> DataFrame:
        return self["quality_results"]

    @property
    def query_optimization_results(self) -> DataFrame:
        return self["query_optimization_results"]
