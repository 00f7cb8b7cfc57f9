"""Telemetry tables read as streams.

A table folder (or a single Parquet file inside a folder) becomes a file
stream source with the table's declared schema.  New files appended to the
table are picked up by later micro-batches; the checkpoint records which
files were consumed, so a restart neither loses nor re-reads any.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opswatch.session import apply_job_conf
from opswatch.sources import schemas
from opswatch.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    apply_job_conf(spark)
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
