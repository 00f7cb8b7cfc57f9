"""Sinks for rows that arrive once and for rows that are updated in place.

:func:`append_new` adds the rows that a date-partitioned table lacks.

An update-mode aggregation emits, per micro-batch, the groups whose values
changed.  :class:`VersionedTable` stores each batch's rows under
``_epoch=<batch id>``, overwriting that one partition, so a batch replayed
after a failure rewrites itself instead of adding rows.  Readers see, per
key, the row of the latest epoch: the current value of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "_epoch"


class VersionedTable:
    """A table of keyed rows kept current by micro-batch upserts.

    ``partition_by`` adds data partitions (such as a date) in front of the
    epoch.  ``prefer`` ranks competing rows of one key before recency, for
    tables where a later row must not replace a final one.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        prefer: Sequence = (),
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.prefer = list(prefer)

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Store one micro-batch's changed rows; idempotent per ``epoch``."""
        (
            rows.select(*self.schema.fieldNames())
            .withColumn(EPOCH, F.lit(int(epoch)).cast("long"))
            .hint("rebalance", *self.partition_by, EPOCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, EPOCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row per key (the one written by the latest epoch)."""
        full = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        try:
            stored = spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        latest = Window.partitionBy(*self.keys).orderBy(*self.prefer, F.col(EPOCH).desc())
        return stored.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").select(*self.schema.fieldNames())


def append_new(rows: DataFrame, path: str, key: str, date_col: str, schema: T.StructType) -> None:
    """Append the rows whose ``key`` the table doesn't have yet on their date.

    Only the dates of the batch are read from the table, and a replayed batch
    finds its rows stored and adds nothing.
    """
    spark = rows.sparkSession
    try:
        dates = [row[0] for row in rows.select(date_col).distinct().collect()]
        seen = spark.read.schema(schema).parquet(path).filter(F.col(date_col).isin(dates)).select(key)
        rows = rows.join(seen, key, "left_anti")
    except AnalysisException:
        # The table is not there yet.
        pass
    # Rebalance by date: adaptive execution splits a heavy day over several
    # tasks and merges light ones, so each date gets a few well-sized files.
    rows.select(*schema.fieldNames()).hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)
