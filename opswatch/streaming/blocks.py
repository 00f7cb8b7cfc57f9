"""Results over event-time windows, stored once their windows have closed.

A :class:`BlockTable` keeps the events a stream has read and the results
computed from them, both cut into blocks, a day each unless told otherwise.  After each
micro-batch it computes the blocks whose windows have closed since, and those
that late events have changed, and replaces just these.  So

* a window appears when it is complete, and only once, also after a restart;
* an event that arrives days late corrects its windows instead of being lost;
* reading the results is a plain scan, however many batches there were, and a
  batch costs what its blocks hold, however long the history is.

Windows still open can be asked for; they are computed from the last blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK, EPOCH = "_block", "_epoch"
FAR_AHEAD = datetime(9999, 1, 1, tzinfo=timezone.utc)


class BlockTable:
    """``compute`` turns events into results with the columns of ``schema``.

    ``time`` places an event, and ``start`` a result, on the time line; a
    result reaches up to ``reach`` beyond its start, and ``end`` says when its
    window ends.  A window closes once events ``late`` after its end have come.
    Without ``late`` results are never held back.
    """

    def __init__(
        self,
        path: str,
        events: T.StructType,
        schema: T.StructType,
        compute: Callable[[DataFrame], DataFrame],
        *,
        time: str,
        start: str,
        end: Column | None = None,
        reach: timedelta = timedelta(0),
        late: timedelta | None = None,
        hours: int = 24,
    ) -> None:
        self.events_path, self.results_path = f"{path.rstrip('/')}/events", f"{path.rstrip('/')}/results"
        self.events_schema, self.schema, self.compute = events, schema, compute
        self.time, self.start, self.end = time, start, F.col(start) if end is None else end
        self.late, self.seconds = late, hours * 3600
        self.span = -(-int(reach.total_seconds()) // self.seconds)

    def block(self, time: str) -> Column:
        return F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / self.seconds).cast("int")

    def _stored(self, spark: SparkSession, path: str, schema: T.StructType, *marks: str) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(m, T.IntegerType() if m == BLOCK else T.LongType()) for m in marks])
        try:
            return spark.read.schema(full).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], full)

    def _events(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark, self.events_path, self.events_schema, BLOCK, EPOCH)

    @staticmethod
    def _replace(rows: DataFrame, path: str, *parts: str) -> None:
        """Write rows in place of the partitions they belong to."""
        rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    def absorb(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch; a batch replayed after a failure replaces itself."""
        spark = batch.sparkSession
        rows = batch.select(*self.events_schema.fieldNames()).filter(F.col(self.time).isNotNull())
        self._replace(rows.withColumns({BLOCK: self.block(self.time), EPOCH: F.lit(int(epoch)).cast("long")}), self.events_path, BLOCK, EPOCH)
        touched = {row[0] for row in self._events(spark).filter(F.col(EPOCH) == epoch).select(BLOCK).distinct().collect()}
        if touched:
            # Results of blocks before an event can reach into its block.
            stale = {block - back for block in touched for back in range(self.span + 1)}
            closed, before = self._closed(spark, epoch), self._closed(spark, epoch - 1)
            if self.late and before and closed > before:
                stale |= set(range(self._block_of(before) - self.span, self._block_of(closed) + 1))
            self._refresh(spark, stale, closed)

    def _block_of(self, moment: datetime) -> int:
        return int(moment.timestamp()) // self.seconds

    def _closed(self, spark: SparkSession, epoch: int | None = None) -> datetime | None:
        """The moment up to which windows were complete after a batch, by default the last one."""
        if self.late is None:
            return FAR_AHEAD
        events = self._events(spark)
        if epoch is not None:
            events = events.filter(F.col(EPOCH) <= epoch)
        newest = events.filter(F.col(BLOCK) == events.agg(F.max(BLOCK)).first()[0]).agg(F.max(F.unix_micros(self.time))).first()[0]
        return None if newest is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=newest) - self.late

    def _results(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """The results that start in the blocks from ``first`` to ``last``, whether closed or not."""
        events = self._events(spark).filter(F.col(BLOCK).between(first, last + self.span)).drop(BLOCK, EPOCH)
        return self.compute(events).select(*self.schema.fieldNames()).withColumn(BLOCK, self.block(self.start)).filter(F.col(BLOCK).between(first, last))

    def _refresh(self, spark: SparkSession, blocks: set[int], closed: datetime) -> None:
        for first, last in runs(blocks):
            self._replace(self._results(spark, first, last).filter(self.end <= F.lit(closed)), self.results_path, BLOCK)

    def _open_blocks(self, spark: SparkSession) -> range:
        """The blocks in which windows may still be open."""
        newest = self._events(spark).agg(F.max(BLOCK)).first()[0]
        if newest is None or self.late is None:
            return range(0)
        return range(self._block_of(self._closed(spark)) - self.span, newest + 1)

    def close(self, spark: SparkSession) -> None:
        """Store all windows that are still open: the input has ended."""
        self._refresh(spark, set(self._open_blocks(spark)), FAR_AHEAD)

    def read(self, spark: SparkSession) -> DataFrame:
        """All results of closed windows."""
        return self._stored(spark, self.results_path, self.schema, BLOCK).drop(BLOCK)

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """What the windows that have not closed yet hold so far."""
        blocks = self._open_blocks(spark)
        if not blocks:
            return spark.createDataFrame([], self.schema)
        return self._results(spark, blocks[0], blocks[-1]).filter(self.end > F.lit(self._closed(spark))).drop(BLOCK)


def runs(numbers: set[int]) -> list[tuple[int, int]]:
    """The first and last number of every unbroken run."""
    ordered = sorted(numbers)
    firsts = [n for n in ordered if n - 1 not in numbers]
    return list(zip(firsts, [n for n in ordered if n + 1 not in numbers]))
