"""Counting the events in a time range of each row, without pairing rows.

The events of a key in [a, b) are those before b less those before a.  Both
are running totals, so events and range ends are sorted once instead of being
joined.  Running totals are taken within a day and offset by the totals of the
days before, which keeps the events of a busy key out of a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def count_between(rows: DataFrame, events: DataFrame, start: Column, end: Column, counters: dict[str, Column]) -> DataFrame:
    """For each row (id, key, at) how many events (key, at) lie in [start, end): id and one long for each counter.

    ``start`` and ``end`` are microseconds, as expressions over a row;
    ``counters`` are conditions over an event.  Ids are unique; rows without a
    key are left out.
    """
    ends = rows.where("key is not null").select("id", "key", F.explode(F.array(F.struct(start.alias("us"), F.lit(-1).alias("sign")), F.struct(end.alias("us"), F.lit(1).alias("sign")))).alias("end"))
    asked = ends.select("id", "key", "end.us", "end.sign", *[F.lit(0).alias(c) for c in counters])
    any_counter = reduce(Column.__or__, counters.values())
    seen = events.where(any_counter & F.col("key").isNotNull()).select(
        F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "key", F.unix_micros("at").alias("us"), F.lit(0).alias("sign"), *[F.coalesce(c.cast("int"), F.lit(0)).alias(n) for n, c in counters.items()]
    )
    line = asked.unionByName(seen).withColumn("day", F.floor(F.col("us") / DAY_US))
    # At the same moment range ends come before events, so an event is counted from its own moment on.
    inside = Window.partitionBy("key", "day").orderBy("us", F.col("sign") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("key", "day").agg(*[F.sum(c).alias(c) for c in counters])
    offsets = days.select("key", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in counters])
    totals = line.select("id", "key", "day", "sign", *[F.sum(c).over(inside).alias(c) for c in counters]).where("sign <> 0").join(offsets, ["key", "day"])
    return totals.groupBy("id").agg(*[F.sum(F.col("sign") * (F.col(c) + F.col(f"{c}_before"))).alias(c) for c in counters])
