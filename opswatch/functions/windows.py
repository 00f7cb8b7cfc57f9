"""Look-back windows anchored at one run time or at many.

A monitor looks back a fixed span from its run time.  Most jobs run at one
``as_of``, a literal range predicate that Parquet pushdown turns into skipped
row groups (:func:`anchored`).  The reply fallbacks re-run a monitor at the time
of every unusable reply; there events are aggregated once per slice of time and
the partial results are merged for each run time (:class:`Slices`).
:func:`tallied` serves both.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions.common import sized_broadcast, ts_lit, utc

HOUR_US = 3_600_000_000

Anchors = datetime | DataFrame


def anchored(
    events: DataFrame,
    time_col: str,
    as_of: datetime,
    span: timedelta,
    *,
    end_ago: timedelta = timedelta(0),
    end_inclusive: bool = True,
    copies_of: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``events`` with ``as_of - span <= time <= as_of - end_ago``.

    ``end_inclusive=False`` makes the upper bound strict (a baseline that
    stops where the current window starts).  ``copies_of`` names the key
    whose repeated rows are copies; they are dropped.  The result carries an
    ``as_of`` column.
    """
    t, end = F.col(time_col), ts_lit(utc(as_of) - end_ago)
    df = events.filter((t >= ts_lit(utc(as_of) - span)) & ((t <= end) if end_inclusive else (t < end)))
    if copies_of:
        df = df.dropDuplicates(list(copies_of))
    return df.withColumn("as_of", ts_lit(as_of))


class Slices:
    """Time cut where the look-back windows of many run times begin or end.

    Every event lies in exactly one slice, and every window is a row of whole
    slices.  So events are aggregated once per slice, and only those partial
    results are repeated for the run times whose windows overlap.  A slice is
    named by its hour and its number within the hour.
    """

    def __init__(self, anchors: DataFrame, span: timedelta) -> None:
        self.span = span
        times = anchors.select(F.col("as_of").cast("timestamp").alias("as_of")).distinct()
        # A window holds both its ends, so it stops one microsecond after the run time.
        self.windows = times.withColumn("first", F.unix_micros("as_of") - int(span.total_seconds() * 1_000_000)).withColumn("stop", F.unix_micros("as_of") + 1)
        cuts = self.windows.select(F.explode(F.array("first", "stop")).alias("cut")).distinct().withColumn("hour", F.floor(F.col("cut") / HOUR_US))
        self.cuts = cuts.withColumn("slice", F.row_number().over(Window.partitionBy("hour").orderBy("cut")))

    def of(self, events: DataFrame, time_col: str, copies_of: Sequence[str] | None = None) -> DataFrame:
        """The events that any window may hold, each once, with their ``hour`` and ``slice``."""
        bounds = self.windows.agg(F.min("first"), F.max("stop")).first()
        if bounds[0] is None:
            return events.limit(0).select("*", F.lit(0).cast("long").alias("hour"), F.lit(0).alias("slice"))
        inside = events.filter((F.col(time_col) >= F.timestamp_micros(F.lit(bounds[0]))) & (F.col(time_col) < F.timestamp_micros(F.lit(bounds[1]))))
        if copies_of:
            inside = inside.dropDuplicates(list(copies_of))
        by_hour = sized_broadcast(self.cuts.groupBy("hour").agg(F.collect_list("cut").alias("cuts")))
        at = F.unix_micros(time_col)
        passed = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda cut: cut <= at))
        return inside.withColumn("hour", F.floor(at / HOUR_US)).join(by_hour, "hour", "left").withColumn("slice", passed).drop("cuts")

    def merged(self, partials: DataFrame, of_whole_hours: Column | None = None) -> DataFrame:
        """Partial results (with hour and slice) once for each ``as_of`` whose window holds their slice; the hour stays.

        Of an hour that lies wholly in a window only those are needed that meet ``of_whole_hours``.
        """
        first, stop = (self.cuts.select(F.col("cut").alias(name), F.col("slice").alias(f"{name}_slice")) for name in ("first", "stop"))
        first_hour, stop_hour = F.floor(F.col("first") / HOUR_US), F.floor(F.col("stop") / HOUR_US)
        windows = self.windows.join(first, "first").join(stop, "stop").withColumn("hour", F.explode(F.sequence(first_hour, stop_hour)))
        begun = (F.col("hour") > first_hour) | (F.col("slice") >= F.col("first_slice"))
        open_ = (F.col("hour") < stop_hour) | (F.col("slice") < F.col("stop_slice"))
        at_an_end = (F.col("hour") == first_hour) | (F.col("hour") == stop_hour)
        return partials.join(windows, "hour").filter(begun & open_ & (at_an_end | (F.lit(True) if of_whole_hours is None else of_whole_hours))).drop("slice", "first", "stop", "first_slice", "stop_slice")

    def added(self, partials: DataFrame, by: Sequence[str], sums: Sequence[str]) -> DataFrame:
        """Partial results (with hour and slice) added up for each ``as_of``: one row per hour of its window and combination of ``by``.

        Hours that lie wholly in a window are taken as a whole, so the rows
        grow with the run times and not also with the slices between them.
        """
        first, stop = (self.cuts.select(F.col("cut").alias(name), F.col("slice").alias(f"{name}_slice")) for name in ("first", "stop"))
        first_hour, stop_hour = F.floor(F.col("first") / HOUR_US), F.floor(F.col("stop") / HOUR_US)
        windows = self.windows.join(first, "first").join(stop, "stop").withColumn("hour", F.explode(F.sequence(first_hour, stop_hour)))
        hours = partials.groupBy("hour", *by).agg(F.collect_list(F.struct("slice", *sums)).alias("parts"), *[F.sum(c).alias(c) for c in sums])
        begun = lambda part: (F.col("hour") > first_hour) | (part["slice"] >= F.col("first_slice"))
        open_ = lambda part: (F.col("hour") < stop_hour) | (part["slice"] < F.col("stop_slice"))
        whole = (F.col("hour") > first_hour) & (F.col("hour") < stop_hour)
        inside = F.when(~whole, F.filter("parts", lambda part: begun(part) & open_(part)))
        met = hours.join(windows, "hour").withColumn("parts", inside).filter(F.col("parts").isNull() | (F.size("parts") > 0))

        def total(name: str) -> Column:
            kind = hours.schema[name].dataType
            added = F.aggregate("parts", F.lit(None).cast(kind), lambda so_far, part: F.coalesce(so_far + part[name], so_far, part[name]).cast(kind))
            return F.when(F.col("parts").isNull(), F.col(name)).otherwise(added).alias(name)

        return met.select("as_of", "hour", *by, *[total(c) for c in sums])


def tallied(
    events: DataFrame, time_col: str, anchors: Anchors, span: timedelta, by: Sequence[str], sums: Sequence[str] = (), copies_of: Sequence[str] | None = None
) -> DataFrame:
    """How many events (``n``) with equal values in ``by`` each look-back window holds, with the sums of ``sums``.

    A combination can have several rows, to be added up.  For one run time
    these are the events themselves; for many, one row per slice of time.
    """
    if isinstance(anchors, datetime):
        return anchored(events, time_col, anchors, span, copies_of=copies_of).select("as_of", *by, F.lit(1).cast("long").alias("n"), *sums)
    slices = Slices(anchors, span)
    partials = slices.of(events, time_col, copies_of).groupBy("hour", "slice", *by).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in sums])
    return slices.added(partials, by, ["n", *sums])


def events_within(events: DataFrame, time_col: str, anchors: DataFrame, by: Sequence[str], values: Sequence[str], copies_of: Sequence[str]) -> DataFrame:
    """The events of the hour up to each of many run times, as an array ``events`` of ``values``, in their order: as_of, ``by``, events.

    For measures that can't be added up, such as percentiles.  Every event is
    shuffled twice at most, for the run times of its own hour and of the next one.
    """
    at = F.unix_micros(time_col)
    times = anchors.select(F.col("as_of").cast("timestamp").alias("as_of")).distinct().groupBy(F.floor(F.unix_micros("as_of") / HOUR_US).alias("hour")).agg(F.collect_list("as_of").alias("times"))
    hours = F.explode(F.array(F.floor(at / HOUR_US), F.floor(at / HOUR_US) + 1)).alias("hour")
    near = events.dropDuplicates(list(copies_of)).select(*by, F.struct(*values, at.alias("_us")).alias("event"), hours).join(times, "hour", "left_semi")
    grouped = near.groupBy("hour", *by).agg(F.array_sort(F.collect_list("event")).alias("events")).join(times, "hour")
    end = F.unix_micros("as_of")
    inside = F.filter("events", lambda event: (event["_us"] >= end - HOUR_US) & (event["_us"] <= end))
    return grouped.select(*by, "events", F.explode("times").alias("as_of")).select("as_of", *by, inside.alias("events")).filter(F.size("events") > 0)
