"""Many run times at once give the rows of one run time after another."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from opswatch.functions.windows import tallied
from opswatch.operators import performance
from opswatch.sources.tables import Tables

AS_OF = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)
TIMES = [AS_OF, AS_OF - timedelta(minutes=17), AS_OF - timedelta(minutes=17, microseconds=1), AS_OF - timedelta(hours=30), AS_OF + timedelta(days=400)]


def test_no_event_is_copied_per_run_time(spark):
    events = spark.range(1000).select(F.timestamp_micros(F.lit(int(AS_OF.timestamp()) * 1_000_000) - F.col("id") * 1_000_000).alias("at"))
    times = spark.createDataFrame([(AS_OF + timedelta(seconds=i),) for i in range(50)], "as_of timestamp")
    rows = tallied(events, "at", times, timedelta(seconds=100), [])
    assert {r.as_of.replace(tzinfo=timezone.utc): r.n for r in rows.groupBy("as_of").agg(F.sum("n").alias("n")).collect()} == {AS_OF + timedelta(seconds=i): 101 - i for i in range(50)}
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [hour") > plan.index("Join Inner")


def test_windows_hold_one_row_per_hour(spark):
    events = spark.range(7200).select(F.timestamp_micros(F.lit(int(AS_OF.timestamp()) * 1_000_000) - F.col("id") * 1_000_000).alias("at"))
    times = spark.createDataFrame([(AS_OF - timedelta(seconds=i),) for i in range(50)], "as_of timestamp")
    rows = tallied(events, "at", times, timedelta(hours=1), []).groupBy("as_of").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).collect()
    assert len(rows) == 50 and all(r.rows <= 3 and r.n == 3601 for r in rows)


def test_latencies_are_not_shuffled_per_run_time(spark, sf001):
    times = spark.createDataFrame([(t,) for t in TIMES], "as_of timestamp")
    plan = performance.endpoint_metrics_at(Tables(spark, sf001).gateway, times)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [as_of" not in plan.split("Join Inner")[0]
