"""Query-workload reports against DuckDB SQL, plus boundary cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from opswatch.functions.ranking import with_rank


def test_distributed_rank_matches_a_brute_force_rank(spark):
    values = [5, 3, 5, None, 1, 3, 3, 9, 0, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: (r.rank, r.dense) for r in with_rank(with_rank(df, "v", "rank"), "v", "dense", dense=True).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            want = (len(present) + 1, len(set(present)) + 1)
        else:
            want = (1 + sum(1 for x in present if x > v), 1 + len({x for x in present if x > v}))
        assert got[i] == want, (i, v)


AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)


def _statements(spark, texts, status="FINISHED"):
    from opswatch.sources.schemas import QUERY_HISTORY

    rows = [
        (f"s{i}", 1, "u", text, "SELECT", status, "boom" if status == "FAILED" else None, AS_OF - timedelta(hours=1), AS_OF,
         1000, 1, 10, 1, 1, 1, 0, False, None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, QUERY_HISTORY)


def test_ranks_hold_over_many_ranges(spark):
    df = spark.range(20_000).select(((F.col("id") * 7919) % 20_011).alias("v"))
    wrong = with_rank(df, "v", "rank", partitions=16).withColumn("want", F.rank().over(Window.orderBy(F.desc("v")))).where("rank <> want")
    assert wrong.count() == 0
