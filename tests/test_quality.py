"""Quality reports against DuckDB SQL, plus boundary cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from conftest import assert_same_rows
from opswatch.operators import quality
from opswatch.plans import jobs

ORACLES = [
    (jobs.quality_signals, quality.QUALITY_SIGNALS_SQL),
    (jobs.quality_score, quality.QUALITY_SCORE_SQL),
    (jobs.daily_quality, quality.DAILY_QUALITY_SQL),
    (jobs.quality_baseline, quality.QUALITY_BASELINE_SQL),
    (jobs.quality_drift, quality.QUALITY_DRIFT_SQL),
    (jobs.live_quality_score, quality.LIVE_QUALITY_SCORE_SQL),
    (jobs.quality_trend, quality.QUALITY_TREND_SQL),
    (jobs.evaluation_scorecard, quality.EVALUATION_SCORECARD_SQL),
    (jobs.evaluation_drift, quality.EVALUATION_DRIFT_SQL),
]
IDS = [j.__name__ for j, _ in ORACLES]


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)
SCHEMA = (
    "request_id long, event_time timestamp, workspace_id long, endpoint_name string, destination_name string,"
    " requester string, latency_ms long, status_code int, input_tokens long, output_tokens long, total_tokens long"
)


def test_null_latency_never_earns_a_perfect_score(spark):
    rows = [(i, AS_OF - timedelta(hours=1), 1, "a", "m", "u", None, 200, 1, 1, 2) for i in range(12)]
    r = quality.quality_score(spark.createDataFrame(rows, SCHEMA), AS_OF).first()
    assert r.score is None
    assert r.error_band == "good"


def test_minimum_volume_is_inclusive(spark):
    rows = [(i, AS_OF - timedelta(hours=1), 1, "a", "m", "u", 100, 200, 1, 1, 2) for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert quality.quality_signals(df, AS_OF).count() == 1
    assert quality.quality_signals(df.filter("request_id > 0"), AS_OF).count() == 0


def test_exactly_five_percent_errors_is_degraded(spark):
    rows = [(i, AS_OF - timedelta(hours=1), 1, "a", "m", "u", 100, 500 if i == 0 else 200, 1, 1, 2) for i in range(20)]
    r = quality.quality_score(spark.createDataFrame(rows, SCHEMA), AS_OF).first()
    assert r.error_band == "degraded"
