"""Performance and SLA reports against DuckDB SQL, plus boundary cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from conftest import assert_same_rows
from opswatch.operators import performance
from opswatch.plans import jobs

ORACLES = [
    (jobs.endpoint_metrics, performance.ENDPOINT_METRICS_SQL),
    (jobs.endpoint_baseline, performance.ENDPOINT_BASELINE_SQL),
    (jobs.live_sla_status, performance.LIVE_SLA_STATUS_SQL),
    (jobs.sla_violations, performance.SLA_VIOLATIONS_SQL),
    (jobs.hourly_latency_trend, performance.HOURLY_LATENCY_TREND_SQL),
    (jobs.serving_rollup, performance.SERVING_ROLLUP_SQL),
    (jobs.token_usage_by_model, performance.TOKEN_USAGE_BY_MODEL_SQL),
    (jobs.throughput_profile, performance.THROUGHPUT_PROFILE_SQL),
    (jobs.error_breakdown, performance.ERROR_BREAKDOWN_SQL),
    (jobs.sla_episodes, performance.SLA_EPISODES_SQL),
    (jobs.uptime, performance.UPTIME_SQL),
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


def _requests(spark, rows):
    full = [
        (i, t, 1, ep, "m", "u", lat, code, 1, 1, 2)
        for i, (t, ep, lat, code) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_percentiles_interpolate_between_ranks(spark):
    rows = [(AS_OF - timedelta(minutes=5), "a", lat, 200) for lat in (100, 200, 300, 400)]
    r = performance.endpoint_metrics(_requests(spark, rows), AS_OF).first()
    assert (r.p50_latency_ms, r.p95_latency_ms, r.p99_latency_ms) == pytest.approx((250.0, 385.0, 397.0))


def test_window_bounds_and_null_status(spark):
    rows = [
        (AS_OF - timedelta(hours=1), "a", 100, 500),  # on the lower bound: in
        (AS_OF, "a", 100, None),  # on the upper bound: in, a request but no error
        (AS_OF + timedelta(seconds=1), "a", 100, 500),  # after as_of: out
        (AS_OF - timedelta(hours=1, seconds=1), "a", 100, 500),  # before the window: out
    ]
    r = performance.endpoint_metrics(_requests(spark, rows), AS_OF).first()
    assert (r.request_count, r.error_count, r.error_rate_pct) == (2, 1, 50.0)


def test_the_two_sla_rules_disagree_on_slow_clean_endpoints(spark):
    rows = [(AS_OF - timedelta(minutes=1), "slow", 2500, 200)]
    job = performance.performance_monitor_rows(_requests(spark, rows), AS_OF).first()
    tile = performance.live_sla_status(_requests(spark, rows), AS_OF).first()
    assert job.sla_status == "WARNING"
    assert tile.sla_status == "CRITICAL"


def test_exactly_five_percent_errors_is_not_critical(spark):
    rows = [(AS_OF - timedelta(minutes=1), "a", 100, 500 if i == 0 else 200) for i in range(20)]
    job = performance.performance_monitor_rows(_requests(spark, rows), AS_OF).first()
    assert job.sla_status == "HEALTHY"
    tile = performance.live_sla_status(_requests(spark, rows), AS_OF).first()
    assert tile.sla_status == "WARNING"


def test_repeated_requests_count_once(spark):
    df = _requests(spark, [(AS_OF - timedelta(minutes=1), "a", 100, 500)])
    r = performance.endpoint_metrics(df.unionByName(df), AS_OF).first()
    assert r.request_count == 1


def test_metrics_at_many_run_times_match_single_runs(spark, sf001):
    from opswatch.sources.tables import Tables

    gw = Tables(spark, sf001).gateway
    times = [AS_OF, AS_OF - timedelta(minutes=15), AS_OF - timedelta(hours=3)]
    anchors = spark.createDataFrame([(t,) for t in times], "as_of timestamp")
    many = performance.endpoint_metrics_at(gw, anchors)
    for t in times:
        one = performance.endpoint_metrics(gw, t)
        sub = many.filter(many.as_of == t).drop("as_of")
        assert sorted(map(tuple, sub.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
