"""Sketches checked against exact answers; enrichment and health against DuckDB SQL."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows
from opswatch.operators import cost, enrich, reports
from opswatch.plans import jobs
from opswatch.sources.tables import Tables


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.gateway_with_workspace, enrich.GATEWAY_WITH_WORKSPACE_SQL),
        (jobs.agent_health, reports.AGENT_HEALTH_SQL),
        (jobs.workspace_usage, enrich.WORKSPACE_USAGE_SQL),
        (jobs.token_cost_efficiency, cost.TOKEN_COST_EFFICIENCY_SQL),
    ],
    ids=["gateway_with_workspace", "agent_health", "workspace_usage", "token_cost_efficiency"],
)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_percentiles_stay_within_one_percent_of_rank(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {(r.event_date, r.endpoint_name): r for r in jobs.approx_latency_percentiles(spark, root).collect()}
    gw = Tables(spark, root).gateway.dropDuplicates(["request_id"])
    exact = {}
    for r in gw.select("event_time", "endpoint_name", "latency_ms").collect():
        exact.setdefault((r.event_time.date(), r.endpoint_name), []).append(r.latency_ms)
    for key, values in exact.items():
        lat = sorted(v for v in values if v is not None)
        if not lat:
            assert key not in got
            continue
        row = got[key]
        assert row.request_count == len(values)
        n = len(lat)
        for qv, val in ((0.5, row.p50_latency_ms), (0.95, row.p95_latency_ms), (0.99, row.p99_latency_ms)):
            want_rank = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(lat) if x == val]
            assert ranks, (key, qv, val)
            assert min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1e-9, (key, qv)


def test_approx_distinct_requesters_within_five_percent(spark, sf001):
    got = {(r.event_date, r.endpoint_name): r for r in jobs.approx_distinct_requesters(spark, sf001).collect()}
    exact_req, exact_users = {}, {}
    for r in Tables(spark, sf001).gateway.select("event_time", "endpoint_name", "request_id", "requester").collect():
        k = (r.event_time.date(), r.endpoint_name)
        exact_req.setdefault(k, set()).add(r.request_id)
        if r.requester is not None:
            exact_users.setdefault(k, set()).add(r.requester)
    assert set(got) == set(exact_req)
    for k, row in got.items():
        assert row.request_count == len(exact_req[k])
        true = len(exact_users.get(k, ()))
        assert abs(row.distinct_requesters - true) <= 0.05 * true
