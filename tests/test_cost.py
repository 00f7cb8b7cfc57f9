"""Cost reports against DuckDB SQL, plus hand-built boundary cases."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from opswatch.operators import cost
from opswatch.plans import jobs

ORACLES = [
    (jobs.usage_by_sku_endpoint, cost.USAGE_BY_SKU_ENDPOINT_SQL, True),
    (jobs.previous_week_usage, cost.PREVIOUS_WEEK_USAGE_SQL, False),
    (jobs.usage_by_product, cost.USAGE_BY_PRODUCT_SQL, False),
    (jobs.daily_usage, cost.DAILY_USAGE_SQL, False),
    (jobs.serving_usage, cost.SERVING_USAGE_SQL, True),
    (jobs.daily_usage_by_product, cost.DAILY_USAGE_BY_PRODUCT_SQL, False),
    (jobs.usage_by_sku, cost.USAGE_BY_SKU_SQL, False),
    (jobs.weekly_cost_summary, cost.WEEKLY_COST_SUMMARY_SQL, False),
    (jobs.cost_findings, cost.COST_FINDINGS_SQL, False),
    (jobs.priced_usage, cost.PRICED_USAGE_SQL, False),
    (jobs.cost_per_request, cost.COST_PER_REQUEST_SQL, False),
    (jobs.budget_projection, cost.BUDGET_PROJECTION_SQL, False),
    (jobs.cost_forecast, cost.COST_FORECAST_SQL, False),
    (jobs.agent_cost_breakdown, cost.AGENT_COST_BREAKDOWN_SQL, False),
    (jobs.daily_spend_profile, cost.DAILY_SPEND_PROFILE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
def test_matches_duckdb_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_week_edges(spark):
    from datetime import date, datetime, timezone
    from decimal import Decimal

    from opswatch.sources.schemas import BILLING_USAGE

    as_of = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)

    def rec(i, d, hour=1):
        start = datetime(d.year, d.month, d.day, hour, tzinfo=timezone.utc)
        return (f"r{i}", 1, "SKU", "AWS", start, start, d, Decimal("1"), "DBU", "P", "ORIGINAL", None)

    rows = [
        rec(0, date(2026, 12, 24)),  # D-7: current week
        rec(1, date(2026, 12, 23)),  # D-8: previous week
        rec(2, date(2026, 12, 17)),  # D-14: previous week
        rec(3, date(2026, 12, 16)),  # D-15: neither
        rec(4, date(2026, 12, 31), hour=13),  # today, after as_of: not yet
    ]
    df = spark.createDataFrame(rows, BILLING_USAGE)
    r = cost.cost_findings(df, as_of).first()
    assert (r.current_units, r.previous_units) == (1.0, 2.0)
    assert cost.previous_week_usage(df, as_of).first().total_dbus == Decimal("2")
