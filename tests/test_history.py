"""Views over the result history against DuckDB SQL, plus edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from conftest import assert_same_rows
from opswatch.operators import history
from opswatch.plans import jobs
from opswatch.sources.schemas import SECURITY_RESULTS

ORACLES = [
    (jobs.latest_performance_run, history.LATEST_PERFORMANCE_RUN_SQL, False),
    (jobs.latest_cost_summary, history.LATEST_COST_SUMMARY_SQL, True),
    (jobs.recent_security_alerts, history.RECENT_SECURITY_ALERTS_SQL, True),
    (jobs.recent_cost_findings, history.RECENT_COST_FINDINGS_SQL, True),
    (jobs.open_sla_violations, history.OPEN_SLA_VIOLATIONS_SQL, False),
    (jobs.critical_alerts, history.CRITICAL_ALERTS_SQL, False),
    (jobs.anomaly_run_summary, history.ANOMALY_RUN_SUMMARY_SQL, False),
    (jobs.alert_counts, history.ALERT_COUNTS_SQL, False),
    (jobs.anomaly_counts, history.ANOMALY_COUNTS_SQL, False),
    (jobs.top_recent_alerts, history.TOP_RECENT_ALERTS_SQL, True),
    (jobs.recent_anomaly_sample, history.RECENT_ANOMALY_SAMPLE_SQL, True),
    (jobs.priority_alerts, history.PRIORITY_ALERTS_SQL, True),
    (jobs.anomaly_history, history.ANOMALY_HISTORY_SQL, False),
]
IDS = [j.__name__ for j, _, _ in ORACLES]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=IDS)
def test_matches_duckdb_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)


def _alerts(spark, rows):
    return spark.createDataFrame(
        [(AS_OF - timedelta(minutes=m), sev, "t", "u", "d", "a", None) for m, sev in rows], SECURITY_RESULTS
    )


def test_latest_run_of_an_empty_table_is_empty(spark):
    assert history.critical_alerts(_alerts(spark, []), AS_OF).count() == 0


def test_latest_run_keeps_tied_rows_and_ignores_later_runs(spark):
    df = _alerts(spark, [(5, "HIGH"), (5, "HIGH"), (30, "CRITICAL"), (-10, "CRITICAL")])
    rows = history.critical_alerts(df, AS_OF).collect()
    assert len(rows) == 2 and {r.severity for r in rows} == {"HIGH"}


def test_a_clean_run_after_an_alerting_run_shows_nothing_open(spark):
    df = _alerts(spark, [(30, "CRITICAL"), (5, "LOW")])
    assert history.critical_alerts(df, AS_OF).count() == 0
