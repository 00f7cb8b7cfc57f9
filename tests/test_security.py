"""Security findings against DuckDB SQL, plus boundary cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from conftest import assert_same_rows
from opswatch.operators import security
from opswatch.plans import jobs
from opswatch.sources.schemas import AUDIT_LOG
from opswatch.sources.tables import Tables

ORACLES = [
    (jobs.failed_logins, security.FAILED_LOGINS_SQL),
    (jobs.permission_changes, security.PERMISSION_CHANGES_SQL),
    (jobs.token_bursts, security.TOKEN_BURSTS_SQL),
    (jobs.high_volume_actions, security.HIGH_VOLUME_ACTIONS_SQL),
    (jobs.sensitive_actions, security.SENSITIVE_ACTIONS_SQL),
    (jobs.security_risk_score, security.SECURITY_RISK_SCORE_SQL),
    (jobs.suspicious_ips, security.SUSPICIOUS_IPS_SQL),
    (jobs.user_activity, security.USER_ACTIVITY_SQL),
    (jobs.action_volume_vs_baseline, security.ACTION_VOLUME_VS_BASELINE_SQL),
    (jobs.fallback_security_alert, security.FALLBACK_SECURITY_ALERT_SQL),
]
IDS = [j.__name__ for j, _ in ORACLES]


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_monitor_rows_match_duckdb_sql(spark, sf001):
    rows = security.security_monitor_rows(Tables(spark, sf001).audit)
    assert_same_rows(rows.select("run_timestamp", "alert_type", "user_name", "severity", "event_count"), sf001,
                     security.SECURITY_MONITOR_RUN_SQL)


AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)


def _audit(spark, rows):
    # Made-up audit events for the test: (minutes before as_of, email, action, service, status).
    full = [
        (f"e{i}", AS_OF - timedelta(minutes=m), 1, {"email": who}, "10.0.0.1", "ua", svc, act, None,
         None if code is None else {"status_code": code, "error_message": None})
        for i, (m, who, act, svc, code) in enumerate(rows)
    ]
    return spark.createDataFrame(full, AUDIT_LOG)


def test_failed_login_threshold_and_window_edges(spark):
    rows = [(30, "a@x", "login", "accounts", 401), (0, "a@x", "login", "accounts", 401), (31, "b@x", "login", "accounts", 401),
            (1, "b@x", "login", "accounts", 401), (2, "c@x", "login", "accounts", None)]
    got = {r.email: r.attempts for r in security.failed_logins(_audit(spark, rows), AS_OF).collect()}
    assert got == {"a@x": 2}


def test_fallback_alert_is_one_row_or_none(spark):
    quiet = _audit(spark, [(5, "a@x", "getTable", "workspace", 200)])
    assert security.fallback_security_alert(quiet, AS_OF).count() == 0
    loud = _audit(spark, [(5, "a@x", "dropTable", "unityCatalog", 200), (6, "a@x", "deleteCluster", "clusters", 403)])
    rows = security.fallback_security_alert(loud, AS_OF).collect()
    assert len(rows) == 1 and rows[0].severity == "MEDIUM" and rows[0].user_name == "system"


def test_risk_score_is_capped_and_zero_without_alerts(spark):
    empty = security.security_risk_score(security.security_monitor_rows(_audit(spark, []), AS_OF)).first()
    assert (empty.risk_score, empty.critical_count) == (0, 0)
    many = [(1, f"u{i}@x", "dropTable", "uc", 200) for i in range(12)]
    heavy = [(1, "ops@x", "dropTable", "uc", 200)] * 10 + many
    score = security.security_risk_score(security.security_monitor_rows(_audit(spark, heavy), AS_OF)).first()
    assert score.risk_score == 100
