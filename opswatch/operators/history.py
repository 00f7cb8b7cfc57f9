"""Views over the append-only result history that dashboards read.

All rows of one monitor run share its ``run_timestamp``; the latest run is
the one with the largest ``run_timestamp <= as_of`` in the whole table.  It is
found with a scalar subquery (a partial max per task), never with a global
sort.  Top-k views order fully, so their rows do not depend on partitioning.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import rank_of, since, ts_lit
from opswatch.settings import DEFAULT_AS_OF

HOUR = timedelta(hours=1)


def _upto(results: DataFrame, as_of: datetime) -> DataFrame:
    return results.filter(F.col("run_timestamp") <= ts_lit(as_of))


def latest_run(results: DataFrame, as_of: datetime = DEFAULT_AS_OF, runs: DataFrame | None = None, monitor: str | None = None) -> DataFrame:
    """Every row of the most recent run up to ``as_of``, repeats kept.

    Without ``runs`` the latest run is the newest one that stored rows.  With
    the ``monitor_runs`` table (and the monitor's name) it is the newest run
    recorded at all, so a clean run after an alerting one shows no rows
    instead of the stale alerts.
    """
    rows = _upto(results, as_of)
    if runs is None:
        latest = rows.agg(F.max("run_timestamp")).scalar()
    else:
        latest = _upto(runs.filter(F.col("monitor") == monitor), as_of).agg(F.max("run_timestamp")).scalar()
    return rows.filter(F.col("run_timestamp") == latest)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_performance_run(performance_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return latest_run(performance_results, as_of)


def latest_cost_summary(cost_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest weekly summary row (at most one)."""
    cols = ["run_timestamp", "analysis_type", "summary", "total_cost", "cost_change_pct", "recommendations"]
    return (
        _upto(cost_results, as_of)
        .filter(F.col("analysis_type") == "weekly_summary")
        .select(*cols)
        .orderBy(F.col("run_timestamp").desc(), *_asc("summary", "total_cost", "cost_change_pct", "recommendations"))
        .limit(1)
    )


def recent_results(results: DataFrame, cols: list[str], k: int, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` newest rows up to ``as_of`` across runs, ties broken by the
    other columns so the set does not depend on partitioning (a top-k, which
    Spark keeps per task before the final merge)."""
    return _upto(results, as_of).select(*cols).orderBy(F.col("run_timestamp").desc(), *_asc(*cols[1:])).limit(k)


def recent_security_alerts(security_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    cols = ["run_timestamp", "severity", "alert_type", "user_name", "description", "action_recommended"]
    return recent_results(security_results, cols, k, as_of)


def recent_cost_findings(cost_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    cols = ["run_timestamp", "analysis_type", "agent_name", "summary", "total_cost", "cost_change_pct"]
    return recent_results(cost_results, cols, k, as_of)


def latest_quality_run(quality_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return latest_run(quality_results, as_of)


def drifting_endpoints(quality_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Endpoints that the latest quality run flags as drifting."""
    return latest_run(quality_results, as_of).filter("drift_detected").select("endpoint_name", "overall_score", "drift_detected", "summary")


def recent_query_findings(query_optimization_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The newest query optimisation findings across runs."""
    ties = ["query_id", "query_text", "optimization_suggestion", "priority", "estimated_cost", "duration_ms"]
    newest = recent_results(query_optimization_results, ["run_timestamp", *ties], k, as_of)
    return newest.select("run_timestamp", "query_id", "query_text", "estimated_cost", "duration_ms", "optimization_suggestion", "priority")


def open_sla_violations(performance_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Endpoints of the latest performance run that are not healthy, critical first."""
    return (
        latest_run(performance_results, as_of)
        .filter(F.col("sla_status").isNotNull() & (F.col("sla_status") != "HEALTHY"))
        .select(
            "run_timestamp",
            "endpoint_name",
            "avg_latency_ms",
            "p95_latency_ms",
            "error_rate",
            "sla_status",
            rank_of("sla_status", ("CRITICAL", "WARNING")).alias("status_rank"),
        )
    )


def critical_alerts(security_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return (
        latest_run(security_results, as_of)
        .filter(F.col("severity").isin("CRITICAL", "HIGH"))
        .select("run_timestamp", "severity", "alert_type", "user_name", "description", "action_recommended")
    )


def anomaly_run_summary(anomaly_results: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return (
        latest_run(anomaly_results, as_of)
        .groupBy("anomaly_type", "severity")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .withColumn("severity_rank", rank_of("severity", ("HIGH", "MEDIUM", "LOW")))
    )


def alert_counts(security_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, window: timedelta = HOUR) -> DataFrame:
    """Rows per severity stored in the last ``window``; overlapping runs count each time."""
    return (
        security_results.filter(since("run_timestamp", as_of, window))
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )


def anomaly_counts(anomaly_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, window: timedelta = HOUR) -> DataFrame:
    return (
        anomaly_results.filter(since("run_timestamp", as_of, window))
        .groupBy("anomaly_type", "severity")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def top_recent_alerts(security_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` most severe alerts stored in the last hour."""
    return (
        security_results.filter(since("run_timestamp", as_of, HOUR))
        .select("run_timestamp", "severity", "alert_type", "user_name", "description")
        .orderBy(
            rank_of("severity", ("CRITICAL", "HIGH")),
            F.col("run_timestamp").desc(),
            *_asc("alert_type", "user_name", "description", "severity"),
        )
        .limit(k)
    )


def recent_anomaly_sample(anomaly_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    cols = ["run_timestamp", "anomaly_type", "resource_name", "severity", "metric_value", "baseline_value", "deviation_pct"]
    return (
        anomaly_results.filter(since("run_timestamp", as_of, HOUR))
        .select(*cols)
        .orderBy(F.col("run_timestamp").desc(), *_asc(*cols[1:]))
        .limit(k)
    )


PRIORITY = ("CRITICAL", "HIGH", "WARNING", "MEDIUM", "LOW")


def priority_alerts(
    performance_results: DataFrame,
    security_results: DataFrame,
    anomaly_results: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    k: int = 10,
) -> DataFrame:
    """The ``k`` most severe active findings across the latest runs."""
    perf = (
        latest_run(performance_results, as_of)
        .filter(F.col("sla_status").isNotNull() & (F.col("sla_status") != "HEALTHY"))
        .select(F.lit("performance").alias("source"), "run_timestamp", F.col("endpoint_name").alias("subject"),
                F.col("sla_status").alias("severity"))
    )
    sec = latest_run(security_results, as_of).select(
        F.lit("security").alias("source"), "run_timestamp", F.col("user_name").alias("subject"), "severity"
    )
    anom = latest_run(anomaly_results, as_of).select(
        F.lit("anomaly").alias("source"), "run_timestamp", F.col("resource_name").alias("subject"), "severity"
    )
    return (
        perf.unionByName(sec)
        .unionByName(anom)
        .withColumn("severity_rank", rank_of("severity", PRIORITY))
        .orderBy("severity_rank", F.col("run_timestamp").desc(), *_asc("source", "subject", "severity"))
        .limit(k)
    )


def anomaly_history(anomaly_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """A week of anomalies per type and resource; resolved once absent from
    the latest run."""
    week = anomaly_results.filter(since("run_timestamp", as_of, timedelta(days=days)))
    rank = rank_of("severity", ("LOW", "MEDIUM", "HIGH"), default=0)
    per = (
        week.groupBy("anomaly_type", "resource_name")
        .agg(
            F.min("run_timestamp").alias("first_seen"),
            F.max("run_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("occurrences"),
            F.max_by("severity", F.when(F.col("severity").isin("HIGH", "MEDIUM", "LOW"), rank)).alias("max_severity"),
        )
    )
    in_latest = (
        latest_run(anomaly_results, as_of).select("anomaly_type", "resource_name").distinct().withColumn("_present", F.lit(True))
    )
    keys = (per["anomaly_type"].eqNullSafe(in_latest["anomaly_type"])) & (
        per["resource_name"].eqNullSafe(in_latest["resource_name"])
    )
    return per.join(in_latest, keys, "left").select(
        per["anomaly_type"],
        per["resource_name"],
        "first_seen",
        "last_seen",
        "occurrences",
        "max_severity",
        F.col("_present").isNull().alias("resolved"),
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the default as_of; tests compare the views with them.


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE run_timestamp = (SELECT MAX(run_timestamp) FROM {table} WHERE run_timestamp <= {q.AS_OF}))"


LATEST_PERFORMANCE_RUN_SQL = f"SELECT * FROM {_latest('performance_results')}"

LATEST_COST_SUMMARY_SQL = f"""
SELECT run_timestamp, analysis_type, summary, total_cost, cost_change_pct, recommendations FROM cost_results
WHERE analysis_type = 'weekly_summary' AND run_timestamp <= {q.AS_OF}
ORDER BY run_timestamp DESC, summary NULLS LAST, total_cost NULLS LAST, cost_change_pct NULLS LAST, recommendations NULLS LAST
LIMIT 1
"""

RECENT_SECURITY_ALERTS_SQL = f"""
SELECT run_timestamp, severity, alert_type, user_name, description, action_recommended FROM security_results
WHERE run_timestamp <= {q.AS_OF}
ORDER BY run_timestamp DESC, severity NULLS LAST, alert_type NULLS LAST, user_name NULLS LAST, description NULLS LAST,
         action_recommended NULLS LAST
LIMIT 50
"""

RECENT_COST_FINDINGS_SQL = f"""
SELECT run_timestamp, analysis_type, agent_name, summary, total_cost, cost_change_pct FROM cost_results
WHERE run_timestamp <= {q.AS_OF}
ORDER BY run_timestamp DESC, analysis_type NULLS LAST, agent_name NULLS LAST, summary NULLS LAST, total_cost NULLS LAST,
         cost_change_pct NULLS LAST
LIMIT 20
"""

OPEN_SLA_VIOLATIONS_SQL = f"""
SELECT run_timestamp, endpoint_name, avg_latency_ms, p95_latency_ms, error_rate, sla_status,
       CAST(CASE sla_status WHEN 'CRITICAL' THEN 1 WHEN 'WARNING' THEN 2 ELSE 3 END AS INTEGER) AS status_rank
FROM {_latest('performance_results')} WHERE sla_status IS NOT NULL AND sla_status <> 'HEALTHY'
"""

CRITICAL_ALERTS_SQL = f"""
SELECT run_timestamp, severity, alert_type, user_name, description, action_recommended
FROM {_latest('security_results')} WHERE severity IN ('CRITICAL', 'HIGH')
"""

ANOMALY_RUN_SUMMARY_SQL = f"""
SELECT anomaly_type, severity, COUNT(*) AS anomaly_count,
       CAST(CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END AS INTEGER) AS severity_rank
FROM {_latest('anomaly_results')} GROUP BY 1, 2
"""

ALERT_COUNTS_SQL = f"""
SELECT severity, COUNT(*) AS alert_count FROM security_results WHERE {q.last('run_timestamp', '1 hour')} GROUP BY 1
"""

ANOMALY_COUNTS_SQL = f"""
SELECT anomaly_type, severity, COUNT(*) AS anomaly_count FROM anomaly_results
WHERE {q.last('run_timestamp', '1 hour')} GROUP BY 1, 2
"""

TOP_RECENT_ALERTS_SQL = f"""
SELECT run_timestamp, severity, alert_type, user_name, description FROM security_results
WHERE {q.last('run_timestamp', '1 hour')}
ORDER BY CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 ELSE 3 END, run_timestamp DESC,
         alert_type NULLS LAST, user_name NULLS LAST, description NULLS LAST, severity NULLS LAST
LIMIT 5
"""

RECENT_ANOMALY_SAMPLE_SQL = f"""
SELECT run_timestamp, anomaly_type, resource_name, severity, metric_value, baseline_value, deviation_pct
FROM anomaly_results WHERE {q.last('run_timestamp', '1 hour')}
ORDER BY run_timestamp DESC, anomaly_type NULLS LAST, resource_name NULLS LAST, severity NULLS LAST,
         metric_value NULLS LAST, baseline_value NULLS LAST, deviation_pct NULLS LAST
LIMIT 5
"""

_PRIORITY_RANK = (
    "CAST(CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'WARNING' THEN 3 WHEN 'MEDIUM' THEN 4"
    " WHEN 'LOW' THEN 5 ELSE 6 END AS INTEGER)"
)

PRIORITY_ALERTS_SQL = f"""
WITH f AS (
  SELECT 'performance' AS source, run_timestamp, endpoint_name AS subject, sla_status AS severity
  FROM {_latest('performance_results')} WHERE sla_status IS NOT NULL AND sla_status <> 'HEALTHY'
  UNION ALL SELECT 'security', run_timestamp, user_name, severity FROM {_latest('security_results')}
  UNION ALL SELECT 'anomaly', run_timestamp, resource_name, severity FROM {_latest('anomaly_results')})
SELECT *, {_PRIORITY_RANK} AS severity_rank FROM f
ORDER BY severity_rank, run_timestamp DESC, source NULLS LAST, subject NULLS LAST, severity NULLS LAST
LIMIT 10
"""

ANOMALY_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT anomaly_type, resource_name FROM {_latest('anomaly_results')}),
g AS (
  SELECT anomaly_type, resource_name, MIN(run_timestamp) AS first_seen, MAX(run_timestamp) AS last_seen,
         COUNT(*) AS occurrences,
         arg_max(severity, CASE severity WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 END)
           FILTER (WHERE severity IN ('HIGH', 'MEDIUM', 'LOW')) AS max_severity
  FROM anomaly_results WHERE {q.last('run_timestamp', '7 days')} GROUP BY 1, 2)
SELECT g.*, NOT EXISTS (SELECT 1 FROM l WHERE l.anomaly_type IS NOT DISTINCT FROM g.anomaly_type
                          AND l.resource_name IS NOT DISTINCT FROM g.resource_name) AS resolved
FROM g
"""

LATEST_QUALITY_RUN_SQL = """
SELECT * FROM quality_results
WHERE run_timestamp = (SELECT MAX(run_timestamp) FROM quality_results WHERE run_timestamp <= TIMESTAMPTZ '2026-12-31 12:00:00+00')
"""

DRIFTING_ENDPOINTS_SQL = f"""
SELECT endpoint_name, overall_score, drift_detected, summary FROM ({LATEST_QUALITY_RUN_SQL}) WHERE drift_detected
"""

RECENT_QUERY_FINDINGS_SQL = """
SELECT run_timestamp, query_id, query_text, estimated_cost, duration_ms, optimization_suggestion, priority
FROM query_optimization_results WHERE run_timestamp <= TIMESTAMPTZ '2026-12-31 12:00:00+00'
ORDER BY run_timestamp DESC, query_id NULLS LAST, query_text NULLS LAST, optimization_suggestion NULLS LAST,
         priority NULLS LAST, estimated_cost NULLS LAST, duration_ms NULLS LAST
LIMIT 20
"""
