"""Plan checks: windowed reports push their time filter into the Parquet
scan and read only the columns they use; no plan pairs rows with a
cartesian or nested-loop join, or leaves the JVM for a Python UDF."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from opswatch.plans import jobs

# Jobs that write (monitors, streams, ingestion) are checked by their own tests.
WRITES = ("stream_", "ingest_", "upsert_", "_monitor_run", "setup_readiness", "chat_log", "store_model_replies", "monitor_runs")
BATCH = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters) == ["spark", "root"]
    and not any(w in n for w in WRITES)
)
# Reports defined over whole tables rather than a look-back window.
WHOLE_TABLE = {
    "priced_usage", "serving_rollup", "approx_latency_percentiles", "approx_distinct_requesters", "gateway_with_workspace",
    "rolling_anomalies", "evaluation_drift", "sla_episodes", "extract_reply_json", "cost_reply_rows", "agent_health",
    "performance_reply_rows", "quality_reply_rows", "query_reply_rows", "security_reply_rows", "anomaly_reply_rows",
    "recent_security_alerts", "recent_cost_findings", "latest_cost_summary", "latest_performance_run",
    "open_sla_violations", "critical_alerts", "anomaly_run_summary", "priority_alerts", "anomaly_history",
    "chat_context", "training_pairs", "dashboard_sections", "dashboard_overview", "evidence_pack", "drifting_endpoints",
    "previous_week_usage", "cost_forecast", "model_cost_attribution", "workspace_chargeback", "endpoint_concurrency",
    "compromised_logins", "current_findings", "health_training_pairs", "refresh_serving_rollup",
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    if name not in WHOLE_TABLE:
        scans = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(.*?)(?=\n\(\d+\)|\Z)", plan, re.S)
        timed = [b for b in scans if re.search(r"ReadSchema: struct<[^>]*(event_time|usage_date|start_time|eval_time|run_timestamp)", b)]
        assert timed
        for block in timed:
            pushed = re.search(r"PushedFilters: \[([^\]]*)\]", block).group(1)
            assert "time" in pushed or "date" in pushed, pushed


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.error_spikes(spark, sf001))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)[0]
    assert "input_tokens" not in schema and "requester" not in schema and "latency_ms" not in schema
