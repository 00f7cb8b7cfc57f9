"""Runnable jobs: each takes a session and the folder of source tables.

Every job reads the tables it needs with their declared schemas and returns
the result as a lazy DataFrame at the default ``as_of``; nothing is collected.
These are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from opswatch.operators import anomaly, attribution, cost, enrich, history, incidents, performance, quality, replies, reports, security, workload
from opswatch.plans import monitors, prompts, stored_replies
from opswatch.session import state_root
from opswatch.settings import DEFAULT_AS_OF
from opswatch.sources.tables import Tables
from opswatch.streaming import ingest as ingest_jobs
from opswatch.streaming import jobs as streams


def source_tag(root: str) -> str:
    """A short name for a source folder, so that the state of several ones stays apart."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def stream_dirs(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """Output table and checkpoint of a streaming job over ``root``.  The
    same job over the same source always gets the same folders, so a rerun
    resumes from its checkpoint instead of starting over."""
    base = f"{state_root(spark)}/streams/{job}-{source_tag(root)}"
    return f"{base}/table", f"{base}/checkpoint"


def results_root(spark: SparkSession, source: str) -> str:
    """Where the monitors keep the result tables of a source folder: under the shared state root."""
    return f"{state_root(spark)}/results-{source_tag(source)}"


# ------------------------------------------------------------------- cost


def usage_by_sku_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return cost.usage_by_sku_endpoint(Tables(spark, root).billing)


def previous_week_usage(spark: SparkSession, root: str) -> DataFrame:
    return cost.previous_week_usage(Tables(spark, root).billing)


def usage_by_product(spark: SparkSession, root: str) -> DataFrame:
    return cost.usage_by_product(Tables(spark, root).billing)


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return cost.daily_usage(Tables(spark, root).billing)


def serving_usage(spark: SparkSession, root: str) -> DataFrame:
    return cost.serving_usage(Tables(spark, root).billing)


def daily_usage_by_product(spark: SparkSession, root: str) -> DataFrame:
    return cost.daily_usage_by_product(Tables(spark, root).billing)


def usage_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return cost.usage_by_sku(Tables(spark, root).billing)


def weekly_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return cost.weekly_cost_summary(Tables(spark, root).billing)


def cost_findings(spark: SparkSession, root: str) -> DataFrame:
    return cost.cost_findings(Tables(spark, root).billing)


def priced_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.priced_usage(t.billing, t.prices)


def agent_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.agent_cost_breakdown(t.billing, t.prices)


def daily_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.daily_spend_profile(t.billing, t.prices)


def budget_projection(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.budget_projection(t.billing, t.prices)


def cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    return cost.cost_forecast(Tables(spark, root).billing)


def cost_per_request(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.cost_per_request(t.billing, t.prices, t.gateway)


# ------------------------------------------------------------ performance


def endpoint_metrics(spark: SparkSession, root: str) -> DataFrame:
    return performance.endpoint_metrics(Tables(spark, root).gateway)


def endpoint_baseline(spark: SparkSession, root: str) -> DataFrame:
    return performance.endpoint_baseline(Tables(spark, root).gateway)


def live_sla_status(spark: SparkSession, root: str) -> DataFrame:
    return performance.live_sla_status(Tables(spark, root).gateway)


def sla_violations(spark: SparkSession, root: str) -> DataFrame:
    return performance.sla_violations(Tables(spark, root).gateway)


def hourly_latency_trend(spark: SparkSession, root: str) -> DataFrame:
    return performance.hourly_latency_trend(Tables(spark, root).gateway)


def serving_rollup(spark: SparkSession, root: str) -> DataFrame:
    return refresh_serving_rollup(spark, root).drop("event_date")


def refresh_serving_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the hourly serving table (replacing it whole) and return it."""
    return monitors.refresh_serving_rollup(Tables(spark, root), f"{state_root(spark)}/serving_rollup-{source_tag(root)}")


def token_usage_by_model(spark: SparkSession, root: str) -> DataFrame:
    return performance.token_usage_by_model(Tables(spark, root).gateway)


def throughput_profile(spark: SparkSession, root: str) -> DataFrame:
    return performance.throughput_profile(Tables(spark, root).gateway)


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return performance.error_breakdown(Tables(spark, root).gateway)


def sla_episodes(spark: SparkSession, root: str) -> DataFrame:
    return performance.sla_episodes(Tables(spark, root).gateway)


def uptime(spark: SparkSession, root: str) -> DataFrame:
    return performance.uptime(Tables(spark, root).gateway)


# ---------------------------------------------------------------- quality


def quality_signals(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_signals(Tables(spark, root).gateway)


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_score(Tables(spark, root).gateway)


def daily_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_quality(Tables(spark, root).gateway)


def quality_baseline(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_baseline(Tables(spark, root).gateway)


def quality_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_drift(Tables(spark, root).gateway)


def live_quality_score(spark: SparkSession, root: str) -> DataFrame:
    return quality.live_quality_score(Tables(spark, root).gateway)


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_trend(Tables(spark, root).gateway)


def evaluation_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.evaluation_scorecard(Tables(spark, root).scores)


def evaluation_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.evaluation_drift(Tables(spark, root).scores)


# ---------------------------------------------------------- query workload


def expensive_queries(spark: SparkSession, root: str) -> DataFrame:
    return workload.expensive_queries(Tables(spark, root).history)


def query_patterns(spark: SparkSession, root: str) -> DataFrame:
    return workload.query_patterns(Tables(spark, root).history)


def failed_queries(spark: SparkSession, root: str) -> DataFrame:
    return workload.failed_queries(Tables(spark, root).history)


def top_query_users(spark: SparkSession, root: str) -> DataFrame:
    return workload.top_query_users(Tables(spark, root).history)


def query_costs(spark: SparkSession, root: str) -> DataFrame:
    return workload.query_costs(Tables(spark, root).history)


def query_advice(spark: SparkSession, root: str) -> DataFrame:
    return workload.query_advice(Tables(spark, root).history)


# --------------------------------------------------------------- security


def failed_logins(spark: SparkSession, root: str) -> DataFrame:
    return security.failed_logins(Tables(spark, root).audit)


def permission_changes(spark: SparkSession, root: str) -> DataFrame:
    return security.permission_changes(Tables(spark, root).audit)


def token_bursts(spark: SparkSession, root: str) -> DataFrame:
    return security.token_bursts(Tables(spark, root).audit)


def high_volume_actions(spark: SparkSession, root: str) -> DataFrame:
    return security.high_volume_actions(Tables(spark, root).audit)


def sensitive_actions(spark: SparkSession, root: str) -> DataFrame:
    return security.sensitive_actions(Tables(spark, root).audit)


def security_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return security.security_risk_score(security.security_monitor_rows(Tables(spark, root).audit))


def fallback_security_alert(spark: SparkSession, root: str) -> DataFrame:
    return security.fallback_security_alert(Tables(spark, root).audit)


def suspicious_ips(spark: SparkSession, root: str) -> DataFrame:
    return security.suspicious_ips(Tables(spark, root).audit)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return security.user_activity(Tables(spark, root).audit)


def action_volume_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return security.action_volume_vs_baseline(Tables(spark, root).audit)


# -------------------------------------------------------------- anomalies


def cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.cost_anomalies(Tables(spark, root).billing)


def latency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.latency_anomalies(Tables(spark, root).gateway)


def error_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.error_spikes(Tables(spark, root).gateway)


def audit_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.audit_volume_anomalies(Tables(spark, root).audit)


def all_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return anomaly.all_anomalies(t.billing, t.gateway, t.audit)


def correlate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return anomaly.correlate_anomalies(anomaly.all_anomalies(t.billing, t.gateway, t.audit))


def rolling_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return anomaly.rolling_anomalies(t.billing, t.gateway, t.scores)


# ------------------------------------------------------- result history


def latest_performance_run(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_performance_run(Tables(spark, root).performance_results)


def latest_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_cost_summary(Tables(spark, root).cost_results)


def recent_security_alerts(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_security_alerts(Tables(spark, root).security_results)


def recent_cost_findings(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_cost_findings(Tables(spark, root).cost_results)


def open_sla_violations(spark: SparkSession, root: str) -> DataFrame:
    return history.open_sla_violations(Tables(spark, root).performance_results)


def critical_alerts(spark: SparkSession, root: str) -> DataFrame:
    return history.critical_alerts(Tables(spark, root).security_results)


def anomaly_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.anomaly_run_summary(Tables(spark, root).anomaly_results)


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.alert_counts(Tables(spark, root).security_results)


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.anomaly_counts(Tables(spark, root).anomaly_results)


def top_recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return history.top_recent_alerts(Tables(spark, root).security_results)


def recent_anomaly_sample(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_anomaly_sample(Tables(spark, root).anomaly_results)


def priority_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.priority_alerts(t.performance_results, t.security_results, t.anomaly_results)


def anomaly_history(spark: SparkSession, root: str) -> DataFrame:
    return history.anomaly_history(Tables(spark, root).anomaly_results)


# --------------------------------------------------------------- monitors


def cost_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_cost_monitor(Tables(spark, root), results_root(spark, root))


def performance_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_performance_monitor(Tables(spark, root), results_root(spark, root))


def quality_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_quality_monitor(Tables(spark, root), results_root(spark, root))


def query_workload_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_query_workload_monitor(Tables(spark, root), results_root(spark, root))


def security_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_security_monitor(Tables(spark, root), results_root(spark, root))


def anomaly_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_anomaly_monitor(Tables(spark, root), results_root(spark, root))


def setup_readiness_check(spark: SparkSession, root: str) -> DataFrame:
    return monitors.setup_readiness_check(spark, Tables(spark, root), results_root(spark, root))


def chat_log_append(spark: SparkSession, root: str) -> DataFrame:
    return monitors.append_chat_log(Tables(spark, root).conversations, results_root(spark, root))


def drifting_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return history.drifting_endpoints(Tables(spark, root).quality_results)


def latest_quality_run(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_quality_run(Tables(spark, root).quality_results)


def recent_query_findings(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_query_findings(Tables(spark, root).query_optimization_results)


# ---------------------------------------------------------------- replies


def extract_reply_json(spark: SparkSession, root: str) -> DataFrame:
    return replies.extract_reply_json(Tables(spark, root).replies)


def cost_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    return replies.cost_reply_rows(Tables(spark, root).replies)


def performance_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.performance_reply_rows(t.replies, t.gateway)


def quality_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.quality_reply_rows(t.replies, t.gateway)


def query_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.query_reply_rows(t.replies, t.history)


def security_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.security_reply_rows(t.replies, t.audit)


def anomaly_reply_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.anomaly_reply_rows(t.replies, t.billing, t.gateway)


def store_model_replies(spark: SparkSession, root: str) -> DataFrame:
    return stored_replies.store_model_replies(Tables(spark, root), results_root(spark, root))


# ------------------------------------------------- incidents and attribution


def permission_audit(spark: SparkSession, root: str) -> DataFrame:
    return security.permission_audit(Tables(spark, root).audit)


def compromised_logins(spark: SparkSession, root: str) -> DataFrame:
    return security.compromised_logins(Tables(spark, root).audit)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incidents.alert_incidents(t.security_results, t.anomaly_results)


def error_root_causes(spark: SparkSession, root: str) -> DataFrame:
    return incidents.error_root_causes(Tables(spark, root).gateway)


def current_findings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incidents.current_findings(t["monitor_run_log"], {table: t[table] for table, *_ in incidents.FINDINGS.values()})


def endpoint_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return performance.endpoint_concurrency(Tables(spark, root).gateway)


def query_regressions(spark: SparkSession, root: str) -> DataFrame:
    return workload.query_regressions(Tables(spark, root).history)


def health_training_pairs(spark: SparkSession, root: str) -> DataFrame:
    return prompts.health_training_pairs(Tables(spark, root))


def monitor_runs(spark: SparkSession, root: str) -> DataFrame:
    return monitors.run_all_monitors(Tables(spark, root), results_root(spark, root))


def model_cost_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribution.model_cost_attribution(t.billing, t.prices, t.gateway)


def workspace_chargeback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribution.workspace_chargeback(t.billing, t.prices, t.gateway, t.workspaces)


# ------------------------------------------------- sketches and enrichment


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return performance.approx_latency_percentiles(Tables(spark, root).gateway)


def approx_distinct_requesters(spark: SparkSession, root: str) -> DataFrame:
    return performance.approx_distinct_requesters(Tables(spark, root).gateway)


def gateway_with_workspace(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.with_workspace(t.gateway, t.workspaces)


def agent_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.agent_health(t.gateway, t.billing, t.prices)


# -------------------------------------------------------------- streaming


def stream_sla(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_sla", root)
    streams.run_stream_sla(spark, root, out, ck)
    return streams.sla_table(out).read(spark)


def stream_security_bursts(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_security_bursts", root)
    streams.run_stream_security_bursts(spark, root, out, ck)
    return streams.burst_table(out).read(spark)


def stream_audit_watch(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_audit_watch", root)
    streams.run_stream_audit_watch(spark, root, out, ck)
    return streams.read_audit_watch(spark, out)


def stream_spikes(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_spikes", root)
    streams.run_stream_spikes(spark, root, out, ck)
    return streams.read_spikes(spark, out)


def stream_latency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_latency_anomalies", root)
    streams.run_stream_latency_anomalies(spark, root, out, ck)
    return streams.read_latency_anomalies(spark, out)


def stream_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "stream_daily_usage", root)
    streams.run_stream_daily_usage(spark, root, out, ck)
    return streams.daily_table(out).read(spark)


# -------------------------------------------------------------- ingestion


def ingest_gateway_usage(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "ingest_gateway_usage", root)
    ingest_jobs.ingest_gateway_usage(spark, root, out, f"{out}_quarantine", ck)
    return spark.read.schema(ingest_jobs.GATEWAY_CLEAN).parquet(out).select(*ingest_jobs.GATEWAY_CLEAN.fieldNames())


def ingest_audit_log(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "ingest_audit_log", root)
    ingest_jobs.ingest_audit_log(spark, root, out, f"{out}_quarantine", ck)
    return spark.read.schema(ingest_jobs.AUDIT_CLEAN).parquet(out).select(*ingest_jobs.AUDIT_CLEAN.fieldNames())


def ingest_billing_usage(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "ingest_billing_usage", root)
    ingest_jobs.ingest_billing_usage(spark, root, out, f"{out}_quarantine", ck)
    return ingest_jobs.billing_table(out).read(spark)


def upsert_query_history(spark: SparkSession, root: str) -> DataFrame:
    out, ck = stream_dirs(spark, "upsert_query_history", root)
    ingest_jobs.upsert_query_history(spark, root, out, ck)
    return ingest_jobs.statement_table(out).read(spark)


# ------------------------------------------------- prompts and dashboards


def evidence_pack(spark: SparkSession, root: str) -> DataFrame:
    return prompts.evidence_pack(spark, Tables(spark, root))


def chat_context(spark: SparkSession, root: str) -> DataFrame:
    return prompts.chat_context(spark, Tables(spark, root))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    return prompts.dashboard_overview(Tables(spark, root))


def dashboard_sections(spark: SparkSession, root: str) -> DataFrame:
    return prompts.dashboard_sections(Tables(spark, root))


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    return prompts.training_pairs(spark, Tables(spark, root))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.period_comparison(t.gateway, t.billing, t.prices, t.scores, t.anomaly_results)


# ------------------------------------------------------------- attribution


def workspace_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.workspace_usage(t.gateway, t.workspaces, DEFAULT_AS_OF)


def token_cost_efficiency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost.token_cost_efficiency(t.billing, t.prices, t.gateway)
