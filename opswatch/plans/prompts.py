"""Inputs and outputs around the hosted model, as table jobs.

* Evidence packs: each monitor's source result sets as titled JSON sections
  (ISO dates), ready to be placed in a prompt.  Empty anomaly sections read
  "None detected".
* Chat context: every non-empty chat question with the latest findings.
* Dashboard bundles: labelled rows for the overview and the tabs.
* Training pairs: question and answer texts filled with computed metrics.

Every section is a distributed job; long ones are split into numbered parts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opswatch.operators import anomaly, cost, history, performance, quality, reports, security, workload
from opswatch.settings import DEFAULT_AS_OF
from opswatch.sources.tables import Tables

NONE_DETECTED = "None detected"


def evidence_sections(tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> list[tuple[str, str, str, DataFrame]]:
    """(monitor, section, title, rows) for every monitor's evidence."""
    t = tables
    return [
        ("cost", "usage_by_sku_endpoint", "Usage by SKU and endpoint, current week", cost.usage_by_sku_endpoint(t.billing, as_of)),
        ("cost", "previous_week_usage", "Usage by SKU, previous week", cost.previous_week_usage(t.billing, as_of)),
        ("cost", "usage_by_product", "Usage by product, current week", cost.usage_by_product(t.billing, as_of)),
        ("cost", "daily_usage", "Daily usage, last 14 days", cost.daily_usage(t.billing, as_of)),
        ("cost", "serving_usage", "Serving endpoint usage, current week", cost.serving_usage(t.billing, as_of)),
        ("performance", "endpoint_metrics", "Endpoint metrics, last hour", performance.endpoint_metrics(t.gateway, as_of)),
        ("performance", "endpoint_baseline", "Endpoint baseline, previous day", performance.endpoint_baseline(t.gateway, as_of)),
        ("quality", "quality_signals", "Quality signals, last 7 days", quality.quality_signals(t.gateway, as_of)),
        ("quality", "daily_quality", "Daily quality trend", quality.daily_quality(t.gateway, as_of)),
        ("quality", "quality_baseline", "Quality baseline, previous week", quality.quality_baseline(t.gateway, as_of)),
        ("queries", "expensive_queries", "Most expensive statements, last 24 hours", workload.expensive_queries(t.history, as_of)),
        ("queries", "query_patterns", "Statement patterns by bytes read", workload.query_patterns(t.history, as_of)),
        ("queries", "failed_queries", "Most frequent failures", workload.failed_queries(t.history, as_of)),
        ("queries", "top_query_users", "Heaviest users", workload.top_query_users(t.history, as_of)),
        ("security", "failed_logins", "Failed logins, last 30 minutes", security.failed_logins(t.audit, as_of)),
        ("security", "permission_changes", "Permission changes, last hour", security.permission_changes(t.audit, as_of)),
        ("security", "token_bursts", "Token creation bursts, last hour", security.token_bursts(t.audit, as_of)),
        ("security", "high_volume_actions", "High-volume actions, last 30 minutes", security.high_volume_actions(t.audit, as_of)),
        ("security", "sensitive_actions", "Sensitive actions, last 30 minutes", security.sensitive_actions(t.audit, as_of)),
        ("anomalies", "cost_anomalies", "Cost anomalies", anomaly.cost_anomalies(t.billing, as_of)),
        ("anomalies", "latency_anomalies", "Latency anomalies", anomaly.latency_anomalies(t.gateway, as_of)),
        ("anomalies", "error_spikes", "Error spikes", anomaly.error_spikes(t.gateway, as_of)),
        ("anomalies", "audit_volume_anomalies", "Audit volume anomalies", anomaly.audit_volume_anomalies(t.audit, as_of)),
    ]


def evidence_pack(spark: SparkSession, tables: Tables, as_of: datetime = DEFAULT_AS_OF, part_rows: int = 100) -> DataFrame:
    """The monitors' sections with title, row count and JSON text, in order.

    Every row of a section is shown; one of more than ``part_rows`` rows comes
    in several numbered parts, each a row of its own."""
    sections = evidence_sections(tables, as_of)
    rows = reports.in_order([({"monitor": m, "section": s}, df) for m, s, _, df in sections])
    scaffold = spark.createDataFrame(
        [(i, m, s, title) for i, (m, s, title, _) in enumerate(sections)], "position int, monitor string, section string, title string"
    )
    texts = reports.sections_text(rows, ["monitor", "section"], part_rows)
    return (
        scaffold.join(texts, ["monitor", "section"], "left")
        .select(
            "position",
            "monitor",
            "section",
            "title",
            F.coalesce("part", F.lit(1)).alias("part"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.when(F.coalesce("row_count", F.lit(0)) > 0, F.col("json_text"))
            .when(F.col("monitor") == "anomalies", F.lit(NONE_DETECTED))
            .otherwise(F.lit("[]"))
            .alias("json_text"),
        )
        .orderBy("position", "part")
        .drop("position")
    )


def prompt_text(pack: DataFrame) -> DataFrame:
    """Per monitor, its sections joined as '## title' blocks, in order."""
    block = F.concat(F.lit("## "), F.col("title"), F.lit("\n"), F.col("json_text"))
    return pack.groupBy("monitor").agg(F.concat_ws("\n\n", F.collect_list(block)).alias("prompt"))


def chat_context(spark: SparkSession, tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every non-empty chat question with the latest cost summary, the
    latest performance run, the top recent alerts and recent anomalies.

    The context is one small value (each part is a latest-run or top-k view),
    computed once as a scalar subquery."""
    t = tables
    parts = [
        ("cost_summary", history.latest_cost_summary(t.cost_results, as_of)),
        ("performance", history.latest_performance_run(t.performance_results, as_of).drop("raw_response")),
        ("security_alerts", history.top_recent_alerts(t.security_results, as_of)),
        ("anomalies", history.recent_anomaly_sample(t.anomaly_results, as_of)),
    ]
    rows = reports.in_order([({"name": name}, df) for name, df in parts])
    texts = reports.sections_text(rows, ["name"])
    names = spark.createDataFrame([(n,) for n, _ in parts], "name string")
    context = (
        names.join(texts, "name", "left")
        .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("name", F.coalesce("json_text", F.lit("[]")))))))
        .scalar()
    )
    blank = F.regexp_replace(F.col("text"), r"^\s+|\s+$", "") == ""
    questions = t.conversations.filter((F.col("role") == "user") & F.col("text").isNotNull() & ~blank).dropDuplicates()
    return questions.select(
        F.col("conv_id").cast("string").alias("session_id"), "turn", F.col("text").alias("question"), context.alias("context")
    )


def dashboard_overview(tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The overview page: labelled JSON rows of its five result sets."""
    t = tables
    from opswatch.operators import performance as perf

    return reports.bundle(
        [
            ({"section": "cost_summary"}, history.latest_cost_summary(t.cost_results, as_of)),
            ({"section": "sla_status"}, perf.live_sla_status(t.gateway, as_of)),
            ({"section": "quality"}, quality.live_quality_score(t.gateway, as_of)),
            ({"section": "alert_counts"}, history.alert_counts(t.security_results, as_of)),
            ({"section": "anomaly_counts"}, history.anomaly_counts(t.anomaly_results, as_of)),
        ]
    )


def dashboard_sections(tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard tabs: labelled JSON rows of each tab's result sets."""
    t = tables
    day = timedelta(hours=24)
    return reports.bundle(
        [
            ({"tab": "costs", "section": "recent_findings"}, history.recent_cost_findings(t.cost_results, as_of)),
            ({"tab": "costs", "section": "daily_usage_by_product"}, cost.daily_usage_by_product(t.billing, as_of)),
            ({"tab": "costs", "section": "usage_by_sku"}, cost.usage_by_sku(t.billing, as_of)),
            ({"tab": "performance", "section": "latest_run"}, history.latest_performance_run(t.performance_results, as_of).drop("raw_response")),
            ({"tab": "performance", "section": "hourly_latency"}, performance.hourly_latency_trend(t.gateway, as_of)),
            ({"tab": "quality", "section": "latest_run"}, history.latest_quality_run(t.quality_results, as_of).drop("raw_response")),
            ({"tab": "quality", "section": "live_quality"}, quality.live_quality_score(t.gateway, as_of)),
            ({"tab": "quality", "section": "quality_trend"}, quality.quality_trend(t.gateway, as_of)),
            ({"tab": "security", "section": "recent_alerts"}, history.recent_security_alerts(t.security_results, as_of)),
            ({"tab": "security", "section": "alert_counts"}, history.alert_counts(t.security_results, as_of, day)),
            (
                {"tab": "anomalies", "section": "recent_anomalies"},
                t.anomaly_results.filter(F.col("run_timestamp") <= F.lit(as_of))
                .drop("raw_response")
                .orderBy(F.col("run_timestamp").desc(), F.col("anomaly_type").asc_nulls_last(), F.col("resource_name").asc_nulls_last())
                .limit(50),
            ),
            ({"tab": "anomalies", "section": "anomaly_counts"}, history.anomaly_counts(t.anomaly_results, as_of, day)),
            ({"tab": "queries", "section": "recent_findings"}, history.recent_query_findings(t.query_optimization_results, as_of)),
        ]
    )


# --------------------------------------------------------- training pairs

# Question and answer templates per category; each is filled from one row of
# the computed metrics of that category.
TEMPLATES = [
    ("cost_analysis", "What did {agent} spend on {sku} over the last 7 days?",
     "{agent} spent {cost} on {sku} over the last 7 days ({share} of the total, rank {rank}); the change against the week before is {change}."),
    ("cost_analysis", "Is spending on {sku} by {agent} going up?",
     "Spending by {agent} on {sku} changed by {change} week over week, from {previous} to {cost}."),
    ("performance", "How is {endpoint} performing right now?",
     "In the last hour {endpoint} ({model}) served {requests} requests with a mean latency of {avg} ms, p95 {p95} ms and {errors} errors."),
    ("performance", "Is {endpoint} meeting its SLA?",
     "{endpoint} ({model}) has a p99 latency of {p99} ms and an error rate of {errors} over the last hour."),
    ("quality", "How good are the answers of {endpoint}?",
     "Over the last 7 days judges rated {endpoint} {rating}: overall {overall}, relevance {relevance}, faithfulness {faithfulness}, safety {safety}, from {evals} evaluations with a pass rate of {pass_rate}."),
    ("security", "Is there anything suspicious about {ip}?",
     "In the last 48 hours {ip} had {failed} failed and {succeeded} successful logins, {other} other actions and {users} distinct users; risk {risk}."),
    ("anomaly_detection", "Why was {resource} flagged?",
     "{resource} showed a {kind} starting {started}: value {value} against a baseline of {baseline}, severity {severity}."),
    ("query_optimization", "Why is statement {statement} slow?",
     "Statement {statement} by {user} ran for {duration} ms reading {bytes} bytes and spilling {spill} bytes."),
]


def _fill(template: str, fields: dict[str, F.Column]) -> F.Column:
    """``template`` with each {name} replaced by the text of its column."""
    import re

    parts = re.split(r"\{(\w+)\}", template)
    cols = []
    for i, part in enumerate(parts):
        if i % 2 == 0:
            if part:
                cols.append(F.lit(part))
        else:
            cols.append(F.coalesce(fields[part].cast("string"), F.lit("n/a")))
    return F.concat(*cols)


def _fmt(col: F.Column, pattern: str) -> F.Column:
    return F.when(col.isNotNull(), F.format_string(pattern, col))


def training_pairs(spark: SparkSession, tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Request, response and category rows: every metric row of a category
    crossed with that category's templates (a join on the category)."""
    t = tables
    c = F.col
    sources = {
        "cost_analysis": (
            cost.agent_cost_breakdown(t.billing, t.prices, as_of),
            {
                "agent": F.coalesce(c("agent_name"), F.lit("unattributed usage")),
                "sku": F.coalesce(c("sku_name"), F.lit("an unknown SKU")),
                "cost": _fmt(c("current_cost").cast("double"), "$%,.2f"),
                "previous": _fmt(c("previous_cost").cast("double"), "$%,.2f"),
                "share": _fmt(c("share_pct"), "%.1f%%"),
                "rank": c("cost_rank"),
                "change": _fmt(c("change_pct"), "%+.1f%%"),
            },
        ),
        "performance": (
            performance.endpoint_metrics(t.gateway, as_of),
            {
                "endpoint": F.coalesce(c("endpoint_name"), F.lit("an unnamed endpoint")),
                "model": c("destination_name"),
                "requests": c("request_count"),
                "avg": _fmt(c("avg_latency_ms"), "%.0f"),
                "p95": _fmt(c("p95_latency_ms"), "%.0f"),
                "p99": _fmt(c("p99_latency_ms"), "%.0f"),
                "errors": _fmt(c("error_rate_pct"), "%.2f%%"),
            },
        ),
        "quality": (
            quality.evaluation_scorecard(t.scores, as_of),
            {
                "endpoint": c("endpoint_name"),
                "rating": c("rating"),
                "overall": _fmt(c("overall_score"), "%.3f"),
                "relevance": _fmt(c("relevance_score"), "%.3f"),
                "faithfulness": _fmt(c("faithfulness_score"), "%.3f"),
                "safety": _fmt(c("safety_score"), "%.3f"),
                "evals": c("eval_count"),
                "pass_rate": _fmt(c("pass_rate") * 100, "%.1f%%"),
            },
        ),
        "security": (
            security.suspicious_ips(t.audit, as_of),
            {
                "ip": c("source_ip_address"),
                "failed": c("failed_logins"),
                "succeeded": c("successful_logins"),
                "other": c("other_actions"),
                "users": c("distinct_users"),
                "risk": c("risk"),
            },
        ),
        "anomaly_detection": (
            anomaly.all_anomalies(t.billing, t.gateway, t.audit, as_of),
            {
                "resource": c("resource_name"),
                "kind": F.regexp_replace(c("anomaly_type"), "_", " "),
                "started": F.date_format(c("started_at"), "yyyy-MM-dd HH:mm"),
                "value": _fmt(c("metric_value"), "%.2f"),
                "baseline": _fmt(c("baseline_value"), "%.2f"),
                "severity": c("severity"),
            },
        ),
        "query_optimization": (
            workload.expensive_queries(t.history, as_of),
            {
                "statement": c("statement_id"),
                "user": c("executed_by"),
                "duration": c("total_duration_ms"),
                "bytes": c("read_bytes"),
                "spill": c("spilled_local_bytes"),
            },
        ),
    }
    out = None
    for category, (df, fields) in sources.items():
        for request_t, response_t in [(q_, a_) for cat, q_, a_ in TEMPLATES if cat == category]:
            rows = df.select(
                _fill(request_t, fields).alias("request"), _fill(response_t, fields).alias("response"), F.lit(category).alias("category")
            )
            out = rows if out is None else out.unionByName(rows)
    return out


def health_training_pairs(tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Questions on general health with their answers: a report per endpoint, one for the platform, and what needs attention."""
    t, c = tables, F.col
    said = lambda col, pattern, missing: F.coalesce(_fmt(c(col), pattern), F.lit(missing))
    report = F.concat(
        F.when(c("endpoint_name") == "ALL", "The platform").otherwise(c("endpoint_name")),
        F.lit(" is "),
        F.lower("status"),
        F.lit(": mean latency "),
        said("avg_latency_ms", "%.0f ms", "unknown (no requests in the last hour)"),
        F.lit(", error rate "),
        said("error_rate", "%.4f", "unknown (no requests in the last hour)"),
        F.lit(", quality score "),
        said("quality_score", "%.4f", "unknown (no requests in seven days)"),
        F.format_string(", cost over seven days $%,.2f.", c("cost_7d")),
    )
    asked = F.when(c("endpoint_name") == "ALL", "What is the overall platform status?").otherwise(F.concat(F.lit("Give me a full status report for "), c("endpoint_name")))
    reports_ = reports.agent_health(t.gateway, t.billing, t.prices, as_of).select(asked.alias("request"), report.alias("response"))
    alerts = history.priority_alerts(t.performance_results, t.security_results, t.anomaly_results, as_of)
    place = F.struct("severity_rank", (-F.unix_micros("run_timestamp")).alias("age"), *[F.coalesce(x, F.lit("")).alias(x) for x in ("source", "subject", "severity")])
    line = F.concat_ws(" ", F.coalesce("severity", F.lit("UNRATED")), c("source"), F.lit("finding on"), F.coalesce("subject", F.lit("an unnamed resource")))
    # At most ten alerts.
    focus = alerts.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place.alias("place"), line.alias("line")))), lambda x: x["line"]), "; ").alias("lines")).select(
        F.lit("What should I focus on right now?").alias("request"),
        F.when(c("lines") == "", "Nothing needs attention: no monitor reports an active finding.").otherwise(F.concat(F.lit("In order of urgency: "), c("lines"), F.lit("."))).alias("response"),
    )
    return reports_.unionByName(focus).withColumn("category", F.lit("general"))
