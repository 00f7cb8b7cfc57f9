"""Declared schemas for the telemetry sources and the result tables.

Sources are read with these schemas instead of inferring them, so a drifting
file fails loudly at the scan rather than deep inside an aggregate.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
INT = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GATEWAY_USAGE = _struct(
    ("request_id", L),
    ("event_time", TS),
    ("workspace_id", L),
    ("endpoint_name", S),
    ("destination_name", S),
    ("requester", S),
    ("latency_ms", L),
    ("status_code", INT),
    ("input_tokens", L),
    ("output_tokens", L),
    ("total_tokens", L),
)

AUDIT_LOG = _struct(
    ("event_id", S),
    ("event_time", TS),
    ("workspace_id", L),
    ("user_identity", _struct(("email", S))),
    ("source_ip_address", S),
    ("user_agent", S),
    ("service_name", S),
    ("action_name", S),
    ("request_params", T.MapType(S, S, True)),
    ("response", _struct(("status_code", INT), ("error_message", S))),
)

QUERY_HISTORY = _struct(
    ("statement_id", S),
    ("workspace_id", L),
    ("executed_by", S),
    ("statement_text", S),
    ("statement_type", S),
    ("execution_status", S),
    ("error_message", S),
    ("start_time", TS),
    ("end_time", TS),
    ("total_duration_ms", L),
    ("execution_duration_ms", L),
    ("read_bytes", L),
    ("read_rows", L),
    ("produced_rows", L),
    ("read_files", L),
    ("spilled_local_bytes", L),
    ("from_result_cache", B),
    ("compute", _struct(("type", S), ("warehouse_id", S))),
)

BILLING_USAGE = _struct(
    ("record_id", S),
    ("workspace_id", L),
    ("sku_name", S),
    ("cloud", S),
    ("usage_start_time", TS),
    ("usage_end_time", TS),
    ("usage_date", DATE),
    ("usage_quantity", MONEY),
    ("usage_unit", S),
    ("billing_origin_product", S),
    ("record_type", S),
    ("usage_metadata", _struct(("endpoint_name", S), ("job_id", S), ("warehouse_id", S))),
)

JUDGE_SCORES = _struct(
    ("eval_id", L),
    ("eval_time", TS),
    ("endpoint_name", S),
    ("judge_model", S),
    ("relevance_score", D),
    ("faithfulness_score", D),
    ("safety_score", D),
    ("coherence_score", D),
)

MODEL_REPLIES = _struct(
    ("run_timestamp", TS),
    ("capability", S),
    ("model_name", S),
    ("raw_response", S),
)

WORKSPACES = _struct(
    ("workspace_id", L),
    ("workspace_name", S),
    ("workspace_url", S),
    ("cloud", S),
    ("region", S),
    ("workspace_status", S),
    ("create_time", TS),
)

LIST_PRICES = _struct(
    ("sku_name", S),
    ("cloud", S),
    ("currency_code", S),
    ("usage_unit", S),
    ("price_start_time", TS),
    ("price_end_time", TS),
    ("unit_price", MONEY),
)

CONVERSATIONS = _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S))

# Result tables.  Each monitor appends one run at a time; all rows of a run
# share its run_timestamp.
PERFORMANCE_RESULTS = _struct(
    ("run_timestamp", TS),
    ("endpoint_name", S),
    ("avg_latency_ms", D),
    ("p95_latency_ms", D),
    ("error_rate", D),
    ("sla_status", S),
    ("summary", S),
    ("recommendations", S),
    ("raw_response", S),
)

SECURITY_RESULTS = _struct(
    ("run_timestamp", TS),
    ("severity", S),
    ("alert_type", S),
    ("user_name", S),
    ("description", S),
    ("action_recommended", S),
    ("raw_response", S),
)

ANOMALY_RESULTS = _struct(
    ("run_timestamp", TS),
    ("anomaly_type", S),
    ("resource_name", S),
    ("severity", S),
    ("description", S),
    ("metric_value", D),
    ("baseline_value", D),
    ("deviation_pct", D),
    ("raw_response", S),
)

COST_RESULTS = _struct(
    ("run_timestamp", TS),
    ("analysis_type", S),
    ("agent_name", S),
    ("summary", S),
    ("total_cost", D),
    ("cost_change_pct", D),
    ("recommendations", S),
    ("raw_response", S),
)

QUALITY_RESULTS = _struct(
    ("run_timestamp", TS),
    ("endpoint_name", S),
    ("overall_score", D),
    ("drift_detected", B),
    ("summary", S),
    ("recommendations", S),
    ("raw_response", S),
)

QUERY_OPTIMIZATION_RESULTS = _struct(
    ("run_timestamp", TS),
    ("query_id", S),
    ("query_text", S),
    ("estimated_cost", D),
    ("duration_ms", D),
    ("optimization_suggestion", S),
    ("priority", S),
    ("raw_response", S),
)

CHAT_HISTORY = _struct(
    ("timestamp", TS),
    ("session_id", S),
    ("turn", L),
    ("user_message", S),
    ("assistant_response", S),
    ("model_used", S),
)

# One row per monitor run, written even when the run found nothing, so that
# "latest run" views can tell an empty latest run from a missing one.
MONITOR_RUNS = _struct(
    ("monitor", S),
    ("run_timestamp", TS),
    ("row_count", L),
)

MONITOR_RUN_LOG = MONITOR_RUNS

# Which replies the result tables hold: one row for the replies of one monitor
# and time, with their number and a checksum of their texts.
STORED_REPLIES = _struct(
    ("capability", S),
    ("run_timestamp", TS),
    ("reply_count", L),
    ("checksum", S),
)

SOURCES = {
    "gateway_usage": GATEWAY_USAGE,
    "audit_log": AUDIT_LOG,
    "query_history": QUERY_HISTORY,
    "billing_usage": BILLING_USAGE,
    "judge_scores": JUDGE_SCORES,
    "model_replies": MODEL_REPLIES,
    "workspaces": WORKSPACES,
    "list_prices": LIST_PRICES,
    "conversations": CONVERSATIONS,
    "performance_results": PERFORMANCE_RESULTS,
    "security_results": SECURITY_RESULTS,
    "anomaly_results": ANOMALY_RESULTS,
    "cost_results": COST_RESULTS,
    "quality_results": QUALITY_RESULTS,
    "query_optimization_results": QUERY_OPTIMIZATION_RESULTS,
    "monitor_run_log": MONITOR_RUN_LOG,
}

RESULT_TABLES = {
    "cost_results": COST_RESULTS,
    "performance_results": PERFORMANCE_RESULTS,
    "quality_results": QUALITY_RESULTS,
    "query_optimization_results": QUERY_OPTIMIZATION_RESULTS,
    "security_results": SECURITY_RESULTS,
    "anomaly_results": ANOMALY_RESULTS,
    "chat_history": CHAT_HISTORY,
    "monitor_runs": MONITOR_RUNS,
    "stored_replies": STORED_REPLIES,
}
