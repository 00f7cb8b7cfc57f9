"""Joining telemetry to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opswatch.functions.common import sized_broadcast


def with_workspace(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each distinct request with its workspace's name and URL.

    The workspace dimension has one row per workspace; it is broadcast after
    its size is checked, so the request side is never shuffled for the join.
    A request whose workspace is unknown keeps null name and URL; requests
    are never dropped or multiplied.
    """
    dim = sized_broadcast(
        workspaces.select("workspace_id", "workspace_name", "workspace_url").dropDuplicates(["workspace_id"])
    )
    return (
        requests.select("request_id", "workspace_id", "endpoint_name")
        .dropDuplicates(["request_id", "endpoint_name"])
        .join(dim, "workspace_id", "left")
        .select("request_id", "workspace_id", "endpoint_name", "workspace_name", "workspace_url")
    )


GATEWAY_WITH_WORKSPACE_SQL = """
SELECT g.request_id, g.workspace_id, g.endpoint_name, w.workspace_name, w.workspace_url
FROM (SELECT * FROM gateway_usage QUALIFY row_number() OVER (PARTITION BY request_id) = 1) g
LEFT JOIN (SELECT * FROM workspaces QUALIFY row_number() OVER (PARTITION BY workspace_id) = 1) w
  ON g.workspace_id = w.workspace_id
"""


def workspace_usage(requests: DataFrame, workspaces: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Serving load per workspace over ``days`` days, with its name and URL:
    requests, errors, mean latency and tokens.  Requests aggregate first;
    only the per-workspace rows meet the dimension."""
    from datetime import timedelta

    from pyspark.sql import functions as F

    from opswatch.functions.common import is_error, ratio
    from opswatch.functions.windows import anchored
    from opswatch.settings import GATEWAY_COPIES

    per = (
        anchored(requests, "event_time", as_of, timedelta(days=days), copies_of=GATEWAY_COPIES)
        .groupBy("workspace_id")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(is_error()).alias("error_count"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.sum("total_tokens").alias("total_tokens"),
        )
    )
    dim = sized_broadcast(workspaces.select("workspace_id", "workspace_name", "workspace_url").dropDuplicates(["workspace_id"]))
    return per.join(dim, "workspace_id", "left").select(
        "workspace_id",
        "workspace_name",
        "workspace_url",
        "request_count",
        "error_count",
        ratio(F.col("error_count"), F.col("request_count")).alias("error_rate"),
        "avg_latency_ms",
        "total_tokens",
    )


WORKSPACE_USAGE_SQL = """
WITH r AS (SELECT * FROM gateway_usage
           WHERE event_time >= TIMESTAMPTZ '2026-12-24 12:00:00+00' AND event_time <= TIMESTAMPTZ '2026-12-31 12:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
p AS (SELECT workspace_id, COUNT(*) AS request_count, COUNT(*) FILTER (WHERE status_code >= 400) AS error_count,
             AVG(latency_ms) AS avg_latency_ms, CAST(SUM(total_tokens) AS BIGINT) AS total_tokens FROM r GROUP BY 1)
SELECT p.workspace_id, w.workspace_name, w.workspace_url, request_count, error_count,
       error_count / request_count AS error_rate, avg_latency_ms, total_tokens
FROM p LEFT JOIN (SELECT * FROM workspaces QUALIFY row_number() OVER (PARTITION BY workspace_id) = 1) w
  ON p.workspace_id = w.workspace_id
"""
