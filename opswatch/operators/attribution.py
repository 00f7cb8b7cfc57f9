"""Who caused the cost of shared serving endpoints.

An endpoint's daily list-price cost is split in proportion to the tokens that
each model or workspace had it process that day.  The parts add up to the
whole: what cannot be split stays where it was billed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions.common import sized_broadcast
from opswatch.operators.cost import priced_records
from opswatch.settings import GATEWAY_COPIES


def served_tokens(gateway: DataFrame, by: str) -> DataFrame:
    """Tokens per UTC date, endpoint and ``by``, where there are any, with the endpoint's total of the day."""
    tokens = sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("input_tokens", "output_tokens"))
    return (
        gateway.filter(F.col("endpoint_name").isNotNull())
        .dropDuplicates(list(GATEWAY_COPIES))
        .groupBy(F.to_date("event_time").alias("usage_date"), "endpoint_name", by)
        .agg(F.sum(tokens).alias("tokens"))
        .filter("tokens > 0")
        .withColumn("all_tokens", F.sum("tokens").over(Window.partitionBy("usage_date", "endpoint_name")))
    )


def model_cost_attribution(billing: DataFrame, prices: DataFrame, gateway: DataFrame) -> DataFrame:
    """Each endpoint's daily cost split over the models behind it.

    An endpoint day without tokens keeps its cost in one row without a model.
    """
    costs = (
        priced_records(billing, prices)
        .filter(F.col("unit_price").isNotNull() & F.col("agent_name").isNotNull())
        .groupBy("usage_date", F.col("agent_name").alias("endpoint_name"))
        .agg(F.sum("line_cost").cast("double").alias("day_cost"))
    )
    share = F.col("tokens") / F.col("all_tokens")
    return costs.join(served_tokens(gateway, "destination_name"), ["usage_date", "endpoint_name"], "left").select(
        "usage_date",
        "endpoint_name",
        "destination_name",
        F.coalesce("tokens", F.lit(0)).alias("tokens"),
        share.alias("token_share"),
        (F.col("day_cost") * F.coalesce(share, F.lit(1.0))).alias("cost"),
    )


def workspace_chargeback(billing: DataFrame, prices: DataFrame, gateway: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Monthly bill per workspace: its own records plus its share of the endpoints it used."""
    records = (
        priced_records(billing, prices)
        .filter(F.col("unit_price").isNotNull())
        .groupBy("usage_date", F.col("agent_name").alias("endpoint_name"), F.col("workspace_id").alias("billed_to"))
        .agg(F.sum("line_cost").cast("double").alias("cost"))
    )
    nothing = F.lit(0.0)
    direct = records.filter("endpoint_name is null").select("usage_date", F.col("billed_to").alias("workspace_id"), F.col("cost").alias("direct_cost"), nothing.alias("serving_cost"))
    share = F.coalesce(F.col("tokens") / F.col("all_tokens"), F.lit(1.0))
    serving = (
        records.filter("endpoint_name is not null")
        .join(served_tokens(gateway, "workspace_id"), ["usage_date", "endpoint_name"], "left")
        .select("usage_date", F.coalesce("workspace_id", "billed_to").alias("workspace_id"), nothing.alias("direct_cost"), (F.col("cost") * share).alias("serving_cost"))
    )
    bills = (
        direct.unionByName(serving)
        .groupBy(F.trunc("usage_date", "month").alias("month"), "workspace_id")
        .agg(F.sum("direct_cost").alias("direct_cost"), F.sum("serving_cost").alias("serving_cost"))
    )
    names = sized_broadcast(workspaces.select("workspace_id", "workspace_name").dropDuplicates(["workspace_id"]))
    total = (F.col("direct_cost") + F.col("serving_cost")).alias("total_cost")
    return bills.join(names, "workspace_id", "left").select("month", "workspace_id", "workspace_name", "direct_cost", "serving_cost", total)


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements over all dates; tests compare the operators with them.


def _tokens(by: str) -> str:
    return f"""
t AS (SELECT CAST(event_time AS DATE) AS usage_date, endpoint_name, {by},
             CAST(SUM(greatest(coalesce(input_tokens, 0), 0) + greatest(coalesce(output_tokens, 0), 0)) AS BIGINT) AS tokens
      FROM (SELECT * FROM gateway_usage QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
      WHERE endpoint_name IS NOT NULL GROUP BY ALL HAVING tokens > 0),
s AS (SELECT *, tokens / SUM(tokens) OVER (PARTITION BY usage_date, endpoint_name) AS share FROM t)"""


_PRICED = """
WITH r AS (SELECT b.usage_date, b.usage_metadata.endpoint_name AS endpoint_name, b.workspace_id AS billed_to,
                  CAST(b.usage_quantity AS DOUBLE) * CAST(p.unit_price AS DOUBLE) AS cost
           FROM billing_usage b JOIN list_prices p ON b.sku_name = p.sku_name AND b.cloud = p.cloud
            AND b.usage_start_time >= p.price_start_time AND (p.price_end_time IS NULL OR b.usage_start_time < p.price_end_time)
           QUALIFY row_number() OVER (PARTITION BY b.record_id ORDER BY p.price_start_time DESC) = 1),"""

MODEL_COST_ATTRIBUTION_SQL = f"""{_PRICED}{_tokens('destination_name')},
d AS (SELECT usage_date, endpoint_name, SUM(cost) AS cost FROM r WHERE endpoint_name IS NOT NULL GROUP BY ALL)
SELECT d.usage_date, d.endpoint_name, s.destination_name, coalesce(s.tokens, 0) AS tokens, s.share AS token_share,
       d.cost * coalesce(s.share, 1) AS cost
FROM d LEFT JOIN s ON d.usage_date = s.usage_date AND d.endpoint_name = s.endpoint_name
"""

WORKSPACE_CHARGEBACK_SQL = f"""{_PRICED}{_tokens('workspace_id')},
a AS (SELECT r.usage_date, coalesce(s.workspace_id, r.billed_to) AS workspace_id,
             CASE WHEN r.endpoint_name IS NULL THEN r.cost ELSE 0 END AS direct_cost,
             CASE WHEN r.endpoint_name IS NULL THEN 0 ELSE r.cost * coalesce(s.share, 1) END AS serving_cost
      FROM r LEFT JOIN s ON r.usage_date = s.usage_date AND r.endpoint_name = s.endpoint_name)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, a.workspace_id, any_value(w.workspace_name) AS workspace_name,
       SUM(direct_cost) AS direct_cost, SUM(serving_cost) AS serving_cost, SUM(direct_cost) + SUM(serving_cost) AS total_cost
FROM a LEFT JOIN (SELECT DISTINCT workspace_id, workspace_name FROM workspaces) w ON a.workspace_id = w.workspace_id
GROUP BY 1, 2
"""
