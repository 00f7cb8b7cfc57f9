"""Cross-cutting reports: endpoint health, period comparisons, evidence
packs for the model prompt, chat context, dashboard bundles and training
pairs.  Each combines the per-domain operators; none reads a clock.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import date_lit, dates_between, day_of, is_error, rank_of, ratio, since, ts_lit
from opswatch.operators.cost import priced_records
from opswatch.settings import DEFAULT_AS_OF, GATEWAY_COPIES, JUDGE_COPIES, SLA, SlaLimits

HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)
STATUS_ORDER = ("HEALTHY", "WARNING", "CRITICAL")


def live_status(avg: Column, rate: Column, limits: SlaLimits = SLA) -> Column:
    """The dashboard's two-level rule; no last-hour requests is HEALTHY."""
    return (
        F.when((avg > limits.live_critical_latency_ms) | (rate > limits.live_critical_error_rate), "CRITICAL")
        .when((avg > limits.live_warning_latency_ms) | (rate > limits.live_warning_error_rate), "WARNING")
        .otherwise("HEALTHY")
    )


def agent_health(
    gateway: DataFrame, billing: DataFrame, prices: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One health row per serving endpoint plus an ``ALL`` platform row.

    Every measure is computed per endpoint and for the platform in the same
    aggregate with ``rollup``-style grouping: the platform row is the grand
    total of the same scan, so it includes requests with a null endpoint.
    """
    d = day_of(as_of)
    recent = (
        gateway.filter(since("event_time", as_of, WEEK))
        .dropDuplicates(list(GATEWAY_COPIES))
        .withColumn("_hour", F.col("event_time") >= ts_lit(as_of - HOUR))
    )
    req = recent.rollup("endpoint_name").agg(
        F.grouping("endpoint_name").cast("byte").alias("_all"),
        F.avg(F.when(F.col("_hour"), F.col("latency_ms"))).alias("avg_latency_ms"),
        F.count_if(F.col("_hour")).alias("_n1"),
        F.count_if(F.col("_hour") & is_error()).alias("_e1"),
        F.count(F.lit(1)).alias("_n7"),
        F.count_if(is_error()).alias("_e7"),
    )
    cost = (
        priced_records(
            billing.filter(dates_between("usage_date", d - timedelta(days=6), d) & (F.col("usage_start_time") <= ts_lit(as_of))),
            prices,
        )
        .rollup("agent_name")
        .agg(F.grouping("agent_name").cast("byte").alias("_all"), F.sum("line_cost").cast("double").alias("cost_7d"))
        .withColumnRenamed("agent_name", "endpoint_name")
    )
    endpoints = (
        gateway.select("endpoint_name")
        .unionByName(billing.select(F.col("usage_metadata.endpoint_name").alias("endpoint_name")))
        .filter(F.col("endpoint_name").isNotNull())
        .distinct()
        .withColumn("_all", F.lit(0).cast("byte"))
        .unionByName(F.broadcast(gateway.sparkSession.range(1).select(F.lit(None).cast("string").alias("endpoint_name"), F.lit(1).cast("byte").alias("_all"))))
    )
    keys = ["endpoint_name", "_all"]
    joined = (
        endpoints.join(req, keys_eq(endpoints, req, keys), "left")
        .select(endpoints["endpoint_name"], endpoints["_all"], "avg_latency_ms", "_n1", "_e1", "_n7", "_e7")
    )
    joined = joined.join(cost, keys_eq(joined, cost, keys), "left").select(
        joined["endpoint_name"], joined["_all"], "avg_latency_ms", "_n1", "_e1", "_n7", "_e7", "cost_7d"
    )
    rate = ratio(F.col("_e1"), F.col("_n1"))
    per = joined.select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("endpoint_name")).alias("endpoint_name"),
        "_all",
        "avg_latency_ms",
        rate.alias("error_rate"),
        (F.lit(1.0) - ratio(F.col("_e7"), F.col("_n7"))).alias("quality_score"),
        F.coalesce(F.col("cost_7d"), F.lit(0.0)).alias("cost_7d"),
        F.when(F.coalesce(F.col("_n1"), F.lit(0)) == 0, F.lit("HEALTHY"))
        .otherwise(live_status(F.col("avg_latency_ms"), rate))
        .alias("_own_status"),
    )
    worst = per.filter(F.col("_all") == 0).agg(F.max(rank_of("_own_status", STATUS_ORDER))).scalar()
    return per.withColumn("_worst", worst).select(
        "endpoint_name",
        "avg_latency_ms",
        "error_rate",
        "quality_score",
        "cost_7d",
        F.when(F.col("_all") == 1, F.element_at(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.coalesce(F.col("_worst"), F.lit(1))))
        .otherwise(F.col("_own_status"))
        .alias("status"),
    )


def keys_eq(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# ----------------------------------------------------------- DuckDB SQL

AGENT_HEALTH_SQL = f"""
WITH g AS (SELECT * FROM gateway_usage WHERE {q.last('event_time', '7 days')} QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
prices AS (SELECT DISTINCT sku_name, cloud, price_start_time, price_end_time, unit_price FROM list_prices),
b AS (
  SELECT b.usage_metadata.endpoint_name AS endpoint_name, b.usage_quantity * p.unit_price AS line_cost
  FROM billing_usage b LEFT JOIN prices p
    ON b.sku_name = p.sku_name AND b.cloud = p.cloud AND b.usage_start_time >= p.price_start_time
   AND (p.price_end_time IS NULL OR b.usage_start_time < p.price_end_time)
  WHERE b.usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' AND b.usage_start_time <= {q.AS_OF}),
e AS (SELECT DISTINCT endpoint_name FROM (SELECT endpoint_name FROM gateway_usage UNION ALL
      SELECT usage_metadata.endpoint_name FROM billing_usage) WHERE endpoint_name IS NOT NULL),
m AS (
  SELECT e.endpoint_name,
         (SELECT AVG(latency_ms) FROM g WHERE g.endpoint_name = e.endpoint_name AND event_time >= {q.ago('1 hour')}) AS avg_latency_ms,
         (SELECT COUNT(*) FROM g WHERE g.endpoint_name = e.endpoint_name AND event_time >= {q.ago('1 hour')}) AS n1,
         (SELECT COUNT(*) FILTER (WHERE status_code >= 400) FROM g WHERE g.endpoint_name = e.endpoint_name
            AND event_time >= {q.ago('1 hour')}) AS e1,
         (SELECT COUNT(*) FROM g WHERE g.endpoint_name = e.endpoint_name) AS n7,
         (SELECT COUNT(*) FILTER (WHERE status_code >= 400) FROM g WHERE g.endpoint_name = e.endpoint_name) AS e7,
         (SELECT COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) FROM b WHERE b.endpoint_name = e.endpoint_name) AS cost_7d
  FROM e
  UNION ALL
  SELECT 'ALL',
         (SELECT AVG(latency_ms) FROM g WHERE event_time >= {q.ago('1 hour')}),
         (SELECT COUNT(*) FROM g WHERE event_time >= {q.ago('1 hour')}),
         (SELECT COUNT(*) FILTER (WHERE status_code >= 400) FROM g WHERE event_time >= {q.ago('1 hour')}),
         (SELECT COUNT(*) FROM g), (SELECT COUNT(*) FILTER (WHERE status_code >= 400) FROM g),
         (SELECT COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) FROM b)),
s AS (
  SELECT *, e1 / NULLIF(n1, 0) AS error_rate, 1.0 - e7 / NULLIF(n7, 0) AS quality_score,
         CASE WHEN n1 = 0 THEN 'HEALTHY'
              WHEN avg_latency_ms > 2000 OR e1 / n1 > 0.05 THEN 'CRITICAL'
              WHEN avg_latency_ms > 1000 OR e1 / n1 > 0.02 THEN 'WARNING' ELSE 'HEALTHY' END AS own
  FROM m)
SELECT endpoint_name, avg_latency_ms, error_rate, quality_score, cost_7d,
       CASE WHEN endpoint_name = 'ALL' THEN COALESCE((SELECT CASE MAX(CASE own WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 ELSE 1 END)
                   WHEN 3 THEN 'CRITICAL' WHEN 2 THEN 'WARNING' ELSE 'HEALTHY' END FROM s WHERE endpoint_name <> 'ALL'), 'HEALTHY')
            ELSE own END AS status
FROM s
"""


# -------------------------------------------------------- row bundles


def as_json_rows(df: DataFrame, label_cols: dict[str, str]) -> DataFrame:
    """Each row as one JSON object (ISO timestamps), tagged with labels."""
    body = F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"})
    return df.select(*[F.lit(v).alias(k) for k, v in label_cols.items()], body.alias("row_json"))


def bundle(parts: list[tuple[dict[str, str], DataFrame]]) -> DataFrame:
    """Labelled JSON rows of several result sets, as one DataFrame."""
    out = None
    for labels, df in parts:
        rows = as_json_rows(df, labels)
        out = rows if out is None else out.unionByName(rows)
    return out


def in_order(parts: list[tuple[dict[str, str], DataFrame]]) -> DataFrame:
    """The rows of :func:`bundle` with a ``place`` that keeps each result set's own order."""
    out = None
    for labels, df in parts:
        rows = as_json_rows(df, labels).withColumn("place", F.monotonically_increasing_id())
        out = rows if out is None else out.unionByName(rows)
    return out


def sections_text(rows: DataFrame, group: list[str], part_rows: int | None = None) -> DataFrame:
    """Per group: the row count, and all its rows as JSON arrays of at most
    ``part_rows`` rows, numbered from 1 in ``part``; one array without a limit."""
    everything = Window.partitionBy(*group)
    placed = rows.withColumn("_rn", F.row_number().over(everything.orderBy("place", "row_json")) - 1)
    part = F.lit(1) if part_rows is None else (F.floor(F.col("_rn") / part_rows) + 1).cast("int")
    texts = placed.groupBy(*group, part.alias("part")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list(F.struct("_rn", "row_json"))).alias("_rows")
    )
    text = F.concat(F.lit("["), F.concat_ws(",", F.transform("_rows", lambda r: r["row_json"])), F.lit("]"))
    return texts.select(*group, "part", F.sum("_n").over(everything).alias("row_count"), text.alias("json_text"))


# ------------------------------------------------------ period comparison

PERIOD_MODES = ("day_over_day", "week_over_week", "today_vs_7d_mean", "weekday_vs_weekend")
# Metrics summed over a period; the others are ratios of summed parts.
ADDITIVE = ("cost", "requests", "anomalies")


def daily_platform_metrics(
    gateway: DataFrame, billing: DataFrame, prices: DataFrame, scores: DataFrame, anomaly_results: DataFrame, as_of: datetime
) -> DataFrame:
    """(metric, day, num, den) per UTC day up to ``as_of`` over the last 28
    days; a period's value is sum(num) / sum(den) for ratios and sum(num)
    for additive metrics, so periods aggregate exactly."""
    from opswatch.operators.quality import SCORES

    d = day_of(as_of)
    first = d - timedelta(days=27)
    start = datetime(first.year, first.month, first.day, tzinfo=as_of.tzinfo)
    req = (
        gateway.filter((F.col("event_time") >= ts_lit(start)) & (F.col("event_time") <= ts_lit(as_of)))
        .dropDuplicates(list(GATEWAY_COPIES))
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.sum("latency_ms").cast("double").alias("lat_sum"),
            F.count("latency_ms").cast("double").alias("lat_n"),
            F.count_if(is_error()).cast("double").alias("errors"),
            F.count(F.lit(1)).cast("double").alias("requests"),
        )
    )
    requests = req.select(
        "day",
        F.expr(
            "stack(3, 'latency_ms', lat_sum, lat_n, 'error_rate', errors, requests, 'requests', requests, CAST(1.0 AS DOUBLE))"
            " AS (metric, num, den)"
        ),
    )
    spend = (
        priced_records(billing.filter(dates_between("usage_date", first, d) & (F.col("usage_start_time") <= ts_lit(as_of))), prices)
        .groupBy(F.col("usage_date").alias("day"))
        .agg(F.coalesce(F.sum("line_cost").cast("double"), F.lit(0.0)).alias("num"))
        .select(F.lit("cost").alias("metric"), "day", "num", F.lit(1.0).alias("den"))
    )
    found = (
        anomaly_results.filter((F.col("run_timestamp") >= ts_lit(start)) & (F.col("run_timestamp") <= ts_lit(as_of)))
        .groupBy(F.to_date("run_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).cast("double").alias("num"))
        .select(F.lit("anomalies").alias("metric"), "day", "num", F.lit(1.0).alias("den"))
    )
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SCORES), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in SCORES), F.lit(0))
    judged = (
        scores.filter((F.col("eval_time") >= ts_lit(start)) & (F.col("eval_time") <= ts_lit(as_of)))
        .dropDuplicates(list(JUDGE_COPIES))
        .withColumn("_m", F.try_divide(total, present.cast("double")))
        .filter(F.col("_m").isNotNull())
        .groupBy(F.to_date("eval_time").alias("day"))
        .agg(F.sum("_m").alias("num"), F.count(F.lit(1)).cast("double").alias("den"))
        .select(F.lit("quality").alias("metric"), "day", "num", "den")
    )
    return requests.unionByName(spend).unionByName(found).unionByName(judged)


def period_comparison(
    gateway: DataFrame,
    billing: DataFrame,
    prices: DataFrame,
    scores: DataFrame,
    anomaly_results: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    modes: tuple[str, ...] = PERIOD_MODES,
) -> DataFrame:
    """Platform metrics in a current period against a comparison period.

    Means per day count every day of their period, also those without rows.

    day_over_day: today against yesterday; week_over_week: the last 7 days
    against the 7 before; today_vs_7d_mean: today against the daily mean of
    the previous 7 days; weekday_vs_weekend: over 28 days, the mean weekday
    against the mean weekend day (additive metrics per day).
    """
    daily = daily_platform_metrics(gateway, billing, prices, scores, anomaly_results, as_of)
    d = day_of(as_of)
    back = F.datediff(date_lit(d), F.col("day"))
    weekend = F.dayofweek("day").isin(1, 7)
    rules = {
        # The days of both periods, and by how many days their sums are divided.
        "day_over_day": (back == 0, back == 1, 1, 1),
        "week_over_week": (back <= 6, (back >= 7) & (back <= 13), 1, 1),
        "today_vs_7d_mean": (back == 0, (back >= 1) & (back <= 7), 1, 7),
        "weekday_vs_weekend": (~weekend, weekend, 20, 8),
    }
    out = None
    for mode in modes:
        cur, cmp, cur_days, cmp_days = rules[mode]
        agg = daily.groupBy("metric").agg(
            F.sum(F.when(cur, F.col("num"))).alias("cn"),
            F.sum(F.when(cur, F.col("den"))).alias("cd"),
            F.sum(F.when(cmp, F.col("num"))).alias("pn"),
            F.sum(F.when(cmp, F.col("den"))).alias("pd"),
        )
        additive = F.col("metric").isin(*ADDITIVE)
        current = F.when(additive, F.try_divide(F.coalesce("cn", F.lit(0.0)), F.lit(float(cur_days)))).otherwise(F.try_divide(F.col("cn"), F.col("cd")))
        previous = F.when(additive, F.try_divide(F.coalesce("pn", F.lit(0.0)), F.lit(float(cmp_days)))).otherwise(F.try_divide(F.col("pn"), F.col("pd")))
        rows = agg.select(
            F.lit(mode).alias("mode"),
            "metric",
            current.alias("current_value"),
            previous.alias("comparison_value"),
        ).withColumn(
            "change_pct",
            F.try_divide(F.lit(100.0) * (F.col("current_value") - F.col("comparison_value")), F.col("comparison_value")),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
