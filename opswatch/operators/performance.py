"""Latency, errors and SLA status of serving endpoints, from model requests.

Rows that repeat a ``request_id`` are copies of one request and count once;
they are dropped right after the time filter, so the dedup shuffle only sees
the window.  A request is an error when ``status_code >= 400``; a null status
counts as a request but not as an error.  Percentiles are exact and
interpolate linearly between ranks (``percentile``), computed in one
array-valued call per group; its buffer holds one count per distinct latency,
not one entry per request, so a hot endpoint does not blow up a task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import is_error, ratio, rounded_ratio, ts_lit, utc
from opswatch.functions.ranking import with_rank
from opswatch.functions.windows import Anchors, anchored, events_within, tallied
from opswatch.settings import DEFAULT_AS_OF, GATEWAY_COPIES, SLA, SlaLimits

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _pcts(col: str = "latency_ms", qs=(0.5, 0.95, 0.99)) -> Column:
    return F.percentile(F.col(col), list(qs))


def request_aggs(percentiles=(0.5, 0.95, 0.99)) -> list[Column]:
    """The per-group measures most reports share."""
    aggs = [
        F.count(F.lit(1)).alias("request_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.count_if(is_error()).alias("error_count"),
    ]
    if percentiles:
        aggs.append(_pcts(qs=percentiles).alias("_p"))
    return aggs


def _requests(gateway: DataFrame, as_of: datetime, span: timedelta, **kw) -> DataFrame:
    return anchored(gateway, "event_time", as_of, span, copies_of=GATEWAY_COPIES, **kw)




# ------------------------------------------------------------ last hour


def _percentile(ordered: Column, share: float) -> Column:
    """The percentile of an array of sorted numbers, between two of them in proportion."""
    place = (F.size(ordered) - 1) * F.lit(share)
    low, high = F.floor(place), F.ceil(place)
    below, above = F.get(ordered, low.cast("int")).cast("double"), F.get(ordered, high.cast("int")).cast("double")
    return F.when(below == above, below).otherwise((high - place) * below + (place - low) * above)


def _metrics_at_many(gateway: DataFrame, anchors: DataFrame, keys: list[str], tokens: list[str]) -> DataFrame:
    """The measures of :func:`endpoint_metrics_at` for many run times, each from the events of its hour."""
    found = events_within(gateway.withColumn("failed", is_error()), "event_time", anchors, keys, ["latency_ms", "failed", *tokens], GATEWAY_COPIES)
    found = found.withColumn("latencies", F.filter("events.latency_ms", lambda ms: ms.isNotNull()))

    def total(values: str) -> Column:
        return F.aggregate(values, F.lit(None).cast("long"), lambda so_far, value: F.coalesce(so_far + value, so_far, value.cast("long")))

    return found.select(
        "as_of",
        *keys,
        F.size("events").cast("long").alias("request_count"),
        F.try_divide(total("latencies"), F.size("latencies")).alias("avg_latency_ms"),
        F.size(F.filter("events.failed", lambda failed: failed)).cast("long").alias("error_count"),
        F.array(*[_percentile(F.col("latencies"), share) for share in (0.5, 0.95, 0.99)]).alias("_p"),
        *[total(f"events.{c}").alias(c) for c in tokens],
    )


def endpoint_metrics_at(gateway: DataFrame, anchors: Anchors) -> DataFrame:
    """Last-hour metrics per ``as_of``, endpoint and model."""
    tokens = ["total_tokens", "input_tokens", "output_tokens"]
    keys = ["endpoint_name", "destination_name"]
    n, latency = F.col("n"), F.col("latency_ms")
    measures = _metrics_at_many(gateway, anchors, keys, tokens) if isinstance(anchors, DataFrame) else (
        tallied(gateway.withColumn("failed", is_error()), "event_time", anchors, HOUR, [*keys, "latency_ms", "failed"], tokens, GATEWAY_COPIES)
        .groupBy("as_of", *keys)
        .agg(
            F.sum(n).alias("request_count"),
            F.try_divide(F.sum(latency * n), F.sum(F.when(latency.isNotNull(), n))).alias("avg_latency_ms"),
            F.sum(F.when(F.col("failed"), n).otherwise(0)).alias("error_count"),
            F.percentile(latency, [0.5, 0.95, 0.99], n).alias("_p"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
        )
    )
    return (
        measures
        .select(
            "as_of",
            "endpoint_name",
            "destination_name",
            "request_count",
            "avg_latency_ms",
            F.col("_p")[0].alias("p50_latency_ms"),
            F.col("_p")[1].alias("p95_latency_ms"),
            F.col("_p")[2].alias("p99_latency_ms"),
            "error_count",
            rounded_ratio(F.col("error_count"), F.col("request_count"), 100, 2).alias("error_rate_pct"),
            "total_tokens",
            "input_tokens",
            "output_tokens",
        )
    )


def endpoint_metrics(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last-hour latency percentiles, errors and tokens per endpoint and model."""
    return endpoint_metrics_at(gateway, as_of).drop("as_of")


def endpoint_baseline(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, divisor: float = 24.0) -> DataFrame:
    """Per endpoint over [as_of - 24 h, as_of - 1 h): mean latency, error
    percent and requests per hour.  The divisor stays 24 although the span is
    23 hours, as the monitor has always reported it."""
    return (
        _requests(gateway, as_of, DAY, end_ago=HOUR, end_inclusive=False)
        .groupBy("endpoint_name")
        .agg(*request_aggs(percentiles=()))
        .select(
            "endpoint_name",
            F.col("avg_latency_ms").alias("baseline_avg_latency_ms"),
            rounded_ratio(F.col("error_count"), F.col("request_count"), 100, 2).alias("baseline_error_rate_pct"),
            (F.col("request_count") / F.lit(float(divisor))).alias("baseline_throughput"),
        )
    )


def sla_status(error_rate_pct: Column, avg_latency_ms: Column, limits: SlaLimits = SLA) -> Column:
    """The monitor's rule: CRITICAL above the error limit, else WARNING above
    the mean-latency limit, else HEALTHY.  A null mean fails no test."""
    return (
        F.when(error_rate_pct > F.lit(limits.error_rate_pct), "CRITICAL")
        .when(avg_latency_ms > F.lit(limits.avg_latency_ms), "WARNING")
        .otherwise("HEALTHY")
    )


def performance_monitor_at(gateway: DataFrame, anchors: Anchors, limits: SlaLimits = SLA) -> DataFrame:
    """Rows of a performance monitor run per ``as_of``: last-hour mean and
    p95 latency, error fraction and SLA status per endpoint and model."""
    return (
        endpoint_metrics_at(gateway, anchors)
        .select(
            F.col("as_of").alias("run_timestamp"),
            "endpoint_name",
            "destination_name",
            "avg_latency_ms",
            "p95_latency_ms",
            ratio(F.col("error_count"), F.col("request_count")).alias("error_rate"),
        )
        .withColumn("sla_status", sla_status(F.col("error_rate") * F.lit(100.0), F.col("avg_latency_ms"), limits))
    )


def performance_monitor_rows(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return performance_monitor_at(gateway, as_of)


def live_sla_status(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, limits: SlaLimits = SLA) -> DataFrame:
    """Dashboard tile: last-hour status per endpoint and workspace with the
    stricter two-level rule, tested on the unrounded error fraction."""
    r = F.col("_r")
    avg = F.col("avg_latency_ms")
    status = (
        F.when((avg > limits.live_critical_latency_ms) | (r > limits.live_critical_error_rate), "CRITICAL")
        .when((avg > limits.live_warning_latency_ms) | (r > limits.live_warning_error_rate), "WARNING")
        .otherwise("HEALTHY")
    )
    return (
        _requests(gateway, as_of, HOUR)
        .groupBy("endpoint_name", "workspace_id")
        .agg(*request_aggs(percentiles=()))
        .withColumn("_r", ratio(F.col("error_count"), F.col("request_count")))
        .select(
            "endpoint_name",
            "workspace_id",
            "request_count",
            "avg_latency_ms",
            rounded_ratio(F.col("error_count"), F.col("request_count"), 1, 4).alias("error_rate"),
            status.alias("sla_status"),
        )
    )


def sla_violations(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, limits: SlaLimits = SLA) -> DataFrame:
    """One row per SLA limit an endpoint and model breached in the last hour,
    beside the endpoint's baseline over the 23 hours before."""
    current = (
        _requests(gateway, as_of, HOUR)
        .groupBy("endpoint_name", "destination_name")
        .agg(*request_aggs(percentiles=(0.95,)))
        .select(
            "endpoint_name",
            "destination_name",
            "avg_latency_ms",
            F.col("_p")[0].alias("p95_latency_ms"),
            ratio(F.col("error_count"), F.col("request_count"), 100.0).alias("error_rate_pct"),
        )
    )
    baseline = (
        _requests(gateway, as_of, DAY, end_ago=HOUR, end_inclusive=False)
        .groupBy("endpoint_name")
        .agg(*request_aggs(percentiles=()))
        .select(
            F.col("endpoint_name").alias("b_endpoint"),
            F.col("avg_latency_ms").alias("b_avg"),
            ratio(F.col("error_count"), F.col("request_count"), 100.0).alias("b_err"),
        )
    )
    metrics = F.expr(
        "stack(3, 'avg_latency_ms', avg_latency_ms, 'p95_latency_ms', p95_latency_ms,"
        " 'error_rate_pct', error_rate_pct) AS (metric, value)"
    )
    thresholds = (
        F.when(F.col("metric") == "avg_latency_ms", F.lit(limits.avg_latency_ms))
        .when(F.col("metric") == "p95_latency_ms", F.lit(limits.p95_latency_ms))
        .otherwise(F.lit(limits.error_rate_pct))
    )
    breaches = (
        current.select("endpoint_name", "destination_name", metrics)
        .withColumn("threshold", thresholds)
        .filter(F.col("value") >= F.col("threshold"))
    )
    return breaches.join(baseline, breaches["endpoint_name"].eqNullSafe(baseline["b_endpoint"]), "left").select(
        "endpoint_name",
        "destination_name",
        "metric",
        "value",
        "threshold",
        F.when(F.col("metric") == "error_rate_pct", "CRITICAL").otherwise("WARNING").alias("severity"),
        F.when(F.col("metric") == "avg_latency_ms", F.col("b_avg"))
        .when(F.col("metric") == "error_rate_pct", F.col("b_err"))
        .alias("baseline_value"),
    )


# ------------------------------------------------------------ hourly views


def hourly_latency_trend(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean and p95 latency per hour, endpoint and workspace over 24 hours."""
    return (
        _requests(gateway, as_of, DAY)
        .groupBy(F.date_trunc("hour", "event_time").alias("h"), "endpoint_name", "workspace_id")
        .agg(F.avg("latency_ms").alias("avg_latency_ms"), F.percentile("latency_ms", 0.95).alias("p95_latency_ms"))
        .select(
            F.date_format("h", "yyyy-MM-dd HH:mm:ss").alias("hour"),
            "endpoint_name",
            "workspace_id",
            "avg_latency_ms",
            "p95_latency_ms",
        )
    )


def serving_rollup(gateway: DataFrame) -> DataFrame:
    """The hourly serving table over all requests, per endpoint and model."""
    return (
        gateway.dropDuplicates(list(GATEWAY_COPIES))
        .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "endpoint_name", "destination_name")
        .agg(
            *request_aggs(),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
        )
        .select(
            "hour_start",
            "endpoint_name",
            "destination_name",
            "request_count",
            "avg_latency_ms",
            F.col("_p")[0].alias("p50_latency_ms"),
            F.col("_p")[1].alias("p95_latency_ms"),
            F.col("_p")[2].alias("p99_latency_ms"),
            "error_count",
            rounded_ratio(F.col("error_count"), F.col("request_count"), 1, 4).alias("error_rate"),
            "total_tokens",
            "input_tokens",
            "output_tokens",
        )
    )


def token_usage_by_model(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Requests and tokens per model over seven days."""
    return (
        _requests(gateway, as_of, timedelta(days=7))
        .groupBy("destination_name")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
            F.sum("total_tokens").alias("total_tokens"),
            F.avg("total_tokens").alias("avg_tokens_per_request"),
        )
    )


def throughput_profile(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Requests per minute per endpoint over the 1,440 minutes before as_of.

    Only non-empty minutes are materialised; the lowest rate is 0 whenever
    fewer than 1,440 minutes have requests.
    """
    start = utc(as_of) - DAY
    minute = F.floor((F.unix_micros("event_time") - F.lit(int(start.timestamp() * 1_000_000))) / F.lit(60_000_000))
    per_minute = (
        _requests(gateway, as_of, DAY, end_inclusive=False)
        .filter(F.col("endpoint_name").isNotNull())
        .groupBy("endpoint_name", minute.alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_minute.groupBy("endpoint_name").agg(
        F.sum("n").alias("total_requests"),
        (F.sum("n") / F.lit(1440.0)).alias("avg_per_minute"),
        F.max(F.struct(F.col("n"), (-F.col("m")).alias("neg_m"))).alias("_peak"),
        F.min("n").alias("_min"),
        F.count(F.lit(1)).alias("_busy"),
    ).select(
        "endpoint_name",
        "total_requests",
        "avg_per_minute",
        F.col("_peak.n").alias("peak_per_minute"),
        F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) - F.col("_peak.neg_m") * F.lit(60_000_000)).alias(
            "peak_minute"
        ),
        F.when(F.col("_busy") < 1440, F.lit(0)).otherwise(F.col("_min")).cast("long").alias("low_per_minute"),
    )


def error_breakdown(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Errors of the last 24 hours by endpoint and status code, with the
    endpoint's error rate and its rank among endpoints (1 is worst)."""
    req = _requests(gateway, as_of, DAY)
    per_endpoint = req.groupBy("endpoint_name").agg(
        F.count(F.lit(1)).alias("_requests"), F.count_if(is_error()).alias("_errors")
    )
    per_code = (
        req.filter(F.col("status_code") >= 400)
        .groupBy("endpoint_name", "status_code")
        .agg(F.count(F.lit(1)).alias("error_count"))
    )
    rate = ratio(F.col("_errors"), F.col("_requests"), 100.0)
    ranked = with_rank(
        per_endpoint.withColumn("endpoint_error_rate_pct", rate), "endpoint_error_rate_pct", "endpoint_rank", dense=True
    )
    return per_code.join(ranked, per_code["endpoint_name"].eqNullSafe(ranked["endpoint_name"])).select(
        per_code["endpoint_name"],
        "status_code",
        F.when(F.col("status_code") < 500, "4xx").otherwise("5xx").alias("status_class"),
        "error_count",
        ratio(F.col("error_count"), F.col("_errors"), 100.0).alias("share_pct"),
        "endpoint_error_rate_pct",
        "endpoint_rank",
    )


def _hourly_health(gateway: DataFrame, as_of: datetime) -> DataFrame:
    return (
        gateway.filter(F.col("event_time") <= ts_lit(as_of))
        .filter(F.col("endpoint_name").isNotNull())
        .dropDuplicates(list(GATEWAY_COPIES))
        .groupBy("endpoint_name", F.date_trunc("hour", "event_time").alias("hour_start"))
        .agg(*request_aggs(percentiles=(0.95,)))
    )


def sla_episodes(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, limits: SlaLimits = SLA) -> DataFrame:
    """Each maximal run of consecutive breaching hours per endpoint.

    Gaps and islands: within an endpoint, breaching hours that are
    consecutive share ``hour_index - row_number``.  The window runs over
    hourly aggregates, at most 24 rows per endpoint and day.
    """
    hourly = _hourly_health(gateway, as_of).withColumn(
        "breach",
        (F.col("avg_latency_ms") >= limits.avg_latency_ms)
        | (F.col("_p")[0] >= limits.p95_latency_ms)
        | (ratio(F.col("error_count"), F.col("request_count"), 100.0) >= limits.error_rate_pct),
    )
    hour_index = F.floor(F.unix_seconds("hour_start") / F.lit(3600))
    w = Window.partitionBy("endpoint_name").orderBy("hour_start")
    islands = (
        hourly.filter(F.coalesce(F.col("breach"), F.lit(False)))
        .withColumn("_island", hour_index - F.row_number().over(w))
        .groupBy("endpoint_name", "_island")
        .agg(F.min("hour_start").alias("episode_start"), F.max("hour_start").alias("_last"), F.count(F.lit(1)).alias("bucket_count"))
    )
    return islands.select(
        "endpoint_name",
        "episode_start",
        (F.col("_last") + F.expr("INTERVAL 1 HOUR")).alias("episode_end"),
        "bucket_count",
        (F.col("bucket_count") * 60).alias("duration_minutes"),
    )


def uptime(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, target: float = 99.9, days: int = 30) -> DataFrame:
    """Uptime per endpoint over the ``days * 24`` hourly buckets before as_of.

    A bucket is down when it has requests and at least half of them failed;
    hours without requests are up.  Incidents are runs of consecutive down
    buckets.
    """
    buckets = days * 24
    start = utc(as_of) - timedelta(days=days)
    start_us = int(start.timestamp() * 1_000_000)
    req = _requests(gateway, as_of, timedelta(days=days), end_inclusive=False).filter(F.col("endpoint_name").isNotNull())
    hourly = req.groupBy(
        "endpoint_name", F.floor((F.unix_micros("event_time") - F.lit(start_us)) / F.lit(3_600_000_000)).alias("b")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("e"))
    w = Window.partitionBy("endpoint_name").orderBy("b")
    down = hourly.withColumn("down", F.col("e") * 2 >= F.col("n"))
    episodes = (
        down.filter("down")
        .withColumn("_island", F.col("b") - F.row_number().over(w))
        .groupBy("endpoint_name")
        .agg(F.count(F.lit(1)).alias("down_hours"), F.countDistinct("_island").alias("incidents"))
    )
    endpoints = hourly.select("endpoint_name").distinct()
    return (
        endpoints.join(episodes, "endpoint_name", "left")
        .select(
            "endpoint_name",
            F.coalesce("down_hours", F.lit(0)).cast("long").alias("down_hours"),
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        )
        .select(
            "endpoint_name",
            "down_hours",
            (F.col("down_hours") * 60).alias("downtime_minutes"),
            (F.lit(100.0) * (F.lit(buckets) - F.col("down_hours")) / F.lit(float(buckets))).alias("uptime_pct"),
            "incidents",
        )
        .withColumn("meets_target", F.col("uptime_pct") >= F.lit(float(target)))
    )


def endpoint_concurrency(gateway: DataFrame) -> DataFrame:
    """Requests that each endpoint handled at the same time, per day: the peak, when it came, and the mean.

    A request is counted up when it starts and down when it ends.  Each hour is
    swept on its own, beginning with the requests that run into it, so that no
    task has to order all requests of a busy endpoint.
    """
    start, end = F.unix_micros("event_time"), F.unix_micros("event_time") + F.col("latency_ms") * 1000
    hour_us = 3_600_000_000
    hours = F.sequence(F.floor(start / hour_us), F.floor((end - 1) / hour_us))
    running = (
        gateway.dropDuplicates(list(GATEWAY_COPIES))
        .filter(F.col("latency_ms") > 0)
        .select("endpoint_name", start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
        .select("endpoint_name", "hour", F.greatest("start", F.col("hour") * hour_us).alias("start"), F.least("end", (F.col("hour") + 1) * hour_us).alias("end"))
    )
    steps = (
        running.select("endpoint_name", "hour", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("endpoint_name", "hour", "s.at")
        .agg(F.sum("s.step").alias("step"), F.sum(F.col("s.step") * -F.col("s.at")).alias("time"))
    )
    sweep = Window.partitionBy("endpoint_name", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return (
        steps.withColumn("running", F.sum("step").over(sweep))
        .groupBy(F.to_date(F.timestamp_micros(F.col("hour") * hour_us)).alias("event_date"), "endpoint_name")
        .agg(peak.alias("peak"), F.sum("time").alias("time"))
        .select(
            "event_date",
            "endpoint_name",
            F.col("peak.running").alias("peak_concurrency"),
            F.timestamp_micros(-F.col("peak.before")).alias("peak_time"),
            (F.col("time") / (24 * hour_us)).alias("mean_concurrency"),
        )
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the default as_of; tests compare the operators with them.

_LAST_HOUR = q.dedup("gateway_usage", "request_id", q.last("event_time", "1 hour"))
_BASE_DAY = q.dedup(
    "gateway_usage", "request_id", f"event_time >= {q.ago('24 hours')} AND event_time < {q.ago('1 hour')}"
)

ENDPOINT_METRICS_SQL = f"""
SELECT endpoint_name, destination_name, COUNT(*) AS request_count, AVG(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.5) AS p50_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms, {q.errors()} AS error_count,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 2)} AS error_rate_pct,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens
FROM {_LAST_HOUR} GROUP BY 1, 2
"""

ENDPOINT_BASELINE_SQL = f"""
SELECT endpoint_name, AVG(latency_ms) AS baseline_avg_latency_ms,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 2)} AS baseline_error_rate_pct, COUNT(*) / 24.0 AS baseline_throughput
FROM {_BASE_DAY} GROUP BY 1
"""

PERFORMANCE_MONITOR_RUN_SQL = f"""
SELECT {q.AS_OF} AS run_timestamp, endpoint_name, destination_name, AVG(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, {q.errors()} / COUNT(*) AS error_rate,
       CASE WHEN {q.errors()} / COUNT(*) * 100.0 > 5 THEN 'CRITICAL'
            WHEN AVG(latency_ms) > 1000 THEN 'WARNING' ELSE 'HEALTHY' END AS sla_status
FROM {_LAST_HOUR} GROUP BY 2, 3
"""

LIVE_SLA_STATUS_SQL = f"""
SELECT endpoint_name, workspace_id, COUNT(*) AS request_count, AVG(latency_ms) AS avg_latency_ms,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 1, 4)} AS error_rate,
       CASE WHEN AVG(latency_ms) > 2000 OR {q.errors()} / COUNT(*) > 0.05 THEN 'CRITICAL'
            WHEN AVG(latency_ms) > 1000 OR {q.errors()} / COUNT(*) > 0.02 THEN 'WARNING' ELSE 'HEALTHY' END AS sla_status
FROM {_LAST_HOUR} GROUP BY 1, 2
"""

SLA_VIOLATIONS_SQL = f"""
WITH cur AS (
  SELECT endpoint_name, destination_name, AVG(latency_ms) AS avg_latency_ms,
         quantile_cont(latency_ms, 0.95) AS p95_latency_ms, 100.0 * {q.errors()} / COUNT(*) AS error_rate_pct
  FROM {_LAST_HOUR} GROUP BY 1, 2),
base AS (
  SELECT endpoint_name, AVG(latency_ms) AS b_avg, 100.0 * {q.errors()} / COUNT(*) AS b_err FROM {_BASE_DAY} GROUP BY 1),
m AS (
  SELECT endpoint_name, destination_name, 'avg_latency_ms' AS metric, avg_latency_ms AS value, 1000.0 AS threshold FROM cur
  UNION ALL SELECT endpoint_name, destination_name, 'p95_latency_ms', p95_latency_ms, 2000.0 FROM cur
  UNION ALL SELECT endpoint_name, destination_name, 'error_rate_pct', error_rate_pct, 5.0 FROM cur)
SELECT m.endpoint_name, destination_name, metric, value, threshold,
       CASE WHEN metric = 'error_rate_pct' THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       CASE WHEN metric = 'avg_latency_ms' THEN b_avg WHEN metric = 'error_rate_pct' THEN b_err END AS baseline_value
FROM m LEFT JOIN base b ON m.endpoint_name IS NOT DISTINCT FROM b.endpoint_name
WHERE value >= threshold
"""

HOURLY_LATENCY_TREND_SQL = f"""
SELECT strftime(date_trunc('hour', event_time), '%Y-%m-%d %H:%M:%S') AS hour, endpoint_name, workspace_id,
       AVG(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {q.dedup('gateway_usage', 'request_id', q.last('event_time', '24 hours'))}
GROUP BY date_trunc('hour', event_time), endpoint_name, workspace_id
"""

SERVING_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, endpoint_name, destination_name, COUNT(*) AS request_count,
       AVG(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.5) AS p50_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       {q.errors()} AS error_count, {q.rounded_ratio(q.errors(), 'COUNT(*)', 1, 4)} AS error_rate,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens
FROM {q.dedup('gateway_usage', 'request_id', 'TRUE')} GROUP BY 1, 2, 3
"""

TOKEN_USAGE_BY_MODEL_SQL = f"""
SELECT destination_name, COUNT(*) AS request_count, CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens, CAST(SUM(total_tokens) AS BIGINT) AS total_tokens,
       AVG(total_tokens) AS avg_tokens_per_request
FROM {q.dedup('gateway_usage', 'request_id', q.last('event_time', '7 days'))} GROUP BY 1
"""

THROUGHPUT_PROFILE_SQL = f"""
WITH m AS (
  SELECT endpoint_name, (epoch_us(event_time) - epoch_us({q.ago('24 hours')})) // 60000000 AS m,
         COUNT(*) AS n
  FROM {q.dedup('gateway_usage', 'request_id', f"event_time >= {q.ago('24 hours')} AND event_time < {q.AS_OF}")}
  WHERE endpoint_name IS NOT NULL GROUP BY 1, 2)
SELECT endpoint_name, CAST(SUM(n) AS BIGINT) AS total_requests, SUM(n) / 1440.0 AS avg_per_minute,
       MAX(n) AS peak_per_minute, {q.ago('24 hours')} + to_microseconds(arg_min(m, (-n, m))) * 60000000 AS peak_minute,
       CASE WHEN COUNT(*) < 1440 THEN 0 ELSE MIN(n) END AS low_per_minute
FROM m GROUP BY 1
"""

ERROR_BREAKDOWN_SQL = f"""
WITH r AS {q.dedup('gateway_usage', 'request_id', q.last('event_time', '24 hours'))},
e AS (SELECT endpoint_name, COUNT(*) AS req, {q.errors()} AS err FROM r GROUP BY 1),
ranked AS (SELECT *, 100.0 * err / req AS rate, dense_rank() OVER (ORDER BY 100.0 * err / req DESC) AS rk FROM e),
c AS (SELECT endpoint_name, status_code, COUNT(*) AS error_count FROM r WHERE status_code >= 400 GROUP BY 1, 2)
SELECT c.endpoint_name, status_code, CASE WHEN status_code < 500 THEN '4xx' ELSE '5xx' END AS status_class,
       error_count, 100.0 * error_count / err AS share_pct, rate AS endpoint_error_rate_pct,
       CAST(rk AS INTEGER) AS endpoint_rank
FROM c JOIN ranked ON c.endpoint_name IS NOT DISTINCT FROM ranked.endpoint_name
"""

SLA_EPISODES_SQL = f"""
WITH h AS (
  SELECT endpoint_name, date_trunc('hour', event_time) AS hour_start
  FROM {q.dedup('gateway_usage', 'request_id', f'event_time <= {q.AS_OF}')}
  WHERE endpoint_name IS NOT NULL
  GROUP BY 1, 2
  HAVING AVG(latency_ms) >= 1000 OR quantile_cont(latency_ms, 0.95) >= 2000 OR 100.0 * {q.errors()} / COUNT(*) >= 5),
i AS (
  SELECT *, epoch(hour_start) // 3600 - row_number() OVER (PARTITION BY endpoint_name ORDER BY hour_start) AS island FROM h)
SELECT endpoint_name, MIN(hour_start) AS episode_start, MAX(hour_start) + INTERVAL 1 HOUR AS episode_end,
       COUNT(*) AS bucket_count, COUNT(*) * 60 AS duration_minutes
FROM i GROUP BY endpoint_name, island
"""

UPTIME_SQL = f"""
WITH h AS (
  SELECT endpoint_name, (epoch_us(event_time) - epoch_us({q.ago('30 days')})) // 3600000000 AS b,
         COUNT(*) AS n, {q.errors()} AS e
  FROM {q.dedup('gateway_usage', 'request_id', f"event_time >= {q.ago('30 days')} AND event_time < {q.AS_OF}")}
  WHERE endpoint_name IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, b - row_number() OVER (PARTITION BY endpoint_name ORDER BY b) AS island FROM h WHERE e * 2 >= n),
agg AS (SELECT endpoint_name, COUNT(*) AS down_hours, COUNT(DISTINCT island) AS incidents FROM d GROUP BY 1)
SELECT e.endpoint_name, CAST(COALESCE(down_hours, 0) AS BIGINT) AS down_hours,
       CAST(COALESCE(down_hours, 0) * 60 AS BIGINT) AS downtime_minutes,
       100.0 * (720 - COALESCE(down_hours, 0)) / 720.0 AS uptime_pct,
       CAST(COALESCE(incidents, 0) AS BIGINT) AS incidents, 100.0 * (720 - COALESCE(down_hours, 0)) / 720.0 >= 99.9 AS meets_target
FROM (SELECT DISTINCT endpoint_name FROM h) e LEFT JOIN agg USING (endpoint_name)
"""


# --------------------------------------------------------- approximations


def approx_latency_percentiles(gateway: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p95/p99 latency per endpoint from a mergeable sketch.

    ``percentile_approx`` returns an actual latency whose rank is within
    n / accuracy of the exact rank, in a fixed-size buffer per group, so a
    hot endpoint-day costs no more memory than a quiet one.
    """
    return (
        gateway.dropDuplicates(list(GATEWAY_COPIES))
        .groupBy(F.to_date("event_time").alias("event_date"), "endpoint_name")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count("latency_ms").alias("_n"),
            F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        )
        .filter(F.col("_n") > 0)
        .select(
            "event_date",
            "endpoint_name",
            "request_count",
            F.col("_p")[0].alias("p50_latency_ms"),
            F.col("_p")[1].alias("p95_latency_ms"),
            F.col("_p")[2].alias("p99_latency_ms"),
        )
    )


def approx_distinct_requesters(gateway: DataFrame) -> DataFrame:
    """Daily distinct requesters per endpoint.

    The count is exact, which is well within the 5% that its readers allow.
    Copies of a request have to be dropped anyway to count requests; grouping
    what is left by requester first makes both counts plain sums over partial
    aggregates, whatever the size of a group.
    """
    keys = ["event_date", "endpoint_name"]
    requests = gateway.select(F.to_date("event_time").alias("event_date"), "endpoint_name", "request_id", "requester")
    per_requester = (
        requests.dropDuplicates(["request_id", "event_date", "endpoint_name", "requester"])
        .groupBy(*keys, "requester")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return per_requester.groupBy(*keys).agg(F.sum("requests").alias("request_count"), F.count("requester").alias("distinct_requesters"))

ENDPOINT_CONCURRENCY_SQL = """
WITH r AS (SELECT endpoint_name, epoch_us(event_time) AS s, epoch_us(event_time) + latency_ms * 1000 AS e
           FROM (SELECT * FROM gateway_usage QUALIFY row_number() OVER (PARTITION BY request_id) = 1) WHERE latency_ms > 0),
d AS (SELECT endpoint_name, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
      FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM r)),
t AS (SELECT endpoint_name, day, moment, SUM(step) AS step
      FROM (SELECT endpoint_name, day, s AS moment, 1 AS step FROM d UNION ALL SELECT endpoint_name, day, e, -1 FROM d) GROUP BY ALL),
c AS (SELECT *, SUM(step) OVER (PARTITION BY endpoint_name, day ORDER BY moment) AS running FROM t),
m AS (SELECT endpoint_name, day, SUM(e - s) / 86400000000 AS mean_concurrency FROM d GROUP BY ALL),
p AS (SELECT endpoint_name, day, CAST(running AS BIGINT) AS running, moment FROM c QUALIFY row_number() OVER (PARTITION BY endpoint_name, day ORDER BY running DESC, moment) = 1)
SELECT CAST(to_timestamp(p.day * 86400) AS DATE) AS event_date, p.endpoint_name, running AS peak_concurrency, make_timestamptz(moment) AS peak_time, mean_concurrency
FROM p JOIN m ON p.day = m.day AND p.endpoint_name IS NOT DISTINCT FROM m.endpoint_name
"""
