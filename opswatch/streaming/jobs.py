"""The frequent monitors as Structured Streaming queries.

A monitor that re-reads a look-back window on a timer is a sliding window
over an event-time stream.  Each query here reads its table as a file stream
with the declared schema, hands every micro-batch to a table through
``foreachBatch``, and checkpoints its offsets, so a restart resumes where the
last committed batch ended.

Windows are stored when they are complete: once events 6 hours after their end
have come, which is as late as rows usually arrive.  Later events correct the
windows they belong to (see :class:`~opswatch.streaming.blocks.BlockTable`).

``run_*`` functions process what is available and stop
(``trigger(availableNow=True)``).  By default they take the input as ended and
close all windows; a scheduler that runs them again and again passes
``ended=False``.  ``read_*`` functions return the current result table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opswatch.functions.common import beyond, deviation_pct, is_error, ratio, rounded_ratio, z_score
from opswatch.operators import security as sec
from opswatch.operators.performance import sla_status
from opswatch.settings import ANOMALY, SECURITY, SLA
from opswatch.sources.schemas import SOURCES
from opswatch.streaming.blocks import BlockTable
from opswatch.streaming.sinks import append_new
from opswatch.streaming.sources import stream_table

LATE = timedelta(hours=6)
HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)


def run_to_end(stream: DataFrame, checkpoint: str, on_batch) -> None:
    """Process everything available, commit, and stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(on_batch).start().awaitTermination()


def fill(table: BlockTable, spark: SparkSession, root: str, source: str, checkpoint: str, ended: bool) -> None:
    """Feed a source table to a block table."""
    run_to_end(stream_table(spark, root, source), checkpoint, table.absorb)
    if ended:
        table.close(spark)


def columns(source: str, *names: str) -> T.StructType:
    return T.StructType([SOURCES[source][name] for name in names])


REQUESTS = columns("gateway_usage", "request_id", "event_time", "endpoint_name", "destination_name", "latency_ms", "status_code")
EVENTS = columns("audit_log", "event_id", "event_time", "user_identity", "source_ip_address", "service_name", "action_name", "response")


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


# -------------------------------------------------------------- SLA stream

SLA_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("endpoint_name", T.StringType()),
        T.StructField("destination_name", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("avg_latency_ms", T.DoubleType()),
        T.StructField("p95_latency_ms", T.DoubleType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate_pct", T.DoubleType()),
        T.StructField("sla_status", T.StringType()),
    ]
)


def sla_windows(requests: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Per window, endpoint and model: latency, errors and SLA status."""
    agg = (
        requests.dropDuplicates(["request_id"])
        .groupBy(F.window("event_time", size, slide), "endpoint_name", "destination_name")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.percentile("latency_ms", 0.95).alias("p95_latency_ms"),
            F.count_if(is_error()).alias("error_count"),
        )
    )
    return agg.select(
        *_window_cols(),
        "endpoint_name",
        "destination_name",
        "request_count",
        "avg_latency_ms",
        "p95_latency_ms",
        "error_count",
        rounded_ratio(F.col("error_count"), F.col("request_count"), 100, 2).alias("error_rate_pct"),
        sla_status(ratio(F.col("error_count"), F.col("request_count"), 100.0), F.col("avg_latency_ms"), SLA).alias("sla_status"),
    )


def sla_table(out: str) -> BlockTable:
    return BlockTable(out, REQUESTS, SLA_SCHEMA, sla_windows, time="event_time", start="window_start", end=F.col("window_end"), reach=HOUR, late=LATE)


def run_stream_sla(spark: SparkSession, root: str, out: str, checkpoint: str, ended: bool = True) -> None:
    fill(sla_table(out), spark, root, "gateway_usage", checkpoint, ended)


# ------------------------------------------------- bursts and spikes
#
# Counts, first and last times compose across time buckets, so each event is
# counted in one bucket and the sliding windows [s, s + w) are summed from the
# w / slide buckets they cover.  One streaming query serves all burst kinds.

GROUP_COLS = ("email", "source_ip_address", "action_name", "service_name")
TEXT, COUNT, TIME = T.StringType(), T.LongType(), T.TimestampType()
BURST_SCHEMA = T.StructType().add("alert_type", TEXT).add("window_start", TIME).add("window_end", TIME)
for _name in GROUP_COLS:
    BURST_SCHEMA.add(_name, TEXT)
BURST_SCHEMA.add("event_count", COUNT).add("first_seen", TIME).add("last_seen", TIME)
SPIKE_SCHEMA = T.StructType().add("anomaly_type", TEXT).add("window_start", TIME).add("window_end", TIME).add("resource_name", TEXT).add("event_count", COUNT).add("value", T.DoubleType())

# Per burst kind: window length in minutes, the events it counts, its grouping columns and minimum count.
BURSTS = {
    "failed_logins": (30, sec.is_failed_login, ("email", "source_ip_address"), SECURITY.failed_login_min),
    "token_burst": (60, sec.is_token_creation, ("email",), SECURITY.token_burst_min),
    "high_volume": (30, None, ("email", "action_name", "service_name"), SECURITY.high_volume_min),
}
BURST_SLIDE = 5
SPIKE_SLIDE = 10


def audit_events(audit: DataFrame) -> DataFrame:
    return audit.dropDuplicates(["event_id"]).withColumn("email", sec.email())


def _tag(kind: str, keep, keys) -> Column:
    fields = [F.lit(kind).alias("alert_type")] + [
        (F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in GROUP_COLS
    ]
    tag = F.struct(*fields)
    return tag if keep is None else F.when(keep(), tag)


def _buckets(tagged: DataFrame, minutes: int, errors: Column | None = None) -> DataFrame:
    """Per tumbling bucket and tag (the struct ``t``): events, errors, first and last time."""
    flat = tagged.select("event_time", "t.*", (errors if errors is not None else F.lit(False)).alias("_err"))
    agg = flat.groupBy(F.window("event_time", f"{minutes} minutes"), "alert_type", *GROUP_COLS).agg(
        F.count(F.lit(1)).alias("event_count"),
        (F.count_if(F.col("_err")) if errors is not None else F.lit(None).cast("long")).alias("error_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return agg.select(
        "alert_type", F.col("window.start").alias("bucket_start"), *GROUP_COLS, "event_count", "error_count", "first_seen", "last_seen"
    )


def burst_buckets(audit: DataFrame) -> DataFrame:
    """Five-minute buckets of every burst kind, from one pass over the events."""
    kinds = F.array_compact(F.array(*[_tag(kind, keep, keys) for kind, (_, keep, keys, _) in BURSTS.items()]))
    tagged = audit_events(audit).select("event_time", F.explode(kinds).alias("t"))
    return _buckets(tagged, BURST_SLIDE)


def slide(buckets: DataFrame, windows: dict[str, int], minutes: int) -> DataFrame:
    """Sliding windows [s, s + w) on ``minutes`` boundaries from the buckets
    they cover: a bucket b lies in the w / minutes windows starting in
    (b - w, b]."""
    span = F.element_at(F.create_map(*[x for k, w in windows.items() for x in (F.lit(k), F.lit(w // minutes))]), F.col("alert_type"))
    per_window = buckets.withColumn("_k", F.explode(F.sequence(F.lit(0), span - 1))).withColumn(
        "window_start", F.col("bucket_start") - F.make_dt_interval(mins=F.col("_k") * minutes)
    )
    length = F.element_at(F.create_map(*[x for k, w in windows.items() for x in (F.lit(k), F.lit(w))]), F.col("alert_type"))
    return (
        per_window.groupBy("alert_type", "window_start", *GROUP_COLS)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("error_count").alias("error_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=length))
    )


def security_bursts(buckets: DataFrame) -> DataFrame:
    """Burst windows at or above each kind's minimum count."""
    windows = slide(buckets, {k: v[0] for k, v in BURSTS.items()}, BURST_SLIDE)
    minimum = F.element_at(F.create_map(*[x for k, v in BURSTS.items() for x in (F.lit(k), F.lit(v[3]))]), F.col("alert_type"))
    return windows.filter(F.col("event_count") >= minimum).select(
        "alert_type", "window_start", "window_end", *GROUP_COLS, "event_count", "first_seen", "last_seen"
    )


def burst_table(out: str) -> BlockTable:
    compute = lambda events: security_bursts(burst_buckets(events))
    return BlockTable(out, EVENTS, BURST_SCHEMA, compute, time="event_time", start="window_start", end=F.col("window_end"), reach=HOUR, late=LATE)


def run_stream_security_bursts(spark: SparkSession, root: str, out: str, checkpoint: str, ended: bool = True) -> None:
    fill(burst_table(out), spark, root, "audit_log", checkpoint, ended)


def error_buckets(gateway: DataFrame) -> DataFrame:
    requests = (
        gateway.dropDuplicates(["request_id"])
        .withColumn("t", F.struct(F.lit("error_spike").alias("alert_type"), F.col("endpoint_name").alias("email"),
                                  *[F.lit(None).cast("string").alias(k) for k in GROUP_COLS[1:]]))
    )
    return _buckets(requests, SPIKE_SLIDE, is_error())


def volume_buckets(audit: DataFrame) -> DataFrame:
    events = audit_events(audit).withColumn(
        "t", F.struct(F.lit("audit_volume").alias("alert_type"), "email", F.lit(None).cast("string").alias("source_ip_address"),
                      "action_name", F.lit(None).cast("string").alias("service_name"))
    )
    return _buckets(events, SPIKE_SLIDE)


def error_spikes(gateway: DataFrame) -> DataFrame:
    """Hourly windows in which more than 5 % of an endpoint's requests failed."""
    return slide(error_buckets(gateway), {"error_spike": 60}, SPIKE_SLIDE).filter(
        ratio(F.col("error_count"), F.col("event_count"), 100.0) > ANOMALY.error_spike_pct
    ).select(
        F.lit("error_spike").alias("anomaly_type"), "window_start", "window_end", F.col("email").alias("resource_name"), "event_count",
        rounded_ratio(F.col("error_count"), F.col("event_count"), 100, 2).alias("value"),
    )


def volume_spikes(audit: DataFrame) -> DataFrame:
    """Half-hour windows in which a user repeated an action very often."""
    return slide(volume_buckets(audit), {"audit_volume": 30}, SPIKE_SLIDE).filter(F.col("event_count") >= ANOMALY.audit_volume_min).select(
        F.lit("audit_volume").alias("anomaly_type"), "window_start", "window_end",
        F.concat_ws(":", F.coalesce("email", F.lit("")), F.coalesce("action_name", F.lit(""))).alias("resource_name"),
        "event_count", F.col("event_count").cast("double").alias("value"),
    )


def spike_tables(out: str) -> tuple[BlockTable, BlockTable]:
    """The tables of error spikes and of volume spikes."""
    windows = {"time": "event_time", "start": "window_start", "end": F.col("window_end"), "late": LATE}
    return (
        BlockTable(f"{out}/errors", REQUESTS, SPIKE_SCHEMA, error_spikes, reach=HOUR, **windows),
        BlockTable(f"{out}/volume", EVENTS, SPIKE_SCHEMA, volume_spikes, reach=HALF_HOUR, **windows),
    )


def run_stream_spikes(spark: SparkSession, root: str, out: str, checkpoint: str, ended: bool = True) -> None:
    errors, volume = spike_tables(out)
    fill(errors, spark, root, "gateway_usage", f"{checkpoint}/errors", ended)
    fill(volume, spark, root, "audit_log", f"{checkpoint}/volume", ended)


def read_spikes(spark: SparkSession, out: str) -> DataFrame:
    errors, volume = spike_tables(out)
    return errors.read(spark).unionByName(volume.read(spark))


# ------------------------------------------------------- latency anomalies

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("endpoint_name", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("mean_latency_ms", T.DoubleType()),
    ]
)


def hourly_means(gateway: DataFrame) -> DataFrame:
    return (
        gateway.filter(F.col("endpoint_name").isNotNull())
        .dropDuplicates(["request_id"])
        .groupBy(F.window("event_time", "1 hour"), "endpoint_name")
        .agg(F.count(F.lit(1)).alias("request_count"), F.avg("latency_ms").alias("mean_latency_ms"))
        .select("endpoint_name", F.col("window.start").alias("hour_start"), "request_count", "mean_latency_ms")
    )


def score_hours(hourly: DataFrame, hours: int = 48, min_n: int = ANOMALY.min_hourly_requests, min_baseline: int = 2) -> DataFrame:
    """Every qualifying hour scored against the qualifying hours of the
    previous ``hours`` hours of its endpoint (a range window over hour
    numbers, so missing hours are simply absent)."""
    q = hourly.filter((F.col("request_count") >= min_n) & F.col("mean_latency_ms").isNotNull()).withColumn(
        "_h", F.floor(F.unix_seconds("hour_start") / F.lit(3600))
    )
    w = Window.partitionBy("endpoint_name").orderBy("_h").rangeBetween(-hours, -1)
    scored = (
        q.withColumn("baseline_value", F.avg("mean_latency_ms").over(w))
        .withColumn("_std", F.stddev_samp("mean_latency_ms").over(w))
        .withColumn("_n", F.count("mean_latency_ms").over(w))
        .withColumn("z_score", z_score(F.col("mean_latency_ms"), F.col("baseline_value"), F.col("_std")))
    )
    flagged = (F.col("_n") >= min_baseline) & F.coalesce(F.col("_std") > 0, F.lit(False)) & F.coalesce(beyond(F.col("z_score"), ANOMALY.z), F.lit(False))
    return scored.select(
        "endpoint_name",
        "hour_start",
        F.col("mean_latency_ms").alias("metric_value"),
        "baseline_value",
        "z_score",
        deviation_pct(F.col("mean_latency_ms"), F.col("baseline_value")).alias("deviation_pct"),
        F.when(beyond(F.col("z_score"), ANOMALY.high_z), "HIGH").otherwise("MEDIUM").alias("severity"),
        flagged.alias("is_anomaly"),
    )


def hourly_table(out: str) -> BlockTable:
    """The hourly means of closed hours."""
    ends = F.col("hour_start") + F.lit(HOUR)
    return BlockTable(out, REQUESTS, HOURLY_SCHEMA, hourly_means, time="event_time", start="hour_start", end=ends, late=LATE)


def run_stream_latency_anomalies(spark: SparkSession, root: str, out: str, checkpoint: str, ended: bool = True) -> None:
    fill(hourly_table(out), spark, root, "gateway_usage", checkpoint, ended)


def read_latency_anomalies(spark: SparkSession, out: str) -> DataFrame:
    """Closed hours far from the closed hours before them.

    There is one mean per endpoint and hour, so scores are computed when read;
    a correction of one hour then changes those that it is a baseline for.
    """
    return score_hours(hourly_table(out).read(spark)).filter("is_anomaly").drop("is_anomaly")


# ---------------------------------------------------------- daily usage

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("usage_date", T.DateType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("daily_units", T.DecimalType(28, 6)),
        T.StructField("record_count", T.LongType()),
    ]
)


def daily_usage_totals(billing: DataFrame) -> DataFrame:
    """Units and records per day and SKU."""
    return (
        billing.dropDuplicates(["record_id"])
        .groupBy("usage_date", "sku_name")
        .agg(F.sum("usage_quantity").cast("decimal(28,6)").alias("daily_units"), F.count(F.lit(1)).alias("record_count"))
    )


def daily_table(out: str) -> BlockTable:
    """Daily totals; a day is replaced when records or corrections of it arrive, however late."""
    records = columns("billing_usage", "record_id", "usage_date", "sku_name", "usage_quantity")
    return BlockTable(out, records, DAILY_SCHEMA, daily_usage_totals, time="usage_date", start="usage_date", hours=24)


def run_stream_daily_usage(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    fill(daily_table(out), spark, root, "billing_usage", checkpoint, ended=True)


# ----------------------------------------------------------- audit watch


def watched_events(audit: DataFrame) -> DataFrame:
    """Permission changes and sensitive actions, each event once."""
    category = F.when(sec.is_permission_change(), "permission_change").when(sec.is_sensitive(), "sensitive_action")
    return (
        audit.filter(category.isNotNull())
        .dropDuplicates(["event_id"])
        .select(
            "event_id",
            category.alias("category"),
            "event_time",
            sec.email().alias("email"),
            "source_ip_address",
            "service_name",
            "action_name",
            F.col("response.status_code").alias("status_code"),
            "request_params",
        )
    )


WATCH_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("email", T.StringType()),
        T.StructField("source_ip_address", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("action_name", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        SOURCES["audit_log"]["request_params"],
    ]
)
WATCH_STORED = T.StructType(WATCH_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def run_stream_audit_watch(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    """Append each watched event when it arrives, however late, unless its day already has it."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        append_new(watched_events(batch).withColumn("event_date", F.to_date("event_time")), out, "event_id", "event_date", WATCH_STORED)

    run_to_end(stream_table(spark, root, "audit_log"), checkpoint, on_batch)


def read_audit_watch(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(WATCH_STORED).parquet(out).select(*WATCH_SCHEMA.fieldNames())


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the final tables over whole source tables; tests
# compare the streams with them.

_REQ = "(SELECT * FROM gateway_usage QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"
_AUD = "(SELECT *, user_identity.email AS email FROM audit_log QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"


def _windows(source: str, size_s: int, slide_s: int) -> str:
    """Each row once per sliding window [s, s + size) holding it, s on slide boundaries."""
    n = size_s // slide_s
    return (
        f"(SELECT x.*, to_timestamp((epoch_us(event_time) // {slide_s * 1_000_000} - k) * {slide_s}) AS window_start,"
        f" to_timestamp((epoch_us(event_time) // {slide_s * 1_000_000} - k) * {slide_s} + {size_s}) AS window_end"
        f" FROM {source} x, range(0, {n}) t(k))"
    )


STREAM_SLA_SQL = f"""
SELECT window_start, window_end, endpoint_name, destination_name, COUNT(*) AS request_count,
       AVG(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       COUNT(*) FILTER (WHERE status_code >= 400) AS error_count,
       CAST((2 * 10000 * COUNT(*) FILTER (WHERE status_code >= 400) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS error_rate_pct,
       CASE WHEN 100.0 * COUNT(*) FILTER (WHERE status_code >= 400) / COUNT(*) > 5 THEN 'CRITICAL'
            WHEN AVG(latency_ms) > 1000 THEN 'WARNING' ELSE 'HEALTHY' END AS sla_status
FROM {_windows(_REQ, 3600, 900)} GROUP BY 1, 2, 3, 4
"""

_LOGIN = "action_name IN ('login', 'tokenLogin', 'aadTokenLogin') AND response.status_code >= 400"
_TOKEN = "service_name = 'tokens' AND action_name IN ('createToken', 'generateToken', 'create')"

STREAM_SECURITY_BURSTS_SQL = f"""
SELECT 'failed_logins' AS alert_type, window_start, window_end, email, source_ip_address, NULL::VARCHAR AS action_name,
       NULL::VARCHAR AS service_name, COUNT(*) AS event_count, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM {_windows(f"(SELECT * FROM {_AUD} WHERE {_LOGIN})", 1800, 300)} GROUP BY 2, 3, 4, 5 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'token_burst', window_start, window_end, email, NULL, NULL, NULL, COUNT(*), MIN(event_time), MAX(event_time)
FROM {_windows(f"(SELECT * FROM {_AUD} WHERE {_TOKEN})", 3600, 300)} GROUP BY 2, 3, 4 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'high_volume', window_start, window_end, email, NULL, action_name, service_name, COUNT(*), MIN(event_time), MAX(event_time)
FROM {_windows(_AUD, 1800, 300)} GROUP BY 2, 3, 4, 6, 7 HAVING COUNT(*) >= 50
"""

STREAM_SPIKES_SQL = f"""
SELECT 'error_spike' AS anomaly_type, window_start, window_end, endpoint_name AS resource_name, COUNT(*) AS event_count,
       CAST((2 * 10000 * COUNT(*) FILTER (WHERE status_code >= 400) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS value
FROM {_windows(_REQ, 3600, 600)} GROUP BY 2, 3, 4 HAVING 100.0 * COUNT(*) FILTER (WHERE status_code >= 400) / COUNT(*) > 5
UNION ALL
SELECT 'audit_volume', window_start, window_end, COALESCE(email, '') || ':' || COALESCE(action_name, ''), COUNT(*),
       CAST(COUNT(*) AS DOUBLE)
FROM {_windows(_AUD, 1800, 600)} GROUP BY 2, 3, email, action_name HAVING COUNT(*) >= 100
"""

STREAM_LATENCY_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT endpoint_name, date_trunc('hour', event_time) AS hour_start, epoch(date_trunc('hour', event_time)) // 3600 AS hn,
         AVG(latency_ms) AS v
  FROM {_REQ} WHERE endpoint_name IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 5 AND AVG(latency_ms) IS NOT NULL),
s AS (
  SELECT a.endpoint_name, a.hour_start, a.v, AVG(b.v) AS mean, stddev_samp(b.v) AS sd, COUNT(b.v) AS n
  FROM h a JOIN h b ON a.endpoint_name = b.endpoint_name AND b.hn BETWEEN a.hn - 48 AND a.hn - 1
  GROUP BY 1, 2, 3)
SELECT endpoint_name, hour_start, v AS metric_value, mean AS baseline_value, (v - mean) / sd AS z_score,
       100.0 * (v - mean) / NULLIF(mean, 0) AS deviation_pct,
       CASE WHEN abs((v - mean) / sd) > 3 + 1e-9 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM s WHERE n >= 2 AND sd > 0 AND abs((v - mean) / sd) > 2 + 1e-9
"""

STREAM_DAILY_USAGE_SQL = """
SELECT usage_date, sku_name, CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS daily_units, COUNT(*) AS record_count
FROM (SELECT * FROM billing_usage QUALIFY row_number() OVER (PARTITION BY record_id) = 1) GROUP BY 1, 2
"""

STREAM_AUDIT_WATCH_SQL = f"""
SELECT event_id,
       CASE WHEN action_name IN ('updatePermissions', 'changePermissions', 'grantPermission', 'revokePermission',
                                 'updateSharePermissions') THEN 'permission_change' ELSE 'sensitive_action' END AS category,
       event_time, email, source_ip_address, service_name, action_name, response.status_code AS status_code, request_params
FROM {_AUD}
WHERE action_name IN ('updatePermissions', 'changePermissions', 'grantPermission', 'revokePermission', 'updateSharePermissions',
                      'deleteCluster', 'deletePipeline', 'deleteEndpoint', 'deleteWarehouse', 'dropTable', 'dropSchema', 'dropCatalog')
   OR (action_name IN ('putSecret', 'deleteSecret') AND service_name = 'secrets')
"""
