"""From single findings to what happened: incidents, causes, and what holds now.

Monitors look back further than they wait between runs, so they store one
problem many times.  These reports merge such findings, say what drives an
error spike, and leave out what a later run no longer found.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import is_error, rank_of, rounded_ratio, ts_lit
from opswatch.functions.windows import anchored
from opswatch.settings import ANOMALY, DEFAULT_AS_OF, GATEWAY_COPIES, AnomalyRules

HOUR = timedelta(hours=1)
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def alert_incidents(security_results: DataFrame, anomaly_results: DataFrame, as_of: datetime = DEFAULT_AS_OF, gap: timedelta = HOUR) -> DataFrame:
    """Findings of one kind and resource merged into incidents: a pause above ``gap`` starts a new one.

    Rows of a run are merged first, so the window sees one row per run and
    finding, however often it was stored.
    """
    findings = security_results.select(F.lit("security").alias("monitor"), F.col("alert_type").alias("finding_type"), F.col("user_name").alias("resource_name"), "run_timestamp", "severity").unionByName(
        anomaly_results.select(F.lit("anomalies").alias("monitor"), F.col("anomaly_type").alias("finding_type"), "resource_name", "run_timestamp", "severity")
    )
    keys = ["monitor", "finding_type", "resource_name"]
    runs = findings.filter(F.col("run_timestamp") <= ts_lit(as_of)).groupBy(*keys, "run_timestamp").agg(F.max(rank_of("severity", SEVERITIES, default=0)).alias("rank"))
    in_order = Window.partitionBy(*keys).orderBy("run_timestamp")
    pause = F.unix_micros("run_timestamp") - F.lag(F.unix_micros("run_timestamp")).over(in_order)
    begins = F.when(pause <= int(gap.total_seconds() * 1_000_000), 0).otherwise(1)
    return (
        runs.withColumn("begins", begins)
        .withColumn("incident", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "incident")
        .agg(F.min("run_timestamp").alias("started_at"), F.max("run_timestamp").alias("last_seen"), F.count(F.lit(1)).alias("run_count"), F.max("rank").alias("rank"))
        .select(
            *keys,
            "started_at",
            "last_seen",
            "run_count",
            F.get(F.array(F.lit(None).cast("string"), *map(F.lit, SEVERITIES)), F.col("rank")).alias("max_severity"),
            (F.col("last_seen") >= ts_lit(as_of) - F.lit(gap)).alias("active"),
        )
    )


def error_root_causes(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: AnomalyRules = ANOMALY) -> DataFrame:
    """What adds most errors to each endpoint with an error spike in the last hour.

    Each model, workspace and requester is compared with the errors that its
    requests would have had at the endpoint's rate of the day before.  Requests
    are counted once for all three dimensions together; those counts are then
    spread over the dimensions.
    """
    recent = F.col("event_time") >= ts_lit(as_of) - F.lit(HOUR)
    counts = (
        anchored(gateway, "event_time", as_of, timedelta(hours=24), copies_of=[*GATEWAY_COPIES, "requester"])
        .groupBy("endpoint_name", "destination_name", "workspace_id", "requester")
        .agg(
            F.count_if(recent).alias("requests"),
            F.count_if(recent & is_error()).alias("errors"),
            F.count_if(~recent).alias("requests_before"),
            F.count_if(~recent & is_error()).alias("errors_before"),
        )
    )
    spikes = (
        counts.groupBy(F.col("endpoint_name").alias("endpoint"))
        .agg(*[F.sum(c).alias(c) for c in ("requests", "errors", "requests_before", "errors_before")])
        .filter(F.col("errors") * 100 > F.col("requests") * rules.error_spike_pct)
        .select("endpoint", F.greatest("requests_before", F.lit(1)).alias("requests_before"), "errors_before")
    )
    dimensions = {"model": F.col("destination_name"), "workspace": F.col("workspace_id").cast("string"), "requester": F.col("requester")}
    spread = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in dimensions.items()]))
    by_value = (
        counts.filter("requests > 0")
        .select("endpoint_name", spread.alias("at"), "requests", "errors")
        .groupBy("endpoint_name", "at.dimension", "at.value")
        .agg(F.sum("requests").alias("request_count"), F.sum("errors").alias("error_count"))
    )
    excess = F.col("error_count") * F.col("requests_before") - F.col("request_count") * F.col("errors_before")
    worst = Window.partitionBy("endpoint_name", "dimension").orderBy(F.desc("excess_errors"))
    return (
        by_value.join(spikes, F.col("endpoint_name").eqNullSafe(F.col("endpoint")))
        .withColumn("excess_errors", rounded_ratio(excess, F.col("requests_before")))
        .select("endpoint_name", "dimension", "value", "request_count", "error_count", "excess_errors", F.rank().over(worst).cast("long").alias("cause_rank"))
    )


# Where each monitor's findings lie: result table, resource, status (if any) and detail.
FINDINGS = {
    "cost": ("cost_results", "agent_name", None, "summary"),
    "performance": ("performance_results", "endpoint_name", "sla_status", "summary"),
    "quality": ("quality_results", "endpoint_name", None, "summary"),
    "queries": ("query_optimization_results", "query_id", "priority", "optimization_suggestion"),
    "security": ("security_results", "user_name", "severity", "description"),
    "anomalies": ("anomaly_results", "resource_name", "severity", "description"),
}


def current_findings(run_log: DataFrame, results: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The findings of each monitor's latest logged run; one empty row if that run found nothing.

    ``results`` holds the result tables by name.
    """
    latest = run_log.filter((F.col("run_timestamp") <= ts_lit(as_of)) & F.col("monitor").isin(*FINDINGS)).groupBy("monitor").agg(F.max("run_timestamp").alias("run_timestamp"))

    def rows(monitor: str) -> DataFrame:
        table, resource, status, detail = FINDINGS[monitor]
        return results[table].select(
            F.lit(monitor).alias("monitor"),
            "run_timestamp",
            F.lit(True).alias("stored"),
            F.col(resource).alias("resource_name"),
            (F.col(status) if status else F.lit(None).cast("string")).alias("status"),
            F.col(detail).alias("detail"),
        )

    everything = reduce(DataFrame.unionByName, map(rows, FINDINGS))
    return latest.join(everything, ["monitor", "run_timestamp"], "left").select(
        "monitor", "run_timestamp", F.col("stored").isNotNull().alias("found"), "resource_name", "status", "detail"
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the default as_of; tests compare the reports with them.

ALERT_INCIDENTS_SQL = f"""
WITH f AS (
  SELECT 'security' AS monitor, alert_type AS finding_type, user_name AS resource_name, run_timestamp, severity FROM security_results
  UNION ALL SELECT 'anomalies', anomaly_type, resource_name, run_timestamp, severity FROM anomaly_results),
r AS (SELECT monitor, finding_type, resource_name, run_timestamp,
             MAX(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity)) AS sev
      FROM f WHERE run_timestamp <= {q.AS_OF} GROUP BY ALL),
g AS (SELECT *, CASE WHEN run_timestamp - lag(run_timestamp) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins FROM r
      WINDOW w AS (PARTITION BY monitor, finding_type, resource_name ORDER BY run_timestamp)),
i AS (SELECT *, SUM(begins) OVER (PARTITION BY monitor, finding_type, resource_name ORDER BY run_timestamp) AS incident FROM g)
SELECT monitor, finding_type, resource_name, MIN(run_timestamp) AS started_at, MAX(run_timestamp) AS last_seen, COUNT(*) AS run_count,
       ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][MAX(sev)] AS max_severity, MAX(run_timestamp) >= {q.ago('1 hour')} AS active
FROM i GROUP BY monitor, finding_type, resource_name, incident
"""

ERROR_ROOT_CAUSES_SQL = f"""
WITH r AS (SELECT *, event_time >= {q.ago('1 hour')} AS recent, coalesce(status_code >= 400, FALSE) AS failed
           FROM {q.dedup('gateway_usage', 'request_id', q.last('event_time', '24 hours'))}),
e AS (SELECT endpoint_name, COUNT(*) FILTER (NOT recent) AS n, COUNT(*) FILTER (NOT recent AND failed) AS bad FROM r GROUP BY 1
      HAVING COUNT(*) FILTER (recent AND failed) * 100 > 5 * COUNT(*) FILTER (recent)),
d AS (SELECT endpoint_name, 'model' AS dimension, destination_name AS value, failed FROM r WHERE recent
      UNION ALL SELECT endpoint_name, 'workspace', CAST(workspace_id AS VARCHAR), failed FROM r WHERE recent
      UNION ALL SELECT endpoint_name, 'requester', requester, failed FROM r WHERE recent),
c AS (SELECT endpoint_name, dimension, value, COUNT(*) AS request_count, COUNT(*) FILTER (failed) AS error_count FROM d GROUP BY ALL),
x AS (SELECT c.*, CAST(round(CAST((error_count * greatest(n, 1) - request_count * bad) AS DECIMAL(28, 10)) / greatest(n, 1), 2) AS DOUBLE) AS excess_errors
      FROM c JOIN e ON c.endpoint_name IS NOT DISTINCT FROM e.endpoint_name)
SELECT *, rank() OVER (PARTITION BY endpoint_name, dimension ORDER BY excess_errors DESC) AS cause_rank FROM x
"""

CURRENT_FINDINGS_SQL = f"""
WITH l AS (SELECT monitor, MAX(run_timestamp) AS run_timestamp FROM monitor_run_log
           WHERE run_timestamp <= {q.AS_OF} AND monitor IN {tuple(FINDINGS)} GROUP BY 1),
f AS ({" UNION ALL ".join(f"SELECT '{m}' AS monitor, run_timestamp, TRUE AS stored, {r} AS resource_name, {s or 'NULL'} AS status, {d} AS detail FROM {t}" for m, (t, r, s, d) in FINDINGS.items())})
SELECT l.monitor, l.run_timestamp, stored IS NOT NULL AS found, resource_name, status, detail
FROM l LEFT JOIN f ON l.monitor = f.monitor AND l.run_timestamp = f.run_timestamp
"""
