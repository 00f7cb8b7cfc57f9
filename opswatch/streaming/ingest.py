"""Loading raw telemetry into clean, date-partitioned tables.

Each loader reads its source as a file stream with the declared schema and
handles every micro-batch in ``foreachBatch``:

* rows that break the table's rules go to a quarantine table with a reason,
  written under the batch's epoch, so a replayed batch rewrites its own
  quarantine rows;
* valid rows are de-duplicated on their id inside the batch and against the
  rows already stored for the same dates (only those partitions are read),
  then appended.  A replayed batch
  finds its rows already stored and appends nothing;
* the checkpoint records which input files were committed, so a restart
  resumes after the last committed batch.

Tables whose rows are replaced by later versions (billing restatements,
statement state changes) are :class:`VersionedTable` upserts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opswatch.settings import FINAL_STATES
from opswatch.sources import schemas
from opswatch.streaming.jobs import run_to_end
from opswatch.streaming.sinks import EPOCH, VersionedTable, append_new
from opswatch.streaming.sources import stream_table


def _quarantine(rows: DataFrame, path: str, epoch: int) -> None:
    (
        rows.withColumn(EPOCH, F.lit(int(epoch)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def _loader(spark: SparkSession, clean, reason: Column, key: str, date_col: str, schema: T.StructType, out: str, quarantine: str):
    def on_batch(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("reason", reason).persist()
        try:
            _quarantine(tagged.filter(F.col("reason").isNotNull()), quarantine, epoch)
            valid = clean(tagged.filter(F.col("reason").isNull()).drop("reason")).dropDuplicates([key])
            append_new(valid, out, key, date_col, schema)
        finally:
            tagged.unpersist()

    return on_batch


# ----------------------------------------------------------- model requests

GATEWAY_CLEAN = T.StructType(
    schemas.GATEWAY_USAGE.fields[:2] + [T.StructField("event_date", T.DateType())] + schemas.GATEWAY_USAGE.fields[2:]
)


def gateway_reason() -> Column:
    """Why a request row is invalid, or null when it is valid."""
    tokens = ("input_tokens", "output_tokens", "total_tokens")
    return (
        F.when(F.col("event_time").isNull(), "missing event_time")
        .when(F.col("latency_ms") < 0, "negative latency_ms")
        .when(F.greatest(*[F.col(t) < 0 for t in tokens]), "negative token count")
        .when((F.col("status_code") < 100) | (F.col("status_code") > 599), "status_code outside 100..599")
    )


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("event_time"))


def ingest_gateway_usage(spark: SparkSession, root: str, out: str, quarantine: str, checkpoint: str) -> None:
    on_batch = _loader(spark, with_event_date, gateway_reason(), "request_id", "event_date", GATEWAY_CLEAN, out, quarantine)
    run_to_end(stream_table(spark, root, "gateway_usage"), checkpoint, on_batch)


# ----------------------------------------------------------------- audit

AUDIT_CLEAN = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("workspace_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("source_ip_address", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("action_name", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("request_params", T.MapType(T.StringType(), T.StringType())),
    ]
)


def flatten_audit(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        "event_time",
        F.to_date("event_time").alias("event_date"),
        "workspace_id",
        F.col("user_identity.email").alias("email"),
        "source_ip_address",
        "service_name",
        "action_name",
        F.col("response.status_code").alias("status_code"),
        "request_params",
    )


def ingest_audit_log(spark: SparkSession, root: str, out: str, quarantine: str, checkpoint: str) -> None:
    reason = F.when(F.col("event_time").isNull(), "missing event_time")
    on_batch = _loader(spark, flatten_audit, reason, "event_id", "event_date", AUDIT_CLEAN, out, quarantine)
    run_to_end(stream_table(spark, root, "audit_log"), checkpoint, on_batch)


# --------------------------------------------------------------- billing

BILLING_CLEAN = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("workspace_id", T.LongType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("billing_origin_product", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("usage_quantity", T.DecimalType(18, 6)),
        T.StructField("endpoint_name", T.StringType()),
    ]
)


def billing_table(out: str) -> VersionedTable:
    """Billing records by record id, partitioned by usage date; a record
    that arrives again replaces the stored one."""
    return VersionedTable(out, ["record_id"], BILLING_CLEAN, partition_by=["usage_date"])


def ingest_billing_usage(spark: SparkSession, root: str, out: str, quarantine: str, checkpoint: str) -> None:
    table = billing_table(out)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        tagged = batch.withColumn("reason", F.when(F.col("sku_name").isNull(), "missing sku_name")).persist()
        try:
            _quarantine(tagged.filter(F.col("reason").isNotNull()), quarantine, epoch)
            valid = tagged.filter(F.col("reason").isNull()).dropDuplicates(["record_id"]).withColumn(
                "endpoint_name", F.col("usage_metadata.endpoint_name")
            )
            table.write(valid, epoch)
        finally:
            tagged.unpersist()

    run_to_end(stream_table(spark, root, "billing_usage"), checkpoint, on_batch)


# ------------------------------------------------------- statement states

STATEMENT_STATE = T.StructType(
    [
        T.StructField("statement_id", T.StringType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("executed_by", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("total_duration_ms", T.LongType()),
        T.StructField("read_bytes", T.LongType()),
        T.StructField("spilled_local_bytes", T.LongType()),
        T.StructField("compute_type", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
    ]
)


def is_final() -> Column:
    return F.col("execution_status").isin(*FINAL_STATES)


def statement_table(out: str) -> VersionedTable:
    """Latest state per statement: a final state always wins over RUNNING,
    whatever order the updates arrive in; among final rows the newest wins."""
    return VersionedTable(out, ["statement_id"], STATEMENT_STATE, prefer=[is_final().desc()])


def upsert_query_history(spark: SparkSession, root: str, out: str, checkpoint: str) -> None:
    table = statement_table(out)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.dropDuplicates(["statement_id", "execution_status"]).select(
            "statement_id",
            "execution_status",
            "executed_by",
            "start_time",
            "end_time",
            "total_duration_ms",
            "read_bytes",
            "spilled_local_bytes",
            F.col("compute.type").alias("compute_type"),
            F.col("compute.warehouse_id").alias("warehouse_id"),
        )
        table.write(rows, epoch)

    run_to_end(stream_table(spark, root, "query_history"), checkpoint, on_batch)


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the loaded tables; tests compare the loaders with them.

INGEST_GATEWAY_USAGE_SQL = """
SELECT request_id, event_time, CAST(event_time AS DATE) AS event_date, workspace_id, endpoint_name, destination_name,
       requester, latency_ms, status_code, input_tokens, output_tokens, total_tokens
FROM gateway_usage
WHERE event_time IS NOT NULL AND NOT COALESCE(latency_ms < 0, FALSE)
  AND NOT COALESCE(input_tokens < 0, FALSE) AND NOT COALESCE(output_tokens < 0, FALSE) AND NOT COALESCE(total_tokens < 0, FALSE)
  AND NOT COALESCE(status_code < 100 OR status_code > 599, FALSE)
QUALIFY row_number() OVER (PARTITION BY request_id) = 1
"""

INGEST_AUDIT_LOG_SQL = """
SELECT event_id, event_time, CAST(event_time AS DATE) AS event_date, workspace_id, user_identity.email AS email,
       source_ip_address, service_name, action_name, response.status_code AS status_code, request_params
FROM audit_log WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id) = 1
"""

INGEST_BILLING_USAGE_SQL = """
SELECT record_id, workspace_id, usage_date, sku_name, billing_origin_product, record_type, usage_quantity,
       usage_metadata.endpoint_name AS endpoint_name
FROM billing_usage WHERE sku_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id) = 1
"""

UPSERT_QUERY_HISTORY_SQL = """
SELECT statement_id, execution_status, executed_by, start_time, end_time, total_duration_ms, read_bytes, spilled_local_bytes,
       compute.type AS compute_type, compute.warehouse_id AS warehouse_id
FROM query_history
QUALIFY row_number() OVER (PARTITION BY statement_id
          ORDER BY execution_status IN ('FINISHED', 'FAILED', 'CANCELED') DESC, execution_status) = 1
"""
