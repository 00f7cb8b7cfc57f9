"""Streams against batch: each stream's final table equals the same logic
run on the whole table, also when the input arrives in two parts with a
restart in between, and a rerun over the same input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from opswatch.plans import jobs
from opswatch.sources.tables import Tables
from opswatch.streaming import ingest
from opswatch.streaming import jobs as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def same(a, b):
    ra, rb = rows(a), rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The sf0.01 tables cut in two in stored order, as two arrivals."""
    base = tempfile.mkdtemp(prefix="opswatch-stream-src-")
    first, second = os.path.join(base, "first"), os.path.join(base, "live")
    os.makedirs(second)
    tables = Tables(spark, sf001)
    for name in ("gateway_usage", "audit_log", "billing_usage", "query_history"):
        df = tables[name].coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
        half = df.count() // 2
        df.filter(F.col("_pos") < half).drop("_pos").coalesce(1).write.parquet(os.path.join(first, name))
        df.filter(F.col("_pos") >= half).drop("_pos").coalesce(1).write.parquet(os.path.join(first, name + "_rest"))
    return base


def _arrive(spark, base, name, part):
    """Copy one part of a table into the live source folder the stream watches."""
    src = os.path.join(base, "first", name if part == 0 else name + "_rest")
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(os.path.join(base, "live", f"{name}.parquet"))


def _dirs(prefix):
    d = tempfile.mkdtemp(prefix=f"opswatch-{prefix}-")
    return os.path.join(d, "out"), os.path.join(d, "ck")


def _two_arrivals(spark, split_source, tables, run):
    for name in tables:
        _arrive(spark, split_source, name, 0)
    run()
    for name in tables:
        _arrive(spark, split_source, name, 1)
    run()
    run()


@pytest.fixture(scope="module")
def arrived(spark, split_source):
    """Run every stream over the two arrivals once, then compare in the tests."""
    live = os.path.join(split_source, "live")
    outs = {}
    jobs = {
        "sla": (["gateway_usage"], streams.run_stream_sla),
        "bursts": (["audit_log"], streams.run_stream_security_bursts),
        "spikes": (["gateway_usage", "audit_log"], streams.run_stream_spikes),
        "latency": (["gateway_usage"], streams.run_stream_latency_anomalies),
        "daily": (["billing_usage"], streams.run_stream_daily_usage),
        "watch": (["audit_log"], streams.run_stream_audit_watch),
    }
    for key, (_, run) in jobs.items():
        outs[key] = _dirs(key)
    runners = {
        "gateway": (ingest.ingest_gateway_usage, True),
        "audit": (ingest.ingest_audit_log, True),
        "billing": (ingest.ingest_billing_usage, True),
        "history": (ingest.upsert_query_history, False),
    }
    for key in runners:
        outs[key] = _dirs(key)

    def run_all():
        for key, (_, run) in jobs.items():
            run(spark, live, *outs[key])
        for key, (run, quarantine) in runners.items():
            out, ck = outs[key]
            if quarantine:
                run(spark, live, out, out + "_q", ck)
            else:
                run(spark, live, out, ck)

    _two_arrivals(spark, split_source, ["gateway_usage", "audit_log", "billing_usage", "query_history"], run_all)
    return outs


def test_sla_stream_equals_batch(spark, sf001, arrived):
    out, _ = arrived["sla"]
    same(streams.sla_table(out).read(spark), streams.sla_windows(Tables(spark, sf001).gateway))


def test_security_burst_stream_equals_batch(spark, sf001, arrived):
    out, _ = arrived["bursts"]
    batch = streams.security_bursts(streams.burst_buckets(Tables(spark, sf001).audit))
    same(streams.burst_table(out).read(spark), batch)
    assert_same_rows(streams.burst_table(out).read(spark), sf001, streams.STREAM_SECURITY_BURSTS_SQL)


def test_spike_stream_equals_batch(spark, sf001, arrived):
    out, _ = arrived["spikes"]
    t = Tables(spark, sf001)
    same(streams.read_spikes(spark, out), streams.error_spikes(t.gateway).unionByName(streams.volume_spikes(t.audit)))
    assert_same_rows(streams.read_spikes(spark, out), sf001, streams.STREAM_SPIKES_SQL)


def test_latency_stream_equals_batch(spark, sf001, arrived):
    out, _ = arrived["latency"]
    batch = streams.score_hours(streams.hourly_means(Tables(spark, sf001).gateway)).filter("is_anomaly").drop("is_anomaly")
    same(streams.read_latency_anomalies(spark, out), batch)


def test_daily_usage_stream_equals_batch(spark, sf001, arrived):
    out, _ = arrived["daily"]
    same(streams.daily_table(out).read(spark), streams.daily_usage_totals(Tables(spark, sf001).billing))


def test_audit_watch_emits_each_event_once(spark, sf001, arrived):
    out, _ = arrived["watch"]
    got = streams.read_audit_watch(spark, out)
    assert got.count() == got.select("event_id").distinct().count()
    same(got, streams.watched_events(Tables(spark, sf001).audit))


def test_gateway_ingest_is_clean_and_complete(spark, sf001, arrived):
    out, _ = arrived["gateway"]
    got = spark.read.schema(ingest.GATEWAY_CLEAN).parquet(out).select(*ingest.GATEWAY_CLEAN.fieldNames())
    src = Tables(spark, sf001).gateway
    valid = src.filter(ingest.gateway_reason().isNull()).dropDuplicates(["request_id"])
    same(got, ingest.with_event_date(valid).select(*ingest.GATEWAY_CLEAN.fieldNames()))
    invalid = src.filter(ingest.gateway_reason().isNotNull()).count()
    if invalid:
        quarantined = spark.read.parquet(out + "_q")
        assert quarantined.count() == invalid
        assert quarantined.filter("reason IS NULL").count() == 0


def test_invalid_requests_are_quarantined_with_a_reason(spark):
    from datetime import datetime, timezone

    from opswatch.sources.schemas import GATEWAY_USAGE

    t = datetime(2026, 12, 31, 11, 0, tzinfo=timezone.utc)
    made_up = [
        (1, t, 1, "a", "m", "u", 100, 200, 1, 1, 2),
        (2, None, 1, "a", "m", "u", 100, 200, 1, 1, 2),
        (3, t, 1, "a", "m", "u", -5, 200, 1, 1, 2),
        (4, t, 1, "a", "m", "u", 100, 200, -1, 1, 2),
        (5, t, 1, "a", "m", "u", 100, 700, 1, 1, 2),
        (6, t, 1, "a", "m", "u", None, None, None, None, None),
        (1, t, 1, "a", "m", "u", 100, 200, 1, 1, 2),
    ]
    base = tempfile.mkdtemp(prefix="opswatch-quarantine-")
    live, out, ck = os.path.join(base, "src"), os.path.join(base, "out"), os.path.join(base, "ck")
    spark.createDataFrame(made_up, GATEWAY_USAGE).coalesce(1).write.parquet(os.path.join(live, "gateway_usage.parquet"))
    ingest.ingest_gateway_usage(spark, live, out, out + "_q", ck)
    kept = sorted(r.request_id for r in spark.read.parquet(out).collect())
    reasons = {r.request_id: r.reason for r in spark.read.parquet(out + "_q").collect()}
    assert kept == [1, 6]
    assert reasons == {2: "missing event_time", 3: "negative latency_ms", 4: "negative token count",
                       5: "status_code outside 100..599"}


def test_audit_ingest_is_clean_and_complete(spark, sf001, arrived):
    out, _ = arrived["audit"]
    got = spark.read.schema(ingest.AUDIT_CLEAN).parquet(out).select(*ingest.AUDIT_CLEAN.fieldNames())
    src = Tables(spark, sf001).audit.filter("event_time IS NOT NULL").dropDuplicates(["event_id"])
    same(got, ingest.flatten_audit(src))


def test_billing_ingest_keeps_one_row_per_record(spark, sf001, arrived):
    out, _ = arrived["billing"]
    got = ingest.billing_table(out).read(spark)
    src = Tables(spark, sf001).billing.filter("sku_name IS NOT NULL")
    assert got.count() == src.select("record_id").distinct().count()


def test_a_late_running_row_never_replaces_a_final_state(spark, sf001):
    from opswatch.sources.schemas import QUERY_HISTORY

    base = tempfile.mkdtemp(prefix="opswatch-order-")
    live = os.path.join(base, "src")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    done = [("s1", 1, "u", "select 1", "SELECT", "FINISHED", None, None, None, 5, 5, 1, 1, 1, 1, 0, False, None)]
    running = [("s1", 1, "u", "select 1", "SELECT", "RUNNING", None, None, None, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(done, QUERY_HISTORY).write.mode("append").parquet(os.path.join(live, "query_history.parquet"))
    ingest.upsert_query_history(spark, live, out, ck)
    spark.createDataFrame(running, QUERY_HISTORY).write.mode("append").parquet(os.path.join(live, "query_history.parquet"))
    ingest.upsert_query_history(spark, live, out, ck)
    assert [r.execution_status for r in ingest.statement_table(out).read(spark).collect()] == ["FINISHED"]


ORACLES = [
    (jobs.stream_sla, streams.STREAM_SLA_SQL),
    (jobs.stream_security_bursts, streams.STREAM_SECURITY_BURSTS_SQL),
    (jobs.stream_spikes, streams.STREAM_SPIKES_SQL),
    (jobs.stream_latency_anomalies, streams.STREAM_LATENCY_ANOMALIES_SQL),
    (jobs.stream_daily_usage, streams.STREAM_DAILY_USAGE_SQL),
    (jobs.stream_audit_watch, streams.STREAM_AUDIT_WATCH_SQL),
    (jobs.ingest_gateway_usage, ingest.INGEST_GATEWAY_USAGE_SQL),
    (jobs.ingest_audit_log, ingest.INGEST_AUDIT_LOG_SQL),
    (jobs.ingest_billing_usage, ingest.INGEST_BILLING_USAGE_SQL),
    (jobs.upsert_query_history, ingest.UPSERT_QUERY_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_final_tables_match_duckdb_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def requests_at(spark, live, *moments):
    """Append one made-up request at each moment (hours after midnight) to a live table."""
    from datetime import datetime, timedelta, timezone

    from opswatch.sources.schemas import GATEWAY_USAGE

    rows = [(int(h * 100), datetime(2026, 12, 1, tzinfo=timezone.utc) + timedelta(hours=h), 1, "a", "m", "u", 100, 200, 1, 1, 2) for h in moments]
    spark.createDataFrame(rows, GATEWAY_USAGE).coalesce(1).write.mode("append").parquet(os.path.join(live, "gateway_usage.parquet"))


def test_windows_are_stored_once_they_close(spark):
    base = tempfile.mkdtemp(prefix="opswatch-windows-")
    live, out, ck = (os.path.join(base, name) for name in ("live", "out", "ck"))
    table = streams.hourly_table(out)
    hours = lambda df: {r.hour_start.day * 24 - 24 + r.hour_start.hour: r.request_count for r in df.collect()}

    def arrive(*moments, ended=False):
        requests_at(spark, live, *moments)
        streams.run_stream_latency_anomalies(spark, live, out, ck, ended=ended)

    arrive(1.5, 4.5, 7.9)
    assert hours(table.read(spark)) == {} and hours(table.open_windows(spark)) == {1: 1, 4: 1, 7: 1}
    arrive(8.0)
    assert hours(table.read(spark)) == {1: 1} and hours(table.open_windows(spark)) == {4: 1, 7: 1, 8: 1}
    arrive(60.0)
    assert hours(table.read(spark)) == {1: 1, 4: 1, 7: 1, 8: 1} and hours(table.open_windows(spark)) == {60: 1}
    # Two days late, and once more: the window is corrected, and the repeated request changes nothing.
    arrive(1.6, 4.5)
    assert hours(table.read(spark)) == {1: 2, 4: 1, 7: 1, 8: 1}
    arrive(61.0, ended=True)
    assert hours(table.read(spark)) == {1: 2, 4: 1, 7: 1, 8: 1, 60: 1, 61: 1}
    arrive(55.0, 70.0, ended=False)
    arrive(90.0, ended=False)
    assert hours(table.read(spark)) == {1: 2, 4: 1, 7: 1, 8: 1, 55: 1, 60: 1, 61: 1, 70: 1}


def test_a_replayed_batch_changes_nothing(spark, sf0001):
    requests = Tables(spark, sf0001).gateway
    table = streams.sla_table(tempfile.mkdtemp(prefix="opswatch-replay-"))
    for epoch in (0, 0, 1):
        table.absorb(requests, epoch)
    table.close(spark)
    same(table.read(spark), streams.sla_windows(requests))
