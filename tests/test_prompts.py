"""Evidence packs, chat context, dashboard bundles, training pairs and
period comparisons: checked against the result sets they are built from."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from opswatch.operators import cost, reports
from opswatch.plans import prompts
from opswatch.sources.tables import Tables

AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)


def test_every_section_shows_all_its_rows(spark, sf001):
    t = Tables(spark, sf001)
    pack = prompts.evidence_pack(spark, t, AS_OF, part_rows=20).collect()
    for monitor, section, _, df in prompts.evidence_sections(t, AS_OF):
        parts = [r for r in pack if (r.monitor, r.section) == (monitor, section)]
        n = df.count()
        assert [r.part for r in parts] == list(range(1, max(1, -(-n // 20)) + 1))
        assert {r.row_count for r in parts} == {n}
        if n:
            assert sum(len(json.loads(r.json_text)) for r in parts) == n


def test_sections_keep_their_order_and_null_fields(spark):
    rows = spark.range(250).select((250 - F.col("id")).alias("n"), F.lit(None).cast("string").alias("endpoint")).orderBy(F.desc("n"))
    parts = reports.sections_text(reports.in_order([({"name": "x"}, rows)]), ["name"], 100).orderBy("part").collect()
    shown = [r for p in parts for r in json.loads(p.json_text)]
    assert shown == [{"n": n, "endpoint": None} for n in range(250, 0, -1)]


def test_empty_anomaly_sections_read_none_detected(spark, sf001):
    long_ago = datetime(2020, 1, 1, tzinfo=timezone.utc)
    pack = prompts.evidence_pack(spark, Tables(spark, sf001), long_ago).filter("monitor = 'anomalies'").collect()
    assert pack and all(r.json_text == prompts.NONE_DETECTED and r.row_count == 0 for r in pack)


def test_dates_are_iso_text(spark, sf001):
    pack = prompts.evidence_pack(spark, Tables(spark, sf001), AS_OF).filter("section = 'daily_usage'").first()
    first = json.loads(pack.json_text)[0]
    datetime.strptime(first["usage_date"], "%Y-%m-%d")


def test_chat_context_is_attached_to_each_question(spark, sf001):
    t = Tables(spark, sf001)
    ctx = prompts.chat_context(spark, t, AS_OF)
    questions = t.conversations.filter("role = 'user'").dropDuplicates().filter(F.trim("text") != "").count()
    assert ctx.count() <= questions and ctx.count() > 0
    parts = json.loads(ctx.first().context)
    assert set(parts) == {"cost_summary", "performance", "security_alerts", "anomalies"}


def test_period_comparison_day_over_day_requests(spark, sf001):
    t = Tables(spark, sf001)
    rows = reports.period_comparison(t.gateway, t.billing, t.prices, t.scores, t.anomaly_results, AS_OF, ("day_over_day",))
    got = {r.metric: r for r in rows.collect()}
    gw = t.gateway.dropDuplicates(["request_id"])
    today = gw.filter((F.to_date("event_time") == F.lit("2026-12-31").cast("date")) & (F.col("event_time") <= F.lit(AS_OF))).count()
    yesterday = gw.filter(F.to_date("event_time") == F.lit("2026-12-30").cast("date")).count()
    assert got["requests"].current_value == today
    assert got["requests"].comparison_value == yesterday


def test_overview_bundles_each_result_set(spark, sf001):
    t = Tables(spark, sf001)
    overview = prompts.dashboard_overview(t, AS_OF)
    counts = {r.section: r["count"] for r in overview.groupBy("section").count().collect()}
    from opswatch.operators import performance

    assert counts["sla_status"] == performance.live_sla_status(t.gateway, AS_OF).count()


def test_fallback_quality_score_matches_the_monitor(spark, sf001):
    from opswatch.operators import quality

    gw = Tables(spark, sf001).gateway
    a = {(r.endpoint_name, r.destination_name): r.overall_score for r in quality.fallback_quality_score(quality.quality_signals(gw, AS_OF)).collect()}
    b = {(r.endpoint_name, r.destination_name): r.overall_score for r in quality.quality_monitor_rows(gw, AS_OF).collect()}
    assert a == b
