"""Incidents, causes, privileges and attribution against DuckDB SQL and hand-made cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from opswatch.functions.ranges import count_between
from opswatch.operators import attribution, incidents, security
from opswatch.plans import jobs
from opswatch.sources.schemas import AUDIT_LOG
from opswatch.sources.tables import Tables

AS_OF = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)


def test_privileges_are_replayed(spark):
    # Made-up grants: (days before the run, event, action, status, principal).
    events = [
        (9, "a", "grantPermission", 200, "kept"),
        (9, "a", "grantPermission", 200, "taken"),
        (2, "b", "revokePermission", None, "taken"),
        (2, "c", "revokePermission", 403, "kept"),
        (1, "d", "updatePermissions", None, "new"),
        (1, "e", "revokePermission", 200, "short"),
        (3, "f", "grantPermission", 200, "short"),
        (9, "a", "grantPermission", 200, "tie"),
        (9, "b", "revokePermission", 200, "tie"),
        (1, "g", "grantPermission", 200, None),
    ]
    arguments = lambda p: {"full_name_arg": "t", "principal": p, "privileges": "SELECT"}
    rows = [(i, AS_OF - timedelta(days=d), 1, {"email": "x"}, None, None, "s", action, arguments(p), {"status_code": s, "error_message": None}) for d, i, action, s, p in events]
    found = security.permission_audit(spark.createDataFrame(rows, AUDIT_LOG), AS_OF).collect()
    assert {r.principal: r.change for r in found} == {"kept": "UNCHANGED", "taken": "REMOVED", "new": "ADDED"}


def test_incidents_end_after_a_pause(spark):
    # Made-up findings by minute; 0 and 60 belong together, 121 begins anew, and repeats change nothing.
    rows = [(AS_OF - timedelta(minutes=200 - m), s, "login", "ann") for m, s in [(0, "LOW"), (60, None), (60, "HIGH"), (60, "HIGH"), (121, "odd"), (150, None)]]
    alerts = spark.createDataFrame(rows, "run_timestamp timestamp, severity string, alert_type string, user_name string")
    none = spark.createDataFrame([], "run_timestamp timestamp, severity string, anomaly_type string, resource_name string")
    found = incidents.alert_incidents(alerts, none, AS_OF).orderBy("started_at").collect()
    assert [(r.run_count, r.max_severity, r.active) for r in found] == [(2, "HIGH", False), (2, None, True)]


def test_errors_add_up_in_every_dimension(spark, sf001):
    causes = jobs.error_root_causes(spark, sf001).groupBy("endpoint_name", "dimension").agg(F.sum("error_count").alias("n")).collect()
    assert len({(r.endpoint_name, r.n) for r in causes}) == len({r.endpoint_name for r in causes}) > 0


def test_attributed_cost_is_the_whole_cost(spark, sf001):
    t = Tables(spark, sf001)
    priced = jobs.cost.priced_records(t.billing, t.prices)
    total = priced.agg(F.sum("line_cost")).first()[0]
    assert jobs.workspace_chargeback(spark, sf001).agg(F.sum("total_cost")).first()[0] == pytest.approx(float(total))
    served = priced.filter("agent_name is not null").agg(F.sum("line_cost")).first()[0]
    assert jobs.model_cost_attribution(spark, sf001).agg(F.sum("cost")).first()[0] == pytest.approx(float(served))


def test_the_latest_price_counts_once(spark, sf001):
    t = Tables(spark, sf001)
    later = t.prices.withColumn("price_start_time", F.col("price_start_time") + F.expr("interval 1 day")).withColumn("unit_price", F.col("unit_price") * 2)
    both = jobs.cost.priced_records(t.billing, t.prices.unionByName(later))
    assert both.count() == t.billing.count()


def test_events_between_two_moments(spark):
    import random

    draw = random.Random(4)
    moment = lambda: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=draw.randrange(200))
    rows, events = [(i, draw.choice("ab"), moment()) for i in range(40)], [(draw.choice("abc"), moment(), draw.random() < 0.5) for _ in range(300)]
    hours = 3_600_000_000
    at = F.unix_micros("at")
    found = count_between(spark.createDataFrame(rows, "id long, key string, at timestamp"), spark.createDataFrame(events, "key string, at timestamp, odd boolean"), at - 30 * hours, at, {"n": F.lit(True), "odd_ones": F.col("odd")})
    inside = lambda key, t: [odd for k, a, odd in events if k == key and t - timedelta(hours=30) <= a < t]
    assert {tuple(r) for r in found.select("id", "n", "odd_ones").collect()} == {(i, len(inside(k, t)), sum(inside(k, t))) for i, k, t in rows}


def test_health_pairs_answer_every_question(spark, sf001):
    rows = jobs.health_training_pairs(spark, sf001).collect()
    health = {r.endpoint_name: r for r in jobs.agent_health(spark, sf001).collect()}
    answers = {r.request: r.response for r in rows}
    assert len(answers) == len(rows) == len(health) + 1 and all(answers.values())
    for name, r in health.items():
        answer = answers["What is the overall platform status?" if name == "ALL" else f"Give me a full status report for {name}"]
        assert r.status.lower() in answer and f"{r.cost_7d:,.2f}" in answer and ("unknown" in answer) == (None in (r.avg_latency_ms, r.quality_score))
    focus, alerts = answers["What should I focus on right now?"], jobs.priority_alerts(spark, sf001).collect()
    assert [line.split()[0].removesuffix(":") for line in focus.split(": ", 1)[1].split("; ")] == [a.severity or "UNRATED" for a in alerts]
