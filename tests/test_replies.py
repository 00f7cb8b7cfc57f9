"""Reply parsing: payload extraction against DuckDB SQL; reply rows against
a brute-force Python reading of the same replies; fallbacks against the
monitors run one reply time at a time."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from opswatch.operators import performance, quality, security
from opswatch.plans import jobs
from opswatch.sources.tables import Tables

FENCE = "```"


def payload(raw):
    if raw is None:
        return None
    if FENCE + "json" in raw:
        body = raw.split(FENCE + "json", 1)[1]
    elif FENCE in raw:
        body = raw.split(FENCE, 1)[1]
    else:
        body = raw
    return body.split(FENCE, 1)[0].strip(" \t\n\r\x0b\x0c")


def load(raw):
    text = payload(raw)
    try:
        obj = json.loads(text) if text else None
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_num(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def objects(x, each=lambda e: True):
    return x is None or (isinstance(x, list) and all(isinstance(e, dict) and each(e) for e in x))


AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)

# Made-up model replies for the test, in every shape a model has been seen to answer in.
SAMPLES = [
    'Here you go:\n```json\n{"summary": "up", "total_cost": 12.5, "cost_change_pct": 3, "findings": [{"name": "a", "finding": "x"}, {"agent_name": "b", "finding": "y"}, {"finding": "z"}]}\n```\nThanks',
    '```\n{"summary": "plain fence", "total_cost": null}\n```',
    '```python\nprint(1)\n```\n```json\n{"total_cost": "$1,200"}\n```',
    '{"summary": "bare", "findings": []}',
    '```json\n{"summary": "unclosed", "total_cost": 1',
    '{"summary": "cut in',
    '[{"summary": "array"}]',
    "null",
    "",
    None,
    "Prose only, no JSON at all.",
    '{"summary": "trailing"} and then prose',
    '{"findings": [1, 2]}',
    '{"summary": "caf\\u00e9", "total_cost": 2}',
    '{"summary": "café", "total_cost": 2}',
]


REPLY_JOBS = [
    ("performance", jobs.performance_reply_rows),
    ("quality", jobs.quality_reply_rows),
    ("queries", jobs.query_reply_rows),
    ("security", jobs.security_reply_rows),
    ("anomalies", jobs.anomaly_reply_rows),
]


def _usable(capability, obj):
    if obj is None:
        return False
    if capability == "performance":
        return objects(obj.get("endpoint_health"))
    if capability == "quality":
        return objects(obj.get("quality_report"), lambda e: is_num(e.get("overall_score"))) and objects(obj.get("drift_alerts"))
    if capability == "queries":
        return objects(obj.get("optimizations"))
    if capability == "security":
        return objects(obj.get("alerts"))
    return objects(obj.get("anomalies"), lambda e: all(is_num(e.get(k)) for k in ("metric_value", "baseline_value", "deviation_pct")))


def _float(x):
    return None if x is None else float(x)


def _cost_rows_by_hand(raws):
    want = []
    for ts, raw in raws:
        obj = load(raw)
        ok = obj is not None and is_num(obj.get("total_cost")) and is_num(obj.get("cost_change_pct")) and objects(obj.get("findings"))
        if ok:
            want.append((ts, "weekly_summary", "ALL", obj.get("summary"), _float(obj.get("total_cost")), _float(obj.get("cost_change_pct"))))
            for e in obj.get("findings") or []:
                name = e.get("name") if e.get("name") is not None else e.get("agent_name")
                want.append((ts, "agent_finding", name if name is not None else "unknown", e.get("finding"), None, None))
        else:
            want.append((ts, "raw_analysis", "ALL", raw[:500] if raw else "No response", None, None))
    return want


def _as_text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_cost_reply_rows_match_a_python_reading(spark, request, scale):
    root = request.getfixturevalue(scale)
    raws = [(r.run_timestamp, r.raw_response) for r in Tables(spark, root).replies.filter("capability = 'cost'").collect()]
    got = sorted((tuple(r) for r in jobs.cost_reply_rows(spark, root).collect()), key=str)
    want = sorted((tuple(_as_text(v) if i in (2, 3) else v for i, v in enumerate(w)) for w in _cost_rows_by_hand(raws)), key=str)
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_security_reply_rows_match_a_python_reading(spark, request, scale):
    root = request.getfixturevalue(scale)
    t = Tables(spark, root)
    want = []
    for r in t.replies.filter("capability = 'security'").collect():
        obj = load(r.raw_response)
        if obj is not None and objects(obj.get("alerts")):
            for e in obj.get("alerts") or []:
                sev = e.get("severity")
                kind = e.get("alert_type")
                want.append((r.run_timestamp, _as_text(sev) if sev is not None else "LOW", _as_text(kind) if kind is not None else "unknown",
                             _as_text(e.get("user_name")), _as_text(e.get("description")), _as_text(e.get("action_recommended"))))
        else:
            at = r.run_timestamp.replace(tzinfo=timezone.utc)
            for f in security.fallback_security_alert(t.audit, at).collect():
                want.append((f.run_timestamp, f.severity, f.alert_type, f.user_name, f.description, None))
    got = [tuple(r) for r in jobs.security_reply_rows(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _row_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _num_or(x, default):
    return float(x) if is_num(x) and x is not None else default
