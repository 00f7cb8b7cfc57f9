"""Security findings from the audit log: failed logins, permission changes,
token bursts, high-volume and destructive actions, alerts and risk.

Rows repeating an ``event_id`` are copies and count once.  The user is
``user_identity.email`` exactly as stored: emails differing in case are
different users, and a null email is its own (anonymous) user.  A response
status of 400 or more is a failure; a missing response is not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import date_lit, day_of, day_start, ts_lit
from opswatch.functions.ranges import count_between
from opswatch.functions.windows import Anchors, anchored, tallied
from opswatch.settings import (
    AUDIT_COPIES,
    DEFAULT_AS_OF,
    DESTRUCTIVE_ACTIONS,
    LOGIN_ACTIONS,
    PERMISSION_ACTIONS,
    SECRET_ACTIONS,
    SECURITY,
    TOKEN_ACTIONS,
    SecurityRules,
)

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)


def _events(audit: DataFrame, as_of: datetime, span: timedelta) -> DataFrame:
    return anchored(audit, "event_time", as_of, span, copies_of=AUDIT_COPIES)


def email() -> Column:
    return F.col("user_identity.email")


def failed(col: str = "response.status_code") -> Column:
    return F.coalesce(F.col(col) >= 400, F.lit(False))


def is_login() -> Column:
    return F.col("action_name").isin(*LOGIN_ACTIONS)


def is_failed_login() -> Column:
    return is_login() & failed()


def is_permission_change() -> Column:
    return F.col("action_name").isin(*PERMISSION_ACTIONS)


def is_token_creation() -> Column:
    return (F.col("service_name") == "tokens") & F.col("action_name").isin(*TOKEN_ACTIONS)


def is_sensitive() -> Column:
    return F.col("action_name").isin(*DESTRUCTIVE_ACTIONS) | (
        F.col("action_name").isin(*SECRET_ACTIONS) & (F.col("service_name") == "secrets")
    )


def _event_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        "event_time",
        email().alias("email"),
        "source_ip_address",
        "service_name",
        "action_name",
        "request_params",
        F.col("response.status_code").alias("status_code"),
    )


# ------------------------------------------------------------ detections


def failed_logins_at(audit: DataFrame, as_of: datetime, min_n: int = SECURITY.failed_login_min) -> DataFrame:
    return (
        _events(audit.filter(is_failed_login()), as_of, HALF_HOUR)
        .groupBy("as_of", email().alias("email"), "source_ip_address")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("event_time").alias("first_attempt"),
            F.max("event_time").alias("last_attempt"),
        )
        .filter(F.col("attempts") >= min_n)
    )


def failed_logins(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = SECURITY.failed_login_min) -> DataFrame:
    """Users and source addresses with repeated failed logins in 30 minutes."""
    return failed_logins_at(audit, as_of, min_n).drop("as_of")


def permission_changes(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every permission change of the last hour, any status and service."""
    return _event_rows(_events(audit.filter(is_permission_change()), as_of, HOUR))


def token_bursts(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = SECURITY.token_burst_min) -> DataFrame:
    """Users who created ``min_n`` or more access tokens in the last hour."""
    return (
        _events(audit.filter(is_token_creation()), as_of, HOUR)
        .groupBy(email().alias("email"))
        .agg(
            F.count(F.lit(1)).alias("token_count"),
            F.min("event_time").alias("first_created"),
            F.max("event_time").alias("last_created"),
        )
        .filter(F.col("token_count") >= min_n)
    )


def high_volume_actions_at(audit: DataFrame, as_of: datetime, min_n: int = SECURITY.high_volume_min) -> DataFrame:
    return (
        _events(audit, as_of, HALF_HOUR)
        .groupBy("as_of", email().alias("email"), "action_name", "service_name")
        .agg(F.count(F.lit(1)).alias("action_count"))
        .filter(F.col("action_count") >= min_n)
    )


def high_volume_actions(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = SECURITY.high_volume_min) -> DataFrame:
    """(user, action, service) combinations with ``min_n`` or more events in 30 minutes."""
    return high_volume_actions_at(audit, as_of, min_n).drop("as_of")


def sensitive_actions_at(audit: DataFrame, as_of: datetime) -> DataFrame:
    return _events(audit.filter(is_sensitive()), as_of, HALF_HOUR)


def sensitive_actions(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every destructive or secret-changing action of the last 30 minutes."""
    return _event_rows(sensitive_actions_at(audit, as_of))


# --------------------------------------------------------------- alerts


def security_monitor_rows(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, rules: SecurityRules = SECURITY) -> DataFrame:
    """The alerts of one security monitor run, one per alert type and user.

    Each detection is a per-user aggregate over its own window; all five are
    read from one pruned scan of the last hour.
    """
    recent = _events(audit, as_of, HOUR).withColumn("_half", F.col("event_time") >= ts_lit(as_of - HALF_HOUR))
    user = email().alias("user_name")

    def alert(kind: str, df: DataFrame, severity: Column) -> DataFrame:
        return df.select(
            ts_lit(as_of).alias("run_timestamp"), F.lit(kind).alias("alert_type"), "user_name", severity.alias("severity"), "event_count"
        )

    n = F.col("event_count")
    fails = (
        recent.filter(F.col("_half") & is_failed_login())
        .groupBy(user)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .filter(n >= rules.failed_login_min)
    )
    perms = recent.filter(is_permission_change()).groupBy(user).agg(F.count(F.lit(1)).alias("event_count"))
    tokens = (
        recent.filter(is_token_creation())
        .groupBy(user)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .filter(n >= rules.token_burst_min)
    )
    volume = (
        recent.filter(F.col("_half"))
        .groupBy(user, "action_name", "service_name")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .filter(F.col("pair_count") >= rules.high_volume_min)
        .groupBy("user_name")
        .agg(F.sum("pair_count").alias("event_count"))
    )
    sensitive = recent.filter(F.col("_half") & is_sensitive()).groupBy(user).agg(F.count(F.lit(1)).alias("event_count"))
    return (
        alert("failed_logins", fails, F.when(n >= rules.failed_login_critical, "CRITICAL").otherwise("HIGH"))
        .unionByName(alert("permission_change", perms, F.when(n >= rules.permission_critical, "CRITICAL").otherwise("MEDIUM")))
        .unionByName(alert("token_burst", tokens, F.lit("MEDIUM")))
        .unionByName(alert("high_volume", volume, F.lit("MEDIUM")))
        .unionByName(alert("sensitive_action", sensitive, F.when(n >= rules.sensitive_critical, "CRITICAL").otherwise("HIGH")))
    )


def security_risk_score(alerts: DataFrame) -> DataFrame:
    """One score from 0 to 100: 25, 10, 3 and 1 points per CRITICAL, HIGH,
    MEDIUM and LOW alert row, capped at 100.  Always exactly one row."""
    counts = alerts.agg(
        *[F.count_if(F.col("severity") == s).alias(f"{s.lower()}_count") for s in ("CRITICAL", "HIGH", "MEDIUM", "LOW")]
    )
    points = F.col("critical_count") * 25 + F.col("high_count") * 10 + F.col("medium_count") * 3 + F.col("low_count")
    return counts.select(
        F.least(F.lit(100), points).cast("int").alias("risk_score"), "critical_count", "high_count", "medium_count", "low_count"
    )


SCAN_DESCRIPTION = "Rule-based scan found failed logins, high-volume activity or sensitive actions; review the audit log."


def fallback_security_alert_at(audit: DataFrame, anchors: Anchors) -> DataFrame:
    """Per ``as_of``: one MEDIUM scan alert when failed logins, high-volume
    actions or sensitive actions were seen, else nothing."""

    def seen_often(events: DataFrame, by: list[str], least: int) -> DataFrame:
        """The run times with ``least`` events or more that agree in ``by``."""
        found = tallied(events.withColumn("email", email()), "event_time", anchors, HALF_HOUR, by, copies_of=[*AUDIT_COPIES, "email"])
        return found.groupBy("as_of", *by).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("as_of")

    seen = (
        seen_often(audit.filter(is_failed_login()), ["email", "source_ip_address"], SECURITY.failed_login_min)
        .unionByName(seen_often(audit, ["email", "action_name", "service_name"], SECURITY.high_volume_min))
        .unionByName(seen_often(audit.filter(is_sensitive()), [], 1))
        .distinct()
    )
    return seen.select(
        F.col("as_of").alias("run_timestamp"),
        F.lit("MEDIUM").alias("severity"),
        F.lit("security_scan").alias("alert_type"),
        F.lit("system").alias("user_name"),
        F.lit(SCAN_DESCRIPTION).alias("description"),
    )


def fallback_security_alert(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return fallback_security_alert_at(audit, as_of)


# ------------------------------------------------------------- profiles


def suspicious_ips(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, high: int = 10, medium: int = 2) -> DataFrame:
    """Per source address over 48 hours: login outcomes, other actions, users and risk."""
    status = F.col("response.status_code")
    return (
        _events(audit, as_of, timedelta(hours=48))
        .filter(F.col("source_ip_address").isNotNull())
        .groupBy("source_ip_address")
        .agg(
            F.count_if(is_login() & (status >= 400)).alias("failed_logins"),
            F.count_if(is_login() & (status < 400)).alias("successful_logins"),
            F.count_if(~is_login()).alias("other_actions"),
            F.countDistinct(email()).alias("distinct_users"),
        )
        .withColumn(
            "risk",
            F.when(F.col("failed_logins") >= high, "HIGH").when(F.col("failed_logins") >= medium, "MEDIUM").otherwise("LOW"),
        )
    )


def user_activity(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, brute_force: int = 10) -> DataFrame:
    """Per user over 24 hours: actions, failed logins and source addresses.

    ``collect_set`` keeps distinct addresses only, so its size follows the
    number of addresses a user comes from, not the number of events.
    """
    return (
        _events(audit, as_of, timedelta(hours=24))
        .filter(email().isNotNull())
        .groupBy(email().alias("email"))
        .agg(
            F.count(F.lit(1)).alias("action_count"),
            F.countDistinct("action_name").alias("distinct_actions"),
            F.count_if(is_failed_login()).alias("failed_logins"),
            F.array_sort(F.collect_set("source_ip_address")).alias("source_ips"),
        )
        .withColumn("brute_force_suspect", F.col("failed_logins") > brute_force)
    )


def action_volume_vs_baseline(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Today's count per action against its mean daily count over the
    previous ``days`` days (days without events count 0)."""
    d = day_of(as_of)
    first = day_start(d - timedelta(days=days))
    today = F.to_date("event_time") == date_lit(d)
    return (
        audit.filter((F.col("event_time") >= ts_lit(first)) & (F.col("event_time") <= ts_lit(as_of)))
        .dropDuplicates(list(AUDIT_COPIES))
        .groupBy("action_name")
        .agg(F.count_if(today).alias("today_count"), F.count_if(~today).alias("_before"))
        .select(
            "action_name",
            "today_count",
            (F.col("_before") / F.lit(float(days))).alias("baseline_avg"),
        )
        .withColumn("alert", F.col("today_count") > F.lit(float(factor)) * F.col("baseline_avg"))
    )


# ------------------------------------------------- privileges and accounts


def permission_audit(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Who holds which privilege on which object, and what changed in the last ``days`` days.

    The audit trail is replayed by one aggregate: the last event of each object,
    principal and privilege says whether it is held, once up to ``as_of`` and
    once up to the earlier date.  Copies of an event change nothing.
    """
    argument = lambda name: F.col("request_params")[name]
    event = F.struct("event_time", "event_id", (F.col("action_name") != "revokePermission").alias("gave"), email().alias("by"))
    earlier = F.col("event_time") <= ts_lit(as_of) - F.lit(timedelta(days=days))
    held, held_before = F.col("last.gave"), F.coalesce("before.gave", F.lit(False))
    return (
        audit.filter(is_permission_change() & (F.col("event_time") <= ts_lit(as_of)) & ~failed())
        .groupBy(argument("full_name_arg").alias("object_name"), argument("principal").alias("principal"), argument("privileges").alias("privilege"))
        .agg(F.max(event).alias("last"), F.max(F.when(earlier, event)).alias("before"))
        .dropna(subset=["object_name", "principal", "privilege"])
        .filter(held | held_before)
        .select(
            "object_name",
            "principal",
            "privilege",
            F.when(~held, "REMOVED").when(~held_before, "ADDED").otherwise("UNCHANGED").alias("change"),
            F.col("last.event_time").alias("last_event_time"),
            F.col("last.by").alias("changed_by"),
        )
    )


def compromised_logins(audit: DataFrame, failures: int = 2, look_back: timedelta = timedelta(hours=48), look_ahead: timedelta = timedelta(hours=24)) -> DataFrame:
    """Successful logins from addresses that had just failed repeatedly, with what the account did next.

    Failures before and actions after are running totals (see
    :mod:`opswatch.functions.ranges`), so no login is paired with other events.
    """
    us = lambda span: int(span.total_seconds() * 1_000_000)
    account, at = F.lower(email()), F.unix_micros("at")
    events = audit.dropDuplicates(list(AUDIT_COPIES)).withColumn("at", F.col("event_time"))
    logins = events.filter(is_login() & (F.col("response.status_code") < 400) & email().isNotNull() & F.col("source_ip_address").isNotNull())
    from_address = logins.select(F.col("event_id").alias("id"), F.col("source_ip_address").alias("key"), "at")
    failures_before = count_between(from_address, events.withColumn("key", F.col("source_ip_address")), at - us(look_back), at, {"failed_attempts": is_failed_login()})
    suspects = logins.join(failures_before.filter(F.col("failed_attempts") >= failures), F.col("event_id") == F.col("id")).drop("id")
    actions = {
        "permission_changes": is_permission_change(),
        "tokens_created": is_token_creation(),
        "sensitive_actions": is_sensitive(),
    }
    after = count_between(suspects.select(F.col("event_id").alias("id"), account.alias("key"), "at"), events.withColumn("key", account), at, at + us(look_ahead) + 1, actions)
    return suspects.join(after, F.col("event_id") == F.col("id")).select(
        "event_id", F.col("event_time").alias("login_time"), account.alias("email"), "source_ip_address", "failed_attempts", *actions
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the default as_of; tests compare the operators with them.

_LOGINS = "action_name IN ('login', 'tokenLogin', 'aadTokenLogin')"
_PERMS = "action_name IN ('updatePermissions', 'changePermissions', 'grantPermission', 'revokePermission', 'updateSharePermissions')"
_TOKENS = "service_name = 'tokens' AND action_name IN ('createToken', 'generateToken', 'create')"
_SENSITIVE = (
    "(action_name IN ('deleteCluster', 'deletePipeline', 'deleteEndpoint', 'deleteWarehouse', 'dropTable', 'dropSchema',"
    " 'dropCatalog') OR (action_name IN ('putSecret', 'deleteSecret') AND service_name = 'secrets'))"
)
_EVENT_COLS = (
    "event_id, event_time, user_identity.email AS email, source_ip_address, service_name, action_name, request_params,"
    " response.status_code AS status_code"
)


def _da(where: str) -> str:
    return q.dedup("audit_log", "event_id", where)


FAILED_LOGINS_SQL = f"""
SELECT user_identity.email AS email, source_ip_address, COUNT(*) AS attempts, MIN(event_time) AS first_attempt,
       MAX(event_time) AS last_attempt
FROM {_da(f"{q.last('event_time', '30 minutes')} AND {_LOGINS} AND response.status_code >= 400")}
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

_PERMISSION_WHERE = f"{q.last('event_time', '1 hour')} AND {_PERMS}"
PERMISSION_CHANGES_SQL = f"SELECT {_EVENT_COLS} FROM {_da(_PERMISSION_WHERE)}"

TOKEN_BURSTS_SQL = f"""
SELECT user_identity.email AS email, COUNT(*) AS token_count, MIN(event_time) AS first_created, MAX(event_time) AS last_created
FROM {_da(f"{q.last('event_time', '1 hour')} AND {_TOKENS}")} GROUP BY 1 HAVING COUNT(*) >= 2
"""

HIGH_VOLUME_ACTIONS_SQL = f"""
SELECT user_identity.email AS email, action_name, service_name, COUNT(*) AS action_count
FROM {_da(q.last('event_time', '30 minutes'))} GROUP BY 1, 2, 3 HAVING COUNT(*) >= 50
"""

_SENSITIVE_WHERE = f"{q.last('event_time', '30 minutes')} AND {_SENSITIVE}"
SENSITIVE_ACTIONS_SQL = f"SELECT {_EVENT_COLS} FROM {_da(_SENSITIVE_WHERE)}"

SECURITY_MONITOR_RUN_SQL = f"""
WITH r AS (SELECT *, user_identity.email AS user_name, event_time >= {q.ago('30 minutes')} AS half
           FROM {_da(q.last('event_time', '1 hour'))}),
f AS (SELECT user_name, COUNT(*) AS n FROM r WHERE half AND {_LOGINS} AND response.status_code >= 400
      GROUP BY 1 HAVING COUNT(*) >= 2),
p AS (SELECT user_name, COUNT(*) AS n FROM r WHERE {_PERMS} GROUP BY 1),
t AS (SELECT user_name, COUNT(*) AS n FROM r WHERE {_TOKENS} GROUP BY 1 HAVING COUNT(*) >= 2),
v AS (SELECT user_name, SUM(c) AS n FROM (SELECT user_name, COUNT(*) AS c FROM r WHERE half
      GROUP BY user_name, action_name, service_name HAVING COUNT(*) >= 50) GROUP BY 1),
s AS (SELECT user_name, COUNT(*) AS n FROM r WHERE half AND {_SENSITIVE} GROUP BY 1)
SELECT {q.AS_OF} AS run_timestamp, alert_type, user_name, severity, CAST(n AS BIGINT) AS event_count FROM (
  SELECT 'failed_logins' AS alert_type, user_name, CASE WHEN n >= 10 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, n FROM f
  UNION ALL SELECT 'permission_change', user_name, CASE WHEN n >= 10 THEN 'CRITICAL' ELSE 'MEDIUM' END, n FROM p
  UNION ALL SELECT 'token_burst', user_name, 'MEDIUM', n FROM t
  UNION ALL SELECT 'high_volume', user_name, 'MEDIUM', n FROM v
  UNION ALL SELECT 'sensitive_action', user_name, CASE WHEN n >= 10 THEN 'CRITICAL' ELSE 'HIGH' END, n FROM s)
"""

SECURITY_RISK_SCORE_SQL = f"""
WITH a AS ({SECURITY_MONITOR_RUN_SQL})
SELECT CAST(least(100, 25 * COUNT(*) FILTER (WHERE severity = 'CRITICAL') + 10 * COUNT(*) FILTER (WHERE severity = 'HIGH')
              + 3 * COUNT(*) FILTER (WHERE severity = 'MEDIUM') + COUNT(*) FILTER (WHERE severity = 'LOW')) AS INTEGER) AS risk_score,
       COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count, COUNT(*) FILTER (WHERE severity = 'HIGH') AS high_count,
       COUNT(*) FILTER (WHERE severity = 'MEDIUM') AS medium_count, COUNT(*) FILTER (WHERE severity = 'LOW') AS low_count
FROM a
"""

SUSPICIOUS_IPS_SQL = f"""
SELECT source_ip_address,
       COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code >= 400) AS failed_logins,
       COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code < 400) AS successful_logins,
       COUNT(*) FILTER (WHERE NOT ({_LOGINS})) AS other_actions,
       COUNT(DISTINCT user_identity.email) AS distinct_users,
       CASE WHEN COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code >= 400) >= 10 THEN 'HIGH'
            WHEN COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code >= 400) >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM {_da(q.last('event_time', '48 hours'))} WHERE source_ip_address IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SQL = f"""
SELECT user_identity.email AS email, COUNT(*) AS action_count, COUNT(DISTINCT action_name) AS distinct_actions,
       COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code >= 400) AS failed_logins,
       list_sort(list_distinct(list(source_ip_address))) AS source_ips,
       COUNT(*) FILTER (WHERE {_LOGINS} AND response.status_code >= 400) > 10 AS brute_force_suspect
FROM {_da(q.last('event_time', '24 hours'))} WHERE user_identity.email IS NOT NULL GROUP BY 1
"""

ACTION_VOLUME_VS_BASELINE_SQL = f"""
SELECT action_name, COUNT(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2026-12-31') AS today_count,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < DATE '2026-12-31') / 7.0 AS baseline_avg,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2026-12-31')
         > 2 * (COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < DATE '2026-12-31') / 7.0) AS alert
FROM {_da(f"event_time >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND event_time <= {q.AS_OF}")} GROUP BY 1
"""

FALLBACK_SECURITY_ALERT_SQL = f"""
SELECT {q.AS_OF} AS run_timestamp, 'MEDIUM' AS severity, 'security_scan' AS alert_type, 'system' AS user_name,
       '{SCAN_DESCRIPTION}' AS description
WHERE EXISTS ({FAILED_LOGINS_SQL}) OR EXISTS ({HIGH_VOLUME_ACTIONS_SQL}) OR EXISTS ({SENSITIVE_ACTIONS_SQL})
"""

PERMISSION_AUDIT_SQL = f"""
WITH e AS (SELECT request_params['full_name_arg'] AS object_name, request_params['principal'] AS principal, request_params['privileges'] AS privilege,
                  event_time, event_id, action_name <> 'revokePermission' AS gave, user_identity.email AS who
           FROM audit_log WHERE {_PERMS} AND event_time <= {q.AS_OF} AND coalesce(response.status_code < 400, TRUE)),
k AS (SELECT object_name, principal, privilege, MAX({{'t': event_time, 'i': event_id, 'gave': gave, 'who': who}}) AS last,
             MAX({{'t': event_time, 'i': event_id, 'gave': gave}}) FILTER (event_time <= {q.ago('7 days')}) AS before
      FROM e WHERE object_name IS NOT NULL AND principal IS NOT NULL AND privilege IS NOT NULL GROUP BY ALL)
SELECT object_name, principal, privilege,
       CASE WHEN NOT last.gave THEN 'REMOVED' WHEN coalesce(before.gave, FALSE) THEN 'UNCHANGED' ELSE 'ADDED' END AS change,
       last.t AS last_event_time, last.who AS changed_by
FROM k WHERE last.gave OR coalesce(before.gave, FALSE)
"""

COMPROMISED_LOGINS_SQL = f"""
WITH e AS (SELECT *, lower(user_identity.email) AS account, response.status_code AS status FROM audit_log
           QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
s AS (SELECT l.event_id, l.event_time, l.account, l.source_ip_address, COUNT(*) AS failed_attempts
      FROM e l JOIN e f ON f.source_ip_address = l.source_ip_address AND f.event_time < l.event_time AND f.event_time >= l.event_time - INTERVAL 48 HOUR
      WHERE l.{_LOGINS} AND l.status < 400 AND l.account IS NOT NULL AND f.{_LOGINS} AND f.status >= 400
      GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT s.event_id, s.event_time AS login_time, s.account AS email, s.source_ip_address, failed_attempts,
       COUNT(*) FILTER (a.{_PERMS}) AS permission_changes,
       COUNT(*) FILTER (a.service_name = 'tokens' AND a.action_name IN ('createToken', 'generateToken', 'create')) AS tokens_created,
       COUNT(*) FILTER (a.action_name IN {DESTRUCTIVE_ACTIONS} OR (a.service_name = 'secrets' AND a.action_name IN {SECRET_ACTIONS})) AS sensitive_actions
FROM s JOIN e a ON a.account = s.account AND a.event_time >= s.event_time AND a.event_time <= s.event_time + INTERVAL 24 HOUR
GROUP BY s.event_id, s.event_time, s.account, s.source_ip_address, failed_attempts
"""
