"""Run defaults and thresholds.

Thresholds live in frozen dataclasses so that a monitor's rules are visible in
one place and can be overridden per call without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The moment a run describes.  Every window is anchored here instead of the
# wall clock, so a rerun of the same as_of gives the same rows.
DEFAULT_AS_OF = datetime(2026, 12, 31, 12, 0, 0, tzinfo=timezone.utc)

# Login actions, permission-change actions, token-creation actions and the
# destructive actions the security monitor watches, as named by the platform.
LOGIN_ACTIONS = ("login", "tokenLogin", "aadTokenLogin")
PERMISSION_ACTIONS = (
    "updatePermissions",
    "changePermissions",
    "grantPermission",
    "revokePermission",
    "updateSharePermissions",
)
TOKEN_ACTIONS = ("createToken", "generateToken", "create")
DESTRUCTIVE_ACTIONS = (
    "deleteCluster",
    "deletePipeline",
    "deleteEndpoint",
    "deleteWarehouse",
    "dropTable",
    "dropSchema",
    "dropCatalog",
)
SECRET_ACTIONS = ("putSecret", "deleteSecret")

# Rows repeating one of these ids are copies of one event.  The dedup keys also
# carry the text and struct columns the reports read: copies agree on them, so
# the result is the same, and Spark can then keep the remaining (numeric)
# columns in a hash aggregate instead of sorting every row.
GATEWAY_COPIES = ("request_id", "endpoint_name", "destination_name")
AUDIT_COPIES = ("event_id", "user_identity", "source_ip_address", "service_name", "action_name", "response")
JUDGE_COPIES = ("eval_id", "endpoint_name", "judge_model")

# Statement states that end a statement's life; RUNNING is the only other one.
FINAL_STATES = ("FINISHED", "FAILED", "CANCELED")


@dataclass(frozen=True)
class SlaLimits:
    """Service-level limits for a serving endpoint."""

    avg_latency_ms: float = 1000.0
    p95_latency_ms: float = 2000.0
    error_rate_pct: float = 5.0
    # The dashboard tile uses a stricter two-level rule.
    live_critical_latency_ms: float = 2000.0
    live_critical_error_rate: float = 0.05
    live_warning_latency_ms: float = 1000.0
    live_warning_error_rate: float = 0.02


@dataclass(frozen=True)
class SecurityRules:
    failed_login_min: int = 2
    failed_login_critical: int = 10
    token_burst_min: int = 2
    high_volume_min: int = 50
    permission_critical: int = 10
    sensitive_critical: int = 10


@dataclass(frozen=True)
class AnomalyRules:
    z: float = 2.0
    high_z: float = 3.0
    min_hourly_requests: int = 5
    error_spike_pct: float = 5.0
    audit_volume_min: int = 100


SLA = SlaLimits()
SECURITY = SecurityRules()
ANOMALY = AnomalyRules()
