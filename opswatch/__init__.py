"""opswatch: Spark jobs that monitor the telemetry of AI workloads.

The package reads platform telemetry (billing records, model requests, SQL
statement history, audit events, judge scores and raw model replies) and
turns it into cost, performance, quality, workload, security and anomaly
findings, kept in append-only result tables that dashboards query.

Every operator is a function from DataFrames to a DataFrame.  Operators read
no clock: each takes an explicit ``as_of`` so that a past run can be replayed
exactly.  Only the sinks in :mod:`opswatch.sources.sinks` write.
"""

from opswatch.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
