"""Monitor runs: rows against DuckDB SQL, idempotent appends, readiness and chat log."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from conftest import assert_same_rows
from opswatch.operators import cost

AS_OF = datetime(2026, 12, 31, 12, 0, tzinfo=timezone.utc)


@pytest.fixture()
def results():
    return tempfile.mkdtemp(prefix="opswatch-results-")


@pytest.mark.parametrize("name", ["drifting_endpoints", "latest_quality_run", "recent_query_findings"])
def test_stored_findings_match_duckdb_sql(spark, sf001, name):
    from opswatch.operators import history
    from opswatch.plans import jobs

    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, getattr(history, f"{name.upper()}_SQL"))


def test_state_outlives_the_application(spark):
    from opswatch.session import state_root

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opswatch-test-"))
    before = state_root(spark)
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opswatch-test-"))
    assert state_root(spark) == before
