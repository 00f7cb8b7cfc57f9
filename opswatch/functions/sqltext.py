"""Fragments for the DuckDB SQL kept beside the operators (DuckDB dialect)."""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-12-31 12:00:00+00'"


def ago(interval: str) -> str:
    """The default as_of minus a DuckDB interval, e.g. ``ago('1 hour')``."""
    return f"({AS_OF} - INTERVAL '{interval}')"


def last(col: str, interval: str) -> str:
    """``col`` within the last ``interval`` up to the default as_of, both ends included."""
    return f"{col} >= {ago(interval)} AND {col} <= {AS_OF}"


def rounded_ratio(num: str, den: str, factor: int = 1, places: int = 2) -> str:
    """``round(factor * num / den, places)`` half up, in exact integer arithmetic."""
    m = factor * 10**places
    return f"(CAST((2 * {m} * ({num}) + ({den})) // NULLIF(2 * ({den}), 0) AS DOUBLE) / {10**places})"


def errors(col: str = "status_code") -> str:
    return f"COUNT(*) FILTER (WHERE {col} >= 400)"


def dedup(table: str, key: str, where: str) -> str:
    """One row per ``key`` among the rows of ``table`` matching ``where``."""
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"
