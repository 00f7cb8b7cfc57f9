"""Column helpers shared by the operators.

Four ideas recur across the monitors: a time window anchored at ``as_of``, an
error ratio rounded exactly, a z-score against a baseline, and a severity
rank.  They are written once here as built-in Spark expressions, so every
operator stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- literals


def utc(t: datetime) -> datetime:
    """``t`` as an aware UTC datetime (naive values are taken as UTC)."""
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def ts_lit(t: datetime) -> Column:
    return F.lit(utc(t)).cast("timestamp")


def date_lit(d: date) -> Column:
    return F.lit(d).cast("date")


def day_of(as_of: datetime) -> date:
    """The UTC calendar date of ``as_of`` (the monitors' "today")."""
    return utc(as_of).date()


def day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def dec_lit(x: float | str | Decimal) -> Column:
    """An exact decimal literal, so money stays decimal through arithmetic."""
    return F.lit(Decimal(str(x)))


# ----------------------------------------------------------- time windows


def since(col: str | Column, as_of: datetime, span: timedelta) -> Column:
    """``as_of - span <= col <= as_of``: the last ``span`` up to the run time.

    The upper bound lets a past run be replayed against a table that has
    since received later rows.  Both bounds are literals, so Parquet row
    groups outside the window are skipped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(utc(as_of) - span)) & (c <= ts_lit(as_of))




def dates_between(col: str | Column, first: date, last: date) -> Column:
    """``first <= col <= last`` on a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= date_lit(first)) & (c <= date_lit(last))


# ---------------------------------------------------------- ratios, rounding


def is_error(status: str | Column = "status_code") -> Column:
    """A request failed when its status is 400 or more; a null status did not."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c >= 400, F.lit(False))




def rounded_ratio(num: Column, den: Column, factor: int = 1, places: int = 2) -> Column:
    """``round(factor * num / den, places)`` half up, exactly, as a double.

    The division is done in decimal arithmetic wide enough that rounding at
    ``places`` is exact for counts below 10^16; a double division could land
    on the wrong side of a half.  Null when ``den`` is 0 or null.
    """
    n = (num * F.lit(factor)).cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), places).cast("double")


def ratio(num: Column, den: Column, factor: float = 1.0) -> Column:
    """Unrounded ``factor * num / den`` as a double; null when ``den`` is 0."""
    return F.try_divide(num.cast("double") * F.lit(float(factor)), den.cast("double"))


def clamp01(x: Column) -> Column:
    """Clamp to [0, 1], keeping null as null (``greatest`` would turn it into 0)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    )




# ---------------------------------------------------------------- scoring


def z_score(value: Column, mean: Column, std: Column) -> Column:
    return F.try_divide(value - mean, std)


# Scores are compared with a margin far below any meaningful difference, so a
# value exactly on a threshold (such as z = -2 from integer counts) is judged
# the same whatever order the engine summed in.
SCORE_EPS = 1e-9


def beyond(score: Column, threshold: float) -> Column:
    """``abs(score) > threshold``, treating values within SCORE_EPS of it as on it."""
    return F.abs(score) > F.lit(float(threshold) + SCORE_EPS)


def deviation_pct(value: Column, mean: Column) -> Column:
    """100 x (value - mean) / mean; null when the mean is 0."""
    return F.try_divide((value - mean) * F.lit(100.0), mean)


def rank_of(col: str | Column, order: Sequence[str], default: int | None = None) -> Column:
    """1 for ``order[0]``, 2 for ``order[1]``, ...; ``default`` for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, name in enumerate(order, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    fallback = len(order) + 1 if default is None else default
    return expr.otherwise(F.lit(fallback)).cast("int")


# ---------------------------------------------------------------- joins


def sized_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows``.

    The proof reads at most ``max_rows + 1`` rows.  A larger side is left to
    the planner, which then picks a shuffle join on its own estimate.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

