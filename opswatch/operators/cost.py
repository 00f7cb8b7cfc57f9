"""Cost reports over billing records.

Billing quantities are billing units, not money; they are summed as stored,
so retractions (negative quantities) subtract.  Money appears only where a
record is priced against the list price valid at its usage time.

Windows follow the billing day D = the UTC date of ``as_of``.  The "current
week" spans the eight dates D-7 .. D, the previous week the seven dates
D-14 .. D-8.  Current spans also require ``usage_start_time <= as_of`` so a
replayed run ignores usage recorded after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opswatch.functions.common import (
    date_lit,
    dates_between,
    day_of,
    day_start,
    dec_lit,
    sized_broadcast,
    ts_lit,
)
from opswatch.functions.ranking import with_rank
from opswatch.settings import DEFAULT_AS_OF

def _endpoint():
    return F.col("usage_metadata.endpoint_name")


def _current(billing: DataFrame, as_of: datetime, days_back: int = 7) -> DataFrame:
    d = day_of(as_of)
    return billing.filter(
        dates_between("usage_date", d - timedelta(days=days_back), d) & (F.col("usage_start_time") <= ts_lit(as_of))
    )


def _previous(billing: DataFrame, as_of: datetime) -> DataFrame:
    d = day_of(as_of)
    return billing.filter(
        (F.col("usage_date") >= date_lit(d - timedelta(days=14))) & (F.col("usage_date") < date_lit(d - timedelta(days=7)))
    )


def usage_by_sku_endpoint(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """Top ``k`` (SKU, product, serving endpoint) groups by units this week."""
    return (
        _current(billing, as_of)
        .groupBy("sku_name", "billing_origin_product", _endpoint().alias("endpoint_name"))
        .agg(F.sum("usage_quantity").alias("total_dbus"), F.count(F.lit(1)).alias("record_count"))
        .orderBy(
            F.col("total_dbus").desc(),
            F.col("sku_name").asc_nulls_last(),
            F.col("billing_origin_product").asc_nulls_last(),
            F.col("endpoint_name").asc_nulls_last(),
        )
        .limit(k)
    )


def previous_week_usage(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units per SKU over the previous week, the week-over-week baseline."""
    return _previous(billing, as_of).groupBy("sku_name").agg(F.sum("usage_quantity").alias("total_dbus"))


def usage_by_product(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units and distinct SKUs per billing origin product this week."""
    return (
        _current(billing, as_of)
        .groupBy("billing_origin_product")
        .agg(F.sum("usage_quantity").alias("total_dbus"), F.countDistinct("sku_name").alias("sku_count"))
    )


def daily_usage(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units per day over D-14 .. D for the cost trend chart."""
    return (
        _current(billing, as_of, 14)
        .groupBy("usage_date")
        .agg(F.sum("usage_quantity").alias("daily_dbus"))
    )


def serving_usage(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 30) -> DataFrame:
    """Top ``k`` (serving endpoint, SKU) pairs by units this week."""
    return (
        _current(billing, as_of)
        .filter(_endpoint().isNotNull())
        .groupBy(_endpoint().alias("endpoint_name"), "sku_name")
        .agg(F.sum("usage_quantity").alias("total_dbus"))
        .orderBy(F.col("total_dbus").desc(), F.col("endpoint_name").asc_nulls_last(), F.col("sku_name").asc_nulls_last())
        .limit(k)
    )


def daily_usage_by_product(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard chart series: units per day and product over 14 days.

    The column names follow the dashboard, which labels the product
    ``agent_name`` and the units ``daily_cost``.
    """
    return (
        _current(billing, as_of, 14)
        .groupBy("usage_date", "billing_origin_product")
        .agg(F.sum("usage_quantity").cast("double").alias("daily_cost"))
        .select(
            F.date_format("usage_date", "yyyy-MM-dd").alias("usage_date"),
            F.col("billing_origin_product").alias("agent_name"),
            "daily_cost",
        )
    )


def usage_by_sku(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard table: units per SKU this week, largest first."""
    return (
        _current(billing, as_of)
        .groupBy("sku_name")
        .agg(F.sum("usage_quantity").cast("double").alias("total"))
        .orderBy(F.col("total").desc(), F.col("sku_name").asc_nulls_last())
    )


def _week_over_week(billing: DataFrame, as_of: datetime, start_bound_previous: bool) -> DataFrame:
    """Per SKU (null included): current and previous units in one scan."""
    d = day_of(as_of)
    in_current = dates_between("usage_date", d - timedelta(days=7), d) & (F.col("usage_start_time") <= ts_lit(as_of))
    in_previous = (F.col("usage_date") >= date_lit(d - timedelta(days=14))) & (
        F.col("usage_date") < date_lit(d - timedelta(days=7))
    )
    if start_bound_previous:
        in_previous = in_previous & (F.col("usage_start_time") <= ts_lit(as_of))
    zero = F.lit(Decimal("0")).cast("decimal(28,6)")
    return (
        billing.filter(F.col("usage_date") >= date_lit(d - timedelta(days=14)))
        .filter(F.col("usage_date") <= date_lit(d))
        .select("sku_name", "usage_quantity", in_current.alias("cur"), in_previous.alias("prev"))
        .filter(F.col("cur") | F.col("prev"))
        .groupBy("sku_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("cur"), F.col("usage_quantity"))), zero).alias("current_units"),
            F.coalesce(F.sum(F.when(F.col("prev"), F.col("usage_quantity"))), zero).alias("previous_units"),
            F.count_if(F.col("cur")).alias("current_rows"),
        )
    )


def _change_pct(current, previous, places: int | None = None):
    """100 x (current - previous) / previous in decimal arithmetic."""
    raw = F.try_divide((current - previous) * F.lit(100), previous)
    if places is not None:
        raw = F.round(raw, places)
    return raw.cast("double")


def weekly_cost_summary(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF, rate: float = 0.07) -> DataFrame:
    """One row: this week's cost at a flat ``rate``, change against last week,
    and the SKU with the most units this week (ties to the first name).

    A global aggregate always yields one row, also for an empty input.
    """
    per_sku = _week_over_week(billing, as_of, start_bound_previous=False)
    zero = F.lit(Decimal("0")).cast("decimal(28,6)")
    cur = F.coalesce(F.sum("current_units"), zero)
    prev = F.coalesce(F.sum("previous_units"), zero)
    # The smallest (-units, name) is the most units, then the first name.
    candidate = F.when(
        F.col("sku_name").isNotNull() & (F.col("current_rows") > 0),
        F.struct((-F.col("current_units")).alias("u"), F.col("sku_name").alias("n")),
    )
    return per_sku.agg(
        F.round(cur * dec_lit(rate), 2).cast("double").alias("total_cost"),
        _change_pct(cur, prev, 2).alias("cost_change_pct"),
        F.min_by(F.col("sku_name"), candidate).alias("top_spender"),
    )


def cost_findings(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Week-over-week unit change per SKU with a severity."""
    per_sku = _week_over_week(billing, as_of, start_bound_previous=False).filter(F.col("sku_name").isNotNull())
    change = F.try_divide(
        ((F.col("current_units") - F.col("previous_units")) * F.lit(100)).cast("double"),
        F.col("previous_units").cast("double"),
    )
    return per_sku.select(
        "sku_name",
        F.col("current_units").cast("double").alias("current_units"),
        F.col("previous_units").cast("double").alias("previous_units"),
        change.alias("change_pct"),
    ).withColumn(
        "severity",
        F.when(F.col("change_pct") > 50, "HIGH")
        .when((F.col("change_pct") > 20) | ((F.col("previous_units") == 0) & (F.col("current_units") > 0)), "MEDIUM")
        .otherwise("LOW"),
    )


def cost_monitor_rows(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF, rate: float = 0.07) -> DataFrame:
    """The rows of one cost monitor run: a weekly summary over all SKUs plus
    one finding per SKU, both weeks bounded by ``usage_start_time <= as_of``."""
    per_sku = _week_over_week(billing, as_of, start_bound_previous=True)
    zero = F.lit(Decimal("0")).cast("decimal(28,6)")
    r = dec_lit(rate)

    def shape(df: DataFrame, analysis_type: str, agent) -> DataFrame:
        return df.select(
            ts_lit(as_of).alias("run_timestamp"),
            F.lit(analysis_type).alias("analysis_type"),
            agent.alias("agent_name"),
            F.round(F.col("cur") * r, 2).cast("double").alias("total_cost"),
            _change_pct(F.col("cur"), F.col("prev"), 2).alias("cost_change_pct"),
        )

    summary = per_sku.agg(
        F.coalesce(F.sum("current_units"), zero).alias("cur"),
        F.coalesce(F.sum("previous_units"), zero).alias("prev"),
        F.count(F.lit(1)).alias("skus"),
    ).where("skus > 0")
    findings = per_sku.filter(F.col("sku_name").isNotNull()).select(
        "sku_name", F.col("current_units").alias("cur"), F.col("previous_units").alias("prev")
    )
    return shape(summary, "weekly_summary", F.lit("ALL")).unionByName(
        shape(findings, "agent_finding", F.col("sku_name"))
    )


# ------------------------------------------------------------ priced usage


def priced_records(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Billing records with the list price valid at their usage time.

    The price of a record is the row of the same SKU and cloud whose
    ``[price_start_time, price_end_time)`` holds ``usage_start_time`` (an open
    end while current), the latest to start if there are several.  The price
    list is a dimension with one row per SKU and cloud that holds its periods,
    broadcast after its size is checked, so the large side never shuffles.
    Unpriced records keep a null ``unit_price``.
    """
    period = F.struct("price_start_time", "price_end_time", "unit_price")
    p = sized_broadcast(
        prices.filter(F.col("price_start_time").isNotNull()).groupBy(F.col("sku_name").alias("p_sku"), F.col("cloud").alias("p_cloud")).agg(
            F.sort_array(F.collect_set(period), asc=False).alias("periods")
        )
    )
    used = F.col("usage_start_time")
    valid = F.filter("periods", lambda x: (used >= x["price_start_time"]) & (x["price_end_time"].isNull() | (used < x["price_end_time"])))
    return (
        billing.join(p, (F.col("sku_name") == F.col("p_sku")) & (F.col("cloud") == F.col("p_cloud")), "left")
        .withColumn("unit_price", F.get(valid, 0)["unit_price"])
        .withColumn("agent_name", _endpoint())
        .withColumn("line_cost", F.col("usage_quantity") * F.col("unit_price"))
        .drop("p_sku", "p_cloud", "periods")
    )


def priced_usage(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily units and list-price cost per serving endpoint (the agent) and SKU."""
    return (
        priced_records(billing, prices)
        .groupBy("usage_date", "agent_name", "sku_name")
        .agg(
            F.sum("usage_quantity").alias("units"),
            F.round(F.sum("line_cost"), 2).cast("decimal(28,2)").alias("cost"),
            F.count_if(F.col("unit_price").isNull()).alias("unpriced_records"),
        )
    )


def agent_cost_breakdown(billing: DataFrame, prices: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day cost per agent and SKU with share, rank and change from the
    seven days before."""
    d = day_of(as_of)
    cur = dates_between("usage_date", d - timedelta(days=6), d) & (F.col("usage_start_time") <= ts_lit(as_of))
    prev = dates_between("usage_date", d - timedelta(days=13), d - timedelta(days=7))
    zero = F.lit(Decimal("0")).cast("decimal(28,2)")
    per_group = (
        priced_records(billing.filter(dates_between("usage_date", d - timedelta(days=13), d)), prices)
        .select("agent_name", "sku_name", "line_cost", cur.alias("cur"), prev.alias("prev"))
        .filter(F.col("cur") | F.col("prev"))
        .groupBy("agent_name", "sku_name")
        .agg(
            F.coalesce(F.round(F.sum(F.when(F.col("cur"), F.col("line_cost"))), 2), zero).cast("decimal(28,2)").alias("current_cost"),
            F.coalesce(F.round(F.sum(F.when(F.col("prev"), F.col("line_cost"))), 2), zero).cast("decimal(28,2)").alias("previous_cost"),
        )
    )
    # The total is a scalar subquery evaluated once, not a global window.
    total = per_group.agg(F.sum("current_cost")).scalar()
    return (
        with_rank(per_group, "current_cost", "cost_rank").withColumn("all_current", total)
        .select(
            "agent_name",
            "sku_name",
            "current_cost",
            "previous_cost",
            F.try_divide((F.col("current_cost") * F.lit(100)).cast("double"), F.col("all_current").cast("double")).alias(
                "share_pct"
            ),
            "cost_rank",
            F.try_divide(
                ((F.col("current_cost") - F.col("previous_cost")) * F.lit(100)).cast("double"),
                F.col("previous_cost").cast("double"),
            ).alias("change_pct"),
        )
    )


def daily_spend_profile(billing: DataFrame, prices: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per agent over D-6 .. D: mean daily cost, peak day and lowest day.

    The seven dates are zero-filled per agent (7 rows per agent, built with
    ``sequence``), so a day without usage can be the lowest day.
    """
    d = day_of(as_of)
    first = d - timedelta(days=6)
    daily = (
        priced_records(
            billing.filter(dates_between("usage_date", first, d) & (F.col("usage_start_time") <= ts_lit(as_of))), prices
        )
        .filter(F.col("agent_name").isNotNull())
        .groupBy("agent_name", "usage_date")
        .agg(F.coalesce(F.sum("line_cost").cast("double"), F.lit(0.0)).alias("cost"))
    )
    days = daily.select("agent_name").distinct().select(
        "agent_name", F.explode(F.sequence(date_lit(first), date_lit(d))).alias("usage_date")
    )
    filled = days.join(daily, ["agent_name", "usage_date"], "left").withColumn("cost", F.coalesce("cost", F.lit(0.0)))
    # Larger struct = more cost, then earlier date (a larger day offset).
    peak = F.max(F.struct(F.col("cost"), F.datediff(date_lit(d), F.col("usage_date")).alias("back"), F.col("usage_date")))
    low = F.min(F.struct(F.col("cost"), F.col("usage_date")))
    return (
        filled.groupBy("agent_name")
        .agg(F.sum("cost").alias("total_cost"), peak.alias("peak"), low.alias("low"))
        .select(
            "agent_name",
            "total_cost",
            (F.col("total_cost") / F.lit(7.0)).alias("avg_daily_cost"),
            F.col("peak.usage_date").alias("peak_date"),
            F.col("peak.cost").alias("peak_cost"),
            F.col("low.usage_date").alias("low_date"),
            F.col("low.cost").alias("low_cost"),
        )
    )


def budget_projection(
    billing: DataFrame, prices: DataFrame, as_of: datetime = DEFAULT_AS_OF, budget: float = 40000.0
) -> DataFrame:
    """Month-to-date cost, daily mean, projected month end and budget use."""
    d = day_of(as_of)
    month_start = d.replace(day=1)
    next_month = (month_start + timedelta(days=32)).replace(day=1)
    days_in_month = (next_month - month_start).days
    mtd = (
        priced_records(
            billing.filter(dates_between("usage_date", month_start, d) & (F.col("usage_start_time") <= ts_lit(as_of))),
            prices,
        )
        .agg(F.coalesce(F.sum("line_cost").cast("double"), F.lit(0.0)).alias("mtd_cost"))
    )
    return mtd.select(
        date_lit(month_start).alias("month_start"),
        "mtd_cost",
        F.lit(d.day).cast("int").alias("days_elapsed"),
        (F.col("mtd_cost") / F.lit(float(d.day))).alias("daily_avg"),
        (F.col("mtd_cost") / F.lit(float(d.day)) * F.lit(float(days_in_month))).alias("projected_month_end"),
        (F.col("mtd_cost") * F.lit(100.0) / F.lit(float(budget))).alias("budget_used_pct"),
        (F.col("mtd_cost") / F.lit(float(d.day)) * F.lit(float(days_in_month)) - F.lit(float(budget))).alias("variance"),
    )


def cost_forecast(billing: DataFrame, as_of: datetime = DEFAULT_AS_OF, horizon: int = 7) -> DataFrame:
    """Linear forecast of daily units per SKU from the last 14 complete days.

    Days without records count 0.  The least-squares fit needs only the sums
    of y and x*y over the days that have records, because the x values
    (0..13) are fixed; no zero rows are materialised.
    """
    d = day_of(as_of)
    origin = d - timedelta(days=14)
    n = 14
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    x = F.datediff(F.col("usage_date"), date_lit(origin)).cast("double")
    fit = (
        billing.filter(dates_between("usage_date", origin, d - timedelta(days=1)) & F.col("sku_name").isNotNull())
        .groupBy("sku_name", "usage_date")
        .agg(F.sum("usage_quantity").cast("double").alias("y"))
        .groupBy("sku_name")
        .agg(F.sum("y").alias("sy"), F.sum(F.col("y") * x).alias("sxy"))
        .withColumn("slope", (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx))
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(float(n)))
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return fit.select("sku_name", "slope", "intercept", steps).select(
        "sku_name",
        F.date_add(date_lit(d), F.col("h")).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * (F.col("h") + F.lit(14)).cast("double")).alias("forecast_units"),
        "slope",
    )


def cost_per_request(
    billing: DataFrame, prices: DataFrame, gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Seven-day list-price cost per request, per serving endpoint."""
    d = day_of(as_of)
    first = d - timedelta(days=6)
    cost = (
        priced_records(
            billing.filter(dates_between("usage_date", first, d) & (F.col("usage_start_time") <= ts_lit(as_of))), prices
        )
        .filter(F.col("agent_name").isNotNull())
        .groupBy(F.col("agent_name").alias("endpoint_name"))
        .agg(F.coalesce(F.sum("line_cost").cast("double"), F.lit(0.0)).alias("cost"))
    )
    requests = (
        gateway.filter(
            (F.col("event_time") >= ts_lit(day_start(first)))
            & (F.col("event_time") <= ts_lit(as_of))
            & F.col("endpoint_name").isNotNull()
        )
        .select("endpoint_name", "request_id")
        .groupBy("endpoint_name")
        .agg(F.countDistinct("request_id").alias("requests"))
    )
    return (
        cost.join(requests, "endpoint_name", "full")
        .select(
            "endpoint_name",
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
            F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        )
        .withColumn("cost_per_request", F.try_divide(F.col("cost"), F.col("requests").cast("double")))
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements over the source tables, for the default as_of
# 2026-12-31 12:00:00 UTC (D = 2026-12-31).  Tests compare the operators above
# with them.

_AS_OF = "TIMESTAMPTZ '2026-12-31 12:00:00+00'"
_WEEK = f"usage_date BETWEEN DATE '2026-12-24' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}"
_FORTNIGHT = f"usage_date BETWEEN DATE '2026-12-17' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}"
_PREVIOUS = "usage_date >= DATE '2026-12-17' AND usage_date < DATE '2026-12-24'"

USAGE_BY_SKU_ENDPOINT_SQL = f"""
SELECT sku_name, billing_origin_product, usage_metadata.endpoint_name AS endpoint_name,
       CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS total_dbus, COUNT(*) AS record_count
FROM billing_usage WHERE {_WEEK}
GROUP BY 1, 2, 3
ORDER BY total_dbus DESC, sku_name NULLS LAST, billing_origin_product NULLS LAST, endpoint_name NULLS LAST
LIMIT 50
"""

PREVIOUS_WEEK_USAGE_SQL = f"""
SELECT sku_name, CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS total_dbus
FROM billing_usage WHERE {_PREVIOUS} GROUP BY 1
"""

USAGE_BY_PRODUCT_SQL = f"""
SELECT billing_origin_product, CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS total_dbus,
       COUNT(DISTINCT sku_name) AS sku_count
FROM billing_usage WHERE {_WEEK} GROUP BY 1
"""

DAILY_USAGE_SQL = f"""
SELECT usage_date, CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS daily_dbus
FROM billing_usage WHERE {_FORTNIGHT} GROUP BY 1
"""

SERVING_USAGE_SQL = f"""
SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name,
       CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS total_dbus
FROM billing_usage WHERE {_WEEK} AND usage_metadata.endpoint_name IS NOT NULL
GROUP BY 1, 2
ORDER BY total_dbus DESC, endpoint_name NULLS LAST, sku_name NULLS LAST
LIMIT 30
"""

DAILY_USAGE_BY_PRODUCT_SQL = f"""
SELECT strftime(usage_date, '%Y-%m-%d') AS usage_date, billing_origin_product AS agent_name,
       CAST(SUM(usage_quantity) AS DOUBLE) AS daily_cost
FROM billing_usage WHERE {_FORTNIGHT} GROUP BY usage_date, billing_origin_product
"""

USAGE_BY_SKU_SQL = f"""
SELECT sku_name, CAST(SUM(usage_quantity) AS DOUBLE) AS total
FROM billing_usage WHERE {_WEEK} GROUP BY 1
"""

_WOW = f"""
WITH per_sku AS (
  SELECT sku_name,
         COALESCE(SUM(usage_quantity) FILTER (WHERE {_WEEK}), 0) AS cur,
         COALESCE(SUM(usage_quantity) FILTER (WHERE {_PREVIOUS}), 0) AS prev,
         COUNT(*) FILTER (WHERE {_WEEK}) AS cur_rows
  FROM billing_usage
  WHERE ({_WEEK}) OR ({_PREVIOUS})
  GROUP BY 1)
"""

WEEKLY_COST_SUMMARY_SQL = _WOW + """
SELECT CAST(ROUND(COALESCE(SUM(cur), 0) * 0.07, 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(CAST(COALESCE(SUM(cur), 0) - COALESCE(SUM(prev), 0) AS DECIMAL(38,10)) * 100
                  / NULLIF(CAST(COALESCE(SUM(prev), 0) AS DECIMAL(38,10)), 0), 2) AS DOUBLE) AS cost_change_pct,
       arg_min(sku_name, (-cur, sku_name)) FILTER (WHERE sku_name IS NOT NULL AND cur_rows > 0) AS top_spender
FROM per_sku
"""

COST_FINDINGS_SQL = _WOW + """
SELECT sku_name, current_units, previous_units, change_pct,
       CASE WHEN change_pct > 50 THEN 'HIGH'
            WHEN change_pct > 20 OR (previous_units = 0 AND current_units > 0) THEN 'MEDIUM'
            ELSE 'LOW' END AS severity
FROM (SELECT sku_name, CAST(cur AS DOUBLE) AS current_units, CAST(prev AS DOUBLE) AS previous_units,
             CAST((cur - prev) * 100 AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS change_pct
      FROM per_sku WHERE sku_name IS NOT NULL)
"""

_PRICED = """
WITH prices AS (SELECT DISTINCT sku_name, cloud, price_start_time, price_end_time, unit_price FROM list_prices),
priced AS (
  SELECT b.*, b.usage_metadata.endpoint_name AS agent_name, p.unit_price,
         b.usage_quantity * p.unit_price AS line_cost
  FROM billing_usage b LEFT JOIN prices p
    ON b.sku_name = p.sku_name AND b.cloud = p.cloud AND b.usage_start_time >= p.price_start_time
   AND (p.price_end_time IS NULL OR b.usage_start_time < p.price_end_time))
"""

PRICED_USAGE_SQL = _PRICED + """
SELECT usage_date, agent_name, sku_name, CAST(SUM(usage_quantity) AS DECIMAL(28,6)) AS units,
       CAST(ROUND(SUM(line_cost), 2) AS DECIMAL(28,2)) AS cost,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS unpriced_records
FROM priced GROUP BY 1, 2, 3
"""

COST_PER_REQUEST_SQL = _PRICED + f""",
cost AS (
  SELECT agent_name AS endpoint_name, COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) AS cost FROM priced
  WHERE usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}
    AND agent_name IS NOT NULL GROUP BY 1),
req AS (
  SELECT endpoint_name, COUNT(DISTINCT request_id) AS requests FROM gateway_usage
  WHERE event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= {_AS_OF}
    AND endpoint_name IS NOT NULL GROUP BY 1)
SELECT COALESCE(c.endpoint_name, r.endpoint_name) AS endpoint_name, COALESCE(c.cost, 0) AS cost,
       CAST(COALESCE(r.requests, 0) AS BIGINT) AS requests,
       COALESCE(c.cost, 0) / NULLIF(COALESCE(r.requests, 0), 0) AS cost_per_request
FROM cost c FULL JOIN req r ON c.endpoint_name = r.endpoint_name
"""

BUDGET_PROJECTION_SQL = _PRICED + f"""
SELECT DATE '2026-12-01' AS month_start, COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) AS mtd_cost,
       31 AS days_elapsed, COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) / 31 AS daily_avg,
       COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) / 31 * 31 AS projected_month_end,
       COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) * 100 / 40000 AS budget_used_pct,
       COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) / 31 * 31 - 40000 AS variance
FROM priced WHERE usage_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}
"""

COST_FORECAST_SQL = """
WITH daily AS (
  SELECT sku_name, date_diff('day', DATE '2026-12-17', usage_date) AS x, CAST(SUM(usage_quantity) AS DOUBLE) AS y
  FROM billing_usage
  WHERE usage_date BETWEEN DATE '2026-12-17' AND DATE '2026-12-30' AND sku_name IS NOT NULL
  GROUP BY 1, 2),
fit AS (
  SELECT sku_name, (14 * SUM(x * y) - 91 * SUM(y)) / (14 * 819 - 91 * 91) AS slope, SUM(y) AS sy FROM daily GROUP BY 1)
SELECT sku_name, CAST(DATE '2026-12-31' + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       (sy - slope * 91) / 14 + slope * (14 + h) AS forecast_units, slope
FROM fit, range(1, 8) t(h)
"""

COST_MONITOR_RUN_SQL = f"""
WITH per_sku AS (
  SELECT sku_name,
         COALESCE(SUM(usage_quantity) FILTER (WHERE {_WEEK}), 0) AS cur,
         COALESCE(SUM(usage_quantity) FILTER (WHERE {_PREVIOUS} AND usage_start_time <= {_AS_OF}), 0) AS prev
  FROM billing_usage
  WHERE ({_WEEK}) OR ({_PREVIOUS} AND usage_start_time <= {_AS_OF})
  GROUP BY 1),
rows AS (
  SELECT 'weekly_summary' AS analysis_type, 'ALL' AS agent_name, COALESCE(SUM(cur), 0) AS cur, COALESCE(SUM(prev), 0) AS prev
  FROM per_sku
  UNION ALL
  SELECT 'agent_finding', sku_name, cur, prev FROM per_sku WHERE sku_name IS NOT NULL)
SELECT {_AS_OF} AS run_timestamp, analysis_type, agent_name, CAST(ROUND(cur * 0.07, 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(CAST(cur - prev AS DECIMAL(38,10)) * 100 / NULLIF(CAST(prev AS DECIMAL(38,10)), 0), 2) AS DOUBLE)
         AS cost_change_pct
FROM rows
"""

AGENT_COST_BREAKDOWN_SQL = _PRICED + f""",
g AS (
  SELECT agent_name, sku_name,
         CAST(COALESCE(ROUND(SUM(line_cost) FILTER (WHERE usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31'
                                               AND usage_start_time <= {_AS_OF}), 2), 0) AS DECIMAL(28,2)) AS current_cost,
         CAST(COALESCE(ROUND(SUM(line_cost) FILTER (WHERE usage_date BETWEEN DATE '2026-12-18' AND DATE '2026-12-24'), 2), 0)
              AS DECIMAL(28,2)) AS previous_cost
  FROM priced
  WHERE (usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF})
     OR usage_date BETWEEN DATE '2026-12-18' AND DATE '2026-12-24'
  GROUP BY 1, 2)
SELECT agent_name, sku_name, current_cost, previous_cost,
       CAST(current_cost * 100 AS DOUBLE) / NULLIF(CAST(SUM(current_cost) OVER () AS DOUBLE), 0) AS share_pct,
       CAST(rank() OVER (ORDER BY current_cost DESC) AS INTEGER) AS cost_rank,
       CAST((current_cost - previous_cost) * 100 AS DOUBLE) / NULLIF(CAST(previous_cost AS DOUBLE), 0) AS change_pct
FROM g
"""

DAILY_SPEND_PROFILE_SQL = _PRICED + f""",
d AS (
  SELECT agent_name, usage_date, COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) AS cost FROM priced
  WHERE usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}
    AND agent_name IS NOT NULL
  GROUP BY 1, 2),
f AS (
  SELECT a.agent_name, CAST(day AS DATE) AS usage_date, COALESCE(d.cost, 0) AS cost
  FROM (SELECT DISTINCT agent_name FROM d) a
  CROSS JOIN generate_series(DATE '2026-12-25', DATE '2026-12-31', INTERVAL 1 DAY) t(day)
  LEFT JOIN d ON d.agent_name = a.agent_name AND d.usage_date = CAST(t.day AS DATE))
SELECT agent_name, SUM(cost) AS total_cost, SUM(cost) / 7.0 AS avg_daily_cost,
       arg_min(usage_date, (-cost, usage_date)) AS peak_date, MAX(cost) AS peak_cost,
       arg_min(usage_date, (cost, usage_date)) AS low_date, MIN(cost) AS low_cost
FROM f GROUP BY 1
"""


def token_cost_efficiency(
    billing: DataFrame, prices: DataFrame, gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Seven-day list-price cost per thousand tokens served, per serving
    endpoint: the priced billing of the endpoint over D-6 .. D against the
    tokens of its requests since the start of D-6 (copies once)."""
    from opswatch.settings import GATEWAY_COPIES

    d = day_of(as_of)
    first = d - timedelta(days=6)
    spend = (
        priced_records(billing.filter(dates_between("usage_date", first, d) & (F.col("usage_start_time") <= ts_lit(as_of))), prices)
        .filter(F.col("agent_name").isNotNull())
        .groupBy(F.col("agent_name").alias("endpoint_name"))
        .agg(F.coalesce(F.sum("line_cost").cast("double"), F.lit(0.0)).alias("cost"))
    )
    tokens = (
        gateway.filter(
            (F.col("event_time") >= ts_lit(day_start(first))) & (F.col("event_time") <= ts_lit(as_of)) & F.col("endpoint_name").isNotNull()
        )
        .dropDuplicates(list(GATEWAY_COPIES))
        .groupBy("endpoint_name")
        .agg(F.coalesce(F.sum("total_tokens"), F.lit(0)).alias("total_tokens"))
    )
    return (
        spend.join(tokens, "endpoint_name", "full")
        .select(
            "endpoint_name",
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
            F.coalesce("total_tokens", F.lit(0)).cast("long").alias("total_tokens"),
        )
        .withColumn("cost_per_1k_tokens", F.try_divide(F.col("cost") * F.lit(1000.0), F.col("total_tokens").cast("double")))
    )


TOKEN_COST_EFFICIENCY_SQL = _PRICED + f""",
cost AS (
  SELECT agent_name AS endpoint_name, COALESCE(CAST(SUM(line_cost) AS DOUBLE), 0) AS cost FROM priced
  WHERE usage_date BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' AND usage_start_time <= {_AS_OF}
    AND agent_name IS NOT NULL GROUP BY 1),
tok AS (
  SELECT endpoint_name, COALESCE(SUM(total_tokens), 0) AS total_tokens
  FROM (SELECT * FROM gateway_usage WHERE event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= {_AS_OF}
          AND endpoint_name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
  GROUP BY 1)
SELECT COALESCE(c.endpoint_name, t.endpoint_name) AS endpoint_name, COALESCE(c.cost, 0) AS cost,
       CAST(COALESCE(t.total_tokens, 0) AS BIGINT) AS total_tokens,
       COALESCE(c.cost, 0) * 1000.0 / NULLIF(COALESCE(t.total_tokens, 0), 0) AS cost_per_1k_tokens
FROM cost c FULL JOIN tok t ON c.endpoint_name = t.endpoint_name
"""
