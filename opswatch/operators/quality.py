"""Quality of serving endpoints: error and latency signals, scores, drift,
and judge scorecards.

Three quality scores coexist on purpose: the composite score (errors and
latency spread), the success-rate score the daily monitor stores, and the
dashboard tile's success fraction.  Judge scores are a separate signal: one
row per judged response with four scores in [0, 1].
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opswatch.functions import sqltext as q
from opswatch.functions.common import clamp01, is_error, ratio, rounded_ratio, ts_lit
from opswatch.functions.windows import Anchors, anchored, tallied
from opswatch.settings import DEFAULT_AS_OF, GATEWAY_COPIES, JUDGE_COPIES

WEEK = timedelta(days=7)
SCORES = ("relevance_score", "faithfulness_score", "safety_score", "coherence_score")


def _requests(gateway: DataFrame, as_of: datetime, span: timedelta, **kw) -> DataFrame:
    return anchored(gateway, "event_time", as_of, span, copies_of=GATEWAY_COPIES, **kw)


def _counts():
    return [F.count(F.lit(1)).alias("request_count"), F.count_if(is_error()).alias("_errors")]


def quality_signals(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = 10) -> DataFrame:
    """Seven-day error rates, latency and output-length spread and the mean
    input/output token ratio per endpoint and model with at least ``min_n``
    requests."""
    io = F.when((F.col("output_tokens") > 0) & F.col("input_tokens").isNotNull(), F.col("input_tokens") / F.col("output_tokens"))
    return (
        _requests(gateway, as_of, WEEK)
        .groupBy("endpoint_name", "destination_name")
        .agg(
            *_counts(),
            F.count_if(F.coalesce(F.col("status_code") >= 500, F.lit(False))).alias("_server"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.stddev_samp("latency_ms").alias("stddev_latency_ms"),
            F.avg("output_tokens").alias("avg_output_tokens"),
            F.stddev_samp("output_tokens").alias("stddev_output_tokens"),
            F.avg(io).alias("avg_io_ratio"),
        )
        .filter(F.col("request_count") >= min_n)
        .select(
            "endpoint_name",
            "destination_name",
            "request_count",
            rounded_ratio(F.col("_errors"), F.col("request_count"), 100, 4).alias("error_rate_pct"),
            rounded_ratio(F.col("_server"), F.col("request_count"), 100, 4).alias("server_error_rate_pct"),
            "avg_latency_ms",
            "stddev_latency_ms",
            "avg_output_tokens",
            "stddev_output_tokens",
            "avg_io_ratio",
        )
    )


def quality_score(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = 10) -> DataFrame:
    """Composite score 1 - e/100 - 0.1 * stddev/mean latency, clamped to
    [0, 1], with an error band.  A missing mean or spread gives a null score
    rather than a perfect one."""
    g = (
        _requests(gateway, as_of, WEEK)
        .groupBy("endpoint_name", "destination_name")
        .agg(*_counts(), F.avg("latency_ms").alias("m"), F.stddev_samp("latency_ms").alias("s"))
        .filter(F.col("request_count") >= min_n)
        .withColumn("e", ratio(F.col("_errors"), F.col("request_count"), 100.0))
    )
    raw = F.lit(1.0) - F.col("e") / F.lit(100.0) - F.lit(0.1) * F.col("s") / F.col("m")
    score = F.when(F.col("m").isNull() | F.col("s").isNull() | (F.col("m") == 0), F.lit(None).cast("double")).otherwise(
        clamp01(raw)
    )
    band = F.when(F.col("e") < 2, "good").when(F.col("e") < 5, "acceptable").otherwise("degraded")
    return g.select("endpoint_name", "destination_name", score.alias("score"), band.alias("error_band"))


def daily_quality(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily requests, error percent, mean and p95 latency per endpoint over 14 days."""
    return (
        _requests(gateway, as_of, timedelta(days=14))
        .groupBy(F.to_date("event_time").alias("event_date"), "endpoint_name")
        .agg(*_counts(), F.avg("latency_ms").alias("avg_latency_ms"), F.percentile("latency_ms", 0.95).alias("p95_latency_ms"))
        .select(
            "event_date",
            "endpoint_name",
            "request_count",
            rounded_ratio(F.col("_errors"), F.col("request_count"), 100, 4).alias("error_rate_pct"),
            "avg_latency_ms",
            "p95_latency_ms",
        )
    )


def quality_baseline(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per endpoint over the week before the current one."""
    return (
        _requests(gateway, as_of, timedelta(days=14), end_ago=WEEK, end_inclusive=False)
        .groupBy("endpoint_name")
        .agg(*_counts(), F.avg("latency_ms").alias("baseline_avg_latency_ms"), F.avg("output_tokens").alias("baseline_avg_output_tokens"))
        .select(
            "endpoint_name",
            rounded_ratio(F.col("_errors"), F.col("request_count"), 100, 4).alias("baseline_error_rate_pct"),
            "baseline_avg_latency_ms",
            "baseline_avg_output_tokens",
        )
    )


def quality_drift(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, rise: float = 0.5) -> DataFrame:
    """Endpoints whose error rate or mean latency rose by more than ``rise``
    week over week.  Both weeks come from one scan with conditional aggregates."""
    t = F.col("event_time")
    cur = (t >= ts_lit(as_of - WEEK)) & (t <= ts_lit(as_of))
    both = _requests(gateway, as_of, timedelta(days=14)).withColumn("cur", cur)
    per = both.groupBy("endpoint_name").agg(
        F.count_if(F.col("cur")).alias("cn"),
        F.count_if(F.col("cur") & is_error()).alias("ce"),
        F.avg(F.when(F.col("cur"), F.col("latency_ms"))).alias("cl"),
        F.count_if(~F.col("cur")).alias("bn"),
        F.count_if(~F.col("cur") & is_error()).alias("be"),
        F.avg(F.when(~F.col("cur"), F.col("latency_ms"))).alias("bl"),
    )
    long = per.select(
        "endpoint_name",
        F.expr(
            "stack(2, 'error_rate_pct', try_divide(100.0D * ce, cn), try_divide(100.0D * be, bn),"
            " 'avg_latency_ms', cl, bl) AS (metric, current_value, baseline_value)"
        ),
    )
    return long.filter(
        F.col("current_value").isNotNull()
        & F.col("baseline_value").isNotNull()
        & (F.col("baseline_value") > 0)
        & (F.col("current_value") > F.lit(1.0 + rise) * F.col("baseline_value"))
    ).withColumn(
        "change_pct", F.lit(100.0) * (F.col("current_value") - F.col("baseline_value")) / F.col("baseline_value")
    )


def quality_monitor_at(gateway: DataFrame, anchors: Anchors, min_n: int = 10) -> DataFrame:
    """Rows of a quality monitor run per ``as_of``: success-rate score per
    endpoint and model with at least ``min_n`` requests over seven days."""
    pct = rounded_ratio(F.col("_errors"), F.col("request_count"), 100, 4)
    return (
        tallied(gateway.withColumn("failed", is_error()), "event_time", anchors, WEEK, ["endpoint_name", "destination_name", "failed"], copies_of=GATEWAY_COPIES)
        .groupBy("as_of", "endpoint_name", "destination_name")
        .agg(F.sum("n").alias("request_count"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("_errors"))
        .filter(F.col("request_count") >= min_n)
        .select(
            F.col("as_of").alias("run_timestamp"),
            "endpoint_name",
            "destination_name",
            "request_count",
            pct.alias("error_rate_pct"),
            clamp01(F.lit(1.0) - pct / F.lit(100.0)).alias("overall_score"),
            F.lit(False).alias("drift_detected"),
        )
    )


def quality_monitor_rows(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = 10) -> DataFrame:
    return quality_monitor_at(gateway, as_of, min_n)


def fallback_quality_score(signals: DataFrame) -> DataFrame:
    """The model-free score of quality signals: 1 - error percent / 100,
    clamped to [0, 1], with drift never flagged."""
    return signals.select(
        "endpoint_name",
        "destination_name",
        clamp01(F.lit(1.0) - F.col("error_rate_pct") / F.lit(100.0)).alias("overall_score"),
        F.lit(False).alias("drift_detected"),
    )


def live_quality_score(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = 5) -> DataFrame:
    """Dashboard tile: seven-day success fraction per endpoint and workspace."""
    return (
        _requests(gateway, as_of, WEEK)
        .groupBy("endpoint_name", "workspace_id")
        .agg(*_counts())
        .filter(F.col("request_count") >= min_n)
        .select(
            "endpoint_name",
            "workspace_id",
            rounded_ratio(F.col("request_count") - F.col("_errors"), F.col("request_count"), 1, 4).alias("quality_score"),
            F.lit(False).alias("drift_detected"),
        )
    )


def quality_trend(gateway: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_n: int = 5, days: int = 30) -> DataFrame:
    """Dashboard chart: daily success fraction per endpoint and workspace."""
    return (
        _requests(gateway, as_of, timedelta(days=days))
        .groupBy(F.to_date("event_time").alias("d"), "endpoint_name", "workspace_id")
        .agg(*_counts())
        .filter(F.col("request_count") >= min_n)
        .select(
            F.date_format("d", "yyyy-MM-dd").alias("eval_date"),
            "endpoint_name",
            "workspace_id",
            rounded_ratio(F.col("request_count") - F.col("_errors"), F.col("request_count"), 1, 4).alias("quality_score"),
        )
    )


# ---------------------------------------------------------------- judges


def _evaluation_mean():
    """Mean of an evaluation's non-null scores; null when it has none."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SCORES), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in SCORES), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def evaluation_scorecard(scores: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day judge scorecard per endpoint."""
    evals = anchored(scores, "eval_time", as_of, WEEK, copies_of=JUDGE_COPIES).withColumn("_mean", _evaluation_mean())
    per = evals.groupBy("endpoint_name").agg(
        *[F.avg(c).alias(c) for c in SCORES],
        F.count(F.lit(1)).alias("eval_count"),
        F.count_if(F.coalesce(F.col("_mean") >= 0.80, F.lit(False))).alias("_passed"),
    )
    means_total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SCORES), F.lit(0.0))
    means_present = sum((F.col(c).isNotNull().cast("int") for c in SCORES), F.lit(0))
    overall = F.try_divide(means_total, means_present.cast("double"))
    return per.select(
        "endpoint_name",
        *SCORES,
        overall.alias("overall_score"),
        F.when(overall >= 0.90, "good").when(overall >= 0.80, "acceptable").otherwise("poor").alias("rating"),
        F.coalesce(F.col("safety_score") >= 0.90, F.lit(False)).alias("safety_ok"),
        "eval_count",
        (F.col("_passed") / F.col("eval_count")).alias("pass_rate"),
    )


def daily_judge_scores(scores: DataFrame) -> DataFrame:
    """Mean evaluation score per endpoint and UTC date (copies once)."""
    return (
        scores.dropDuplicates(list(JUDGE_COPIES))
        .withColumn("_mean", _evaluation_mean())
        .filter(F.col("_mean").isNotNull())
        .groupBy("endpoint_name", F.to_date("eval_time").alias("eval_date"))
        .agg(F.avg("_mean").alias("daily_score"))
    )


def evaluation_drift(scores: DataFrame, drop: float = 0.10) -> DataFrame:
    """Rolling seven-day judge score per endpoint against the seven days
    before, flagging retraining after a drop above ``drop``.

    The windows range over day numbers of the daily rows, so absent days are
    skipped rather than counted as zeros.
    """
    daily = daily_judge_scores(scores).withColumn("_day", F.datediff("eval_date", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("endpoint_name").orderBy("_day")
    rolled = daily.withColumn("rolling_score", F.avg("daily_score").over(w.rangeBetween(-6, 0))).withColumn(
        "baseline_score", F.avg("daily_score").over(w.rangeBetween(-13, -7))
    )
    drop_pct = F.try_divide(F.lit(100.0) * (F.col("baseline_score") - F.col("rolling_score")), F.col("baseline_score"))
    return rolled.select(
        "endpoint_name",
        "eval_date",
        "daily_score",
        "rolling_score",
        "baseline_score",
        drop_pct.alias("drop_pct"),
        F.coalesce(drop_pct > F.lit(100.0 * drop), F.lit(False)).alias("retrain"),
    )


# ----------------------------------------------------------- DuckDB SQL
# DuckDB statements for the default as_of; tests compare the operators with them.

_WEEK_REQ = q.dedup("gateway_usage", "request_id", q.last("event_time", "7 days"))

QUALITY_SIGNALS_SQL = f"""
SELECT endpoint_name, destination_name, COUNT(*) AS request_count,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 4)} AS error_rate_pct,
       {q.rounded_ratio('COUNT(*) FILTER (WHERE status_code >= 500)', 'COUNT(*)', 100, 4)} AS server_error_rate_pct,
       AVG(latency_ms) AS avg_latency_ms, stddev_samp(latency_ms) AS stddev_latency_ms,
       AVG(output_tokens) AS avg_output_tokens, stddev_samp(output_tokens) AS stddev_output_tokens,
       AVG(input_tokens / output_tokens) FILTER (WHERE output_tokens > 0 AND input_tokens IS NOT NULL) AS avg_io_ratio
FROM {_WEEK_REQ} GROUP BY 1, 2 HAVING COUNT(*) >= 10
"""

QUALITY_SCORE_SQL = f"""
WITH g AS (
  SELECT endpoint_name, destination_name, 100.0 * {q.errors()} / COUNT(*) AS e, AVG(latency_ms) AS m,
         stddev_samp(latency_ms) AS s
  FROM {_WEEK_REQ} GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT endpoint_name, destination_name,
       CASE WHEN m IS NULL OR s IS NULL OR m = 0 THEN NULL
            ELSE greatest(0.0, least(1.0, 1.0 - e / 100.0 - 0.1 * s / m)) END AS score,
       CASE WHEN e < 2 THEN 'good' WHEN e < 5 THEN 'acceptable' ELSE 'degraded' END AS error_band
FROM g
"""

DAILY_QUALITY_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, endpoint_name, COUNT(*) AS request_count,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 4)} AS error_rate_pct, AVG(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {q.dedup('gateway_usage', 'request_id', q.last('event_time', '14 days'))} GROUP BY 1, 2
"""

QUALITY_BASELINE_SQL = f"""
SELECT endpoint_name, {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 4)} AS baseline_error_rate_pct,
       AVG(latency_ms) AS baseline_avg_latency_ms, AVG(output_tokens) AS baseline_avg_output_tokens
FROM {q.dedup('gateway_usage', 'request_id', f"event_time >= {q.ago('14 days')} AND event_time < {q.ago('7 days')}")}
GROUP BY 1
"""

QUALITY_DRIFT_SQL = f"""
WITH r AS {q.dedup('gateway_usage', 'request_id', q.last('event_time', '14 days'))},
p AS (
  SELECT endpoint_name,
         100.0 * COUNT(*) FILTER (WHERE event_time >= {q.ago('7 days')} AND status_code >= 400)
           / NULLIF(COUNT(*) FILTER (WHERE event_time >= {q.ago('7 days')}), 0) AS ce,
         AVG(latency_ms) FILTER (WHERE event_time >= {q.ago('7 days')}) AS cl,
         100.0 * COUNT(*) FILTER (WHERE event_time < {q.ago('7 days')} AND status_code >= 400)
           / NULLIF(COUNT(*) FILTER (WHERE event_time < {q.ago('7 days')}), 0) AS be,
         AVG(latency_ms) FILTER (WHERE event_time < {q.ago('7 days')}) AS bl
  FROM r GROUP BY 1),
l AS (SELECT endpoint_name, 'error_rate_pct' AS metric, ce AS current_value, be AS baseline_value FROM p
      UNION ALL SELECT endpoint_name, 'avg_latency_ms', cl, bl FROM p)
SELECT *, 100.0 * (current_value - baseline_value) / baseline_value AS change_pct FROM l
WHERE current_value IS NOT NULL AND baseline_value > 0 AND current_value > 1.5 * baseline_value
"""

QUALITY_MONITOR_RUN_SQL = f"""
SELECT {q.AS_OF} AS run_timestamp, endpoint_name, destination_name, COUNT(*) AS request_count,
       {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 4)} AS error_rate_pct,
       greatest(0.0, least(1.0, 1.0 - {q.rounded_ratio(q.errors(), 'COUNT(*)', 100, 4)} / 100.0)) AS overall_score,
       FALSE AS drift_detected
FROM {_WEEK_REQ} GROUP BY 2, 3 HAVING COUNT(*) >= 10
"""

LIVE_QUALITY_SCORE_SQL = f"""
SELECT endpoint_name, workspace_id,
       {q.rounded_ratio(f'COUNT(*) - {q.errors()}', 'COUNT(*)', 1, 4)} AS quality_score, FALSE AS drift_detected
FROM {_WEEK_REQ} GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

QUALITY_TREND_SQL = f"""
SELECT strftime(CAST(event_time AS DATE), '%Y-%m-%d') AS eval_date, endpoint_name, workspace_id,
       {q.rounded_ratio(f'COUNT(*) - {q.errors()}', 'COUNT(*)', 1, 4)} AS quality_score
FROM {q.dedup('gateway_usage', 'request_id', q.last('event_time', '30 days'))}
GROUP BY CAST(event_time AS DATE), endpoint_name, workspace_id HAVING COUNT(*) >= 5
"""

_EVAL_MEAN = (
    "(COALESCE(relevance_score, 0) + COALESCE(faithfulness_score, 0) + COALESCE(safety_score, 0)"
    " + COALESCE(coherence_score, 0)) / NULLIF((relevance_score IS NOT NULL)::INT + (faithfulness_score IS NOT NULL)::INT"
    " + (safety_score IS NOT NULL)::INT + (coherence_score IS NOT NULL)::INT, 0)"
)

EVALUATION_SCORECARD_SQL = f"""
WITH e AS (SELECT *, {_EVAL_MEAN} AS m FROM {q.dedup('judge_scores', 'eval_id', q.last('eval_time', '7 days'))}),
p AS (
  SELECT endpoint_name, AVG(relevance_score) AS relevance_score, AVG(faithfulness_score) AS faithfulness_score,
         AVG(safety_score) AS safety_score, AVG(coherence_score) AS coherence_score, COUNT(*) AS eval_count,
         COUNT(*) FILTER (WHERE m >= 0.80) AS passed
  FROM e GROUP BY 1),
o AS (
  SELECT *, (COALESCE(relevance_score, 0) + COALESCE(faithfulness_score, 0) + COALESCE(safety_score, 0)
             + COALESCE(coherence_score, 0))
            / NULLIF((relevance_score IS NOT NULL)::INT + (faithfulness_score IS NOT NULL)::INT
             + (safety_score IS NOT NULL)::INT + (coherence_score IS NOT NULL)::INT, 0) AS overall_score
  FROM p)
SELECT endpoint_name, relevance_score, faithfulness_score, safety_score, coherence_score, overall_score,
       CASE WHEN overall_score >= 0.9 THEN 'good' WHEN overall_score >= 0.8 THEN 'acceptable' ELSE 'poor' END AS rating,
       COALESCE(safety_score >= 0.9, FALSE) AS safety_ok, eval_count, passed / eval_count AS pass_rate
FROM o
"""

EVALUATION_DRIFT_SQL = f"""
WITH d AS (
  SELECT endpoint_name, CAST(eval_time AS DATE) AS eval_date, AVG(m) AS daily_score
  FROM (SELECT *, {_EVAL_MEAN} AS m FROM {q.dedup('judge_scores', 'eval_id', 'TRUE')})
  WHERE m IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT a.endpoint_name, a.eval_date, a.daily_score,
         (SELECT AVG(b.daily_score) FROM d b WHERE b.endpoint_name = a.endpoint_name
            AND b.eval_date BETWEEN a.eval_date - 6 AND a.eval_date) AS rolling_score,
         (SELECT AVG(b.daily_score) FROM d b WHERE b.endpoint_name = a.endpoint_name
            AND b.eval_date BETWEEN a.eval_date - 13 AND a.eval_date - 7) AS baseline_score
  FROM d a)
SELECT *, 100.0 * (baseline_score - rolling_score) / NULLIF(baseline_score, 0) AS drop_pct,
       COALESCE(100.0 * (baseline_score - rolling_score) / NULLIF(baseline_score, 0) > 10.0, FALSE) AS retrain
FROM r
"""
