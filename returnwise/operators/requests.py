"""Scoring-service request log: traffic summary, slow requests, daily latency.

The log is delivered at-least-once: rows with the same ``request_id`` are
copies and count once.  De-duplication is a hash shuffle on ``request_id``
(evenly spread); filters that copies share (e.g. latency) run before it so
they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings

LOG_COLUMNS = ("request_id", "ts", "route", "method", "status", "latency_ms")


def distinct_requests(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["request_id"])


def request_log_summary(log: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Requests, errors, error %, and latency mean/p50/p95 of the most recent requests.

    The most recent requests are a top-k (``orderBy().limit()`` plans a
    per-partition top-k and a small merge), so only k rows ever meet.
    """
    requests = distinct_requests(log)
    totals = requests.agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("ok")).alias("errors"))
    recent = requests.orderBy(F.desc("ts"), F.desc("request_id")).limit(cfg.recent_requests)
    latency = recent.agg(F.avg("latency_ms").alias("mean"),
                         F.percentile("latency_ms", F.array(F.lit(0.5), F.lit(0.95))).alias("q"))
    both = totals.crossJoin(latency)
    return both.select(
        "requests", "errors",
        F.coalesce(F.round(100.0 * F.col("errors") / F.nullif(F.col("requests"), F.lit(0)), 2), F.lit(0.0))
         .alias("error_pct"),
        F.coalesce(F.round("mean", 2), F.lit(0.0)).alias("latency_mean"),
        F.coalesce(F.round(F.col("q")[0], 2), F.lit(0.0)).alias("latency_p50"),
        F.coalesce(F.round(F.col("q")[1], 2), F.lit(0.0)).alias("latency_p95"),
    )


def slow_requests(log: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Requests slower than the slow-request threshold (strictly above)."""
    slow = log.where(F.col("latency_ms") > F.lit(cfg.slow_request_ms)).select(*LOG_COLUMNS)
    return distinct_requests(slow)


def daily_latency_quantiles(log: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Exact request count and sketch-based p50/p95/p99 latency per day."""
    accuracy = int(round(1.0 / cfg.quantile_rank_error))
    per_day = distinct_requests(log).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return per_day.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                          F.col("q")[2].alias("p99"))


def route_template(route):
    """Collapse per-vehicle scoring paths to one template; other paths stay as they are."""
    return F.when(route.startswith("/predict/vin/"), F.lit("/predict/vin/{vin}/ingreso")).otherwise(route)


# Reference SQL (DuckDB) over the ``request_log`` view.
REQUEST_LOG_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
t AS (SELECT count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS errors FROM r),
recent AS (SELECT latency_ms FROM r ORDER BY ts DESC, request_id DESC LIMIT 1000),
l AS (SELECT avg(latency_ms) AS m, quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95
      FROM recent)
SELECT requests, errors, coalesce(round(100.0 * errors / nullif(requests, 0), 2), 0.0) AS error_pct,
       coalesce(round(m, 2), 0.0) AS latency_mean, coalesce(round(p50, 2), 0.0) AS latency_p50,
       coalesce(round(p95, 2), 0.0) AS latency_p95
FROM t, l
"""

SLOW_REQUESTS_SQL = """
SELECT DISTINCT request_id, ts, route, method, status, latency_ms FROM request_log WHERE latency_ms > 200
"""
