"""Request-log jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import requests
from returnwise.plans import stages


def request_log_summary(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Traffic, errors and recent latency of the scoring service."""
    return requests.request_log_summary(stages.requests(spark, data_dir), cfg)


def slow_requests(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Requests above the slow-request threshold."""
    return requests.slow_requests(stages.requests(spark, data_dir), cfg)


def daily_latency_quantiles(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily latency percentiles from a quantile sketch."""
    return requests.daily_latency_quantiles(stages.requests(spark, data_dir), cfg)
