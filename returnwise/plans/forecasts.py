"""Jobs that tell the workshop what to expect: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import forecasts
from returnwise.plans import stages
from returnwise.session import cut_lineage


def first_service_calls(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """When to call each sold vehicle that never came back."""
    return forecasts.first_service_calls(cut_lineage(stages.windows(spark, data_dir, cfg)), cfg)


def expected_returns_by_week(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Vehicles expected back in each of the next 26 weeks, by the type of their last work."""
    return forecasts.expected_returns_by_week(cut_lineage(stages.windows(spark, data_dir, cfg)))


def expected_jobs_next_quarter(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How often each job should be needed in the next 13 weeks."""
    return forecasts.expected_jobs(stages.cleaned(spark, data_dir, cfg), cut_lineage(stages.windows(spark, data_dir, cfg)))
