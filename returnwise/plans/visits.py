"""Jobs over the visit data: each takes (spark, data_dir) and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import cleaning, datasets, maintenance
from returnwise.operators.history import DERIVED_COLUMNS, HISTORY_COLUMNS
from returnwise.plans import stages


def clean_lines(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Typed work lines without void and storage lines."""
    return stages.cleaned(spark, data_dir, cfg)


def cleaning_counts(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Lines removed or altered by each cleaning rule."""
    return cleaning.cleaning_counts(stages.raw_lines(spark, data_dir), cfg)


def consolidated_visits(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per (vehicle, work order)."""
    return stages.visits(spark, data_dir, cfg)


def visit_history_windows(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Each visit's position, totals, return target and running gap statistics."""
    return stages.features(spark, data_dir, cfg).select("subject_id", "visit_id", *HISTORY_COLUMNS)


def visit_derived_features(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Each visit's age, stay, month, distance-cycle and plan features."""
    return stages.features(spark, data_dir, cfg).select("subject_id", "visit_id", *DERIVED_COLUMNS)


def maintenance_plan_by_year(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Maintenance plan of every model year seen in the visits."""
    return maintenance.maintenance_plan_by_year(stages.visits(spark, data_dir, cfg),
                                                stages.plans_table(spark, data_dir), cfg)


def subject_catalog(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per vehicle with the features of its latest visit."""
    return stages.catalog(spark, data_dir, cfg)


def slim_history(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The per-visit history scoring reads."""
    return stages.history(spark, data_dir, cfg)


def data_cutoff(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Latest entry date, visits and vehicles."""
    return datasets.data_cutoff(stages.visits(spark, data_dir, cfg))


def churn_labels(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Churn label and censoring flag of every visit."""
    return stages.labelled(spark, data_dir, cfg, medians=False).select(
        "subject_id", "visit_id", "days_to_return", "days_since_close", "churn", "censored")


def regression_dataset(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Days-to-return training rows."""
    return stages.regression(spark, data_dir, cfg)


def churn_dataset(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Churn training rows."""
    return stages.churn(spark, data_dir, cfg)


def dataset_funnel(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits surviving each regression filter."""
    return datasets.dataset_funnel(stages.features(spark, data_dir, cfg, medians=False), cfg)


def churn_horizon_sensitivity(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Churn dataset size and rate per horizon."""
    return datasets.churn_horizon_sensitivity(stages.features(spark, data_dir, cfg, medians=False), cfg)
