"""Diagnostic jobs over the visit history: each takes (spark, data_dir)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import diagnostics, workshop
from returnwise.plans import stages


def own_sale_first_return(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How dealer-sold vehicles come back for their first visit after delivery."""
    return diagnostics.own_sale_first_return(stages.features(spark, data_dir, cfg, medians=False), cfg)


def return_rhythm_by_origin(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How often vehicles with history come back, per origin."""
    return diagnostics.return_rhythm_by_origin(stages.features(spark, data_dir, cfg, medians=False), cfg)


def coverage_by_origin(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Single-visit vehicles per origin."""
    return diagnostics.coverage_by_origin(stages.features(spark, data_dir, replace(cfg, history_piece=None), medians=False))


def stay_days_summary(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Days in the workshop per visit."""
    return diagnostics.stay_days_summary(stages.features(spark, data_dir, replace(cfg, history_piece=None), medians=False))


def approx_rhythm_quantiles(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Sketch-based return-interval percentiles per origin and model year."""
    return diagnostics.approx_rhythm_quantiles(stages.features(spark, data_dir, cfg, medians=False), cfg)


def approx_distinct_subjects(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Sketch-based distinct vehicles per brand and month."""
    return diagnostics.approx_distinct_subjects(stages.visits(spark, data_dir, cfg), cfg)


def workshop_occupancy_by_day(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Vehicles standing in the workshop on each day, by work type."""
    return workshop.workshop_occupancy_by_day(stages.visits(spark, data_dir, cfg))


def discards_by_month(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits that typing errors make useless for training, by month and cause."""
    return workshop.discards_by_month(stages.features(spark, data_dir, cfg, medians=False), cfg)


def return_survival_curve(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How long vehicles stay away after a visit, by work type, with last visits as censored ones."""
    return workshop.return_survival_curve(stages.windows(spark, data_dir, cfg))


def split_vehicle_histories(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Vehicles whose history is torn apart by different spellings of their VIN."""
    return workshop.split_vehicle_histories(stages.visits(spark, data_dir, cfg))
