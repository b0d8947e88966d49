"""Evaluation jobs over out-of-fold churn scores: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import evaluation
from returnwise.plans import stages


def threshold_metrics(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Confusion counts and rates at the alert threshold per model and variant."""
    return evaluation.threshold_metrics(stages.oof_scores(spark, data_dir), threshold=cfg.alert_threshold)


def roc_auc_exact(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Exact ROC AUC per model and variant."""
    return evaluation.roc_auc_exact(stages.oof_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Histogram ROC AUC per model and variant."""
    return evaluation.roc_auc_binned(stages.oof_scores(spark, data_dir), cfg=cfg)


def average_precision(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Average precision per model and variant."""
    return evaluation.average_precision(stages.oof_scores(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Alert trade-off per threshold."""
    return evaluation.operating_points(stages.oof_scores(spark, data_dir), cfg=cfg)


def metrics_by_origin(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Metrics of every model and variant per vehicle origin."""
    return evaluation.metrics_by_origin(stages.oof_scores(spark, data_dir), cfg)


def churn_model_selection(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The churn model to deploy."""
    return evaluation.churn_model_selection(stages.oof_scores(spark, data_dir), cfg)
