"""Stage composition from the input tables in a data folder.

Each function returns a lazy DataFrame; nothing runs until a job acts on it.
A job that uses one stage several times should persist it once (see
:func:`returnwise.session.cut_lineage`) rather than re-running the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators.catalog import catalog_from_features, slim_history
from returnwise.operators.cleaning import clean_lines
from returnwise.operators.consolidation import consolidate_visits
from returnwise.operators.datasets import churn_dataset, label_churn, regression_dataset
from returnwise.operators.history import history_windows, visit_features
from returnwise.sources.tables import (OOF_SCORES, REQUEST_LOG, SERVICE_PLANS, VISIT_INTAKES, WORK_LINES,
                                       read_table)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORK_LINES)


def plans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERVICE_PLANS)


def cleaned(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return clean_lines(raw_lines(spark, data_dir), cfg)


def visits(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return consolidate_visits(cleaned(spark, data_dir, cfg), cfg)


def windows(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits with their history but no running medians, without the features that need the maintenance plans."""
    return history_windows(visits(spark, data_dir, cfg), medians=False, piece=cfg.history_piece, lines=raw_lines(spark, data_dir))


def features(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT, medians: bool = True, latest: bool = False) -> DataFrame:
    """Visits, or each vehicle's latest one, with their features; reports that read no running median save its cost."""
    return visit_features(visits(spark, data_dir, cfg), plans_table(spark, data_dir), cfg, medians=medians,
                          lines=raw_lines(spark, data_dir), latest=latest)


def labelled(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT, medians: bool = True) -> DataFrame:
    """Features with churn labels; the cut-off date comes from the visits, so their history is built once."""
    known = visits(spark, data_dir, cfg)
    rows = visit_features(known, plans_table(spark, data_dir), cfg, medians=medians, lines=raw_lines(spark, data_dir))
    return label_churn(rows, cfg, dates=known)


def regression(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return regression_dataset(features(spark, data_dir, cfg), cfg)


def churn(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return churn_dataset(labelled(spark, data_dir, cfg), cfg)


def catalog(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return catalog_from_features(features(spark, data_dir, cfg, latest=True), cfg)


def history(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return slim_history(visits(spark, data_dir, cfg))


def intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VISIT_INTAKES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUEST_LOG)


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OOF_SCORES)
