"""Scoring jobs: each takes (spark, data_dir) and scores against the serving
history and catalog built from the same folder's work lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import scoring
from returnwise.operators.catalog import slim_history
from returnwise.operators.datasets import churn_dataset, label_churn
from returnwise.operators.drift import feature_drift
from returnwise.operators.history import visit_features
from returnwise.plans import stages
from returnwise.plans.serving import serving_models
from returnwise.session import cut_lineage


def intake_validation(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Each intake's normalised fields and first failing check."""
    return scoring.validate_intakes(stages.intakes(spark, data_dir), stages.history(spark, data_dir, cfg), cfg)


def intake_last_visit_lookup(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Each intake's vehicle and latest visit in the serving history."""
    return scoring.last_visit_lookup(stages.intakes(spark, data_dir), stages.history(spark, data_dir, cfg))


def intake_recompute_features(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog row of each accepted intake's vehicle with the intake as its newest visit."""
    history = stages.history(spark, data_dir, cfg)
    validated = scoring.validate_intakes(stages.intakes(spark, data_dir), history, cfg)
    return scoring.recompute_with_intake(validated, history, stages.plans_table(spark, data_dir), cfg)


def days_to_maintenance(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Days until each catalog vehicle is due for maintenance."""
    return scoring.days_to_maintenance(stages.catalog(spark, data_dir, cfg), stages.plans_table(spark, data_dir), cfg)


def call_plan_from_plan_days(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Call window and state per vehicle with the own-median-gap stand-in prediction."""
    return scoring.call_plan(stages.catalog(spark, data_dir, cfg), stages.plans_table(spark, data_dir), cfg)


def advisor_message(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The advisor's call instruction per vehicle."""
    return scoring.advisor_message(call_plan_from_plan_days(spark, data_dir, cfg), cfg)


def service_summary(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """What the scoring service stands on."""
    return scoring.service_summary(stages.history(spark, data_dir, cfg), cfg)


def intake_batch_scoring(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Validate, recompute and score a batch of intakes with the saved models into call-plan records."""
    fitted = serving_models(spark, data_dir, cfg)
    history = cut_lineage(stages.history(spark, data_dir, cfg))
    validated = cut_lineage(scoring.validate_intakes(stages.intakes(spark, data_dir), history, cfg))
    return scoring.score_intakes(validated, history, stages.plans_table(spark, data_dir), fitted.cfg, fitted.predict)


def intake_feature_drift(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How far today's intakes differ from the churn training rows, input by input; both sides read the same visits, consolidated once."""
    visits, plans = cut_lineage(stages.visits(spark, data_dir, cfg)), stages.plans_table(spark, data_dir)
    train = churn_dataset(label_churn(visit_features(visits, plans, cfg), cfg, dates=visits), cfg)
    history = slim_history(visits)
    validated = cut_lineage(scoring.validate_intakes(stages.intakes(spark, data_dir), history, cfg))
    return feature_drift(train, scoring.recompute_with_intake(validated, history, plans, cfg))
