"""Contract and ingest jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import contracts, datasets
from returnwise.operators.catalog import catalog_from_features, slim_history
from returnwise.session import cut_lineage
from returnwise.operators.history import visit_features
from returnwise.plans import stages
from returnwise.sources import exports
from returnwise.sources.tables import ERP_EXPORTS, read_table


def date_shape_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Share of day-first date texts in the raw lines."""
    return contracts.date_shape_check(stages.raw_lines(spark, data_dir), cfg)


def visits_contract_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits contract report."""
    return contracts.visits_contract_check(stages.visits(spark, data_dir, cfg), cfg)


def dataset_contract_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Training datasets contract report; both datasets come from one pass over the histories."""
    usable = cut_lineage(stages.labelled(spark, data_dir, cfg).where(datasets.quality_filter(cfg)).select(
        *datasets.DATASET_KEYS, *datasets.DATASET_FEATURES, "visit_total", "days_to_return", "churn"))
    return contracts.dataset_contract_check(datasets.regression_dataset(usable, cfg), datasets.churn_dataset(usable, cfg), cfg)


def catalog_contract_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog contract report."""
    return contracts.catalog_contract_check(stages.catalog(spark, data_dir, cfg), cfg)


def catalog_parity_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Differences between the catalog and one recomputed from the slim serving history alone.

    The visits are consolidated once; the published catalog is built from
    them and the recomputed one from their slim projection only.
    """
    visits = cut_lineage(stages.visits(spark, data_dir, cfg))
    plans = stages.plans_table(spark, data_dir)
    published = catalog_from_features(visit_features(visits, plans, cfg), cfg)
    recomputed = catalog_from_features(visit_features(slim_history(visits), plans, cfg), cfg)
    return contracts.parity_differences(published, recomputed)


def export_ingest(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Raw work lines parsed from every delivered ERP export file."""
    return exports.export_ingest(read_table(spark, data_dir, ERP_EXPORTS))


def raw_contract_check(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Every raw-file contract violation of every delivered export file."""
    return contracts.raw_contract_check(read_table(spark, data_dir, ERP_EXPORTS), cfg)
