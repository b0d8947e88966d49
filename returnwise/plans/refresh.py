"""Daily refresh without retraining: gate the raw lines, consolidate, gate the
visits, rebuild the catalog and slim history, gate the catalog, publish.

Publishing is atomic per table: each run writes a new version folder and then
a pointer record naming it; readers follow the newest pointer, so a failed or
killed run never exposes half-written tables and the previous tables stay in
place when any gate fails.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators import contracts
from returnwise.operators.catalog import catalog_from_features, slim_history, write_catalog, write_slim_history
from returnwise.operators.cleaning import clean_lines
from returnwise.operators.consolidation import consolidate_visits, lines_of_visits
from returnwise.operators.history import visit_features
from returnwise.plans import stages
from returnwise.session import cut_lineage, state_path

log = logging.getLogger(__name__)


def publish_version(spark: SparkSession, root: str, name: str, writer) -> str:
    """Write a table version with ``writer(path)`` into a new folder, then append a pointer record to it.

    Nothing is overwritten or removed: readers take the newest pointer.
    """
    version = uuid.uuid4().hex[:12]
    path = f"{root}/{name}/v-{version}"
    writer(path)
    record = spark.createDataFrame([(path,)], "path STRING").select("path", F.current_timestamp().alias("published_at"))
    record.coalesce(1).write.mode("append").json(f"{root}/{name}/_pointers")
    return path


def current_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    pointers = spark.read.schema("path STRING, published_at TIMESTAMP").json(f"{root}/{name}/_pointers")
    path = pointers.orderBy(F.desc("published_at"), F.desc("path")).limit(1).collect()[0].path
    return spark.read.parquet(path)


def refresh_catalog(spark: SparkSession, raw: DataFrame, plans: DataFrame, publish_root: str,
                    cfg: Settings = DEFAULT) -> DataFrame:
    """Run the gated refresh and return (n_subjects, n_eligible, data_cutoff); raises ContractError on a failed gate."""
    contracts.raw_lines_gate(raw, cfg)
    visits = cut_lineage(consolidate_visits(clean_lines(raw, cfg), cfg))
    contracts.enforce(contracts.visits_contract_check(visits, cfg), "visits")
    catalog = cut_lineage(catalog_from_features(visit_features(visits, plans, cfg, latest=True), cfg))
    report = contracts.catalog_contract_check(catalog, cfg)
    contracts.enforce(report, "catalog")
    publish_version(spark, publish_root, "catalog", lambda path: write_catalog(catalog, path))
    publish_version(spark, publish_root, "slim_history", lambda path: write_slim_history(slim_history(visits), path))
    cutoff = visits.agg(F.max("opened_on").alias("data_cutoff"))
    summary = catalog.agg(F.count(F.lit(1)).alias("n_subjects"), F.count_if("eligible").alias("n_eligible"))
    return summary.crossJoin(cutoff)


def catalog_of(lines: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    return catalog_from_features(visit_features(consolidate_visits(lines, cfg), plans, cfg, lines=lines, latest=True), cfg)


def merged_catalog(published: DataFrame, delta: DataFrame) -> DataFrame:
    """The published catalog with the rows of ``delta`` in place of, or beside, its own."""
    return published.join(delta.select("subject_id"), "subject_id", "left_anti").unionByName(delta)


def update_catalog(spark: SparkSession, raw: DataFrame, plans: DataFrame, publish_root: str,
                   cfg: Settings = DEFAULT) -> DataFrame:
    """Fresh catalog rows of the vehicles that the newest batch touched, merged into the published catalog.

    Only those vehicles' lines are consolidated.  Where nothing is published yet, the catalog of the earlier lines is
    published first.
    """
    lines, is_new = clean_lines(raw, cfg), F.col("extracted_at") > F.lit(cfg.catalog_until)
    touched = lines_of_visits(clean_lines(raw.where(is_new), cfg)).select("subject_id").distinct()
    delta = cut_lineage(catalog_of(lines.join(touched, "subject_id", "left_semi"), plans, cfg))
    try:
        published = current_version(spark, publish_root, "catalog")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = catalog_of(clean_lines(raw.where(~is_new), cfg), plans, cfg)
        publish_version(spark, publish_root, "catalog", lambda path: write_catalog(before, path))
        published = current_version(spark, publish_root, "catalog")
    publish_version(spark, publish_root, "catalog", lambda path: write_catalog(merged_catalog(published, delta), path))
    return delta


def touched_subject_catalog(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog rows of the vehicles in the newest batch of work lines, also merged into the published catalog."""
    return update_catalog(spark, stages.raw_lines(spark, data_dir), stages.plans_table(spark, data_dir),
                          state_path(spark, "published", data_dir), cfg)


REFRESH_SCHEMA = "n_subjects BIGINT, n_eligible BIGINT, data_cutoff DATE"


def catalog_refresh(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Daily refresh of the catalog and slim history from the folder's work lines.

    A failed gate publishes nothing and yields no row; the contract error,
    with every violation, is logged.
    """
    root = state_path(spark, "published", data_dir)
    try:
        return refresh_catalog(spark, stages.raw_lines(spark, data_dir), stages.plans_table(spark, data_dir), root,
                               cfg)
    except contracts.ContractError as error:
        log.warning("catalog refresh stopped: %s", error)
        return spark.createDataFrame([], REFRESH_SCHEMA)
