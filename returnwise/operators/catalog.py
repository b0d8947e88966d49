"""Vehicle catalog and slim serving history.

The catalog holds one row per vehicle: the feature vector of its latest
visit plus context, so scoring needs no recomputation.  The latest visit is
the row whose running position equals the vehicle's visit count, both of
which the history windows already computed, so the catalog costs a filter,
not another shuffle.  The slim history holds the few visit columns scoring
needs to recompute a vehicle's features after a new intake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, NUMERIC_FEATURES, Settings

CATALOG_COLUMNS = ("subject_id", "payer_type", "work_type") + NUMERIC_FEATURES + (
    "is_own_sale", "model_line", "model_year", "last_opened_on", "last_closed_on", "visit_total", "eligible")

SLIM_HISTORY_COLUMNS = ("subject_id", "visit_id", "opened_on", "closed_on", "meter", "model_line",
                        "model_year", "payer_type", "work_type", "is_onboarding")


def catalog_from_features(features: DataFrame, cfg: Settings = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest visit of every vehicle (see :func:`visit_features`) as its catalog row.

    ``carry`` names extra columns kept in front (e.g. the scope of a what-if history).
    """
    last = features.where(F.col("visit_no") == F.col("visit_total"))
    columns = [F.col(c) for c in carry]
    for name in CATALOG_COLUMNS:
        if name == "meter":
            columns.append(F.when(F.col("meter") < F.lit(cfg.max_meter), F.col("meter")).alias("meter"))
        elif name == "last_opened_on":
            columns.append(F.col("opened_on").alias(name))
        elif name == "last_closed_on":
            columns.append(F.col("closed_on").alias(name))
        elif name == "visit_total":
            columns.append(F.col("visit_total").cast("int").alias(name))
        elif name == "eligible":
            columns.append((F.col("visit_total") >= F.lit(cfg.min_visits_for_model)).alias(name))
        else:
            columns.append(F.col(name))
    return last.select(*columns)


def slim_history(visits: DataFrame) -> DataFrame:
    """The visit columns scoring needs, nothing filtered."""
    return visits.select(*SLIM_HISTORY_COLUMNS)


def write_slim_history(history: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the history table (a new version folder) clustered by vehicle and time-ordered inside each file.

    Rows of one vehicle land in one hash partition, sorted by entry date and
    work order, so a scoring job that needs a few vehicles reads few files and
    row groups (min/max statistics on ``subject_id`` prune the rest).
    """
    (history
     .repartition(*([buckets] if buckets else []), "subject_id")
     .sortWithinPartitions("subject_id", "opened_on", "visit_id")
     .write.parquet(path))


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog table (a new version folder), sorted by vehicle for pruned point lookups.

    Publishing a new version replaces the previous one for readers
    (see :func:`returnwise.plans.refresh.publish_version`); nothing is removed.
    """
    catalog.repartition("subject_id").sortWithinPartitions("subject_id").write.parquet(path)


def _catalog_sql() -> str:
    from returnwise.operators.history import FEATURES_SQL
    return FEATURES_SQL + """,
catalog AS (
  SELECT subject_id, payer_type, work_type,
         CASE WHEN meter < 500000 THEN meter END AS meter,
         age_years, stay_days, open_month, visit_no, gap_days, gap_units, gap_median, gap_max, rate,
         rate_median, days_to_10k, plan_days, gap_cycles, meter_cycles, is_own_sale, model_line, model_year,
         opened_on AS last_opened_on, closed_on AS last_closed_on, CAST(visit_total AS INTEGER) AS visit_total,
         visit_total >= 2 AS eligible
  FROM features WHERE visit_no = visit_total
)
"""


# Reference SQL (DuckDB): the catalog as a CTE, and the catalog itself.
CATALOG_CTE_SQL = _catalog_sql()
SUBJECT_CATALOG_SQL = CATALOG_CTE_SQL + "SELECT * FROM catalog"


def _slim_history_sql() -> str:
    from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
    return f"""
WITH visits AS ({CONSOLIDATED_VISITS_SQL})
SELECT subject_id, visit_id, opened_on, closed_on, meter, model_line, model_year, payer_type, work_type,
       is_onboarding
FROM visits
"""


SLIM_HISTORY_SQL = _slim_history_sql()
