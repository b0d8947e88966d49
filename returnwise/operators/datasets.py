"""Training datasets and labels built from the visit feature frame.

Churn labels treat right-censoring explicitly: a vehicle's last visit is
churn only when the data already shows it lapsed beyond the horizon; a last
visit closer to the data cut-off than the horizon is censored and unlabelled.
The cut-off is one global aggregate, joined back as a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, NUMERIC_FEATURES, Settings

DATASET_KEYS = ("subject_id", "visit_id", "opened_on", "closed_on", "payer_type", "work_type")
DATASET_FEATURES = NUMERIC_FEATURES + ("is_own_sale",)


def data_cutoff(visits: DataFrame) -> DataFrame:
    """One row: latest entry date, visit count and distinct vehicle count."""
    return visits.agg(F.max("opened_on").alias("data_cutoff"),
                      F.count(F.lit(1)).alias("n_visits"),
                      F.count_distinct("subject_id").alias("n_subjects"))


def with_cutoff(features: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """``features`` plus ``_cutoff``, the latest entry date of them or of ``dates``, a cheaper table with the same visits."""
    cutoff = (features if dates is None else dates).agg(F.max("opened_on").alias("_cutoff"))
    return features.crossJoin(F.broadcast(cutoff))


def churn_columns(horizon: int, cutoff: Column | None = None) -> tuple[Column, Column, Column]:
    """(days_since_close, churn, censored) for a horizon in days."""
    cutoff = F.col("_cutoff") if cutoff is None else cutoff
    days_since_close = F.date_diff(cutoff, F.col("closed_on"))
    has_next = F.col("next_opened_on").isNotNull()
    is_last = F.col("visit_no") == F.col("visit_total")
    churn = (F.when(has_next & (F.col("days_to_return") > F.lit(horizon)), F.lit(1))
             .when(has_next, F.lit(0))
             .when(is_last & (days_since_close > F.lit(horizon)), F.lit(1)))
    censored = is_last & (days_since_close <= F.lit(horizon))
    return days_since_close, churn, censored


def label_churn(features: DataFrame, cfg: Settings = DEFAULT, horizon: int | None = None, dates: DataFrame | None = None) -> DataFrame:
    """Features plus ``days_since_close``, ``churn`` and ``censored``."""
    horizon = cfg.churn_horizon_days if horizon is None else horizon
    days_since_close, churn, censored = churn_columns(horizon)
    labelled = with_cutoff(features, dates).select(
        "*", days_since_close.alias("days_since_close"), churn.alias("churn"), censored.alias("censored"))
    return labelled.drop("_cutoff")


def quality_filter(cfg: Settings = DEFAULT) -> Column:
    """Filters shared by both datasets: plausible age and meter, not a first or single visit."""
    return ((F.col("age_years").isNull() | (F.col("age_years") >= 0))
            & F.col("meter").isNotNull() & (F.col("meter") < F.lit(cfg.max_meter))
            & (F.col("visit_total") >= F.lit(cfg.min_visits_for_model))
            & (F.col("visit_no") >= F.lit(2)))


def regression_dataset(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    keep = (F.col("days_to_return").isNotNull() & (F.col("days_to_return") >= 0) & quality_filter(cfg))
    return features.where(keep).select(*DATASET_KEYS, *DATASET_FEATURES, "days_to_return")


def churn_dataset(labelled: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    keep = (F.col("churn").isNotNull()
            & (F.col("days_to_return").isNull() | (F.col("days_to_return") >= 0))
            & quality_filter(cfg))
    return labelled.where(keep).select(*DATASET_KEYS, *DATASET_FEATURES, "churn")


def dataset_funnel(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Cumulative counts of visits surviving each regression filter (one pass)."""
    has_next = F.col("days_to_return").isNotNull()
    nonneg = has_next & (F.col("days_to_return") >= 0)
    age_ok = nonneg & (F.col("age_years").isNull() | (F.col("age_years") >= 0))
    meter_ok = age_ok & F.col("meter").isNotNull() & (F.col("meter") < F.lit(cfg.max_meter))
    not_first = meter_ok & (F.col("visit_no") >= 2) & (F.col("visit_total") >= F.lit(cfg.min_visits_for_model))
    return features.agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if(has_next).alias("has_next"),
        F.count_if(nonneg).alias("return_nonneg"),
        F.count_if(age_ok).alias("age_ok"),
        F.count_if(meter_ok).alias("meter_ok"),
        F.count_if(not_first).alias("not_first"),
    )


def churn_horizon_sensitivity(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Churn dataset size and rate for each horizon, all horizons in one pass over the visits."""
    base = with_cutoff(features)
    row_filter = ((F.col("days_to_return").isNull() | (F.col("days_to_return") >= 0)) & quality_filter(cfg))
    is_last = F.col("visit_no") == F.col("visit_total")
    aggs = []
    for h in cfg.horizons:
        _, churn, censored = churn_columns(h)
        in_set = churn.isNotNull() & row_filter
        aggs += [F.count_if(in_set).alias(f"rows_{h}"),
                 F.count_if(in_set & (churn == 1)).alias(f"churners_{h}"),
                 F.count_if(censored).alias(f"censored_{h}"),
                 F.count_if(is_last & F.coalesce(churn == 1, F.lit(False))).alias(f"lapsed_{h}")]
    wide = base.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.col(f"rows_{h}").alias("rows"),
                              F.col(f"churners_{h}").alias("churners"), F.col(f"censored_{h}").alias("censored"),
                              F.col(f"lapsed_{h}").alias("lapsed_last"))
                     for h in cfg.horizons])
    long = wide.select(F.inline(rows))
    return long.select("horizon_days", "rows", "churners",
                       F.when(F.col("rows") > 0, F.col("churners") / F.col("rows")).alias("churn_rate"),
                       "censored", "lapsed_last")


def _dataset_sqls() -> dict[str, str]:
    from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
    from returnwise.operators.history import FEATURES_SQL
    labelled = FEATURES_SQL + """,
cut AS (SELECT max(opened_on) AS cutoff FROM features),
labelled AS (
  SELECT f.*,
    CAST(datediff('day', f.closed_on, cut.cutoff) AS INTEGER) AS days_since_close,
    CASE WHEN f.next_opened_on IS NOT NULL AND f.days_to_return > 365 THEN 1
         WHEN f.next_opened_on IS NOT NULL THEN 0
         WHEN f.visit_no = f.visit_total AND datediff('day', f.closed_on, cut.cutoff) > 365 THEN 1
    END AS churn,
    (f.visit_no = f.visit_total AND datediff('day', f.closed_on, cut.cutoff) <= 365) AS censored
  FROM features f CROSS JOIN cut
)
"""
    columns = """subject_id, visit_id, opened_on, closed_on, payer_type, work_type, meter, age_years, stay_days,
       open_month, visit_no, gap_days, gap_units, gap_median, gap_max, rate, rate_median, days_to_10k,
       plan_days, gap_cycles, meter_cycles, is_own_sale"""
    quality = """(age_years IS NULL OR age_years >= 0) AND meter IS NOT NULL AND meter < 500000
  AND visit_total >= 2 AND visit_no >= 2"""
    return {
        "labelled": labelled,
        "data_cutoff": f"""
WITH visits AS ({CONSOLIDATED_VISITS_SQL})
SELECT max(opened_on) AS data_cutoff, count(*) AS n_visits, count(DISTINCT subject_id) AS n_subjects FROM visits
""",
        "churn_labels": labelled + """
SELECT subject_id, visit_id, days_to_return, days_since_close, churn, censored FROM labelled
""",
        "regression_dataset": FEATURES_SQL + f"""
SELECT {columns}, days_to_return FROM features
WHERE days_to_return IS NOT NULL AND days_to_return >= 0 AND {quality}
""",
        "churn_dataset": labelled + f"""
SELECT {columns}, churn FROM labelled
WHERE churn IS NOT NULL AND (days_to_return IS NULL OR days_to_return >= 0) AND {quality}
""",
        "dataset_funnel": FEATURES_SQL + """
SELECT count(*) AS n_visits,
  count(*) FILTER (WHERE days_to_return IS NOT NULL) AS has_next,
  count(*) FILTER (WHERE days_to_return >= 0) AS return_nonneg,
  count(*) FILTER (WHERE days_to_return >= 0 AND (age_years IS NULL OR age_years >= 0)) AS age_ok,
  count(*) FILTER (WHERE days_to_return >= 0 AND (age_years IS NULL OR age_years >= 0)
                     AND meter < 500000) AS meter_ok,
  count(*) FILTER (WHERE days_to_return >= 0 AND (age_years IS NULL OR age_years >= 0)
                     AND meter < 500000 AND visit_no >= 2) AS not_first
FROM features
""",
        "churn_horizon_sensitivity": FEATURES_SQL + f""",
cut AS (SELECT max(opened_on) AS cutoff FROM features),
h AS (SELECT unnest([180, 270, 365, 540, 730]) AS horizon_days),
lab AS (
  SELECT h.horizon_days, f.*,
    CASE WHEN f.next_opened_on IS NOT NULL AND f.days_to_return > h.horizon_days THEN 1
         WHEN f.next_opened_on IS NOT NULL THEN 0
         WHEN f.visit_no = f.visit_total AND datediff('day', f.closed_on, cut.cutoff) > h.horizon_days THEN 1
    END AS churn,
    (f.visit_no = f.visit_total AND datediff('day', f.closed_on, cut.cutoff) <= h.horizon_days) AS censored
  FROM features f CROSS JOIN cut CROSS JOIN h
)
SELECT horizon_days,
  count(*) FILTER (WHERE churn IS NOT NULL AND (days_to_return IS NULL OR days_to_return >= 0) AND {quality}) AS rows,
  count(*) FILTER (WHERE churn = 1 AND (days_to_return IS NULL OR days_to_return >= 0) AND {quality}) AS churners,
  CAST(count(*) FILTER (WHERE churn = 1 AND (days_to_return IS NULL OR days_to_return >= 0) AND {quality}) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE churn IS NOT NULL AND (days_to_return IS NULL OR days_to_return >= 0) AND {quality}), 0)
    AS churn_rate,
  count(*) FILTER (WHERE censored) AS censored,
  count(*) FILTER (WHERE visit_no = visit_total AND churn = 1) AS lapsed_last
FROM lab GROUP BY horizon_days
""",
    }


_SQL = _dataset_sqls()
# Reference SQL (DuckDB) of the label and dataset jobs.
LABELLED_CTE_SQL = _SQL["labelled"]
DATA_CUTOFF_SQL = _SQL["data_cutoff"]
CHURN_LABELS_SQL = _SQL["churn_labels"]
REGRESSION_DATASET_SQL = _SQL["regression_dataset"]
CHURN_DATASET_SQL = _SQL["churn_dataset"]
DATASET_FUNNEL_SQL = _SQL["dataset_funnel"]
CHURN_HORIZON_SENSITIVITY_SQL = _SQL["churn_horizon_sensitivity"]
