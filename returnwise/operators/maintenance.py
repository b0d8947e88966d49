"""Maintenance plan of a vehicle, looked up by model year in the plan table.

A plan covers the model years ``year_from..year_to`` (inclusive, a NULL bound
is open).  A vehicle with an unknown model year takes the plan covering
``Settings.unknown_year_as``.  The plan table is a small dimension; it is
broadcast after a size check, and when it is too large the lookup goes
through the distinct model years (an equi-join that AQE plans by size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.sizing import fits_broadcast

PLAN_COLUMNS = ("plan_id", "plan_days", "plan_units", "plan_name")


def _covers(year: Column, plans: DataFrame) -> Column:
    return ((plans["year_from"].isNull() | (plans["year_from"] <= year))
            & (plans["year_to"].isNull() | (year <= plans["year_to"])))


def lookup_year(cfg: Settings = DEFAULT) -> Column:
    return F.coalesce(F.col("model_year"), F.lit(float(cfg.unknown_year_as)))


def attach_plan(df: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Add ``plan_id, plan_days, plan_units, plan_name`` (prefixed ``plan_``) for each row's model_year."""
    slim = plans.select("year_from", "year_to",
                        *[F.col(c).alias(f"p_{c}") for c in PLAN_COLUMNS])
    keyed = df.withColumn("_plan_year", lookup_year(cfg))
    if fits_broadcast(plans):
        joined = keyed.join(F.broadcast(slim), _covers(F.col("_plan_year"), slim), "left")
    else:
        years = keyed.select("_plan_year").distinct()
        year_plans = years.join(slim, _covers(F.col("_plan_year"), slim), "left")
        joined = keyed.join(year_plans, "_plan_year", "left")
    return joined.drop("year_from", "year_to", "_plan_year")


def maintenance_plan_by_year(visits: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per distinct model_year (NULL is one value) with its visit count and plan."""
    per_year = visits.groupBy("model_year").agg(F.count(F.lit(1)).alias("n_visits"))
    with_plan = attach_plan(per_year, plans, cfg)
    return with_plan.select("model_year", "n_visits",
                            *[F.col(f"p_{c}").alias(c) for c in PLAN_COLUMNS])


def _plan_by_year_sql() -> str:
    from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
    return f"""
WITH visits AS ({CONSOLIDATED_VISITS_SQL}),
years AS (SELECT model_year, count(*) AS n_visits FROM visits GROUP BY model_year)
SELECT y.model_year, y.n_visits, p.plan_id, p.plan_days, p.plan_units, p.plan_name
FROM years y
LEFT JOIN service_plans p
  ON (p.year_from IS NULL OR p.year_from <= coalesce(y.model_year, 2021))
 AND (p.year_to IS NULL OR coalesce(y.model_year, 2021) <= p.year_to)
"""


# Reference SQL (DuckDB): plan of each model year.
MAINTENANCE_PLAN_BY_YEAR_SQL = _plan_by_year_sql()
