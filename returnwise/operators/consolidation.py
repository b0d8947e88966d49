"""Consolidation of cleaned work lines into one row per workshop visit.

A visit is one (subject_id, visit_id) pair.  Lines are hash-partitioned once
on that pair; the per-value counts needed by the "most frequent with
priority" rule and the final aggregate then run inside those partitions
without another exchange.  Visits are small and evenly spread, so this
shuffle is not exposed to a vehicle that owns a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators.cleaning import CLEAN_LINES_SQL

VISIT_KEY = ("subject_id", "visit_id")

VISIT_COLUMNS = ("subject_id", "visit_id", "opened_on", "closed_on", "meter", "brand", "model_line",
                 "model_year", "payer_type", "payer_code", "is_onboarding", "work_type")


def priority_rank(value: Column, priority: tuple[str, ...]) -> Column:
    """Position of ``value`` in ``priority``; unlisted values rank after all listed ones."""
    rank = F.lit(len(priority))
    for position, name in reversed(list(enumerate(priority))):
        rank = F.when(value == F.lit(name), F.lit(position)).otherwise(rank)
    return rank


def first_by_line(column: str) -> Column:
    """Non-null value on the line with the smallest line number (NULL line numbers last, then smallest value)."""
    value = F.col(column)
    order = F.struct(value.isNull(), F.col("line_no").isNull(), F.col("line_no"), value)
    return F.min_by(value, order)


def most_frequent(column: str, count_column: str, priority: tuple[str, ...]) -> Column:
    """Most frequent non-null value; ties by priority position, then smallest value."""
    value = F.col(column)
    order = F.struct(value.isNull(), -F.col(count_column), priority_rank(value, priority), value)
    return F.min_by(value, order)


def lines_of_visits(lines: DataFrame) -> DataFrame:
    """The cleaned lines that count in a visit: those with both keys and both dates."""
    return lines.where(F.col("subject_id").isNotNull() & F.col("visit_id").isNotNull()
                       & F.col("opened_on").isNotNull() & F.col("closed_on").isNotNull())


def consolidate_visits(lines: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Cleaned lines (see :func:`clean_lines`) to one row per (subject_id, visit_id)."""
    keyed = (lines_of_visits(lines)
             .select("subject_id", "visit_id", "line_no", "opened_on", "closed_on", "meter", "brand",
                     "model_line", "model_year", "payer_code", "payer_type", "work_type", "is_onboarding")
             .repartition(*VISIT_KEY))
    counted = (keyed
               .withColumn("payer_n", F.count(F.lit(1)).over(Window.partitionBy(*VISIT_KEY, "payer_type")))
               .withColumn("work_n", F.count(F.lit(1)).over(Window.partitionBy(*VISIT_KEY, "work_type"))))
    visits = counted.groupBy(*VISIT_KEY).agg(
        F.min("opened_on").alias("opened_on"),
        F.max("closed_on").alias("closed_on"),
        F.max("meter").alias("meter"),
        first_by_line("brand").alias("brand"),
        first_by_line("model_line").alias("model_line"),
        first_by_line("model_year").alias("model_year"),
        most_frequent("payer_type", "payer_n", cfg.payer_type_priority).alias("payer_type"),
        first_by_line("payer_code").alias("payer_code"),
        F.bool_or("is_onboarding").alias("is_onboarding"),
        most_frequent("work_type", "work_n", cfg.work_type_priority).alias("work_type"),
    )
    return visits.select(*VISIT_COLUMNS)


# Reference SQL (DuckDB): consolidated visits from the ``work_lines`` view.
CONSOLIDATED_VISITS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
kept AS (
  SELECT * FROM clean
  WHERE subject_id IS NOT NULL AND visit_id IS NOT NULL AND opened_on IS NOT NULL AND closed_on IS NOT NULL
),
payer AS (
  SELECT subject_id, visit_id,
         first(payer_type ORDER BY n DESC, prio, payer_type) AS payer_type
  FROM (SELECT subject_id, visit_id, payer_type, count(*) AS n,
               CASE payer_type WHEN 'Cliente' THEN 0 WHEN 'Garantia' THEN 1 WHEN 'Seguros' THEN 2
                               WHEN 'Interno' THEN 3 ELSE 4 END AS prio
        FROM kept WHERE payer_type IS NOT NULL GROUP BY subject_id, visit_id, payer_type)
  GROUP BY subject_id, visit_id
),
work AS (
  SELECT subject_id, visit_id,
         first(work_type ORDER BY n DESC, prio, work_type) AS work_type
  FROM (SELECT subject_id, visit_id, work_type, count(*) AS n,
               CASE work_type WHEN 'MECANICA Y COLISION' THEN 0 WHEN 'COLISION' THEN 1
                              WHEN 'MECANICA' THEN 2 WHEN 'OTRO' THEN 3 ELSE 4 END AS prio
        FROM kept WHERE work_type IS NOT NULL GROUP BY subject_id, visit_id, work_type)
  GROUP BY subject_id, visit_id
),
base AS (
  SELECT subject_id, visit_id,
         min(opened_on) AS opened_on, max(closed_on) AS closed_on, max(meter) AS meter,
         first(brand ORDER BY line_no NULLS LAST, brand) FILTER (WHERE brand IS NOT NULL) AS brand,
         first(model_line ORDER BY line_no NULLS LAST, model_line) FILTER (WHERE model_line IS NOT NULL) AS model_line,
         first(model_year ORDER BY line_no NULLS LAST, model_year) FILTER (WHERE model_year IS NOT NULL) AS model_year,
         first(payer_code ORDER BY line_no NULLS LAST, payer_code) FILTER (WHERE payer_code IS NOT NULL) AS payer_code,
         bool_or(is_onboarding) AS is_onboarding
  FROM kept GROUP BY subject_id, visit_id
)
SELECT b.subject_id, b.visit_id, b.opened_on, b.closed_on, b.meter, b.brand, b.model_line, b.model_year,
       p.payer_type, b.payer_code, b.is_onboarding, w.work_type
FROM base b
LEFT JOIN payer p ON p.subject_id = b.subject_id AND p.visit_id = b.visit_id
LEFT JOIN work w ON w.subject_id = b.subject_id AND w.visit_id = b.visit_id
"""
