"""Line-grain cleaning of raw ERP work lines.

Cleaning runs before any grouping so that a void or storage line never
contributes to a visit.  Rules, in order: drop void lines (status equal to
a void status, exact text; a missing status is kept), drop storage lines
(upper-cased description contains the storage pattern; a missing
description is kept), null the sentinel model year.  Every text field that
carries a number or a date is typed with ``try_*`` casts, so bad text becomes
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.parsing import day_first_date, to_integer, to_number, upper_contains


def is_void(cfg: Settings) -> Column:
    return F.coalesce(F.col("status").isin(*cfg.void_statuses), F.lit(False))


def is_storage(cfg: Settings) -> Column:
    return upper_contains(F.col("description"), cfg.storage_pattern)


def is_onboarding(cfg: Settings) -> Column:
    flag = F.lit(False)
    for pattern in cfg.onboarding_patterns:
        flag = flag | upper_contains(F.col("description"), pattern)
    return flag


def clean_lines(raw: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Typed, cleaned work lines (one row per kept raw line, repeats kept)."""
    year = to_number(F.col("model_year"))
    return (raw
            .where(~is_void(cfg) & ~is_storage(cfg))
            .select(
                "visit_id",
                to_integer(F.col("line_no")).alias("line_no"),
                "description", "subject_id", "brand", "model_line",
                F.when(year != F.lit(cfg.year_sentinel), year).alias("model_year"),
                "payer_type", "work_type", "payer_code",
                to_number(F.col("meter")).alias("meter"),
                day_first_date(F.col("opened_on")).alias("opened_on"),
                day_first_date(F.col("closed_on")).alias("closed_on"),
                "status",
                is_onboarding(cfg).alias("is_onboarding"),
            ))


def cleaning_counts(raw: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Lines removed or altered by each cleaning rule, in rule order (one pass)."""
    void = is_void(cfg)
    storage = ~void & is_storage(cfg)
    sentinel = ~void & ~is_storage(cfg) & F.coalesce(to_number(F.col("model_year")) == F.lit(cfg.year_sentinel), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(void).alias("void_lines"),
        F.count_if(storage).alias("storage_lines"),
        F.count_if(sentinel).alias("sentinel_years"),
    )
    return counts.select("*", (F.col("raw_lines") - F.col("void_lines") - F.col("storage_lines")).alias("kept_lines"))


# Reference SQL (DuckDB) of the typed, cleaned lines; other reference SQL
# builds on it as a common table expression over the ``work_lines`` view.
CLEAN_LINES_SQL = """
SELECT visit_id,
       TRY_CAST(line_no AS INTEGER) AS line_no,
       description, subject_id, brand, model_line,
       CASE WHEN TRY_CAST(model_year AS DOUBLE) = 1997 THEN NULL
            WHEN isnan(TRY_CAST(model_year AS DOUBLE)) OR isinf(TRY_CAST(model_year AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(model_year AS DOUBLE) END AS model_year,
       payer_type, work_type, payer_code,
       CASE WHEN isnan(TRY_CAST(meter AS DOUBLE)) OR isinf(TRY_CAST(meter AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(meter AS DOUBLE) END AS meter,
       CASE WHEN regexp_full_match(trim(opened_on), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(opened_on), '%d/%m/%Y') AS DATE) END AS opened_on,
       CASE WHEN regexp_full_match(trim(closed_on), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(closed_on), '%d/%m/%Y') AS DATE) END AS closed_on,
       status,
       coalesce(contains(upper(description), 'ALISTAMIENTO') OR contains(upper(description), 'VEHICULO NUEVO'), false)
           AS is_onboarding
FROM work_lines
WHERE status IS DISTINCT FROM 'Anulado'
  AND NOT coalesce(contains(upper(description), 'BODEGAJE'), false)
"""

CLEANING_COUNTS_SQL = """
SELECT count(*) AS raw_lines,
       count(*) FILTER (WHERE status = 'Anulado') AS void_lines,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Anulado'
                          AND coalesce(contains(upper(description), 'BODEGAJE'), false)) AS storage_lines,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Anulado'
                          AND NOT coalesce(contains(upper(description), 'BODEGAJE'), false)
                          AND TRY_CAST(model_year AS DOUBLE) = 1997) AS sentinel_years,
       count(*) - count(*) FILTER (WHERE status = 'Anulado')
                - count(*) FILTER (WHERE status IS DISTINCT FROM 'Anulado'
                                     AND coalesce(contains(upper(description), 'BODEGAJE'), false)) AS kept_lines
FROM work_lines
"""
