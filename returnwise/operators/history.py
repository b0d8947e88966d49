"""Leakage-free per-vehicle history features.

All columns come from one window specification: partition by vehicle,
order by entry date then work-order number as text, so same-day visits have
a total, repeatable order.  Every running statistic uses the frame
``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``; only ``next_opened_on``
and ``days_to_return`` look ahead, and they are targets, not inputs.
The windows share one partitioning and ordering, so the plan holds a single
exchange on ``subject_id`` and a single sort; the running median of the
usage rate depends on the rate and adds a second Window node, not a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.medians import with_running_medians
from returnwise.operators.long_histories import long_histories, split_long
from returnwise.operators.maintenance import attach_plan

HISTORY_COLUMNS = ("is_own_sale", "visit_no", "visit_total", "next_opened_on", "days_to_return",
                   "gap_days", "gap_units", "gap_median", "gap_max", "rate", "rate_median")
DERIVED_COLUMNS = ("age_years", "stay_days", "open_month", "days_to_10k", "plan_days",
                   "gap_cycles", "meter_cycles")
#: Running medians, and the columns that they are taken of.
MEDIANS = {"gap_median": "gap_days", "rate_median": "rate"}


def subject_window(scope: tuple[str, ...] = ()):
    return Window.partitionBy(*scope, "subject_id").orderBy("opened_on", "visit_id")


def with_gaps(visits: DataFrame, ordered: WindowSpec) -> DataFrame:
    """Visits plus what their neighbours in the window ``ordered`` tell: next entry, gaps, usage rate and largest gap so far."""
    neighbours = visits.select(
        "*",
        F.lead("opened_on").over(ordered).alias("next_opened_on"),
        F.lag("opened_on").over(ordered).alias("_prev_opened_on"),
        F.lag("meter").over(ordered).alias("_prev_meter"),
    )
    units = F.col("meter") - F.col("_prev_meter")
    gaps = neighbours.select(
        "*",
        F.date_diff("next_opened_on", "closed_on").alias("days_to_return"),
        F.date_diff("opened_on", "_prev_opened_on").alias("gap_days"),
        F.when(units >= 0, units).alias("gap_units"),
    )
    return gaps.select(
        "*",
        F.max("gap_days").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("gap_max"),
        (F.col("gap_units") / F.nullif(F.col("gap_days"), F.lit(0))).alias("rate"),
    ).drop("_prev_opened_on", "_prev_meter")


def history_windows(visits: DataFrame, scope: tuple[str, ...] = (), medians: bool = True,
                    piece: int | None = DEFAULT.history_piece, lines: DataFrame | None = None, latest: bool = False) -> DataFrame:
    """Visits plus the history columns (one row per visit).

    The running medians are the only columns that Spark's own functions don't give; without ``medians``, they are
    left out and no row passes through Python.

    ``scope`` names extra columns that separate independent histories of the
    same vehicle (e.g. one what-if history per intake).

    Histories of more than ``piece`` visits are cut into pieces of that size, so that no task holds a whole one
    (:mod:`returnwise.operators.long_histories`).  ``lines``, a table with a row or more for each visit, finds them without
    consolidating all visits first.  ``piece`` None leaves every history whole, for callers that read no history column:
    Spark then leaves out the windows.

    With ``latest``, only the latest visit of each history is kept, and its medians are taken once, of the whole history.
    """
    apart = split_long(visits, [*scope, "subject_id"], piece, visits if lines is None else lines) if piece else None
    if apart is None:
        return _whole_histories(visits, scope, medians, latest)
    rest, many, long = apart
    return _whole_histories(rest, scope, medians, latest).unionByName(
        long_histories(many, long, with_gaps, MEDIANS if medians else {}, piece, latest))


def _whole_histories(visits: DataFrame, scope: tuple[str, ...], medians: bool, latest: bool) -> DataFrame:
    """The history columns where every history fits one task."""
    ordered = subject_window(scope)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = visits.select(
        "*",
        F.first("is_onboarding").over(whole).cast("int").alias("is_own_sale"),
        F.row_number().over(ordered).alias("visit_no"),
        F.count(F.lit(1)).over(whole).alias("visit_total"),
    )
    history = with_gaps(placed, ordered)
    if latest:
        every = Window.partitionBy(*scope, "subject_id")
        middle = {name: F.percentile(F.col(c).cast("double"), F.lit(0.5)).over(every) for name, c in MEDIANS.items()} if medians else {}
        return history.withColumns(middle).where("visit_no = visit_total")
    if not medians:
        return history
    # The sort costs nothing after the windows; it states the order that the medians need.
    history = history.sortWithinPartitions(*scope, "subject_id", "opened_on", "visit_id")
    return with_running_medians(history, "visit_no", MEDIANS)


def derived_features(history: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """History plus age, stay, month, distance-cycle and plan features; those that need a median only if it is there."""
    if "rate_median" not in history.columns:
        without = derived_features(history.withColumn("rate_median", F.lit(None).cast("double")), plans, cfg)
        return without.drop("rate_median", "days_to_10k", "plan_days")
    with_plan = attach_plan(history, plans, cfg)
    rate_median = F.col("rate_median")
    has_rate = rate_median.isNotNull() & (rate_median != 0)
    stay = F.date_diff("closed_on", "opened_on")
    out = with_plan.select(
        "*",
        (F.year("opened_on") - F.col("model_year")).alias("age_years"),
        F.greatest(F.lit(0), F.least(F.lit(cfg.stay_clip_days), stay)).alias("stay_days"),
        F.month("opened_on").alias("open_month"),
        F.when(has_rate, F.least(F.lit(cfg.max_plan_days), F.lit(cfg.cycle_units) / rate_median))
         .alias("days_to_10k"),
        F.when(has_rate, F.least(F.col("p_plan_days").cast("double"), F.lit(cfg.max_plan_days),
                                 F.col("p_plan_units") / rate_median))
         .otherwise(F.col("p_plan_days").cast("double")).alias("plan_days"),
        (F.col("gap_units") / F.lit(cfg.cycle_units)).alias("gap_cycles"),
        (F.col("meter") / F.lit(cfg.cycle_units)).alias("meter_cycles"),
    )
    return out.drop("p_plan_id", "p_plan_days", "p_plan_units", "p_plan_name")


def visit_features(visits: DataFrame, plans: DataFrame, cfg: Settings = DEFAULT,
                   scope: tuple[str, ...] = (), medians: bool = True, lines: DataFrame | None = None,
                   latest: bool = False) -> DataFrame:
    """Visits with every history and derived column: the frame all datasets start from.  ``latest`` keeps one visit a history."""
    return derived_features(history_windows(visits, scope, medians, cfg.history_piece, lines, latest), plans, cfg)


# Reference SQL (DuckDB): every visit with its history and derived columns.
# Built on the consolidated-visits SQL; the plan lookup joins ``service_plans``.
def features_sql(visits_sql: str | None = None, scope: str = "") -> str:
    """Reference SQL prefix defining the CTE ``features`` over a CTE ``visits``.

    ``visits_sql`` defaults to the consolidated visits; ``scope`` is a column
    list prefix (e.g. ``"intake_id, "``) separating independent histories.
    """
    from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
    visits_sql = visits_sql or CONSOLIDATED_VISITS_SQL
    body = f"""
WITH visits AS ({visits_sql}),
w1 AS (
  SELECT *,
    CAST(first(is_onboarding) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS INTEGER) AS is_own_sale,
    CAST(row_number() OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id) AS INTEGER) AS visit_no,
    count(*) OVER (PARTITION BY subject_id) AS visit_total,
    lead(opened_on) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id) AS next_opened_on,
    lag(opened_on) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id) AS prev_opened_on,
    lag(meter) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id) AS prev_meter
  FROM visits
),
w2 AS (
  SELECT *,
    CAST(datediff('day', closed_on, next_opened_on) AS INTEGER) AS days_to_return,
    CAST(datediff('day', prev_opened_on, opened_on) AS INTEGER) AS gap_days,
    CASE WHEN meter - prev_meter >= 0 THEN meter - prev_meter END AS gap_units
  FROM w1
),
w3 AS (
  SELECT *,
    quantile_cont(gap_days, 0.5) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap_median,
    max(gap_days) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap_max,
    gap_units / nullif(gap_days, 0) AS rate
  FROM w2
),
w4 AS (
  SELECT *,
    quantile_cont(rate, 0.5) OVER (PARTITION BY subject_id ORDER BY opened_on, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate_median
  FROM w3
),
features AS (
  SELECT w4.*,
    year(opened_on) - model_year AS age_years,
    CAST(greatest(0, least(120, datediff('day', opened_on, closed_on))) AS INTEGER) AS stay_days,
    CAST(month(opened_on) AS INTEGER) AS open_month,
    CASE WHEN rate_median IS NOT NULL AND rate_median <> 0 THEN least(3000.0, 10000.0 / rate_median) END AS days_to_10k,
    CASE WHEN rate_median IS NOT NULL AND rate_median <> 0
         THEN least(CAST(p.plan_days AS DOUBLE), 3000.0, p.plan_units / rate_median)
         ELSE CAST(p.plan_days AS DOUBLE) END AS plan_days,
    gap_units / 10000.0 AS gap_cycles,
    meter / 10000.0 AS meter_cycles
  FROM w4
  LEFT JOIN service_plans p
    ON (p.year_from IS NULL OR p.year_from <= coalesce(w4.model_year, 2021))
   AND (p.year_to IS NULL OR coalesce(w4.model_year, 2021) <= p.year_to)
)
"""
    return body.replace("PARTITION BY subject_id", f"PARTITION BY {scope}subject_id")


FEATURES_SQL = features_sql()

VISIT_HISTORY_WINDOWS_SQL = FEATURES_SQL + """
SELECT subject_id, visit_id, is_own_sale, visit_no, visit_total, next_opened_on, days_to_return,
       gap_days, gap_units, gap_median, gap_max, rate, rate_median
FROM features
"""

VISIT_DERIVED_FEATURES_SQL = FEATURES_SQL + """
SELECT subject_id, visit_id, age_years, stay_days, open_month, days_to_10k, plan_days, gap_cycles, meter_cycles
FROM features
"""
