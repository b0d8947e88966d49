"""Return-rhythm diagnostics by vehicle origin.

Origin is ``is_own_sale``: 1 for vehicles sold by the dealer (their first
visit is the delivery), 0 for external vehicles.  Most measures are a single
aggregate over the visit feature frame; a vehicle's first and second visits
are picked by ``visit_no``, which the history windows already computed, so no
distinct counts or extra shuffles on ``subject_id`` are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.stats import pct, summary_aggs, summary_names, to_long

ORIGINS = (1, 0)


def own_sale_first_return(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Delivery-to-first-visit measures of dealer-sold vehicles, as (metric, value) rows."""
    own = features.where(F.col("is_own_sale") == 1)
    first = F.col("visit_no") == 2
    days = F.when(first, F.col("gap_days"))
    km = F.when(first, F.col("gap_units"))
    n_first = F.count_if(first)
    wide = own.agg(
        F.count_if(F.col("visit_no") == 1).alias("delivered"),
        n_first.alias("returned"),
        *summary_aggs(days, "days_"),
        *summary_aggs(km, "km_"),
        pct(F.count_if(first & (F.col("gap_days") <= 365)), n_first).alias("within_365_pct"),
        pct(F.count_if(first & (F.col("gap_units") <= cfg.cycle_units)), n_first).alias("within_10000_pct"),
        F.count_if(first & (F.col("gap_units") / F.lit(cfg.cycle_units) > F.col("gap_days") / F.lit(365.0)))
         .alias("distance_binds"),
        F.count_if(first & (F.col("gap_units") / F.lit(cfg.cycle_units) <= F.col("gap_days") / F.lit(365.0)))
         .alias("calendar_binds"),
    )
    wide = wide.select(
        "*",
        (F.col("delivered") - F.col("returned")).alias("never_returned"),
        F.coalesce(pct(F.col("returned"), F.col("delivered")), F.lit(0.0)).alias("return_rate_pct"),
    )
    names = (["delivered", "returned", "never_returned", "return_rate_pct"] + summary_names("days_")
             + summary_names("km_") + ["within_365_pct", "within_10000_pct", "distance_binds", "calendar_binds"])
    return to_long(wide, names)


def return_rhythm_by_origin(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Between-visit intervals of vehicles with history, per origin, as (is_own_sale, metric, value)."""
    intervals = features.where((F.col("visit_no") >= 2) & (F.col("days_to_return") >= 0))
    origins = features.sparkSession.createDataFrame([(o,) for o in ORIGINS], "is_own_sale INT")
    per_origin = intervals.groupBy("is_own_sale").agg(
        F.count_distinct("subject_id").alias("vehicles"),
        F.count(F.lit(1)).alias("intervals"),
        *summary_aggs(F.col("days_to_return"), "days_"),
        *summary_aggs(F.col("gap_units"), "km_"),
        pct(F.count_if(F.col("days_to_return") <= 365), F.count(F.lit(1))).alias("within_365_pct"),
    )
    complete = origins.join(per_origin, "is_own_sale", "left").select(
        "is_own_sale",
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
        F.coalesce("intervals", F.lit(0)).alias("intervals"),
        *[F.col(c) for c in summary_names("days_")],
        *[F.col(c) for c in summary_names("km_")],
        F.coalesce("within_365_pct", F.lit(0.0)).alias("within_365_pct"),
    )
    complete = complete.fillna(0, subset=["days_n", "km_n"])
    names = ["vehicles", "intervals"] + summary_names("days_") + summary_names("km_") + ["within_365_pct"]
    return to_long(complete, names, keys=("is_own_sale",))


def coverage_by_origin(features: DataFrame) -> DataFrame:
    """Per origin: vehicles, single-visit vehicles and their share, predictable vehicles."""
    first = F.min_by("is_onboarding", F.struct("opened_on", "visit_id")).cast("int")
    vehicles = features.groupBy("subject_id").agg(first.alias("is_own_sale"), F.count(F.lit(1)).alias("visits"))
    per_origin = vehicles.groupBy("is_own_sale").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("visits") == 1).alias("single_visit"),
    )
    return per_origin.select(
        "is_own_sale", "vehicles", "single_visit",
        pct(F.col("single_visit"), F.col("vehicles")).alias("single_visit_pct"),
        (F.col("vehicles") - F.col("single_visit")).alias("predictable"),
    )


def stay_days_summary(features: DataFrame) -> DataFrame:
    """Summary of days in the workshop over all visits."""
    return features.agg(*summary_aggs(F.col("stay_days")))


def approx_rhythm_quantiles(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Return-interval percentiles per (origin, model year) from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries, so it never gathers a group's values in one
    place; with accuracy 1/rank_error the returned value's rank is within
    ``rank_error * n`` of the requested one.
    """
    intervals = features.where((F.col("visit_no") >= 2) & (F.col("days_to_return") >= 0))
    accuracy = int(round(1.0 / cfg.quantile_rank_error))
    qs = F.percentile_approx("days_to_return", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    grouped = intervals.groupBy("is_own_sale", "model_year").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return grouped.select("is_own_sale", "model_year", "n",
                          *[F.col("_q")[i].alias(name) for i, name in enumerate(("q10", "q25", "q50", "q75", "q90"))])


def approx_distinct_subjects(visits: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits and an HLL sketch estimate of distinct vehicles per (brand, month).

    The DataSketches HLL aggregate keeps a bounded, mergeable sketch per group
    (partial sketches are merged after the shuffle, never the raw ids).  Small
    groups stay in the sketch's coupon-list mode, which is exact in practice;
    large groups get a relative standard error of about 1.04 / sqrt(2^lg_k).
    """
    month = F.trunc("opened_on", "month").alias("month")
    return (visits.groupBy("brand", month)
            .agg(F.count(F.lit(1)).alias("n_visits"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", cfg.distinct_lg_k))
                 .cast("double").alias("approx_subjects")))


def _summary_sql(column: str, prefix: str, where: str = "") -> str:
    filt = f" FILTER (WHERE {where})" if where else ""
    parts = [f"count({column}){filt} AS {prefix}n"]
    for q, name in zip((0.1, 0.25, 0.5), ("p10", "p25", "median")):
        parts.append(f"quantile_cont({column}, {q}){filt} AS {prefix}{name}")
    parts.append(f"avg({column}){filt} AS {prefix}mean")
    for q, name in zip((0.75, 0.9), ("p75", "p90")):
        parts.append(f"quantile_cont({column}, {q}){filt} AS {prefix}{name}")
    return ",\n  ".join(parts)


def _unnest_sql(names: list[str], keys: str = "") -> str:
    lead = f"{keys}, " if keys else ""
    return (f"SELECT {lead}unnest([{', '.join(repr(n) for n in names)}]) AS metric, "
            f"unnest([{', '.join(f'CAST({n} AS DOUBLE)' for n in names)}]) AS value")


def _diagnostic_sqls() -> dict[str, str]:
    from returnwise.operators.history import FEATURES_SQL
    stats = ["n", "p10", "p25", "median", "mean", "p75", "p90"]
    own_names = (["delivered", "returned", "never_returned", "return_rate_pct"] + [f"days_{s}" for s in stats]
                 + [f"km_{s}" for s in stats] + ["within_365_pct", "within_10000_pct", "distance_binds",
                                                 "calendar_binds"])
    rhythm_names = (["vehicles", "intervals"] + [f"days_{s}" for s in stats] + [f"km_{s}" for s in stats]
                    + ["within_365_pct"])
    return {
        "own_sale_first_return": FEATURES_SQL + f""",
own AS (SELECT * FROM features WHERE is_own_sale = 1),
f AS (SELECT * FROM own WHERE visit_no = 2),
agg AS (
  SELECT (SELECT count(DISTINCT subject_id) FROM own) AS delivered,
         (SELECT count(DISTINCT subject_id) FROM f) AS returned,
         (SELECT count(DISTINCT subject_id) FROM own) - (SELECT count(DISTINCT subject_id) FROM f) AS never_returned,
         coalesce(round(100.0 * (SELECT count(DISTINCT subject_id) FROM f)
                        / nullif((SELECT count(DISTINCT subject_id) FROM own), 0), 1), 0.0) AS return_rate_pct,
  {_summary_sql("gap_days", "days_")},
  {_summary_sql("gap_units", "km_")},
  round(100.0 * count(*) FILTER (WHERE gap_days <= 365) / nullif(count(*), 0), 1) AS within_365_pct,
  round(100.0 * count(*) FILTER (WHERE gap_units <= 10000) / nullif(count(*), 0), 1) AS within_10000_pct,
  count(*) FILTER (WHERE gap_units / 10000.0 > gap_days / 365.0) AS distance_binds,
  count(*) FILTER (WHERE gap_units / 10000.0 <= gap_days / 365.0) AS calendar_binds
  FROM f
)
{_unnest_sql(own_names)} FROM agg
""",
        "return_rhythm_by_origin": FEATURES_SQL + f""",
o AS (SELECT unnest([1, 0]) AS is_own_sale),
i AS (SELECT * FROM features WHERE visit_no >= 2 AND days_to_return >= 0),
agg AS (
  SELECT o.is_own_sale,
         count(DISTINCT i.subject_id) AS vehicles, count(i.subject_id) AS intervals,
  {_summary_sql("i.days_to_return", "days_")},
  {_summary_sql("i.gap_units", "km_")},
  coalesce(round(100.0 * count(*) FILTER (WHERE i.days_to_return <= 365) / nullif(count(i.subject_id), 0), 1), 0.0)
    AS within_365_pct
  FROM o LEFT JOIN i ON i.is_own_sale = o.is_own_sale
  GROUP BY o.is_own_sale
)
{_unnest_sql(rhythm_names, "is_own_sale")} FROM agg
""",
        "coverage_by_origin": FEATURES_SQL + """,
per AS (SELECT subject_id, any_value(is_own_sale) AS is_own_sale, count(*) AS n FROM features GROUP BY subject_id)
SELECT is_own_sale, count(*) AS vehicles, count(*) FILTER (WHERE n = 1) AS single_visit,
       round(100.0 * count(*) FILTER (WHERE n = 1) / count(*), 1) AS single_visit_pct,
       count(*) - count(*) FILTER (WHERE n = 1) AS predictable
FROM per GROUP BY is_own_sale
""",
        "stay_days_summary": FEATURES_SQL + f"""
SELECT {_summary_sql("stay_days", "")} FROM features
""",
    }


_SQL = _diagnostic_sqls()
# Reference SQL (DuckDB) of the exact diagnostics.
OWN_SALE_FIRST_RETURN_SQL = _SQL["own_sale_first_return"]
RETURN_RHYTHM_BY_ORIGIN_SQL = _SQL["return_rhythm_by_origin"]
COVERAGE_BY_ORIGIN_SQL = _SQL["coverage_by_origin"]
STAY_DAYS_SUMMARY_SQL = _SQL["stay_days_summary"]
