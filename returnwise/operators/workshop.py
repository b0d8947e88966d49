"""Reports on the workshop itself: how full it is, and how clean its data entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
from returnwise.operators.datasets import with_cutoff
from returnwise.operators.scoring import subject_key

WORKSHOP_OCCUPANCY_SQL = """
WITH days AS (
  SELECT work_type, opened_on, unnest(generate_series(opened_on, greatest(opened_on, closed_on), INTERVAL 1 DAY))::DATE AS day
  FROM visits)
SELECT day, work_type, count(*) AS in_shop, count(*) FILTER (WHERE day = opened_on) AS arrivals
FROM days GROUP BY ALL
"""


def workshop_occupancy_by_day(visits: DataFrame) -> DataFrame:
    """Visits in the workshop on each day, by work type, and those that arrived that day.

    A visit counts on every day from entry to close; one that closes before its entry counts on the entry day.
    """
    last = F.greatest("opened_on", "closed_on")
    days = visits.select("work_type", "opened_on", F.explode(F.sequence("opened_on", last)).alias("day"))
    return days.groupBy("day", "work_type").agg(F.count(F.lit(1)).alias("in_shop"), F.count_if(F.col("day") == F.col("opened_on")).alias("arrivals"))


RETURN_SURVIVAL_SQL = """
WITH stays AS (
  SELECT work_type, next_opened_on IS NOT NULL AS back,
         CASE WHEN next_opened_on IS NOT NULL THEN days_to_return
              ELSE date_diff('day', closed_on, (SELECT max(opened_on) FROM visits)) END AS day
  FROM visits),
known AS (SELECT * FROM stays WHERE day >= 0),
days AS (SELECT work_type, day, count(*) AS returned FROM known WHERE back GROUP BY ALL),
risks AS (
  SELECT *, (SELECT count(*) FROM known k WHERE k.work_type IS NOT DISTINCT FROM d.work_type AND k.day >= d.day) AS at_risk
  FROM days d)
SELECT work_type, day, at_risk, returned,
       (SELECT product(1 - r.returned / r.at_risk) FROM risks r
        WHERE r.work_type IS NOT DISTINCT FROM risks.work_type AND r.day <= risks.day) AS survival
FROM risks
"""


def return_survival_curve(history: DataFrame) -> DataFrame:
    """Share of vehicles not yet back so many days after a visit, by work type (the Kaplan-Meier estimate).

    A last visit counts as away until the latest entry date of all.  Visits whose next entry, or that date, lies
    before their close are left out.  The windows run over one row per work type and day.
    """
    back = F.col("next_opened_on").isNotNull()
    day = F.when(back, F.col("days_to_return")).otherwise(F.date_diff("_cutoff", "closed_on"))
    stays = with_cutoff(history).select("work_type", day.cast("int").alias("day"), back.alias("back")).where("day >= 0")
    days = stays.groupBy("work_type", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    from_day = Window.partitionBy("work_type").orderBy(F.desc("day"))
    until_day = Window.partitionBy("work_type").orderBy("day")
    risks = days.withColumn("at_risk", F.sum("n").over(from_day)).where("returned > 0")
    return risks.select("work_type", "day", "at_risk", "returned",
                        F.product(1 - F.col("returned") / F.col("at_risk")).over(until_day).alias("survival"))


def discards_by_month(features: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits of each month that typing errors make useless for training, by cause; null values are no error."""
    causes = {"negative_return": F.col("days_to_return") < 0, "year_after_visit": F.col("age_years") < 0,
              "absurd_meter": F.col("meter") >= cfg.max_meter}
    any_cause = F.lit(False)
    for cause in causes.values():
        any_cause = any_cause | F.coalesce(cause, F.lit(False))
    return features.groupBy(F.trunc("opened_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(cause).alias(name) for name, cause in causes.items()],
        F.count_if(any_cause).alias("discarded"))


SPLIT_VEHICLE_HISTORIES_SQL = f"""
WITH all_visits AS (SELECT *, upper(regexp_replace(subject_id, '^\\s+|\\s+$', '', 'g')) AS subject_key FROM ({CONSOLIDATED_VISITS_SQL})),
spelt AS (SELECT subject_key, subject_id, count(*) AS n FROM all_visits GROUP BY ALL),
orders AS (SELECT subject_key, visit_id FROM all_visits GROUP BY ALL HAVING count(DISTINCT subject_id) > 1)
SELECT subject_key, list(subject_id ORDER BY subject_id) AS spellings, CAST(sum(n) AS BIGINT) AS visits,
       CAST(sum(n) - max(n) AS BIGINT) AS stray_visits,
       (SELECT count(*) FROM orders o WHERE o.subject_key = spelt.subject_key) AS shared_orders, max(n) = 1 AS unpredictable
FROM spelt GROUP BY subject_key HAVING count(*) > 1
"""


def split_vehicle_histories(visits: DataFrame) -> DataFrame:
    """Vehicles whose visits are torn apart because their VIN was typed in several ways.

    ``stray_visits`` lie outside the most used spelling, ``shared_orders`` are work orders found under several spellings, and
    ``unpredictable`` vehicles have one visit under each, so that none of these histories can be scored.
    """
    keyed = visits.select(subject_key(F.col("subject_id")).alias("subject_key"), "subject_id", "visit_id")
    # A visit is one row, so an order with more rows has more spellings.
    orders = keyed.groupBy("subject_key", "visit_id").agg(F.count(F.lit(1)).alias("n"))
    shared = orders.groupBy("subject_key").agg(F.count_if(F.col("n") > 1).alias("shared_orders"))
    spelt = keyed.groupBy("subject_key", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    split = spelt.groupBy("subject_key").agg(
        F.array_sort(F.collect_list("subject_id")).alias("spellings"), F.sum("n").alias("visits"),
        (F.sum("n") - F.max("n")).alias("stray_visits"), (F.max("n") == 1).alias("unpredictable")).where(F.size("spellings") > 1)
    return split.join(shared, "subject_key").select("subject_key", "spellings", "visits", "stray_visits", "shared_orders", "unpredictable")
