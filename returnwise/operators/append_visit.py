"""Features of a vehicle's newest visit from per-vehicle summaries, without
replaying its history.

An intake is appended after the vehicle's last visit, so its history columns
follow from: the last visit (entry date, raw meter, model line), the visit
count, the first visit's delivery flag, the largest past gap, and the middle
order statistics of the past non-null day gaps and usage rates.  The running
median of S plus one value x needs at most the values of S ranked next to its
middle:

* |S| even (m): the new median is x clamped between s[m/2 - 1] and s[m/2];
* |S| odd (m = 2c + 1): it is the mean of x clamped to [s[c-1], s[c]] and x
  clamped to [s[c], s[c+1]] (missing neighbours are open bounds);
* x missing: the median of S itself.

Order statistics come from a distributed rank inside each vehicle, so a
vehicle with a huge history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.ranking import rank_within
from returnwise.session import cut_lineage


def past_values(history: DataFrame) -> DataFrame:
    """Per past visit: subject_id, gap_days and rate, via ranks instead of a per-vehicle window.

    A visit's predecessor is the visit ranked one before it inside the
    vehicle (order: entry date, work order), joined on (vehicle, rank).
    """
    ranked = rank_within(history.select("subject_id", "visit_id", "opened_on", "meter"), "subject_id",
                         ["opened_on", "visit_id"])
    prev = ranked.select("subject_id", (F.col("pos") + 1).alias("pos"), F.col("opened_on").alias("_po"),
                         F.col("meter").alias("_pm"))
    joined = ranked.join(prev, ["subject_id", "pos"], "left")
    gap = F.date_diff("opened_on", "_po")
    units = F.col("meter") - F.col("_pm")
    units = F.when(units >= 0, units)
    return joined.select("subject_id", gap.alias("gap_days"),
                         (units / F.nullif(gap, F.lit(0))).alias("rate"))


def middle_values(values: DataFrame, column: str) -> DataFrame:
    """Per vehicle: m (non-null count) and the values ranked floor((m-1)/2)-1 .. floor(m/2)+1."""
    present = values.where(F.col(column).isNotNull()).select("subject_id", F.col(column).cast("double").alias("v"))
    counts = present.groupBy("subject_id").agg(F.count(F.lit(1)).alias("m"))
    ranked = rank_within(present.withColumn("_tie", F.monotonically_increasing_id()), "subject_id", ["v", "_tie"])
    with_m = ranked.join(counts, "subject_id")
    low = F.floor((F.col("m") - 1) / 2) - 1
    wanted = with_m.where((F.col("pos") >= low) & (F.col("pos") <= F.floor(F.col("m") / 2) + 1))
    return wanted.groupBy("subject_id", "m").agg(
        *[F.max(F.when(F.col("pos") == low + i, F.col("v"))).alias(f"s{i}") for i in range(4)])


def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    """x limited to [lo, hi]; a NULL bound is open."""
    raised = F.when(lo.isNull(), x).otherwise(F.greatest(x, lo))
    return F.when(hi.isNull(), raised).otherwise(F.least(raised, hi))


def median_with(x: Column, m: Column, s: list[Column], current: Column) -> Column:
    """Median of a set (size m, middle values s0..s3 ranked floor((m-1)/2)-1 ...) plus x."""
    m = F.coalesce(m, F.lit(0))
    # m even (m = 2k): s0 = s[k-2], s1 = s[k-1], s2 = s[k], s3 = s[k+1].
    even = F.when(m == 0, x).otherwise(_clamp(x, s[1], s[2]))
    # m odd (m = 2c+1): s0 = s[c-1], s1 = s[c], s2 = s[c+1].
    odd = (_clamp(x, s[0], s[1]) + _clamp(x, s[1], s[2])) / 2
    return F.when(x.isNull(), current).when(m % 2 == 0, even).otherwise(odd)


def current_median(m: Column, s: list[Column]) -> Column:
    """Median of the set itself from its middle values (NULL when empty)."""
    m = F.coalesce(m, F.lit(0))
    return F.when(m == 0, F.lit(None).cast("double")).when(m % 2 == 0, (s[1] + s[2]) / 2).otherwise(s[1])


def append_intake_features(accepted: DataFrame, history: DataFrame, plans: DataFrame,
                           cfg: Settings = DEFAULT) -> DataFrame:
    """Catalog row of each accepted intake's vehicle with the intake appended as its newest visit."""
    from returnwise.operators.catalog import catalog_from_features
    from returnwise.operators.history import derived_features
    from returnwise.operators.scoring import last_visits

    keys = accepted.select(F.col("subject_key").alias("subject_id")).distinct()
    # Only the named vehicles' visits, materialised once: every summary reads them.
    past = cut_lineage(history.join(keys, "subject_id", "left_semi"))
    last = last_visits(past)
    first = past.groupBy("subject_id").agg(
        F.min_by("is_onboarding", F.struct("opened_on", "visit_id")).cast("int").alias("is_own_sale"))
    values = cut_lineage(past_values(past))
    gap_max = values.groupBy("subject_id").agg(F.max("gap_days").alias("past_gap_max"))
    gaps = middle_values(values, "gap_days").select(
        "subject_id", F.col("m").alias("gm"), *[F.col(f"s{i}").alias(f"g{i}") for i in range(4)])
    rates = middle_values(values, "rate").select(
        "subject_id", F.col("m").alias("rm"), *[F.col(f"s{i}").alias(f"r{i}") for i in range(4)])
    summary = (last.join(first, "subject_id").join(gap_max, "subject_id", "left")
               .join(gaps, "subject_id", "left").join(rates, "subject_id", "left"))
    joined = accepted.join(summary, accepted["subject_key"] == summary["subject_id"])
    gap_days = F.date_diff("entry_on", "last_opened_on")
    units = F.col("meter") - F.col("last_meter")
    gap_units = F.when(units >= 0, units)
    rate = gap_units / F.nullif(gap_days, F.lit(0))
    g = [F.col(f"g{i}") for i in range(4)]
    r = [F.col(f"r{i}") for i in range(4)]
    newest = joined.select(
        "intake_id", F.col("subject_key").alias("subject_id"), F.lit(cfg.intake_visit_id).alias("visit_id"),
        F.col("entry_on").alias("opened_on"), F.col("close_on").alias("closed_on"), "meter",
        F.col("last_model_line").alias("model_line"), "model_year", "payer_type", "work_type",
        F.lit(False).alias("is_onboarding"), "is_own_sale",
        (F.col("visit_total") + 1).cast("int").alias("visit_no"), (F.col("visit_total") + 1).alias("visit_total"),
        F.lit(None).cast("date").alias("next_opened_on"), F.lit(None).cast("int").alias("days_to_return"),
        gap_days.alias("gap_days"), gap_units.alias("gap_units"),
        median_with(gap_days.cast("double"), F.col("gm"), g, current_median(F.col("gm"), g)).alias("gap_median"),
        F.greatest(F.col("past_gap_max"), gap_days).alias("gap_max"),
        rate.alias("rate"),
        median_with(rate, F.col("rm"), r, current_median(F.col("rm"), r)).alias("rate_median"))
    rows = catalog_from_features(derived_features(newest, plans, cfg), cfg, carry=("intake_id",))
    return rows.withColumnRenamed("subject_id", "subject_key")
