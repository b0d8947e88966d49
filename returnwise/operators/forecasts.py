"""What the workshop can expect: first services of sold vehicles, returns by week and the jobs that these will need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.stats import pct
from returnwise.operators.cleaning import CLEAN_LINES_SQL
from returnwise.operators.consolidation import lines_of_visits
from returnwise.operators.datasets import with_cutoff
from returnwise.operators.history import FEATURES_SQL
from returnwise.operators.scoring import call_state
from returnwise.operators.workshop import return_survival_curve

FIRST_SERVICE_CALLS_SQL = FEATURES_SQL + """,
firsts AS (SELECT gap_days FROM features WHERE is_own_sale = 1 AND visit_no = 2),
spread AS (SELECT quantile_cont(gap_days, 0.25) AS p25, quantile_cont(gap_days, 0.5) AS p50, quantile_cont(gap_days, 0.75) AS p75 FROM firsts),
sold AS (SELECT subject_id, opened_on::DATE AS delivered_on FROM features WHERE is_own_sale = 1 AND visit_total = 1),
calls AS (
  SELECT subject_id, delivered_on, CAST(DATE '2026-01-15' - delivered_on AS INTEGER) AS waited_days,
         delivered_on + CAST(round_even(p25, 0) AS INTEGER) AS call_from,
         delivered_on + CAST(round_even(p50, 0) AS INTEGER) AS expected_return,
         delivered_on + CAST(round_even(p75, 0) AS INTEGER) AS call_to
  FROM sold CROSS JOIN spread)
SELECT *, CASE WHEN DATE '2026-01-15' < call_from THEN 'programar' WHEN DATE '2026-01-15' <= call_to THEN 'llamar_ahora'
               WHEN call_to IS NOT NULL THEN 'llamar_ya' END AS state,
       (SELECT round(100.0 * count(*) FILTER (WHERE gap_days > waited_days) / nullif(count(*), 0), 1) FROM firsts) AS later_pct
FROM calls
"""


def first_service_calls(history: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Sold vehicles that never came back, each with the time to call it for its first service.

    The middle half of the delays of those that did return gives the time to call; ``later_pct`` is the share of them that
    took longer than this vehicle has waited.  Where none has returned yet, both are null.  Delays are counted by day first,
    so the ordered window runs over days, not vehicles.
    """
    own = history.where("is_own_sale = 1")
    waiting = own.where("visit_total = 1").select("subject_id", F.col("opened_on").alias("delivered_on"),
                                                  F.date_diff(F.lit(cfg.today()), "opened_on").alias("waited_days"))
    returns = own.where("visit_no = 2").groupBy(F.col("gap_days").alias("waited_days")).agg(F.count(F.lit(1)).alias("n"))
    days = returns.unionByName(waiting.select("waited_days", F.lit(0).cast("long").alias("n"))).groupBy("waited_days").agg(F.sum("n").alias("n"))
    longer = F.sum("n").over(Window.orderBy(F.desc("waited_days")).rowsBetween(Window.unboundedPreceding, -1))
    later = days.select("waited_days", pct(F.coalesce(longer, F.lit(0)), F.sum("n").over(Window.partitionBy())).alias("later_pct"))
    spread = returns.agg(F.percentile("waited_days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("spread"))
    call_from, expected, call_to = (F.date_add("delivered_on", F.bround(F.col("spread")[i], 0).cast("int")) for i in range(3))
    calls = waiting.join(later, "waited_days").crossJoin(F.broadcast(spread)).select(
        "subject_id", "delivered_on", "waited_days", call_from.alias("call_from"), expected.alias("expected_return"),
        call_to.alias("call_to"), "later_pct")
    state = F.when(F.col("call_from").isNotNull(), call_state(F.col("call_from"), F.col("call_to"), cfg.today()))
    return calls.withColumn("state", state).select(
        "subject_id", "delivered_on", "waited_days", "call_from", "expected_return", "call_to", "state", "later_pct")


EXPECTED_RETURNS_SQL = FEATURES_SQL + """,
cut AS (SELECT max(opened_on)::DATE AS cutoff FROM features),
stays AS (
  SELECT work_type, next_opened_on IS NOT NULL AS back,
         CASE WHEN next_opened_on IS NOT NULL THEN days_to_return ELSE cutoff - closed_on::DATE END AS day
  FROM features CROSS JOIN cut),
known AS (SELECT * FROM stays WHERE day >= 0),
days AS (SELECT work_type, day, count(*) AS returned FROM known WHERE back GROUP BY ALL),
risks AS (
  SELECT *, (SELECT count(*) FROM known k WHERE k.work_type IS NOT DISTINCT FROM d.work_type AND k.day >= d.day) AS at_risk
  FROM days d),
waiting AS (
  SELECT work_type, cutoff, cutoff - closed_on::DATE AS waited, count(*) AS n
  FROM features CROSS JOIN cut WHERE visit_no = visit_total GROUP BY ALL),
points AS (SELECT *, waited + 7 * j AS day FROM waiting CROSS JOIN (SELECT unnest(range(27)) AS j)),
away AS (
  SELECT *, coalesce((SELECT product(1 - r.returned / r.at_risk) FROM risks r
                      WHERE r.work_type IS NOT DISTINCT FROM p.work_type AND r.day <= p.day), 1) AS share
  FROM points p),
weeks AS (
  SELECT a.work_type, b.j AS week, a.cutoff, a.n, a.n * (prior.share - b.share) / a.share AS expected
  FROM away a JOIN away b ON a.work_type IS NOT DISTINCT FROM b.work_type AND a.waited = b.waited AND a.j = 0 AND b.j > 0
  JOIN away prior ON a.work_type IS NOT DISTINCT FROM prior.work_type AND a.waited = prior.waited AND prior.j = b.j - 1),
returns AS (
  SELECT work_type, CAST(week AS INTEGER) AS week, cutoff + CAST(7 * week - 6 AS INTEGER) AS week_start,
         CAST(sum(n) AS BIGINT) AS vehicles, sum(expected) AS expected
  FROM weeks GROUP BY ALL)
"""
EXPECTED_RETURNS_BY_WEEK_SQL = EXPECTED_RETURNS_SQL + "SELECT * FROM returns"


def expected_returns_by_week(history: DataFrame, weeks: int = 26) -> DataFrame:
    """Vehicles that should come back in each of the next weeks, by the work type of their last visit.

    A vehicle's chance for a week follows from the survival curve of its work type, given how long it has stayed away.
    Vehicles that have waited equally long count together, so the windows run over days, not vehicles.
    """
    curve = return_survival_curve(history).select("work_type", "day", "survival")
    last = with_cutoff(history).where("visit_no = visit_total")
    waiting = last.groupBy("work_type", "_cutoff", F.date_diff("_cutoff", "closed_on").alias("waited")).agg(F.count(F.lit(1)).alias("n"))
    points = waiting.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("day", F.expr("waited + 7 * week"))
    # All rows of a day see its survival, or that of the latest day before it.
    so_far = Window.partitionBy("work_type").orderBy("day")
    away = curve.unionByName(points, allowMissingColumns=True).withColumn("share", F.coalesce(F.last("survival", True).over(so_far), F.lit(1.0)))
    vehicle = Window.partitionBy("work_type", "waited").orderBy("week")
    chance = (F.lag("share").over(vehicle) - F.col("share")) / F.first("share").over(vehicle)
    chances = away.where("week is not null").withColumn("chance", chance).where("week > 0")
    return chances.groupBy("work_type", "week", F.expr("date_add(_cutoff, 7 * week - 6)").alias("week_start")).agg(
        F.sum("n").alias("vehicles"), F.sum(F.col("n") * F.col("chance")).alias("expected"))


EXPECTED_JOBS_NEXT_QUARTER_SQL = EXPECTED_RETURNS_SQL + f""",
lines AS ({CLEAN_LINES_SQL}),
jobs AS (
  SELECT DISTINCT subject_id, visit_id, upper(regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS job FROM lines
  WHERE opened_on IS NOT NULL AND closed_on IS NOT NULL),
pairs AS (
  SELECT a.work_type, b.subject_id, b.visit_id
  FROM features a JOIN features b ON a.subject_id = b.subject_id AND b.visit_no = a.visit_no + 1),
totals AS (SELECT work_type, count(*) AS total FROM pairs GROUP BY ALL),
counts AS (SELECT work_type, job, count(*) AS n FROM pairs JOIN jobs USING (subject_id, visit_id) WHERE job <> '' GROUP BY ALL),
quarter AS (SELECT work_type, sum(expected) AS expected FROM returns WHERE week <= 13 GROUP BY ALL)
SELECT job, CAST(sum(n) AS BIGINT) AS past_visits, sum(n / total * coalesce(q.expected, 0)) AS expected
FROM counts c JOIN totals t ON c.work_type IS NOT DISTINCT FROM t.work_type
LEFT JOIN quarter q ON c.work_type IS NOT DISTINCT FROM q.work_type GROUP BY job
"""


def expected_jobs(lines: DataFrame, history: DataFrame, weeks: int = 13) -> DataFrame:
    """How often each job should be needed in the next weeks, to buy parts in time.

    The jobs of past return visits, by the work type of the visit before, are carried over to the returns expected now.
    Letter case and outer white space of a description don't matter; ``lines`` are the cleaned ones.
    """
    job = F.upper(F.regexp_replace("description", r"^\s+|\s+$", ""))
    jobs = lines_of_visits(lines).select("subject_id", "visit_id", job.alias("job")).where("job <> ''").distinct()
    # Joined by position too, so that the visits of one large vehicle meet in many tasks.
    before = history.select("subject_id", (F.col("visit_no") + 1).alias("visit_no"), F.col("work_type").alias("kind"))
    returns = history.select("subject_id", "visit_id", "visit_no").join(before, ["subject_id", "visit_no"])
    totals = returns.groupBy("kind").agg(F.count(F.lit(1)).alias("total"))
    counts = returns.join(jobs, ["subject_id", "visit_id"]).groupBy("kind", "job").agg(F.count(F.lit(1)).alias("n"))
    expected = expected_returns_by_week(history, weeks).groupBy("work_type").agg(F.sum("expected").alias("expected"))
    kinds = totals.join(expected, F.col("kind").eqNullSafe(F.col("work_type")), "left").select(F.col("kind").alias("of"), "total", "expected")
    shares = counts.join(kinds, F.col("kind").eqNullSafe(F.col("of")))
    return shares.groupBy("job").agg(F.sum("n").alias("past_visits"),
                                     F.sum(F.col("n") / F.col("total") * F.coalesce("expected", F.lit(0.0))).alias("expected"))
