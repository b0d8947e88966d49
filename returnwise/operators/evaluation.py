"""Evaluation of churn scores: confusion counts, exact and binned ROC AUC,
average precision, operating points, per-origin metrics and model choice.

Input rows carry a group (e.g. model and variant), a 0/1 ``label`` and a
score ``prob``.  Ranking metrics first aggregate to one row per distinct
score per group (partial aggregation before the shuffle), so the ordered
window that follows only sees distinct scores, not rows; ties between a
positive and a negative score count half, as in the Mann-Whitney statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.functions.ranking import prefix_sums_within

MODEL_GROUP = ("model", "variant")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0."""
    return F.coalesce(numerator / F.nullif(denominator, F.lit(0)), F.lit(0.0))


def confusion_aggs(threshold: float, suffix: str = "") -> list[Column]:
    flagged = F.col("prob") >= F.lit(threshold)
    positive = F.col("label") == 1
    negative = F.col("label") == 0
    return [F.count_if(positive & flagged).alias(f"tp{suffix}"),
            F.count_if(negative & flagged).alias(f"fp{suffix}"),
            F.count_if(negative & ~flagged).alias(f"tn{suffix}"),
            F.count_if(positive & ~flagged).alias(f"fn{suffix}")]


def rate_columns(suffix: str = "") -> list[Column]:
    tp, fp, tn, fn = (F.col(f"{c}{suffix}") for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [precision.alias("precision"), recall.alias("recall"),
            _ratio(2 * precision * recall, precision + recall).alias("f1"),
            _ratio(fp, fp + tn).alias("fpr"), _ratio(fn, fn + tp).alias("fnr")]


def threshold_metrics(scores: DataFrame, group: Sequence[str] = MODEL_GROUP, threshold: float = 0.5) -> DataFrame:
    counts = scores.groupBy(*group).agg(*confusion_aggs(threshold))
    return counts.select(*group, "tp", "fp", "tn", "fn", *rate_columns())


def score_counts(scores: DataFrame, group: Sequence[str], score: Column | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    score = F.col("prob") if score is None else score
    return (scores.groupBy(*group, score.alias("score"))
            .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))


def auc_from_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mann-Whitney AUC per group from per-score counts; NULL with a single class.

    The negatives below each score are a range-partitioned prefix sum, so a
    group with very many distinct scores is not ordered inside one task.
    """
    summed = prefix_sums_within(counts, list(group), ["score"], ["neg"])
    credit = summed.select(
        *group, "pos", "neg",
        (F.col("pos").cast("double") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("credit"))
    totals = credit.groupBy(*group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                        F.sum("credit").alias("credit"))
    return totals.select(
        *group, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("credit") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def roc_auc_exact(scores: DataFrame, group: Sequence[str] = MODEL_GROUP) -> DataFrame:
    return auc_from_counts(score_counts(scores, group), group)


def roc_auc_binned(scores: DataFrame, group: Sequence[str] = MODEL_GROUP, cfg: Settings = DEFAULT) -> DataFrame:
    """AUC from ``auc_bins`` score bins per group, cut at quantiles of the negatives' scores.

    Every cut is a bin of its own, so a score that many rows share is never mixed with others.  Pairs whose
    scores share a bin get half credit; every other pair is counted exactly, so the error is at most half the
    share of negatives between two cuts, however close together the scores lie.
    """
    shares = [i / cfg.auc_bins for i in range(cfg.auc_bins + 1)]
    cuts = (scores.groupBy(*group)
            .agg(F.percentile_approx(F.when(F.col("label") == 0, F.col("prob")), shares, 20 * cfg.auc_bins).alias("cuts"))
            .select(*[F.col(c).alias(f"_{c}") for c in group], F.array_distinct("cuts").alias("cuts")))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    below = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("prob"))), F.lit(0))
    score_bin = 2 * below + F.coalesce(F.array_contains("cuts", F.col("prob")), F.lit(False)).cast("int")
    counts = score_counts(scores.join(cuts, same), group, score_bin)
    auc = auc_from_counts(counts, group)
    return auc.select(*group, (F.col("n_pos") + F.col("n_neg")).alias("n"), F.col("auc").alias("auc_approx"))


def average_precision(scores: DataFrame, group: Sequence[str] = MODEL_GROUP) -> DataFrame:
    """Step-wise area under the precision-recall curve over distinct scores, descending."""
    counts = score_counts(scores, group).select("*", (F.col("pos") + F.col("neg")).alias("n"),
                                                (-F.col("score")).alias("desc_score"))
    summed = prefix_sums_within(counts, list(group), ["desc_score"], ["pos", "n"])
    steps = summed.select(
        *group, "pos",
        ((F.col("before_pos") + F.col("pos")) / (F.col("before_n") + F.col("n"))).alias("precision_at"))
    totals = steps.groupBy(*group).agg(F.sum("pos").alias("n_pos"),
                                       F.sum(F.col("pos") * F.col("precision_at")).alias("_weighted"))
    return totals.select(*group, "n_pos",
                         F.when(F.col("n_pos") > 0, F.col("_weighted") / F.col("n_pos")).alias("ap"))


def operating_points(scores: DataFrame, group: Sequence[str] = MODEL_GROUP, cfg: Settings = DEFAULT) -> DataFrame:
    """Precision, recall, F1, alerts, needless calls and misses at each threshold (one pass)."""
    thresholds = cfg.operating_thresholds
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += confusion_aggs(t, f"_{i}")
    wide = scores.groupBy(*group).agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = (F.col(f"{c}_{i}") for c in ("tp", "fp", "tn", "fn"))
        precision = _ratio(tp, tp + fp)
        recall = _ratio(tp, tp + fn)
        f1 = _ratio(2 * precision * recall, precision + recall)
        rows.append(F.struct(F.lit(float(t)).alias("threshold"),
                             F.bround(precision, 3).alias("precision"), F.bround(recall, 3).alias("recall"),
                             F.bround(f1, 3).alias("f1"), (tp + fp).alias("alerts"),
                             fp.alias("needless_calls"), fn.alias("missed")))
    return wide.select(*group, F.inline(F.array(*rows)))


def metrics_by_origin(scores: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """AUC, AP and threshold metrics per (model, variant, origin)."""
    group = MODEL_GROUP + ("is_own_sale",)
    counts = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *confusion_aggs(cfg.alert_threshold))
    thresholded = counts.select(*group, "n", *rate_columns()[:3], "fp", "fn")
    auc = roc_auc_exact(scores, group).select(*group, "auc")
    ap = average_precision(scores, group).select(*group, "ap")
    joined = thresholded.join(auc, list(group)).join(ap, list(group))
    return joined.select(*group, "n", "auc", "ap", "precision", "recall", "f1", "fp", "fn")


def churn_model_selection(scores: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The model with the highest global AUC; earlier-listed models win ties, NULL AUCs lose."""
    auc = roc_auc_exact(scores.where(F.col("variant") == "global"), ("model",))
    order = F.lit(len(cfg.classifier_order))
    for position, name in reversed(list(enumerate(cfg.classifier_order))):
        order = F.when(F.col("model") == name, F.lit(position)).otherwise(order)
    ranked = auc.select("model", "auc", order.alias("_listing"))
    return ranked.orderBy(F.col("auc").desc_nulls_last(), "_listing", "model").limit(1).select("model", "auc")


# Reference SQL (DuckDB) over the ``oof_scores`` view.  The AUC is written as
# the rank-sum form with mid-ranks, independent of the per-score form above.
_AUC_BY = """
WITH ranked AS (
  SELECT {g}, label,
         rank() OVER (PARTITION BY {g} ORDER BY prob)
           + (count(*) OVER (PARTITION BY {g}, prob) - 1) / 2.0 AS midrank
  FROM oof_scores {where}
),
sums AS (
  SELECT {g}, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         sum(midrank) FILTER (WHERE label = 1) AS rank_pos
  FROM ranked GROUP BY {g}
)
SELECT {g}, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_pos - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc
FROM sums
"""

_AP_BY = """
WITH per AS (
  SELECT {g}, prob, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n
  FROM oof_scores GROUP BY {g}, prob
),
steps AS (
  SELECT {g}, pos,
         sum(pos) OVER (PARTITION BY {g} ORDER BY prob DESC) * 1.0
           / sum(n) OVER (PARTITION BY {g} ORDER BY prob DESC) AS p_at
  FROM per
)
SELECT {g}, sum(pos) AS n_pos,
       CASE WHEN sum(pos) > 0 THEN sum(pos * p_at) / sum(pos) END AS ap
FROM steps GROUP BY {g}
"""

ROC_AUC_EXACT_SQL = _AUC_BY.format(g="model, variant", where="")
AVERAGE_PRECISION_SQL = _AP_BY.format(g="model, variant")

THRESHOLD_METRICS_SQL = """
WITH c AS (
  SELECT model, variant,
         count(*) FILTER (WHERE label = 1 AND prob >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND prob >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 0 AND prob < 0.5) AS tn,
         count(*) FILTER (WHERE label = 1 AND prob < 0.5) AS fn
  FROM oof_scores GROUP BY model, variant
),
r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM c
)
SELECT model, variant, tp, fp, tn, fn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
       coalesce(fp / nullif(fp + tn, 0), 0.0) AS fpr, coalesce(fn / nullif(fn + tp, 0), 0.0) AS fnr
FROM r
"""

OPERATING_POINTS_SQL = """
WITH t AS (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7]) AS threshold),
c AS (
  SELECT model, variant, threshold,
         count(*) FILTER (WHERE label = 1 AND prob >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND prob >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND prob < threshold) AS fn
  FROM oof_scores CROSS JOIN t GROUP BY model, variant, threshold
),
r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM c
)
SELECT model, variant, CAST(threshold AS DOUBLE) AS threshold, round_even(p, 3) AS precision,
       round_even(r, 3) AS recall, round_even(coalesce(2 * p * r / nullif(p + r, 0), 0.0), 3) AS f1,
       tp + fp AS alerts, fp AS needless_calls, fn AS missed
FROM r
"""

METRICS_BY_ORIGIN_SQL = f"""
WITH auc AS ({_AUC_BY.format(g="model, variant, is_own_sale", where="")}),
ap AS ({_AP_BY.format(g="model, variant, is_own_sale")}),
c AS (
  SELECT model, variant, is_own_sale, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prob >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND prob >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND prob < 0.5) AS fn
  FROM oof_scores GROUP BY ALL
),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT r.model, r.variant, r.is_own_sale, r.n, auc.auc, ap.ap, r.precision, r.recall,
       coalesce(2 * r.precision * r.recall / nullif(r.precision + r.recall, 0), 0.0) AS f1, r.fp, r.fn
FROM r JOIN auc USING (model, variant, is_own_sale) JOIN ap USING (model, variant, is_own_sale)
"""

CHURN_MODEL_SELECTION_SQL = f"""
WITH auc AS ({_AUC_BY.format(g="model", where="WHERE variant = 'global'")})
SELECT model, auc FROM auc
ORDER BY auc DESC NULLS LAST,
         CASE model WHEN 'RandomForest' THEN 0 WHEN 'HistGradientBoosting' THEN 1 WHEN 'ExtraTrees' THEN 2 ELSE 3 END,
         model
LIMIT 1
"""


def regression_baselines(dataset: DataFrame) -> DataFrame:
    """MAE, RMSE and R² of three no-learning predictions of days to return, in one pass.

    constant_median predicts the dataset median M; plan_days the plan days
    (365 when missing); own_median_gap the vehicle's running median gap (M
    when missing).  R² is NULL when the target is constant.
    """
    y = F.col("days_to_return").cast("double")
    median = dataset.agg(F.percentile(y, F.lit(0.5)).alias("_m"))
    with_m = dataset.crossJoin(F.broadcast(median))
    predictions = {"constant_median": F.col("_m"),
                   "plan_days": F.coalesce(F.col("plan_days"), F.lit(365.0)),
                   "own_median_gap": F.coalesce(F.col("gap_median"), F.col("_m"))}
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("var")]
    for name, p in predictions.items():
        aggs += [F.avg(F.abs(y - p)).alias(f"mae_{name}"), F.avg((y - p) * (y - p)).alias(f"mse_{name}")]
    wide = with_m.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("baseline"), F.col("n").alias("n"), F.col(f"mae_{name}").alias("mae"),
                              F.sqrt(F.col(f"mse_{name}")).alias("rmse"),
                              F.when(F.col("var") > 0, 1 - F.col(f"mse_{name}") / F.col("var")).alias("r2"))
                     for name in predictions])
    return wide.select(F.inline(rows))


def _baselines_sql() -> str:
    from returnwise.operators.datasets import REGRESSION_DATASET_SQL
    return f"""
WITH reg AS ({REGRESSION_DATASET_SQL}),
m AS (SELECT quantile_cont(days_to_return, 0.5) AS m, avg(days_to_return) AS mean_y FROM reg),
p AS (
  SELECT 'constant_median' AS baseline, days_to_return AS y, m.m AS p, m.mean_y FROM reg, m
  UNION ALL SELECT 'plan_days', days_to_return, coalesce(plan_days, 365.0), m.mean_y FROM reg, m
  UNION ALL SELECT 'own_median_gap', days_to_return, coalesce(gap_median, m.m), m.mean_y FROM reg, m
)
SELECT baseline, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN sum((y - mean_y) * (y - mean_y)) > 0
            THEN 1 - sum((y - p) * (y - p)) / sum((y - mean_y) * (y - mean_y)) END AS r2
FROM p GROUP BY baseline
"""


# Reference SQL (DuckDB) of the no-learning baselines.
REGRESSION_BASELINES_SQL = _baselines_sql()
