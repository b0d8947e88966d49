"""Model preparation, validation and training jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, NUMERIC_FEATURES, Settings
from returnwise.operators import evaluation, models, preparation
from returnwise.operators.datasets import churn_dataset, label_churn
from returnwise.operators.history import visit_features
from returnwise.plans import registry, stages
from returnwise.session import cut_lineage, scratch_path


def imputation_statistics(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Fill-in values fitted on the regression dataset."""
    return preparation.imputation_statistics(stages.regression(spark, data_dir, cfg))


def standardization_statistics(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Centring and scaling of each numeric input after filling."""
    train = cut_lineage(stages.regression(spark, data_dir, cfg))
    fills = preparation.fill_values(preparation.imputation_statistics(train))
    return preparation.standardization_statistics(train, fills)


def categorical_encoding(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """One-hot payer and work types of the churn rows with the regression vocabulary."""
    train = cut_lineage(stages.regression(spark, data_dir, cfg))
    fills = preparation.fill_values(preparation.imputation_statistics(train))
    return preparation.categorical_encoding(stages.churn(spark, data_dir, cfg), train, fills)


def balanced_class_weights(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Balanced weight of each churn class."""
    return preparation.balanced_class_weights(stages.churn(spark, data_dir, cfg))


def grouped_fold_assignment(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Cross-validation fold of every vehicle of the churn dataset."""
    return preparation.grouped_fold_assignment(stages.churn(spark, data_dir, cfg), cfg)


def grouped_holdout_split(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """80/20 vehicle-grouped split of the regression dataset."""
    return preparation.grouped_holdout_split(stages.regression(spark, data_dir, cfg), cfg)


def return_days_regression_cv(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Grouped 5-fold cross-validation of the return-days forest."""
    return models.regression_cv(stages.regression(spark, data_dir, cfg), cfg)


def return_days_holdout_model(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Holdout error of the return-days model, which scoring jobs use from then on."""
    dataset = cut_lineage(stages.regression(spark, data_dir, cfg))
    report, model, prep = models.holdout_model(dataset, preparation.grouped_holdout_split(dataset, cfg), cfg)
    registry.publish(spark, data_dir, cfg, registry.RETURN_DAYS, "RandomForest", prep, model, report.first().mae)
    return report


def _origin_metrics(scores: DataFrame, cfg: Settings) -> DataFrame:
    labelled = scores.where(F.col("variant") == "global").withColumn("origin", F.lit("all")).unionByName(
        scores.withColumn("origin", F.when(F.col("is_own_sale") == 1, F.lit("own")).otherwise(F.lit("external"))))
    group = ("model", "variant", "origin")
    counts = labelled.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
                                          *evaluation.confusion_aggs(cfg.alert_threshold))
    rates = counts.select(*group, "n", "positives", *evaluation.rate_columns()[:3], "fp", "fn")
    auc = evaluation.roc_auc_exact(labelled, group).select(*group, "auc")
    ap = evaluation.average_precision(labelled, group).select(*group, F.col("ap").alias("pr_auc"))
    return rates.join(auc, list(group)).join(ap, list(group)).select(
        *group, "n", "positives", "auc", "pr_auc", "precision", "recall", "f1", "fp", "fn")


def churn_classifier_comparison(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Out-of-fold comparison of the churn classifiers, global versus one model per origin.

    The long score table (model, variant, fold, vehicle, visit, origin, label,
    probability) is written under the checkpoint folder before the metrics.
    """
    churn = stages.churn(spark, data_dir, cfg)
    scores = models.out_of_fold_scores(churn, cfg.classifier_order, cfg)
    path = scratch_path(spark, "oof-scores")
    scores.write.parquet(path)
    return cut_lineage(_origin_metrics(spark.read.parquet(path), cfg))


def extra_trees_churn(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Out-of-fold churn probabilities of the extremely randomised trees candidate."""
    scores = models.out_of_fold_scores(stages.churn(spark, data_dir, cfg), ("ExtraTrees",), cfg, segmented=False)
    return scores.select("subject_id", "visit_id", "fold", "prob")


def boosted_trees_churn(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Out-of-fold churn probabilities of the histogram gradient boosting candidate."""
    scores = models.out_of_fold_scores(stages.churn(spark, data_dir, cfg), ("HistGradientBoosting",), cfg, segmented=False)
    return scores.select("subject_id", "visit_id", "fold", "prob")


def fit_selected_churn_model(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> tuple:
    """(name, preparation, model) of the classifier that ranks this data's vehicles best out of fold, fitted on all labelled rows.

    Scoring jobs use it from then on.
    """
    churn = cut_lineage(stages.churn(spark, data_dir, cfg))
    scores = cut_lineage(models.out_of_fold_scores(churn, cfg.classifier_order, cfg, segmented=False))
    winner = evaluation.churn_model_selection(scores, cfg).first().model
    prep, model = models.fit_classifier(winner, churn, cfg)
    registry.publish(spark, data_dir, cfg, registry.CHURN, winner, prep, model)
    return winner, prep, model


def final_churn_model(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Churn risk of every catalog vehicle from the selected model refitted on all labelled rows."""
    name, prep, model = fit_selected_churn_model(spark, data_dir, cfg)
    scored = models.churn_probability(prep, model, stages.catalog(spark, data_dir, cfg))
    return scored.select("subject_id", F.lit(name).alias("model"), F.round("prob", 4).alias("probability"),
                         (F.col("prob") >= F.lit(cfg.alert_threshold)).alias("alert"))


def feature_importances(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Ten most important inputs of the final churn model; the model is fitted first where there is none yet."""
    final = registry.newest(spark, data_dir, cfg, registry.CHURN)
    prep, model = final.load(spark) if final else fit_selected_churn_model(spark, data_dir, cfg)[1:]
    return spark.createDataFrame(models.importances(prep, model), "rank INT, feature STRING, importance DOUBLE")


def churn_temporal_backtest(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How well the churn forest would have done in past years, learning only from visits before each.

    Later visits are left out before histories and labels are built.  Metrics are null for a year without test rows, or where
    the visits before it show one class only.
    """
    visits, plans = cut_lineage(stages.visits(spark, data_dir, cfg)), stages.plans_table(spark, data_dir)

    def dataset(known: DataFrame) -> DataFrame:
        return cut_lineage(churn_dataset(label_churn(visit_features(known, plans, cfg), cfg, dates=known), cfg))

    tested = dataset(visits).withColumn("year", F.year("opened_on"))
    sizes, scores = [], spark.createDataFrame([], "year INT, label INT, prob DOUBLE")
    for year in cfg.backtest_years:
        train, test = dataset(visits.where(F.year("opened_on") < year)), tested.where(F.col("year") == year)
        seen = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("churn").alias("classes")).first()
        sizes.append((year, seen.n))
        if seen.classes == 2:
            prep, model = models.fit_classifier("RandomForest", train, cfg)
            scores = scores.unionByName(models.churn_probability(prep, model, test).select("year", F.col("churn").alias("label"), "prob"))
    scores = cut_lineage(scores)
    rates = evaluation.threshold_metrics(scores, ("year",), cfg.alert_threshold).select("year", "precision", "recall")
    auc, ap = (metric(scores, ("year",)).select("year", name) for metric, name in ((evaluation.roc_auc_exact, "auc"), (evaluation.average_precision, "ap")))
    counts = tested.groupBy("year").agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("churn") == 1).alias("churners"))
    rows = spark.createDataFrame(sizes, "year INT, n_train BIGINT")
    for part in (counts, auc, ap, rates):
        rows = rows.join(part, "year", "left")
    return rows.select(F.make_date("year", F.lit(1), F.lit(1)).alias("cutoff"), "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"),
                       F.coalesce("churners", F.lit(0)).alias("churners"), "auc", "ap", "precision", "recall")


ABLATION_SETS = {
    "all": (tuple(NUMERIC_FEATURES), ("payer_type", "work_type", "model_line")),
    "no_model_line": (tuple(NUMERIC_FEATURES), ("payer_type", "work_type")),
    "no_model_line_or_age": (tuple(c for c in NUMERIC_FEATURES if c != "age_years"), ("payer_type", "work_type")),
    "history_only": (("visit_no", "gap_days", "gap_units", "gap_median", "gap_max", "rate", "rate_median",
                      "days_to_10k", "plan_days", "gap_cycles"), ()),
}


def feature_set_ablation(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Out-of-fold AUC of the global random forest on nested feature sets."""
    dataset = stages.churn(spark, data_dir, cfg)
    if "model_line" not in dataset.columns:
        dataset = dataset.join(stages.features(spark, data_dir, cfg).select("subject_id", "visit_id", "model_line"),
                               ["subject_id", "visit_id"])
    dataset = cut_lineage(dataset)
    parts = []
    for name, (numeric, categorical) in ABLATION_SETS.items():
        scores = models.out_of_fold_scores(dataset, ("RandomForest",), cfg, numeric, segmented=False,
                                              categorical=categorical)
        auc = evaluation.roc_auc_exact(scores, ("model",))
        parts.append(auc.select(F.lit(name).alias("feature_set"),
                                F.lit(len(numeric) + 1 + len(categorical)).alias("n_features"),
                                (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regression_baselines(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """No-learning predictions of days to return scored on the regression dataset."""
    return evaluation.regression_baselines(stages.regression(spark, data_dir, cfg))


def balanced_group_folds(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Greedy largest-first vehicle folds of the regression dataset with even row totals."""
    from returnwise.operators.balanced_folds import balanced_group_folds as assign
    return assign(stages.regression(spark, data_dir, cfg), cfg)
