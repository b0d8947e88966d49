"""Preparation and training of the return-days and churn models, validated by vehicle-grouped folds.

Inputs are prepared exactly as the fitted statistics say: numeric inputs
filled with training medians and standardised with training mean and
population deviation, ``is_own_sale`` filled with its most frequent value,
payer and work types one-hot encoded over the training vocabulary (unseen
values all zeros).  The fitted statistics are a few dozen numbers; the
per-row work is one projection to an ML vector on the executors.  A training
side is prepared once for all models that learn from it, and fits run side by
side from a small driver thread pool.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, NUMERIC_FEATURES, Settings
from returnwise.operators import preparation
from returnwise.operators.boosting import fit_boosting
from returnwise.operators.extra_trees import fit_random_trees
from returnwise.operators.forests import fit_forest
from returnwise.operators.trees import TreeEnsemble
from returnwise.session import cut_lineage

#: Most rows of one partition of a training table; small tables are quickest in few partitions.
ROWS_PER_TASK = 20_000
#: Training sides that are worked on side by side.
FITS = 8


@dataclass
class Prepared:
    """Fitted preparation: fill values, scaling, vocabularies and the input names in vector order."""
    fills: dict
    means: dict
    stds: dict
    payer_vocabulary: list
    work_vocabulary: list
    numeric: tuple
    categorical: tuple = ("payer_type", "work_type")
    line_vocabulary: list | None = None

    @property
    def input_names(self) -> list[str]:
        names = list(self.numeric) + ["is_own_sale"]
        if "payer_type" in self.categorical:
            names += [f"payer_type_{v}" for v in self.payer_vocabulary]
        if "work_type" in self.categorical:
            names += [f"work_type_{v}" for v in self.work_vocabulary]
        if self.line_vocabulary is not None:
            names += [f"model_line_{v}" for v in self.line_vocabulary]
        return names

    def features(self) -> Column:
        parts = []
        for c in self.numeric:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.fills.get(c)).cast("double"))
            std = self.stds.get(c) or 0.0
            centred = filled - F.lit(self.means.get(c) or 0.0)
            parts.append(centred / F.lit(std) if std else centred)
        parts.append(F.coalesce(F.col("is_own_sale").cast("double"),
                                F.lit(self.fills.get("is_own_sale")).cast("double")))
        if "payer_type" in self.categorical:
            payer = F.coalesce(F.col("payer_type"), F.lit(self.fills.get("payer_type")))
            parts += [F.coalesce((payer == F.lit(v)).cast("double"), F.lit(0.0)) for v in self.payer_vocabulary]
        if "work_type" in self.categorical:
            work = F.coalesce(F.col("work_type"), F.lit(self.fills.get("work_type")))
            parts += [F.coalesce((work == F.lit(v)).cast("double"), F.lit(0.0)) for v in self.work_vocabulary]
        if self.line_vocabulary is not None:
            parts += [F.coalesce((F.col("model_line") == F.lit(v)).cast("double"), F.lit(0.0))
                      for v in self.line_vocabulary]
        return array_to_vector(F.array(*parts))


def fit_preparation(train: DataFrame, numeric: tuple = NUMERIC_FEATURES,
                    categorical: tuple = ("payer_type", "work_type")) -> Prepared:
    fills = preparation.fill_values(preparation.imputation_statistics(train))
    scaling = {r.feature: r for r in preparation.standardization_statistics(train, fills).collect()}
    line_vocabulary = preparation.categories(train, "model_line") if "model_line" in categorical else None
    return Prepared(fills=fills, means={k: v.mean for k, v in scaling.items()},
                    stds={k: v.std for k, v in scaling.items()},
                    payer_vocabulary=preparation.categories(train, "payer_type"),
                    work_vocabulary=preparation.categories(train, "work_type"), numeric=tuple(numeric),
                    categorical=tuple(categorical), line_vocabulary=line_vocabulary)


def save_model(spark: SparkSession, prep: Prepared, model: TreeEnsemble, path: str) -> None:
    """Write a fitted model together with its preparation to a new folder."""
    model.save(spark, f"{path}/model")
    text = json.dumps({"boosted": model.boosted, "preparation": asdict(prep)})
    spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.text(f"{path}/preparation")


def load_model(spark: SparkSession, path: str) -> tuple[Prepared, TreeEnsemble]:
    """(preparation, model) as :func:`save_model` wrote them."""
    saved = json.loads(spark.read.text(f"{path}/preparation").first()[0])
    return Prepared(**saved["preparation"]), TreeEnsemble.load(spark, f"{path}/model", saved["boosted"])


#: The candidate churn classifiers by name.
CLASSIFIERS = {"RandomForest": fit_forest, "HistGradientBoosting": fit_boosting, "ExtraTrees": fit_random_trees}


def classifier(name: str) -> Callable[[DataFrame, Settings], TreeEnsemble]:
    """The function that fits a candidate; an unknown name raises."""
    if name not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {name!r}")
    return CLASSIFIERS[name]


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` materialised, in partitions of about ``ROWS_PER_TASK``."""
    rows = cut_lineage(rows)
    return cut_lineage(rows.repartition(-(-rows.count() // ROWS_PER_TASK) or 1))


def regression_metrics(scored: DataFrame, group: tuple = ()) -> DataFrame:
    """MAE, RMSE and R² of ``prediction`` against ``label`` (R² NULL when the target is constant)."""
    err = F.col("label") - F.col("prediction")
    stats = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"), F.var_pop("label").alias("var"))
    return stats.select(*group, "n", "mae", F.sqrt("mse").alias("rmse"),
                        F.when(F.col("var") > 0, 1 - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))


def _fit_predict_regression(train: DataFrame, test: DataFrame, cfg: Settings):
    prep = fit_preparation(train)
    rows = cut_lineage(train.select(prep.features().alias("features"), F.col("days_to_return").alias("label"), F.lit(1.0).alias("weight")))
    model = fit_forest(rows, cfg, all_inputs=True)
    return prep, model, return_days(prep, model, test).withColumn("label", F.col("days_to_return").cast("double"))


def return_days(prep: Prepared, model: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction``, the days to return that the model expects, at least 0."""
    return rows.withColumn("prediction", F.greatest(model.predict(prep.features()), F.lit(0.0)))


def regression_cv(dataset: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Mean and population std across grouped folds of MAE, RMSE and R² of the return-days forest."""
    with_fold = settled(dataset.withColumn("_fold", preparation.fold_of(cfg)))

    def run(k: int):
        _, _, scored = _fit_predict_regression(with_fold.where(F.col("_fold") != k),
                                               with_fold.where(F.col("_fold") == k), cfg)
        return regression_metrics(scored).collect()[0]

    with ThreadPoolExecutor(max_workers=cfg.n_folds) as pool:
        per_fold = list(pool.map(run, range(cfg.n_folds)))
    spark = dataset.sparkSession
    folds = spark.createDataFrame([(k, r.mae, r.rmse, r.r2) for k, r in enumerate(per_fold)],
                                  "fold INT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE")
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"m_{m}").alias("mean"), F.col(f"s_{m}").alias("std"))
                     for m in ("mae", "rmse", "r2")])
    return folds.agg(*[F.avg(m).alias(f"m_{m}") for m in ("mae", "rmse", "r2")],
                     *[F.stddev_pop(m).alias(f"s_{m}") for m in ("mae", "rmse", "r2")]).select(F.inline(rows))


def holdout_model(dataset: DataFrame, split: DataFrame, cfg: Settings = DEFAULT) -> tuple[DataFrame, TreeEnsemble, Prepared]:
    """Fit on the training vehicles, measure on the held-out ones; returns (report, model, preparation)."""
    marked = dataset.join(split.select("subject_id", "visit_id", "is_test"), ["subject_id", "visit_id"])
    train, test = marked.where(~F.col("is_test")), marked.where(F.col("is_test"))
    prep, model, scored = _fit_predict_regression(train, test, cfg)
    metrics = regression_metrics(scored).collect()[0]
    report = dataset.sparkSession.createDataFrame(
        [(train.count(), test.count(), metrics.mae, metrics.rmse, metrics.r2)],
        "n_train BIGINT, n_test BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE")
    return report, model, prep


def with_class_weights(dataset: DataFrame) -> DataFrame:
    weights = preparation.balanced_class_weights(dataset).select("churn", "weight")
    return dataset.join(F.broadcast(weights), "churn")


def prepare_classifier(train: DataFrame, numeric: tuple = NUMERIC_FEATURES,
                       categorical: tuple = ("payer_type", "work_type")) -> tuple[Prepared, DataFrame]:
    """The preparation fitted on a training side, and its rows as features, label and balanced weight."""
    prep = fit_preparation(train, numeric, categorical)
    return prep, cut_lineage(with_class_weights(train).select(prep.features().alias("features"), F.col("churn").alias("label"), "weight"))


def fit_classifier(name: str, train: DataFrame, cfg: Settings = DEFAULT) -> tuple[Prepared, TreeEnsemble]:
    prep, rows = prepare_classifier(train)
    return prep, classifier(name)(rows, cfg)


def churn_probability(prep: Prepared, model: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prob``, the chance that the vehicle does not come back within the horizon."""
    return rows.withColumn("prob", model.predict(prep.features()))


def out_of_fold_scores(dataset: DataFrame, models: tuple, cfg: Settings = DEFAULT,
                       numeric: tuple = NUMERIC_FEATURES, segmented: bool = True,
                       categorical: tuple = ("payer_type", "work_type")) -> DataFrame:
    """Long table (model, variant, fold, subject_id, visit_id, is_own_sale, label, prob): every row once per
    (model, variant), scored by the model that did not see its fold."""
    with_fold = settled(dataset.withColumn("fold", preparation.fold_of(cfg)))
    sides = [(k, origin) for origin in ((None, 1, 0) if segmented else (None,)) for k in range(cfg.n_folds)]

    def run(side: tuple) -> list[DataFrame]:
        k, origin = side
        rows = with_fold if origin is None else with_fold.where(F.col("is_own_sale") == origin)
        train, test = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        if train.isEmpty() or test.isEmpty():
            return []
        prep, learnt = prepare_classifier(train, numeric, categorical)
        # Scores are kept at once, so that no more than one model of a training side is held.
        return [cut_lineage(churn_probability(prep, classifier(name)(learnt, cfg), test).select(
            F.lit(name).alias("model"), F.lit("global" if origin is None else "segmented").alias("variant"), "fold", "subject_id",
            "visit_id", "is_own_sale", F.col("churn").alias("label"), "prob")) for name in models]

    with ThreadPoolExecutor(max_workers=FITS) as pool:
        return reduce(DataFrame.unionByName, [part for parts in pool.map(run, sides) for part in parts])


def importances(prep: Prepared, model: TreeEnsemble, top: int = 10) -> list[tuple[int, str, float]]:
    """(rank, input name, importance rounded to 4) of the ``top`` most important inputs."""
    pairs = sorted(zip(prep.input_names, model.importances().tolist()), key=lambda p: (-p[1], p[0]))[:top]
    return [(i + 1, name, round(value, 4)) for i, (name, value) in enumerate(pairs)]
