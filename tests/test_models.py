"""Laws of the model jobs (values depend on the learner; small ensembles keep the tests quick)."""

import dataclasses

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from returnwise.config import DEFAULT
from returnwise.operators import models, preparation
from returnwise.plans import learning, stages

SMALL = dataclasses.replace(DEFAULT, forest_trees=10, boosting_rounds=5)


def test_regression_cv_laws(spark, small_dir):
    rows = {r.metric: r for r in learning.return_days_regression_cv(spark, small_dir, SMALL).collect()}
    assert set(rows) == {"mae", "rmse", "r2"}
    assert rows["mae"].mean <= rows["rmse"].mean
    assert all(r.std >= 0 for r in rows.values())
    assert rows["r2"].mean <= 1


def test_holdout_covers_every_row(spark, small_dir):
    dataset = stages.regression(spark, small_dir)
    split = preparation.grouped_holdout_split(dataset, SMALL)
    report, _, _ = models.holdout_model(dataset, split, SMALL)
    row = report.collect()[0]
    assert row.n_train + row.n_test == dataset.count()
    assert row.mae <= row.rmse


def test_out_of_fold_scores_once_per_row_and_variant(spark, small_dir):
    churn = stages.churn(spark, small_dir)
    scores = models.out_of_fold_scores(churn, ("RandomForest",), SMALL)
    counts = {(r.variant): r["count"] for r in scores.groupBy("variant").count().collect()}
    n = churn.count()
    assert counts["global"] == n and counts["segmented"] == n
    assert scores.where("prob < 0 OR prob > 1").count() == 0
    folds = scores.groupBy("subject_id").agg({"fold": "max"}).join(
        scores.groupBy("subject_id").agg({"fold": "min"}), "subject_id")
    assert folds.where("`max(fold)` != `min(fold)`").count() == 0


def test_importances_laws(spark, small_dir):
    prep, model = models.fit_classifier("RandomForest", stages.churn(spark, small_dir), SMALL)
    top = models.importances(prep, model)
    assert 0 < len(top) <= 10
    assert [r for r, _, _ in top] == list(range(1, len(top) + 1))
    values = [v for _, _, v in top]
    assert values == sorted(values, reverse=True)
    assert abs(sum(model.importances()) - 1) < 1e-9


def test_randomised_trees_score_every_row_once_and_alike_after_loading(spark, small_dir, scratch):
    few = dataclasses.replace(SMALL, extra_trees=30)
    churn = stages.churn(spark, small_dir)
    out = models.out_of_fold_scores(churn, ("ExtraTrees",), few, segmented=False).toPandas()
    assert len(out) == churn.count()
    assert not out.duplicated(["subject_id", "visit_id"]).any()
    assert out["prob"].between(0, 1).all()
    prep, model = models.fit_classifier("ExtraTrees", churn, few)
    models.save_model(spark, prep, model, f"{scratch}/trees")
    again = models.load_model(spark, f"{scratch}/trees")
    first, second = (models.churn_probability(p, m, churn).select("prob").toPandas()["prob"] for p, m in ((prep, model), again))
    assert sorted(first) == sorted(second)


def leaves(nodes, x, tree=0):
    """The leaf of one tree that each row reaches."""
    feature, threshold, left = nodes[:3]
    at = np.full(len(x), tree)
    while (feature[at] >= 0).any():
        at = np.where(feature[at] >= 0, left[at] + (x[np.arange(len(x)), feature[at]] > threshold[at]), at)
    return at


def test_boosting_learns_classes_and_every_model_names_its_inputs(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 3))
    rows = spark.createDataFrame([(r.tolist(), int(r[0] * r[1] > 0), 1.0) for r in x], "x array<double>, label int, weight double")
    rows = rows.selectExpr("x", "label", "weight").withColumn("features", array_to_vector("x"))
    few = dataclasses.replace(SMALL, boosting_rounds=60, forest_trees=40, extra_trees=40)
    for fit in models.CLASSIFIERS.values():
        model = fit(rows, few)
        right = rows.select(((model.predict(F.col("features")) >= 0.5).cast("int") == F.col("label")).cast("int").alias("right"))
        assert right.agg(F.avg("right")).first()[0] > 0.85
        shares = model.importances()
        assert abs(shares.sum() - 1) < 1e-9 and shares.argmin() == 2


def test_backtest_learns_from_earlier_visits_only(spark, small_dir):
    few = dataclasses.replace(SMALL, backtest_years=(2014, 2022, 2023))
    rows = {r.cutoff.year: r for r in learning.churn_temporal_backtest(spark, small_dir, few).collect()}
    churn = stages.churn(spark, small_dir).withColumn("year", F.year("opened_on"))
    tests = {r.year: (r.n, r.churners) for r in churn.groupBy("year").agg(F.count("*").alias("n"), F.sum("churn").alias("churners")).collect()}
    assert sorted(rows) == [2014, 2022, 2023]
    assert all((r.n_test, r.churners) == tests.get(year, (0, 0)) for year, r in rows.items())
    assert rows[2014].n_train == 0 and rows[2014].auc is None and 0 < rows[2022].n_train < rows[2023].n_train
    assert 0 <= rows[2022].auc <= 1 and 0 < rows[2022].ap <= 1
