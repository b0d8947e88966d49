"""Score evaluation against reference SQL, a hand-checked fixture and the binned AUC bound."""

import pytest

from returnwise.operators import evaluation
from returnwise.plans import evaluation as jobs
from tests.oracle import assert_same, duck_frame

CASES = [
    ("threshold_metrics", evaluation.THRESHOLD_METRICS_SQL, ["model", "variant"]),
    ("roc_auc_exact", evaluation.ROC_AUC_EXACT_SQL, ["model", "variant"]),
    ("average_precision", evaluation.AVERAGE_PRECISION_SQL, ["model", "variant"]),
    ("operating_points", evaluation.OPERATING_POINTS_SQL, ["model", "variant", "threshold"]),
    ("metrics_by_origin", evaluation.METRICS_BY_ORIGIN_SQL, ["model", "variant", "is_own_sale"]),
    ("churn_model_selection", evaluation.CHURN_MODEL_SELECTION_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck_frame(data_dir, sql), key)


def test_hand_checked_fixture(spark):
    # Made-up labels and scores for this test, small enough to count by hand.
    rows = [(0, .1), (0, .9), (1, .8), (1, .2), (0, .3), (1, .7)]
    scores = spark.createDataFrame([("m", "global", label, p) for label, p in rows],
                                   "model string, variant string, label int, prob double")
    t = evaluation.threshold_metrics(scores).collect()[0]
    assert (t.tp, t.fp, t.tn, t.fn) == (2, 1, 2, 1)
    auc = evaluation.roc_auc_exact(scores).collect()[0].auc
    # 9 positive/negative pairs; the positive scores higher in 5 of them.
    assert auc == pytest.approx(5 / 9)
    points = {r.threshold: r for r in evaluation.operating_points(scores).collect()}
    assert points[0.3].recall >= points[0.5].recall and points[0.3].needless_calls >= points[0.5].needless_calls


def test_single_class_gives_null(spark):
    # Made-up scores with positives only.
    scores = spark.createDataFrame([("m", "g", 1, .4), ("m", "g", 1, .6)],
                                   "model string, variant string, label int, prob double")
    assert evaluation.roc_auc_exact(scores).collect()[0].auc is None
    assert evaluation.roc_auc_binned(scores).collect()[0].auc_approx is None


def test_binned_auc_within_bound(spark, odd_dir):
    exact = {(r.model, r.variant): r.auc for r in jobs.roc_auc_exact(spark, odd_dir).collect()}
    for r in jobs.roc_auc_binned(spark, odd_dir).collect():
        assert abs(r.auc_approx - exact[(r.model, r.variant)]) <= 0.007 * exact[(r.model, r.variant)]


@pytest.mark.parametrize("prob", ["0.5 + pow(rand(1), 2) / 1e6 + label / 4e6", "round(rand(2) * 3 + label) / 10"])
def test_binned_auc_holds_for_close_and_tied_scores(spark, prob):
    from pyspark.sql import functions as F
    scores = spark.range(20_000).select(F.lit("m").alias("model"), F.lit("v").alias("variant"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    scores = scores.withColumn("prob", F.expr(prob)).cache()
    exact, binned = evaluation.roc_auc_exact(scores).first().auc, evaluation.roc_auc_binned(scores).first().auc_approx
    assert abs(exact - binned) <= 0.007 * exact
