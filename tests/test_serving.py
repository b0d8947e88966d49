"""Scoring with saved models, catalog deltas and input drift."""

import dataclasses

import numpy as np
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, MODEL_FEATURES
from returnwise.operators.drift import feature_drift
from returnwise.operators.scoring import with_churn_alert
from returnwise.plans import refresh, scoring, stages
from tests.oracle import assert_same

SMALL = dataclasses.replace(DEFAULT, forest_trees=5, boosting_rounds=3, extra_trees=5)


def test_alert_calls_before_the_window_opens(spark):
    # Made-up plan rows.
    plan = spark.sql("""SELECT 'programar' AS state, p AS probability, DATE '2025-12-01' AS last_closed_on, DATE '2026-06-01' AS expected_return,
                        DATE '2026-05-01' AS call_from, DATE '2026-07-01' AS call_to FROM VALUES (0.7D), (0.2D), (NULL) AS t(p)""")
    rows = {r.probability: r for r in with_churn_alert(plan).collect()}
    assert rows[0.7].state == "llamar_ahora" and rows[0.7].message.startswith("Riesgo alto de fuga (70%): llamar ahora")
    assert rows[0.2].state == rows[None].state == "programar" and rows[None].alert is False


def test_catalog_delta_merges_into_a_full_rebuild(spark, odd_dir, scratch):
    raw, plans = stages.raw_lines(spark, odd_dir), stages.plans_table(spark, odd_dir)
    delta = refresh.update_catalog(spark, raw, plans, scratch)
    full = stages.catalog(spark, odd_dir)
    assert 0 < delta.count() < full.count()
    assert_same(refresh.current_version(spark, scratch, "catalog"), full.toPandas(), ["subject_id"])


def test_drift_matches_direct_computation(spark):
    rng = np.random.default_rng(5)
    numbers = {"a": rng.integers(0, 9, 60).tolist() + [None], "b": rng.integers(3, 14, 40).tolist()}
    sides = {k: spark.createDataFrame([(x, "u" if (x or 0) > 5 else "v") for x in v], "x INT, t STRING").select(
        *[(F.col("t") if c in ("payer_type", "work_type") else F.when(F.lit(c != "rate"), F.col("x"))).alias(c) for c in MODEL_FEATURES]) for k, v in numbers.items()}
    got = {r.feature: r for r in feature_drift(sides["a"], sides["b"]).collect()}
    a, b = (np.array([x for x in v if x is not None]) for v in numbers.values())
    assert len(got) == 18 and got["rate"].distance is None and got["rate"].null_share_train == 1
    assert abs(got["meter"].distance - max(abs((a <= x).mean() - (b <= x).mean()) for x in range(15))) < 1e-12
    assert (got["meter"].n_train, got["meter"].n_intake) == (60, 40)
    shares = [np.mean([(x or 0) > 5 for x in v]) for v in numbers.values()]
    assert abs(got["payer_type"].distance - abs(shares[0] - shares[1])) < 1e-12
    empty = {r.feature: r for r in feature_drift(sides["a"], sides["b"].limit(0)).collect()}
    assert len(empty) == 18 and empty["meter"].distance is None and empty["meter"].null_share_intake is None


def test_drift_consolidates_the_lines_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(scoring, "feature_drift", lambda train, intake: (train, intake))
    sides = scoring.intake_feature_drift(spark, small_dir)
    assert not [file for side in sides for file in side.inputFiles() if "work_lines" in file]
    assert sides[0].count() == stages.churn(spark, small_dir).count()
    assert sides[1].count() == scoring.intake_recompute_features(spark, small_dir).count()
