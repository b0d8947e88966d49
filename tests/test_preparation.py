"""Fitted preparation statistics against reference SQL; split laws on the real datasets."""

import math

import pytest

from returnwise.operators import preparation
from returnwise.plans import learning as jobs
from returnwise.plans import stages
from tests.oracle import assert_same, duck_frame

CASES = [
    ("imputation_statistics", preparation.IMPUTATION_STATISTICS_SQL, ["feature"]),
    ("standardization_statistics", preparation.STANDARDIZATION_STATISTICS_SQL, ["feature"]),
    ("categorical_encoding", preparation.CATEGORICAL_ENCODING_SQL, ["subject_id", "visit_id"]),
    ("balanced_class_weights", preparation.BALANCED_CLASS_WEIGHTS_SQL, ["churn"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck_frame(data_dir, sql), key)


def test_fold_laws(spark, odd_dir):
    folds = {r.subject_id: r.fold for r in jobs.grouped_fold_assignment(spark, odd_dir).collect()}
    assert set(folds.values()) == {0, 1, 2, 3, 4}
    churn = stages.churn(spark, odd_dir)
    again = preparation.grouped_fold_assignment(churn.limit(200))
    assert all(folds[r.subject_id] == r.fold for r in again.collect())


def test_holdout_laws(spark, odd_dir):
    rows = jobs.grouped_holdout_split(spark, odd_dir).toPandas()
    per_subject = rows.groupby("subject_id")["is_test"].agg(["min", "max"])
    assert (per_subject["min"] == per_subject["max"]).all()
    assert per_subject["max"].sum() == math.ceil(0.2 * len(per_subject))
    again = jobs.grouped_holdout_split(spark, odd_dir).toPandas()
    assert rows.sort_values(["subject_id", "visit_id"]).reset_index(drop=True).equals(
        again.sort_values(["subject_id", "visit_id"]).reset_index(drop=True))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_regression_baselines_match_reference_sql(spark, request, folder):
    from returnwise.operators import evaluation
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.regression_baselines(spark, data_dir), duck_frame(data_dir, evaluation.REGRESSION_BASELINES_SQL),
                ["baseline"], rel=1e-7)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_balanced_group_folds_follow_the_greedy_rule(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.subject_id: (r.n_rows, r.fold, r.fold_rows) for r in jobs.balanced_group_folds(spark, data_dir).collect()}
    sizes = stages.regression(spark, data_dir).groupBy("subject_id").count().collect()
    totals = [0] * 5
    expected = {}
    for row in sorted(sizes, key=lambda r: (-r["count"], r.subject_id.encode("utf-8"))):
        fold = min(range(5), key=lambda f: (totals[f], f))
        expected[row.subject_id] = (row["count"], fold)
        totals[fold] += row["count"]
    assert {k: v[:2] for k, v in got.items()} == expected
    assert all(v[2] == totals[v[1]] for v in got.values())
