"""Diagnostics against reference SQL; sketch-based ones against exact brute force."""

import numpy as np
import pytest

from returnwise.operators import diagnostics
from returnwise.plans import diagnostics as jobs
from returnwise.plans import stages
from tests.oracle import assert_same, duck_frame

CASES = [
    ("own_sale_first_return", diagnostics.OWN_SALE_FIRST_RETURN_SQL, ["metric"]),
    ("return_rhythm_by_origin", diagnostics.RETURN_RHYTHM_BY_ORIGIN_SQL, ["is_own_sale", "metric"]),
    ("coverage_by_origin", diagnostics.COVERAGE_BY_ORIGIN_SQL, ["is_own_sale"]),
    ("stay_days_summary", diagnostics.STAY_DAYS_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck_frame(data_dir, sql), key)


def test_approx_rhythm_quantiles_rank_error(spark, odd_dir):
    got = jobs.approx_rhythm_quantiles(spark, odd_dir).toPandas()
    feats = stages.features(spark, odd_dir).where("visit_no >= 2 AND days_to_return >= 0") \
        .select("is_own_sale", "model_year", "days_to_return").toPandas()
    assert got["n"].sum() == len(feats)
    for _, row in got.iterrows():
        year = feats["model_year"].isna() if np.isnan(row["model_year"]) else feats["model_year"] == row["model_year"]
        values = feats.loc[(feats["is_own_sale"] == row["is_own_sale"]) & year, "days_to_return"].to_numpy()
        assert len(values) == row["n"]
        for q, col in ((0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = row[col]
            assert (values < v).mean() <= q + 0.01
            assert (values <= v).mean() >= q - 0.01


def test_approx_distinct_subjects_error(spark, odd_dir):
    got = jobs.approx_distinct_subjects(spark, odd_dir).toPandas()
    visits = stages.visits(spark, odd_dir).selectExpr("brand", "trunc(opened_on, 'month') AS month", "subject_id") \
        .toPandas()
    truth = visits.groupby(["brand", "month"], dropna=False).agg(n=("subject_id", "size"),
                                                                d=("subject_id", "nunique")).reset_index()
    assert len(got) == len(truth)
    merged = got.merge(truth, on=["brand", "month"], how="outer")
    assert (merged["n_visits"] == merged["n"]).all()
    bad = merged[abs(merged["approx_subjects"] - merged["d"]) > 0.05 * merged["d"]]
    assert bad.empty, bad.to_string()


def test_reports_without_medians_stay_inside_spark(spark, odd_dir):
    for job in (jobs.coverage_by_origin, jobs.stay_days_summary, jobs.return_rhythm_by_origin):
        plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" not in plan
