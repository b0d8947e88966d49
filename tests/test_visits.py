"""Visit stages against their reference SQL on the small and the odd tables."""

import pytest

from returnwise.operators import catalog, cleaning, consolidation, datasets, history, maintenance
from returnwise.plans import visits as jobs
from tests.oracle import assert_same, duck_frame

CASES = [
    ("clean_lines", cleaning.CLEAN_LINES_SQL, None),
    ("cleaning_counts", cleaning.CLEANING_COUNTS_SQL, None),
    ("consolidated_visits", consolidation.CONSOLIDATED_VISITS_SQL, ["subject_id", "visit_id"]),
    ("visit_history_windows", history.VISIT_HISTORY_WINDOWS_SQL, ["subject_id", "visit_id"]),
    ("visit_derived_features", history.VISIT_DERIVED_FEATURES_SQL, ["subject_id", "visit_id"]),
    ("maintenance_plan_by_year", maintenance.MAINTENANCE_PLAN_BY_YEAR_SQL, ["model_year"]),
    ("subject_catalog", catalog.SUBJECT_CATALOG_SQL, ["subject_id"]),
    ("slim_history", catalog.SLIM_HISTORY_SQL, ["subject_id", "visit_id"]),
    ("data_cutoff", datasets.DATA_CUTOFF_SQL, None),
    ("churn_labels", datasets.CHURN_LABELS_SQL, ["subject_id", "visit_id"]),
    ("regression_dataset", datasets.REGRESSION_DATASET_SQL, ["subject_id", "visit_id"]),
    ("churn_dataset", datasets.CHURN_DATASET_SQL, ["subject_id", "visit_id"]),
    ("dataset_funnel", datasets.DATASET_FUNNEL_SQL, None),
    ("churn_horizon_sensitivity", datasets.CHURN_HORIZON_SENSITIVITY_SQL, ["horizon_days"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck_frame(data_dir, sql), key)
