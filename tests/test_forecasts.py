"""Forecasts and call lists against reference SQL and their laws."""

import pytest
from pyspark.sql import functions as F

from returnwise.operators import forecasts, workshop
from returnwise.plans import diagnostics
from returnwise.plans import forecasts as jobs
from returnwise.plans import visits
from tests.oracle import assert_same, duck_frame

CASES = [
    (jobs.first_service_calls, forecasts.FIRST_SERVICE_CALLS_SQL, ["subject_id"]),
    (jobs.expected_returns_by_week, forecasts.EXPECTED_RETURNS_BY_WEEK_SQL, ["work_type", "week"]),
    (jobs.expected_jobs_next_quarter, forecasts.EXPECTED_JOBS_NEXT_QUARTER_SQL, ["job"]),
    (diagnostics.split_vehicle_histories, workshop.SPLIT_VEHICLE_HISTORIES_SQL, ["subject_key"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck_frame(data_dir, sql), key, abs_tol=1e-7)


def test_no_more_returns_than_vehicles(spark, small_dir):
    weeks = jobs.expected_returns_by_week(spark, small_dir)
    totals = weeks.groupBy("work_type").agg(F.sum("expected").alias("expected"), F.max("vehicles").alias("vehicles"), F.min("expected").alias("least"))
    assert totals.where("expected > vehicles or least < 0").isEmpty() and not totals.isEmpty()


def test_no_calls_without_sold_vehicles_or_windows_without_returns(spark, small_dir):
    history = visits.visit_history_windows(spark, small_dir).where("visit_total = 1").selectExpr("*", "date'2025-01-01' AS opened_on")
    rows = forecasts.first_service_calls(history)
    assert not rows.isEmpty() and rows.where("coalesce(string(call_from), string(call_to), state, string(later_pct)) is not null").isEmpty()
    assert forecasts.first_service_calls(history.where("is_own_sale = 0")).isEmpty()
