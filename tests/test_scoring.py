"""Scoring and request-log jobs against reference SQL, plus window laws."""

import datetime as dt

import pytest

from returnwise.operators import requests, scoring
from returnwise.plans import scoring as jobs
from returnwise.plans import service
from tests.oracle import assert_same, duck_frame

CASES = [
    (jobs.intake_validation, scoring.INTAKE_VALIDATION_SQL, ["intake_id"]),
    (jobs.intake_last_visit_lookup, scoring.INTAKE_LAST_VISIT_LOOKUP_SQL, ["intake_id"]),
    (jobs.intake_recompute_features, scoring.INTAKE_RECOMPUTE_FEATURES_SQL, ["intake_id"]),
    (jobs.days_to_maintenance, scoring.DAYS_TO_MAINTENANCE_SQL, ["subject_id"]),
    (jobs.call_plan_from_plan_days, scoring.CALL_PLAN_FROM_PLAN_DAYS_SQL, ["subject_id"]),
    (jobs.advisor_message, scoring.ADVISOR_MESSAGE_SQL, ["subject_id"]),
    (jobs.service_summary, scoring.SERVICE_SUMMARY_SQL, None),
    (service.request_log_summary, requests.REQUEST_LOG_SUMMARY_SQL, None),
    (service.slow_requests, requests.SLOW_REQUESTS_SQL, ["request_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck_frame(data_dir, sql), key)


def test_call_window_laws(spark, odd_dir):
    for r in jobs.call_plan_from_plan_days(spark, odd_dir).collect():
        base = r.expected_return - dt.timedelta(days=round(r.days))
        assert base < r.call_from <= r.call_to
        if round(r.days) >= 1:
            assert r.call_from <= r.expected_return


def test_recompute_adds_one_visit(spark, odd_dir):
    recomputed = {r.intake_id: r for r in jobs.intake_recompute_features(spark, odd_dir).collect()}
    looked_up = {r.intake_id: r for r in jobs.intake_last_visit_lookup(spark, odd_dir).collect()}
    assert recomputed
    for intake_id, row in recomputed.items():
        assert row.visit_total == looked_up[intake_id].visit_total + 1
        assert row.eligible


def test_daily_latency_rank_error(spark, odd_dir):
    got = service.daily_latency_quantiles(spark, odd_dir).toPandas()
    raw = duck_frame(odd_dir, "SELECT DISTINCT ON (request_id) CAST(ts AS DATE) AS day, latency_ms FROM request_log")
    for _, row in got.iterrows():
        values = raw.loc[raw["day"].dt.date == row["day"], "latency_ms"].to_numpy()
        assert len(values) == row["n"]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert (values < row[col]).mean() <= q + 0.01
            assert (values <= row[col]).mean() >= q - 0.01


def test_summary_recompute_equals_history_replay(spark, odd_dir):
    from returnwise.plans import stages
    history = stages.history(spark, odd_dir)
    plans = stages.plans_table(spark, odd_dir)
    validated = scoring.validate_intakes(stages.intakes(spark, odd_dir), history)
    replayed = scoring.replay_with_intake(validated, history, plans).toPandas()
    assert_same(scoring.recompute_with_intake(validated, history, plans), replayed, ["intake_id"])


def test_median_with_one_more_value(spark):
    import random
    import statistics

    from pyspark.sql import functions as F

    from returnwise.operators.append_visit import current_median, median_with
    rnd = random.Random(7)
    cases = []
    for _ in range(300):
        values = [float(rnd.randint(0, 20)) for _ in range(rnd.randint(0, 7))]
        x = float(rnd.randint(-2, 22)) if rnd.random() > 0.1 else None
        cases.append((values, x))
    rows = []
    for i, (values, x) in enumerate(cases):
        ordered = sorted(values)
        m = len(ordered)
        low = (m - 1) // 2 - 1
        s = [ordered[r] if 0 <= r < m else None for r in range(low, low + 4)]
        rows.append((i, x, m, *s))
    df = spark.createDataFrame(rows, "i INT, x DOUBLE, m INT, s0 DOUBLE, s1 DOUBLE, s2 DOUBLE, s3 DOUBLE")
    s = [F.col(f"s{k}") for k in range(4)]
    got = {r.i: r.med for r in df.select("i", median_with(F.col("x"), F.col("m"), s,
                                                           current_median(F.col("m"), s)).alias("med")).collect()}
    for i, (values, x) in enumerate(cases):
        full = values + ([x] if x is not None else [])
        expected = statistics.median(full) if full else None
        assert got[i] == expected, (values, x, got[i], expected)
