"""Workshop reports against reference SQL and their laws."""

import duckdb
from pyspark.sql import functions as F

from returnwise.operators.workshop import RETURN_SURVIVAL_SQL, WORKSHOP_OCCUPANCY_SQL
from returnwise.plans import diagnostics, stages
from tests.oracle import assert_same


def test_occupancy_matches_reference_sql(spark, odd_dir):
    with duckdb.connect() as db:
        db.register("visits", stages.visits(spark, odd_dir).select("work_type", "opened_on", "closed_on").toPandas())
        query = WORKSHOP_OCCUPANCY_SQL.replace("FROM visits", "FROM (SELECT work_type, opened_on::DATE AS opened_on, closed_on::DATE AS closed_on FROM visits)")
        expected = {(str(day), kind, n, new) for day, kind, n, new in db.sql(query).fetchall()}
    got = {(str(r.day), r.work_type, r.in_shop, r.arrivals) for r in diagnostics.workshop_occupancy_by_day(spark, odd_dir).collect()}
    assert got == expected


def test_discards_obey_their_bounds(spark, odd_dir):
    rows = diagnostics.discards_by_month(spark, odd_dir)
    causes = [F.col(c) for c in ("negative_return", "year_after_visit", "absurd_meter")]
    assert rows.filter((F.col("discarded") < F.greatest(*causes)) | (F.col("discarded") > sum(causes)) | (F.col("discarded") > F.col("visits"))).isEmpty()
    assert rows.agg(F.sum("visits")).first()[0] == stages.visits(spark, odd_dir).count() and rows.agg(F.sum("discarded")).first()[0] > 0


def test_survival_matches_reference_sql(spark, odd_dir):
    with duckdb.connect() as db:
        frame = stages.windows(spark, odd_dir).select("work_type", "opened_on", "closed_on", "next_opened_on", "days_to_return").toPandas()
        db.register("rows", frame.astype({"days_to_return": "Int64"}))
        db.sql("CREATE VIEW visits AS SELECT * REPLACE (opened_on::DATE AS opened_on, closed_on::DATE AS closed_on) FROM rows")
        expected = db.sql(RETURN_SURVIVAL_SQL).df()
    assert_same(diagnostics.return_survival_curve(spark, odd_dir), expected, ["work_type", "day"])
