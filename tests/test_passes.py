"""Jobs that need a table several times compute it once."""

import pytest
from pyspark.sql import functions as F

from returnwise.operators import history
from returnwise.plans import contracts, diagnostics, learning, refresh, stages
from returnwise.session import cut_lineage


def counting(spark, table):
    """``table``, and the number of its rows that were computed so far."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def passes(_):
        seen.add(1)
        return True

    return table.where(passes("visit_id")), seen


@pytest.mark.parametrize("job", ["categorical_encoding", "standardization_statistics"])
def test_statistics_compute_the_training_rows_once(spark, small_dir, monkeypatch, job):
    train = cut_lineage(stages.regression(spark, small_dir))
    counted, seen = counting(spark, train)
    monkeypatch.setattr(stages, "regression", lambda *_: counted)
    assert getattr(learning, job)(spark, small_dir).collect()
    assert seen.value == train.count()


def test_dataset_gate_builds_the_histories_once(spark, small_dir, monkeypatch):
    labelled = cut_lineage(stages.labelled(spark, small_dir))
    counted, seen = counting(spark, labelled)
    monkeypatch.setattr(stages, "labelled", lambda *_: counted)
    monkeypatch.setattr(stages, "features", lambda *_, **__: counted)
    assert contracts.dataset_contract_check(spark, small_dir).count() == 9
    assert 0 < seen.value <= labelled.count()


@pytest.mark.parametrize("job", ["stay_days_summary", "coverage_by_origin"])
def test_reports_without_history_columns_build_no_histories(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(history, "split_long", lambda *_: pytest.fail("long histories were looked for"))
    report = getattr(diagnostics, job)(spark, small_dir)
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_catalog_takes_medians_once_a_vehicle(spark, small_dir):
    assert "MapInArrow" not in stages.catalog(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_catalog_of_lines_takes_medians_once_a_vehicle(spark, small_dir):
    catalog = refresh.catalog_of(stages.cleaned(spark, small_dir), stages.plans_table(spark, small_dir))
    assert "MapInArrow" not in catalog._jdf.queryExecution().optimizedPlan().toString()
