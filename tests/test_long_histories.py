"""Histories that are cut into pieces equal those computed whole."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from returnwise.config import DEFAULT
from returnwise.operators import catalog, history
from returnwise.plans import stages
from returnwise.plans import visits as jobs
from tests.oracle import assert_same, duck_frame


@pytest.mark.parametrize("folder,piece", [("small_dir", 50), ("odd_dir", 3)])
def test_pieces_match_reference_sql(spark, request, folder, piece):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.visit_history_windows(spark, data_dir, replace(DEFAULT, history_piece=piece))
    assert_same(rows, duck_frame(data_dir, history.VISIT_HISTORY_WINDOWS_SQL), ["subject_id", "visit_id"])


def test_pieces_keep_columns_without_medians(spark, odd_dir):
    whole = stages.windows(spark, odd_dir)
    pieces = stages.windows(spark, odd_dir, replace(DEFAULT, history_piece=2))
    assert pieces.dtypes == whole.dtypes
    assert pieces.exceptAll(whole).isEmpty() and whole.exceptAll(pieces).isEmpty()


def test_lines_tell_that_no_history_is_long_without_a_look_at_the_visits(spark, small_dir):
    visits = stages.visits(spark, small_dir).where(F.raise_error(F.lit("visits were read")).isNull())
    rows = history.history_windows(visits, lines=stages.raw_lines(spark, small_dir))
    assert "gap_median" in rows.columns


def test_catalog_from_pieces_matches_reference_sql(spark, odd_dir):
    rows = stages.catalog(spark, odd_dir, replace(DEFAULT, history_piece=3))
    assert_same(rows, duck_frame(odd_dir, catalog.SUBJECT_CATALOG_SQL), ["subject_id"])
