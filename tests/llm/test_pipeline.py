"""Stages of the corpus pipeline: odd and empty tables pass, and decisions take effect."""

import pytest

import corpus_pipeline
from returnwise.llm import contamination, language, licenses, near, repeats, sharding

OPERATORS = [near.near_duplicates, repeats.without_repeats, language.score_texts, sharding.assign_shards, licenses.scan_licenses]


def odd_rows(spark):
    rows = [(None, None, None, 1), (None, None, None, 1), (1, "same words in every row here", "a", 2), (1, "same words in every row here", "a", 2),
            (1, "another text", None, 3), (2, "", "b", None), (3, "w " * 50_000, "b", 4), (4, "same words in every row here", "a", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block long").withColumnsRenamed({"block": "size"})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, odd_dir, name, stage):
    rows = odd_rows(spark)
    assert stage(spark, rows.limit(0), odd_dir).count() == 0
    out = stage(spark, rows, odd_dir)
    assert out.count() > 0 and (name == "sharding" or out.columns == rows.columns)
    if name == "near duplicates":
        assert sorted(r.doc_id or 0 for r in out.collect()) == [0, 1, 3]


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_keep_every_odd_row(spark, operator):
    rows = odd_rows(spark)
    assert operator(rows).count() == rows.count() and operator(rows.limit(0)).count() == 0


def test_no_benchmark_means_nothing_to_drop(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = odd_rows(spark)
    assert contamination.without_passages(rows, none).count() == rows.count() and contamination.find_passages(rows, none).isEmpty()


def test_the_pipeline_ends_in_shards_that_keep_every_column(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: tuple(r) for r in docs.collect()}
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "shard", "shard_bytes"]
    held = {}
    for r in out.collect():
        assert tuple(r)[:-2] == texts[r.doc_id]
        shard = held.setdefault(r.shard, [r.shard_bytes, 0])
        shard[1] += len((r.text or "").encode())
    assert held and all(said == is_ for said, is_ in held.values())
