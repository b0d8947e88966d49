"""From raw documents to a training corpus: clean, unique, free of benchmarks, mixed by source and cut into shards.

Every stage takes (spark, docs, data_dir) and all rows that the stage before it kept.  ``docs`` has doc_id, text and
source; further columns pass through.  Null and empty texts are documents without words.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.llm.contamination import without_passages
from returnwise.llm.mixing import mix, n_words
from returnwise.llm.near import document_id, near_duplicates
from returnwise.llm.sharding import shards_of_sizes
from returnwise.llm.toxicity import learn, score
from returnwise.session import scratch_path

_KEY, _SCORE, _COPIES = "_document", "_toxicity", "_copies"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` scores under one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score(docs, learn(docs, labels), _SCORE).filter(F.col(_SCORE) < 0.5).drop(_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id; of rows that repeat an id one stays."""
    classes = near_duplicates(docs)
    firsts = classes.filter("doc_id = class_id").select(F.col("doc_id").alias(_KEY))
    return docs.withColumn(_KEY, document_id()).join(firsts, _KEY, "left_semi").dropDuplicates([_KEY]).drop(_KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, nor one a few edits away."""
    return without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, none to two times; rows that repeat an id are taken alike."""
    units = docs.select(document_id().alias(_KEY), "source", n_words(F.col("text")).alias("size")).withColumn("place", F.xxhash64(_KEY))
    copies = mix(units).groupBy(_KEY).agg(F.max("copies").alias(_COPIES)).filter(F.col(_COPIES) > 0)
    taken = docs.withColumn(_KEY, document_id()).join(copies, _KEY)
    return taken.withColumn(_COPIES, F.explode(F.sequence(F.lit(1), _COPIES))).select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows and columns, with the ``shard`` that holds the row and its ``shard_bytes``; rows of one id stay together."""
    keyed = docs.drop("shard", "shard_bytes").withColumn(_KEY, document_id())
    sizes = keyed.groupBy(F.col(_KEY).alias("doc_id")).agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"))
    shards = shards_of_sizes(sizes).select(F.col("doc_id").alias(_KEY), "shard", "shard_bytes")
    return keyed.join(shards, _KEY).drop(_KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
