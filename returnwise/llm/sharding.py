"""Shards of bounded size by extendible hashing: only buckets that are too large split on further hash bits."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.session import cut_lineage

SHARD_BYTES = 64 << 20
SPARE_BITS = 4


def _split(rows: DataFrame, limit: int, bits: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """One look at ``bits`` further hash bits: the rows whose bucket now fits, and those that need more bits."""
    seed = [F.lit(turn), F.col("id")] + ([F.col("row")] if turn > 1 else [])
    leaf = F.shiftrightunsigned(F.xxhash64(*seed), 64 - bits)
    rows = rows.withColumn("leaf", leaf)
    leaves = rows.groupBy("path", "leaf").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    nodes = leaves.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    nodes = nodes.withColumn("prefix", F.expr(f"shiftrightunsigned(leaf, {bits} - depth)"))
    sizes = (nodes.groupBy("path", "depth", "prefix")
             .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
             .filter((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)))
    first = F.min(F.struct("depth", "prefix", "shard_bytes")).alias("node")
    directory = nodes.select("path", "leaf", "depth", "prefix").join(sizes, ["path", "depth", "prefix"]).groupBy("path", "leaf").agg(first)
    found = rows.join(directory, ["path", "leaf"], "left")
    digits = F.lpad(F.bin("leaf"), bits, "0")
    placed = found.filter("node is not null").select(
        "id", "n_bytes", F.concat("path", F.expr(f"substring(lpad(bin(leaf), {bits}, '0'), 1, node.depth)")).alias("shard"),
        F.col("node.shard_bytes").alias("shard_bytes"))
    return placed, found.filter("node is null").select("id", "n_bytes", "row", F.concat("path", digits).alias("path"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8 bytes of its text), shard and shard_bytes.

    ``shard`` names the hash bits that its documents share; the names are prefix-free, so they are the directory.
    No shard holds more than ``limit`` bytes unless it is one document longer than that.  A null text has no
    bytes, null ids hash like any value, and rows that repeat an id are told apart by row once the id's own bits
    are used up.  An empty table gives no rows; a table within the limit is one shard, named by no bits.
    """
    return shards_of_sizes(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")), limit)


def shards_of_sizes(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """:func:`assign_shards` for documents of known size (doc_id, n_bytes)."""
    rows = cut_lineage(sizes.select(F.col("doc_id").alias("id"), F.col("n_bytes").cast("long").alias("n_bytes"),
                                    F.monotonically_increasing_id().alias("row"), F.lit("").alias("path")))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS
    parts, turn = [], 0
    while turn == 0 or not rows.isEmpty():
        placed, rest = _split(rows, limit, bits, turn)
        parts.append(placed)
        rows, bits, turn = cut_lineage(rest), SPARE_BITS, turn + 1
    return reduce(DataFrame.unionByName, parts).select(F.col("id").alias("doc_id"), "n_bytes", "shard", "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
