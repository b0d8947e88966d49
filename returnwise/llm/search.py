"""Exact top-k search by inner product: every query against every vector, tile by tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
TILE_ROWS = 8192
FAN_IN = 16


def usable(vector: str) -> Column:
    """True for vectors that are not null, not empty and hold finite numbers only."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(bad, F.lit(True))


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products, exact for integers: in doubles where no sum can pass 2**53, else in Python integers."""
    if float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2**53:
        return q.astype(np.float64) @ c.astype(np.float64).T
    exact = q.astype(object) @ c.astype(object).T
    return np.clip(exact, -2**63 + 1, 2**63 - 1).astype(np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, as query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of integers; other columns are ignored.  Equal scores
    go to the smaller vec_id, and a query never finds its own vec_id.  Vectors are compared with queries of the
    same length only.  A query id that repeats stands for its smallest vector; repeated vectors each count.
    Empty tables give no rows, and scores beyond 64 bits stop at the largest long.

    Queries and vectors are dealt into blocks; one task multiplies one query block with one tile of vectors and
    keeps the best ``k`` of the tile, and the lists of each query are then merged in a tree.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    tiles = max(1, -(-vectors.count() // TILE_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("vector").alias("width")
    left = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), width, deal(blocks).alias("block"), every(tiles).alias("tile"))
    right = vectors.select(F.col("vec_id").alias("id"), F.col("vector").alias("found"), width, deal(tiles).alias("tile"), every(blocks).alias("block"))

    def best_of_tile(q: pa.Table, c: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": [], "tile": []}
        if len(q) and len(c):
            d = q["width"][0].as_py()
            matrix = lambda x: np.asarray(x.combine_chunks().flatten()).reshape(-1, d)
            order = np.argsort(np.asarray(c["id"]), kind="stable")
            ids, asked = np.asarray(c["id"])[order], np.asarray(q["query_id"])
            scores = _products(matrix(q["query"]), matrix(c["found"])[order])
            others = asked[:, None] != ids[None, :]
            least = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
            scores = np.where(others, scores, least)
            edge = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for row, query in enumerate(asked):
                at = np.flatnonzero((scores[row] >= edge[row]) & others[row])
                at = at[np.argsort(-scores[row, at], kind="stable")[:k]]
                out["query_id"].append(np.full(len(at), query))
                out["vec_id"].append(ids[at])
                out["score"].append(scores[row, at].astype(np.int64))
                out["tile"].append(np.full(len(at), c["tile"][0].as_py()))
        return pa.table({name: np.concatenate(x or [np.zeros(0, np.int64)]).astype(np.int64) for name, x in out.items()})

    keys = ["block", "tile", "width"]
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        best_of_tile, "query_id long, vec_id long, score long, tile long")
    while True:
        tiles = -(-tiles // FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if tiles == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, on components scaled to integers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(usable("embedding"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = rows.select("vec_id", scaled.alias("vector"))
    return top_k(rows.filter(F.col("vec_id") % 100 == 0), rows, 10)
