"""Greedy balanced grouped folds: largest vehicle first, each to the lightest fold.

Vehicles are taken by descending row count, ties by ``subject_id``; each joins
the fold with the smallest row total (ties to the lowest fold).  Done
vehicle by vehicle this is a sequential loop over every vehicle.  Instead:

* Vehicles of equal size ``s`` form a block.  Inside a block the greedy
  choice is the merge of five arithmetic sequences of "slots"
  ``T_f + c*s`` (fold total after c more vehicles), ordered by (value, fold).
  Writing ``T_f = q_f*s + r_f``, the merge emits, for q = min q_f, q_f+1, ...,
  every fold with ``q_f <= q`` in (r_f, fold) order: a sequence that is
  periodic between the at most five points where a fold joins.  So a block
  is described by at most five pieces (start, length, cyclic fold order), and
  the totals after the block follow arithmetically.  The driver walks only
  the histogram of sizes.
* A vehicle's position inside its block is a distributed rank: vehicles are
  range-partitioned by (size, subject_id), ranked inside each partition, and
  offset by the counts of earlier partitions (a table of partitions x sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.session import cut_lineage


def block_pieces(totals: list[int], size: int, count: int) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """Pieces (start, length, fold order) covering positions 0..count-1 of a block, and the new totals."""
    n_folds = len(totals)
    q0 = [t // size for t in totals]
    r0 = [t % size for t in totals]
    joins = sorted(set(q0))
    pieces = []
    start = 0
    for i, q in enumerate(joins):
        active = sorted((f for f in range(n_folds) if q0[f] <= q), key=lambda f: (r0[f], f))
        rounds = (joins[i + 1] - q) if i + 1 < len(joins) else None
        length = rounds * len(active) if rounds is not None else None
        if start >= count:
            break
        if length is None or start + length > count:
            length = count - start
        pieces.append((start, length, active))
        start += length
    new_totals = list(totals)
    for start, length, order in pieces:
        full, rest = divmod(length, len(order))
        for i, f in enumerate(order):
            new_totals[f] += (full + (1 if i < rest else 0)) * size
    return pieces, new_totals


def plan_blocks(histogram: list[tuple[int, int]], n_folds: int) -> tuple[list[tuple], list[int]]:
    """Pieces of every block, largest size first, and the final fold totals."""
    totals = [0] * n_folds
    rows = []
    for size, count in sorted(histogram, key=lambda x: -x[0]):
        pieces, totals = block_pieces(totals, size, count)
        rows += [(size, start, length, order) for start, length, order in pieces]
    return rows, totals


def rank_in_block(sizes: DataFrame, partitions: int | None = None) -> DataFrame:
    """(subject_id, n_rows, pos): 0-based position of each vehicle among vehicles of its size by subject_id."""
    n = partitions or sizes.sparkSession.sparkContext.defaultParallelism
    ordered = (sizes.repartitionByRange(n, "n_rows", "subject_id").sortWithinPartitions("n_rows", "subject_id")
               .select("subject_id", "n_rows", F.spark_partition_id().alias("pid"),
                       F.monotonically_increasing_id().alias("mid")))
    ordered = cut_lineage(ordered)
    first = ordered.groupBy("pid", "n_rows").agg(F.min("mid").alias("first"), F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy("n_rows").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.select("pid", "n_rows", "first", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"))
    return (ordered.join(F.broadcast(offsets), ["pid", "n_rows"])
            .select("subject_id", "n_rows", (F.col("offset") + F.col("mid") - F.col("first")).alias("pos")))


def balanced_group_folds(dataset: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    spark = dataset.sparkSession
    sizes = dataset.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
    histogram = [(r.n_rows, r.k) for r in sizes.groupBy("n_rows").agg(F.count(F.lit(1)).alias("k")).collect()]
    pieces, totals = plan_blocks(histogram, cfg.n_folds)
    piece_table = spark.createDataFrame([(s, st, ln, order) for s, st, ln, order in pieces],
                                        "n_rows BIGINT, start BIGINT, length BIGINT, fold_order ARRAY<INT>")
    ranked = rank_in_block(sizes)
    located = ranked.join(F.broadcast(piece_table), "n_rows").where(
        (F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + F.col("length")))
    fold = F.element_at("fold_order", (F.pmod(F.col("pos") - F.col("start"), F.size("fold_order")) + 1).cast("int"))
    totals_map = F.create_map(*[x for f, t in enumerate(totals) for x in (F.lit(f), F.lit(t))])
    return located.select("subject_id", "n_rows", fold.alias("fold"),
                          totals_map[fold].cast("bigint").alias("fold_rows"))
