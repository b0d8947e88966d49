"""Distributed position of rows inside a group, without gathering a group in one task.

Rows are range-partitioned on (group, order) so a very large group spreads
over many partitions; each partition numbers its rows in sorted order, and a
small table of per-(partition, group) counts gives every partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnwise.session import cut_lineage


def rank_within(df: DataFrame, group: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``pos``: 0-based position of each row inside its ``group`` by ``order``.

    ``order`` must make the order total (ties would be numbered arbitrarily).
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                          int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
               .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    ordered = cut_lineage(ordered)
    first = ordered.groupBy("_pid", group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.select("_pid", group, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(offsets, ["_pid", group])
            .select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("pos")))


def prefix_sums_within(df: DataFrame, group: list[str], order: list[str], values: list[str],
                       partitions: int | None = None) -> DataFrame:
    """``df`` plus ``before_<v>`` for each value column: the sum of ``v`` over the
    rows of the same group that come strictly earlier in ``order``.

    Like :func:`rank_within`, a large group is spread over many range
    partitions: each partition sums its rows in order (a pandas cumulative sum
    over one sorted partition), and the totals of earlier partitions of the
    same group come from a small per-(partition, group) table.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                          int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, *group, *order).sortWithinPartitions(*group, *order)
               .select("*", F.spark_partition_id().alias("_pid")))
    local_schema = ", ".join([f"`{name}` {kind}" for name, kind in ordered.dtypes]
                             + [f"`_local_{v}` double" for v in values])

    def local_sums(batches):
        import pandas as pd
        frames = list(batches)
        if not frames:
            return
        part = pd.concat(frames, ignore_index=True)
        for v in values:
            running = part.groupby(group, sort=False, dropna=False)[v].cumsum()
            part[f"_local_{v}"] = (running - part[v]).astype("float64")
        yield part

    local = cut_lineage(ordered.mapInPandas(local_sums, local_schema))
    totals = local.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0.0))
                                             .alias(f"_o_{v}") for v in values])
    joined = local.join(offsets, ["_pid", *group])
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_local_{v}")).alias(f"before_{v}")
                                        for v in values])
