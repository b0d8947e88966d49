"""History of vehicles with too many visits for one task, such as the placeholder of all unregistered ones.

A history is cut into pieces of consecutive visits.  Each piece also gets the last visit before it and the first one after
it, the largest earlier gap, and the middle of all earlier values, which is all that its running medians can reach.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnwise.functions.medians import RunningMedian
from returnwise.functions.ranking import prefix_sums_within, rank_within
from returnwise.session import cut_lineage

#: Tasks that share the values of one range when these go to the pieces after them.
SALTS = 16
#: Groups of vehicles whose rows are counted before those of single vehicles.
GROUPS = 65_536


def split_long(visits: DataFrame, key: list[str], piece: int, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Visits of histories up to ``piece`` visits, those of longer ones, and the longer ones' ``key`` and ``visit_total``.

    None where there is no longer one.  ``lines`` has the key, and a row or more for each visit.  Its rows are counted by
    groups of vehicles first, which moves little data; only the visits of groups with more than ``piece`` rows are looked at
    for long histories.
    """
    group = F.pmod(F.xxhash64(*key), F.lit(GROUPS))
    counts = lines.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece)
    full = [row[0] for row in counts.select("_group").collect()]
    if not full:
        return None
    inside = group.isin(full)
    some = cut_lineage(visits.where(inside))
    long = some.groupBy(*key).agg(F.count(F.lit(1)).alias("visit_total")).where(F.col("visit_total") > piece)
    long = cut_lineage(long.where(reduce(and_, [F.col(c).isNotNull() for c in key])))
    if long.isEmpty():
        return None
    short = some.join(F.broadcast(long), key, "left_anti").select(visits.columns)
    return visits.where(~inside).unionByName(short), some.join(F.broadcast(long), key, "left_semi").select(visits.columns), long


def long_histories(visits: DataFrame, long: DataFrame, with_gaps: Callable[[DataFrame, WindowSpec], DataFrame],
                   medians: dict[str, str], piece: int, latest: bool = False) -> DataFrame:
    """The visits of the vehicles in ``long`` (their key and ``visit_total``) with all history columns.

    ``with_gaps`` adds what a window's neighbours tell; ``medians`` maps each running median to the column it is taken of.
    ``latest`` keeps the latest visit of each vehicle only.
    """
    long = cut_lineage(long.withColumn("_who", F.monotonically_increasing_id()))
    placed = rank_within(visits.join(long, [c for c in long.columns if c in visits.columns]), "_who", ["opened_on", "visit_id"])
    own, before, after = (F.floor((F.col("pos") + shift) / piece) for shift in (0, -1, 1))
    placed = placed.withColumn("_piece", F.explode(F.array_distinct(F.array(own, before, after))))
    rows = cut_lineage(with_gaps(placed, Window.partitionBy("_who", "_piece").orderBy("pos")).where(F.col("_piece") == own))

    pieces = rows.groupBy("_who", "_piece").agg(F.max("gap_days").alias("_top"), F.min_by("is_onboarding", "pos").alias("_first"))
    in_order = Window.partitionBy("_who").orderBy("_piece")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_who", "_piece", F.first("_first").over(in_order).cast("int").alias("is_own_sale"),
                           F.max("_top").over(earlier).alias("_top"))
    history = rows.join(pieces, ["_who", "_piece"]).withColumn("gap_max", F.greatest("gap_max", "_top"))
    history = history.withColumn("visit_no", (F.col("pos") + 1).cast("int")).drop("_top", "pos")
    if latest:
        history = history.where("visit_no = visit_total")
        if medians:
            history = history.join(whole_medians(rows, medians), "_who", "left")
    elif medians:
        history = _with_medians(history, middles(rows, medians, piece), medians)
    return history.drop("_who", "_piece")


def _values(medians: dict[str, str]) -> Column:
    """A row for each column that a median is taken of: ``median``, its name, and ``value``."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("median"), F.col(c).cast("double").alias("value")) for name, c in medians.items()]))


def whole_medians(rows: DataFrame, medians: dict[str, str]) -> DataFrame:
    """The medians of all values of each vehicle (``_who``), found by the places of its distinct values."""
    counted = rows.select("_who", _values(medians)).where("value is not null").groupBy("_who", "median", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = prefix_sums_within(counted, ["_who", "median"], ["value"], ["n"])
    middle = F.col("total") / 2
    placed = placed.join(placed.groupBy("_who", "median").agg(F.sum("n").alias("total")), ["_who", "median"])
    # One value lies across the middle, or one ends there and the next begins.
    placed = placed.where((F.col("before_n") <= middle) & (F.col("before_n") + F.col("n") >= middle))
    return placed.groupBy("_who").agg(*[
        (F.min(own) * 0.5 + F.max(own) * 0.5).alias(name) for name in medians for own in [F.when(F.col("median") == name, F.col("value"))]])


def middles(rows: DataFrame, medians: dict[str, str], piece: int) -> DataFrame:
    """For each piece (``owner``, ``at``) and median, the middle of all values in earlier pieces: ``value``, ``n`` (how often), ``under`` (how many
    earlier values lie below those given) and ``total`` (all earlier values).

    A piece of k visits moves the median by at most k/2 places.  Values are counted by ranges of about ``piece`` values, so
    the table of pieces and ranges is smaller than the history for up to ``piece`` squared visits.
    """
    counted = rows.select("_who", "_piece", _values(medians)).where("value is not null")
    counted = cut_lineage(counted.groupBy("_who", "median", "value", "_piece").agg(F.count(F.lit(1)).alias("n")))
    ranked = prefix_sums_within(counted.groupBy("_who", "median", "value").agg(F.sum("n").alias("n")), ["_who", "median"], ["value"], ["n"])
    ranges = ranked.select("_who", "median", "value", F.floor(F.col("before_n") / piece).alias("range"))
    counted = cut_lineage(counted.join(ranges, ["_who", "median", "value"]))

    cells = counted.groupBy("_who", "median", "range", "_piece").agg(F.sum("n").alias("n"))
    grid = rows.select("_who", "_piece").distinct().join(cells.select("_who", "median", "range").distinct(), "_who")
    grid = grid.join(cells, ["_who", "median", "range", "_piece"], "left")
    earlier = Window.partitionBy("_who", "median", "range").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("held", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("held > 0")
    by_piece = Window.partitionBy("_who", "median", "_piece")
    lower = by_piece.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("under", F.coalesce(F.sum("held").over(lower), F.lit(0))).withColumn("total", F.sum("held").over(by_piece))
    spare = F.greatest(F.lit(0), F.floor((F.col("total") - piece - 2) / 2))
    wanted = grid.where((F.col("under") + F.col("held") > spare) & (F.col("under") < F.col("total") - spare))

    wanted = wanted.select("_who", "median", "range", F.col("_piece").alias("at"), "under", "total",
                           F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    given = counted.withColumn("salt", F.pmod("_piece", F.lit(SALTS)).cast("int")).join(wanted, ["_who", "median", "range", "salt"])
    return given.where("_piece < at").groupBy(F.col("_who").alias("owner"), "at", "median", "value").agg(
        F.sum("n").alias("n"), F.min("under").alias("under"), F.min("total").alias("total"))


def _with_medians(history: DataFrame, middle: DataFrame, medians: dict[str, str]) -> DataFrame:
    """``history`` with its running medians, piece by piece."""
    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.sort_by("visit_no"), known.sort_by("value")
        names = np.array(known["median"].to_pylist(), object)
        value, n, under, total = (known[c].to_numpy() for c in ("value", "n", "under", "total"))
        for name, column in medians.items():
            mine = names == name
            seen: list[float] = []
            if mine.any():
                # As many values are left out below the middle as above it, which keeps the median.
                every = int(total[mine][0])
                spare = max(0, (every - rows.num_rows - 2) // 2)
                ends = np.clip(under[mine].min() + np.append(0, np.cumsum(n[mine])), spare, every - spare)
                seen = np.repeat(value[mine], np.diff(ends)).tolist()
            running = RunningMedian(seen)
            rows = rows.append_column(name, pa.array([running.add(x) for x in rows[column].to_pylist()], pa.float64()))
        return rows

    schema = T.StructType([*history.schema, *[T.StructField(name, T.DoubleType()) for name in medians]])
    return history.groupBy("_who", "_piece").cogroup(middle.groupBy("owner", "at")).applyInArrow(run, schema)
