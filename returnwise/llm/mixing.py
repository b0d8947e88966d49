"""A mix of sources at target weights, by balanced sampling with the cube method."""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.functions.ranking import rank_within
from returnwise.session import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 20_000
#: The smallest documents of a block, which are settled last.
LEFT_OPEN = 100
_SURE = 1e-9


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(units: DataFrame) -> DataFrame:
    """source, source_size and target for every source, sorted by code point with null last.

    Weights 5, 2, 1 repeat over the sources and share 1.5 times all sizes; a target stops at twice its source's
    size, and what is over goes to the others by weight until none is above.
    """
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    ranked = rank_within(sizes.select("*", F.lit(0).alias("all"), F.col("source").isNull().alias("last")), "all", ["last", "source"])
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("pos") % len(WEIGHTS) + 1).cast("int"))
    ranked = cut_lineage(ranked.select("source", "source_size", "rows", weight.cast("double").alias("weight")))
    most = F.col("source_size") * float(MOST_COPIES)
    total = SHARE * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    rate, capped = 0.0, -1
    while True:  # each turn fixes at least one more source at its limit
        full = F.col("weight") * rate >= most
        row = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if row[2] == capped or not row[1]:
            return ranked.withColumn("target", F.least(most, F.col("weight") * rate) if row[1] else most)
        rate, capped = (total - (row[0] or 0)) / row[1], row[2]


def _fly(units: list[list], rng: random.Random) -> None:
    """Moves the probabilities of [probability, size] units to 0 or 1, but for the last two at most.

    Of any three open units some direction changes neither the expected number of documents nor the expected
    words.  A step along it, forwards or backwards at random so that no expectation changes, settles one unit.
    """
    held = []
    for unit in units:
        held.append(unit)
        if len(held) == 3:
            (_, a), (_, b), (_, c) = held
            _step(held, (c - b, a - c, b - a) if not a == b == c else (1, -1, 0), rng)
            held = [u for u in held if 0 < u[0] < 1]


def _step(held: list[list], way: tuple, rng: random.Random) -> None:
    reach = lambda sign: min(((1 - u[0]) if sign * w > 0 else u[0]) / abs(w) for u, w in zip(held, way) if w)
    ahead, back = reach(1), reach(-1)
    move = ahead if rng.random() * (ahead + back) < back else -back
    for u, w in zip(held, way):
        p = u[0] + move * w
        u[0] = 0.0 if p < _SURE else 1.0 if p > 1 - _SURE else p


def _land(units: list[list], rng: random.Random) -> None:
    """Settles the last units of a source: first two against each other, then one alone."""
    held = [u for u in units if 0 < u[0] < 1]
    while len(held) > 1:
        _step(held[:2], (1, -1), rng)
        held = [u for u in held if 0 < u[0] < 1]
    for u in held:
        u[0] = float(rng.random() < u[0])


def _mend(sizes: np.ndarray, taken: np.ndarray, missing: float) -> np.ndarray:
    """``taken`` with some documents put in or out, each the one that brings the words nearest to their total."""
    while True:
        open_ = np.flatnonzero((taken == 0) if missing > 0 else (taken == 1))
        left = np.abs(abs(missing) - sizes[open_])
        if not len(open_) or left.min() >= abs(missing):
            return taken
        best = open_[left.argmin()]
        missing += sizes[best] * (2 * taken[best] - 1)
        taken[best] = 1 - taken[best]


def _sample(units: DataFrame) -> DataFrame:
    """One flight over each stream, large documents first.

    If a source has further streams, the smallest documents stay open for the next turn.  Otherwise the last ones land, and
    small documents make up for what that changes.
    """
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "place"], ascending=False, ignore_index=True)
        for stream, part in rows.groupby("stream"):
            sizes, chances = part["size"].to_numpy(float), part["chance"].to_numpy(float)
            held = np.stack([chances, sizes], axis=1).tolist()
            rng, alone = random.Random(int(stream)), part["streams"].iloc[0] == 1
            _fly(held if alone else held[:-LEFT_OPEN], rng)
            if alone:
                _land(held, rng)
            settled = np.array([u[0] for u in held])
            rows.loc[part.index, "chance"] = _mend(sizes, settled, chances @ sizes - settled @ sizes) if alone else settled
        return rows

    return units.groupBy("task").applyInPandas(settle, units.schema)


def mix(units: DataFrame) -> DataFrame:
    """``units`` plus source_size, target and ``copies`` (0 to 2): how often the mix takes each row.

    ``units`` has source, size (words, not null) and ``place``, a hash that orders rows alike in every run; rows
    equal in all columns may swap their copies.  A source takes its rows whole as often as they fit into the
    target; the rest is a sample whose words match the rest of the target as nearly as small documents allow.
    A source without words has target 0 and takes nothing; an empty table gives no rows.  Columns of ``units`` that
    are named like an added one are replaced.
    """
    added = ("source_size", "target", "copies")
    kept = [c for c in units.columns if c not in added]
    names = {c: c if c in ("source", "size", "place") else f"unit_{i}" for i, c in enumerate(kept)}
    units = units.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    sources = source_targets(units)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    streams = F.ceil(F.col("rows") / BLOCK_ROWS)
    known = sources.select(F.col("source").alias("_source"), "source_size", "target", streams.alias("streams"), ratio.alias("ratio"))
    rows = units.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor(F.col("ratio") + _SURE)
    part = F.col("ratio") - whole
    rows = rows.select("*", whole.alias("whole"), F.when(part > _SURE, part).otherwise(0.0).alias("chance"))
    tasks = max(1, units.sparkSession.sparkContext.defaultParallelism)
    done = [rows.filter("chance = 0")]
    rows = rows.filter("chance > 0")
    while True:
        # A source's block is a stream; small sources share tasks, and each block of a large one has its own.
        stream = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.pmod("place", "streams"))
        task = F.when(F.col("streams") > 1, stream).otherwise(F.pmod(stream, F.lit(tasks)))
        rows = cut_lineage(_sample(rows.withColumns({"stream": stream, "task": task}))).drop("stream", "task")
        settled = "streams = 1 or chance = 0 or chance = 1"
        done.append(rows.filter(settled))
        rows = rows.filter(f"not ({settled})").withColumn("streams", F.ceil(F.col("streams") * (LEFT_OPEN + 2) / BLOCK_ROWS))
        if rows.isEmpty():
            break
    out = reduce(DataFrame.unionByName, done).withColumn("copies", (F.col("whole") + F.col("chance")).cast("int"))
    return out.select(*[F.col(name).alias(c) for c, name in names.items()], *added)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source totals and the words taken of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    units = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("place"))
    return mix(units).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
