"""Incremental maintenance of the visits table as work lines keep arriving.

Lines are read in ``extracted_at`` order, batch by batch.  The state is kept
as mergeable partial aggregates: one row per visit (earliest entry, latest
close, largest meter, first-by-line attributes as ordered structs, onboarding
flag) and one row per (visit, type kind, value) with its line count for the
most-frequent rule.  The lines of a batch are merged with the state
(min/max/sum are associative) in one shuffle of each table, which gives a new
state version; visits without new lines keep their values.  A
version becomes visible only when its commit record, holding the last
``extracted_at`` it covers, is written, so a job killed mid-batch restarts
from the last commit and never counts a line twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators.cleaning import clean_lines
from returnwise.operators.consolidation import VISIT_COLUMNS, VISIT_KEY, priority_rank

FIRST_BY_LINE = ("brand", "model_line", "model_year", "payer_code")
TYPE_KINDS = ("payer_type", "work_type")


def _first_by_line_key(column: str) -> Column:
    value = F.col(column)
    return F.when(value.isNotNull(), F.struct(F.col("line_no").isNull().alias("nl"), F.col("line_no").alias("ln"),
                                              value.alias("v")))


def partial_visits(lines: DataFrame, cfg: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(visit partials, type counts) of raw lines, one line each; merging them with the state sums them up."""
    cleaned = clean_lines(lines, cfg).where(
        F.col("subject_id").isNotNull() & F.col("visit_id").isNotNull()
        & F.col("opened_on").isNotNull() & F.col("closed_on").isNotNull())
    parts = cleaned.select(*VISIT_KEY, "opened_on", "closed_on", "meter",
                           *[_first_by_line_key(c).alias(f"k_{c}") for c in FIRST_BY_LINE], "is_onboarding")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in TYPE_KINDS])
    counts = cleaned.select(*VISIT_KEY, F.inline(kinds), F.lit(1).cast("long").alias("n")).where(F.col("value").isNotNull())
    return parts, counts


def merge_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*VISIT_KEY).agg(
        F.min("opened_on").alias("opened_on"), F.max("closed_on").alias("closed_on"), F.max("meter").alias("meter"),
        *[F.min(f"k_{c}").alias(f"k_{c}") for c in FIRST_BY_LINE],
        F.bool_or("is_onboarding").alias("is_onboarding"))


def merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*VISIT_KEY, "kind", "value").agg(F.sum("n").alias("n"))


def finalize(parts: DataFrame, counts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits (same columns and rules as the batch consolidation) from the state."""
    modes = []
    for kind, priority in (("payer_type", cfg.payer_type_priority), ("work_type", cfg.work_type_priority)):
        ranked = counts.where(F.col("kind") == kind).groupBy(*VISIT_KEY).agg(
            F.min_by("value", F.struct(-F.col("n"), priority_rank(F.col("value"), priority), F.col("value")))
            .alias(kind))
        modes.append(ranked)
    visits = parts.select(*VISIT_KEY, "opened_on", "closed_on", "meter",
                          *[F.col(f"k_{c}.v").alias(c) for c in FIRST_BY_LINE], "is_onboarding")
    for ranked in modes:
        visits = visits.join(ranked, list(VISIT_KEY), "left")
    return visits.select(*VISIT_COLUMNS)


class VisitsState:
    """State folder: one new folder per attempted version and append-only ``commits/`` records.

    A commit record names the version number, the folder holding it and the
    last ``extracted_at`` it covers; nothing is ever overwritten or removed, so
    a version left half-written by a killed job is simply never committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    SCHEMA = "version LONG, folder STRING, last_extracted_at TIMESTAMP_NTZ"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.SCHEMA).json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit written yet

    def _last(self):
        commits = self._commits()
        if commits is None:
            return None
        rows = commits.orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def last_commit(self) -> tuple[int, dt.datetime | None]:
        row = self._last()
        return (row.version, row.last_extracted_at) if row else (0, None)

    def load(self) -> tuple[DataFrame | None, DataFrame | None]:
        row = self._last()
        if row is None:
            return None, None
        return (self.spark.read.parquet(f"{row.folder}/parts"), self.spark.read.parquet(f"{row.folder}/counts"))

    def visits(self, cfg: Settings = DEFAULT) -> DataFrame:
        parts, counts = self.load()
        if parts is None:
            raise ValueError("no committed visits state yet")
        return finalize(parts, counts, cfg)

    def apply(self, lines: DataFrame, upto: dt.datetime, cfg: Settings = DEFAULT) -> int:
        """Merge lines with ``last committed < extracted_at <= upto`` and commit a new version."""
        version, last = self.last_commit()
        batch = lines.where(F.col("extracted_at") <= F.lit(upto))
        if last is not None:
            batch = batch.where(F.col("extracted_at") > F.lit(last))
        new_parts, new_counts = partial_visits(batch, cfg)
        old_parts, old_counts = self.load()
        if old_parts is not None:
            # A visit without new lines merges with nothing and stays as it is.
            new_parts, new_counts = old_parts.unionByName(new_parts), old_counts.unionByName(new_counts)
        parts, counts = merge_parts(new_parts), merge_counts(new_counts)
        target = version + 1
        folder = f"{self.root}/v{target}-{uuid.uuid4().hex[:12]}"
        parts.write.parquet(f"{folder}/parts")
        counts.write.parquet(f"{folder}/counts")
        commit = self.spark.createDataFrame([(target, folder, upto)], self.SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{self.root}/commits")
        return target


def batch_bounds(lines: DataFrame, n_batches: int) -> list[dt.datetime]:
    """Upper ``extracted_at`` bounds splitting the lines into about ``n_batches`` batches (the last is the max)."""
    qs = [i / n_batches for i in range(1, n_batches)]
    row = lines.agg(F.percentile_approx("extracted_at", qs, 1000).alias("q"), F.max("extracted_at").alias("m")).collect()[0]
    bounds = sorted(set(list(row.q or []) + [row.m]))
    return [b for b in bounds if b is not None]


def incremental_visits(spark: SparkSession, lines: DataFrame, state_root: str, n_batches: int = 4,
                       cfg: Settings = DEFAULT) -> DataFrame:
    """Bring the state up to date batch by batch and return the current visits table."""
    state = VisitsState(spark, state_root)
    _, last = state.last_commit()
    for bound in batch_bounds(lines, n_batches):
        if last is None or bound > last:
            state.apply(lines, bound, cfg)
    return state.visits(cfg)
