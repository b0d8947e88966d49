"""Stretches of a text that repeat a few words over and over, as stuck generators and broken scrapers write them.

A run is a stretch of words with least period q, words q apart being equal, of at least ``MIN_WORDS`` words and
``MIN_REPEATS`` periods, that can't be made longer at either end.

Runs are diagonals of the table that compares a text with itself: at lag q, equal words follow each other.  The
table is sparse and only its live diagonals are followed.  Each word meets its nearest earlier occurrence with the same
1, 2, 4, 8... words up to it, and adds one to the match length at that lag; where the lag changes, the diagonal
ends, and it is a run if it was long enough.  Inside a run of period q, the nearest occurrence with q or more equal words is always
q words back, so no run is missed, and n words cost n log n steps even where one word fills the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.llm.words import slices, text_bytes

MIN_WORDS = 6
MIN_REPEATS = 4
#: A text without its repetitions, and what was found in it: start and length count words, from 0.
COLLAPSED = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(words: np.ndarray) -> np.ndarray:
    """start, length and period of every run in a row of word numbers, by start and then period."""
    found, n = [np.zeros((0, 3), np.int64)], len(words)
    context, group, at = 1, words.astype(np.int64), np.arange(n)
    while len(at):
        order = np.argsort(group, kind="stable")
        repeats = np.diff(group[order], prepend=-1) == 0
        lag = np.zeros(len(at), np.int64)
        lag[order[1:]] = np.where(repeats[1:], np.diff(at[order]), 0)
        begins = np.flatnonzero((np.diff(lag, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
        period, matched = lag[begins], np.diff(np.append(begins, len(at))) + context - 1
        length = matched + period
        ends = (period > context // 2) & (period <= context) & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
        found.append(np.stack([at[begins] - context + 1 - period, length, period], axis=1)[ends])
        # Twice the context: only places whose two halves both occur elsewhere can go on.
        again = repeats | np.append(repeats[1:], False)
        number = np.full(n, -1, np.int64)
        number[at[order[again]]] = np.cumsum(~repeats)[again]
        at = at[number[at] >= 0]
        at = at[at >= context]
        at = at[number[at - context] >= 0]
        group, context = number[at - context] * (n + 1) + number[at], 2 * context
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repetitions(docs: DataFrame) -> DataFrame:
    """One row of :data:`COLLAPSED` for each row of ``docs`` (doc_id, text).

    ``collapsed`` holds the words, joined by blanks, that no run contains after its first period.  Words are what
    ASCII blanks part, and differ in case.  A null or empty text has no words; repeated rows give repeated rows;
    further columns are left out, whatever their names.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets):
                texts = [buf[x:y].tobytes().split() for x, y in zip(offsets[a:b], offsets[a + 1:b + 1])]
                ends = np.cumsum([0] + [len(words) for words in texts])
                # Equal words of different texts get different numbers, so no run crosses a border.
                codes, used = np.zeros(ends[-1], np.int64), 0
                for words, first, last in zip(texts, ends, ends[1:]):
                    known: dict[bytes, int] = {}
                    codes[first:last] = [known.setdefault(word, used + len(known)) for word in words]
                    used += len(known)
                runs = find_runs(codes)
                covered = np.zeros(len(codes) + 1, np.int64)
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(covered)[:-1] == 0
                of_text = np.searchsorted(runs[:, 0], ends)
                begin = np.repeat(ends[:-1], np.diff(of_text))
                parts = [pa.array(column) for column in (runs[:, 0] - begin, runs[:, 1], runs[:, 2])]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][a:b], "n_words": pa.array(np.diff(ends)),
                    "runs": pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"])),
                    "collapsed": pa.array([b" ".join(compress(words, kept[x:y])) for words, x, y in zip(texts, ends, ends[1:])],
                                          pa.binary()).cast(pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collapse, COLLAPSED)


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document its runs, the longest one, and digests of all runs and of the text without repetitions.

    The longest run is the one with most words (of ties, the first, then the one of least period); without runs its
    columns are null.  ``runs_sha256`` covers ``start,length,period`` and a line feed for each run.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    keyed = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(keyed)
    return without_repetitions(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), (-best["order"]).alias("length"),
        best["period"].alias("period"), F.floor(-1000 * best["order"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
