"""Words that differ by one letter, and the common spelling that each rare one stands for.

A word is seen as a binary vector that says of every letter whether it has a first, a second, a third... of it.  One
inserted, deleted or replaced letter changes at most two places of the vector.  Partition and enumerate: the places are dealt
into ``PARTS`` parts, so two such words agree on all but two of them, and each choice of the others gives a signature.
The half of the word that the change spares joins the signature, which keeps words of the same letters in another
order apart.  Words that share a signature are compared letter by letter; none that differ by one letter are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.llm.words import scramble, text_bytes
from returnwise.session import cut_lineage

PARTS = 3
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word is the form of a word if it is so many times as frequent.
FORM_RATIO = 10
#: Letters from A to Z count as small ones; the others are taken as they are.
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]{%d,}"

_RNG = np.random.default_rng(77)
_ELEMENT = _RNG.integers(1, 2**63, (256, 64), dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of so many letters and occurrences."""
    found = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(WORD % min_letters), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def signatures(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each word among words of its own length, and among words that are one letter longer."""
    buf, offsets = text_bytes(pa.array([w.encode("latin-1") for w in words.to_pylist()], pa.binary()))
    first, length = offsets[:-1], np.diff(offsets)
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(buf)) - first[row]
    order = np.argsort(row * 256 + buf, kind="stable")
    letters = np.flatnonzero(np.diff((row * 256 + buf)[order], prepend=-1))
    nth = np.empty(len(buf), np.int64)
    nth[order] = np.arange(len(buf)) - np.repeat(letters, np.diff(np.append(letters, len(buf))))
    part = (buf + nth) % PARTS
    values = _ELEMENT[buf, nth % 64] * (2 * nth.astype(np.uint64) + np.uint64(1))
    sums = [np.add.reduceat(np.where(part == p, values, np.uint64(0)), first) for p in range(PARTS)]
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))

    def running(step: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(_PLACE[buf] * powers[step], dtype=np.uint64))

    from_start, from_end = running(place), running(length[row] - 1 - place)
    both = []
    for longer in (0, 1):
        size = length + longer
        head, tail = size // 2, size - size // 2
        halves = [from_start[first + head] - from_start[first], from_end[offsets[1:]] - from_end[offsets[1:] - tail]]
        both.append(np.stack([scramble(scramble(half + np.uint64(side)) + size.astype(np.uint64) * _BASE + scramble(sum(sums[p] for p in agreed) + np.uint64(i)))
                              for side, half in enumerate(halves)
                              for i, agreed in enumerate(combinations(range(PARTS), PARTS - 2))], axis=1).view(np.int64))
    return both[0], both[1]


def near_words(words: DataFrame) -> DataFrame:
    """a, a_n, b and b_n for every two words (word, n) that one inserted, deleted or replaced letter turns into each other."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, longer = signatures(batch["word"])
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * own.shape[1]
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(s.ravel())) for s in (own, longer)]
                yield pa.record_batch([batch["word"], batch["n"], *lists], ["word", "n", "own", "longer"])

    rows = words.select("word", "n").mapInArrow(signed, "word string, n long, own array<long>, longer array<long>")
    rows = cut_lineage(rows)
    a = rows.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode("own").alias("signature"))
    b = rows.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat("own", "longer")).alias("signature"))
    once = (F.length("b") < F.length("a")) | ((F.length("b") == F.length("a")) & (F.col("b") < F.col("a")))
    return a.join(b, (a["signature"] == b["signature"]) & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each word (word, n) how many words are near it (``n_near``), its ``form`` with ``form_n``, and its ``root``.

    The form is the most frequent near word (of ties, the first in code-point order), if it has at least ``ratio``
    times the word's occurrences.  The root is the last form that forms of forms lead to, or the word itself.
    """
    pairs = near_words(words)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")).alias("near")),
                    F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("word")).alias("near")))
    alone = words.select("word", "n", F.lit(None).cast("struct<less: long, word: string>").alias("near"))
    best = pairs.select(F.inline(sides)).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min("near").alias("near"))
    known = -F.col("near.less") >= ratio * F.col("n")
    forms = cut_lineage(best.select("word", "n", "n_near", F.when(known, F.col("near.word")).alias("form"), F.when(known, -F.col("near.less")).alias("form_n")))
    # Counts grow tenfold at every step, so chains are short; each turn doubles the part of them that is known.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`spelling_forms` of the words in all texts of ``docs`` (text).

    Words are runs of Latin letters.  Null and empty texts have none, repeated rows count again, an empty table gives no rows,
    and further columns are ignored.
    """
    return spelling_forms(cut_lineage(count_words(docs)))
