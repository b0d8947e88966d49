"""Near duplicates: texts whose sets of five-word shingles are alike, by MinHash with Bayesian pruning."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.llm.components import components
from returnwise.llm.words import BLANKS, hash_words, scramble, slices, text_bytes
from returnwise.session import cut_lineage

SHINGLE_WORDS = 5
ALIKE = 0.8
#: Bands of MinHash values: two texts at the threshold share none of them once in 20,000 times.
BANDS, ROWS = 25, 5
#: A pair is dropped once the chance that it reaches the threshold is below this.
TOLERANCE = 1e-5
LOOK = 25
TILE_DOCS = 512
_RNG = np.random.default_rng(31_337)
_TIMES = _RNG.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_PLACE = _RNG.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts, the hashes of their shingles and how many each text has.

    A text of fewer words is one shingle; a text without words has none.
    """
    buf, offsets = text_bytes(column)
    for a, b in slices(offsets):
        words, counts = hash_words(buf[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], BLANKS)
        sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        begin = np.cumsum(counts) - counts
        starts = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        left = np.repeat(begin + counts, sizes) - starts
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        total = np.zeros(len(starts), np.uint64)
        for k, factor in enumerate(_PLACE):
            total += np.where(left > k, padded[starts + k] * factor, np.uint64(0))
        yield scramble(total), sizes


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The MinHash values of texts that all have shingles, one row each."""
    begin, x = np.cumsum(sizes) - sizes, (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(x * t + p, begin) for t, p in zip(_TIMES, _PLUS)], axis=1)


def least_matches(seen: int) -> int:
    """Fewest equal values among ``seen`` that leave a pair a chance of ``TOLERANCE`` to be alike.

    With every similarity as likely before, it has a beta distribution after; its tail is a binomial sum.
    """
    chance = 0.0
    for m in range(seen + 1):
        chance += comb(seen + 1, m) * ALIKE**m * (1 - ALIKE)**(seen + 1 - m)
        if chance >= TOLERANCE:
            return m
    return seen


def alike_pairs(hashes: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (left, right) of shingle sets that are alike: pruned by signature, then counted exactly."""
    signed = signatures(np.concatenate(hashes), np.array([len(h) for h in hashes]))
    matches = np.zeros(len(left), np.int32)
    for at in range(0, signed.shape[1], LOOK):
        part = np.ascontiguousarray(signed[:, at:at + LOOK].T)
        for row in part:
            matches += row[left] == row[right]
        alive = matches >= least_matches(at + len(part))
        left, right, matches = left[alive], right[alive], matches[alive]
    ids = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    sets = np.split(ids, np.cumsum([len(h) for h in hashes])[:-1])
    sizes, marked = np.array([len(s) for s in sets]), np.zeros(ids.max() + 1, bool)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    good = np.zeros(len(left), bool)
    for a, b in zip(*(np.searchsorted(left, np.unique(left), side) for side in ("left", "right"))):
        marked[sets[left[a]]] = True
        for c in range(a, b, 256):
            some = right[c:min(b, c + 256)]
            both = np.add.reduceat(marked[np.concatenate([sets[i] for i in some])].astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            good[c:c + len(some)] = both >= ALIKE * (sizes[left[a]] + sizes[some] - both) - 1e-9
        marked[sets[left[a]]] = False
    return left[good], right[good]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least index that pairs connect each index to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return root


def document_id() -> Column:
    """The id of a row of documents; a row without one gets a negative id from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), -F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1) - 1)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Two texts are linked if at least 0.8 of their shingles (five words between blanks, A-Z lower-cased) are common
    to both.  ``class_id`` is the least doc_id among all texts that links connect, ``n_links`` the number of
    other distinct texts linked to the document's.  Equal texts share a class and count once; null and empty
    texts are equal.  Texts under one repeated id are one document; a null id gets a negative one from its text.

    Texts that share a band of MinHash values form groups, and only inside those are pairs compared.  Large groups
    are cut into parts whose pairs meet in separate tasks; tasks return counts and roots, never the pairs.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(document_id().alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2"), text.alias("text"))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, sizes in shingles(batch["text"]):
                full = np.flatnonzero(sizes)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                if len(full):
                    signed = signatures(hashes, sizes[full]).reshape(len(full), BANDS, ROWS).astype(np.uint64)
                    bands[full] = scramble((signed * _PLACE[:ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32), bands[full].ravel().view(np.int64))
                part = batch.slice(at, len(sizes))
                yield pa.record_batch({"id": part["id"], "h1": part["h1"], "h2": part["h2"], "bands": lists})
                at += len(sizes)

    known = cut_lineage(rows.mapInArrow(banded, "id long, h1 long, h2 long, bands array<long>"))
    texts = known.groupBy("h1", "h2").agg(F.min("id").alias("node"))
    firsts = known.join(texts.withColumnRenamed("node", "id"), ["h1", "h2", "id"], "left_semi").dropDuplicates(["h1", "h2"])
    bands = firsts.select(F.col("id").alias("node"), F.explode("bands").alias("band"))
    full = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    # Every text is tied to the least text of all its bands, and so are the least texts of the other bands.
    near = bands.join(full, "band").groupBy("node").agg(F.min("least").alias("b"), F.collect_set("least").alias("others"))
    near = near.select("b", F.explode(F.array_union("others", F.array("node"))).alias("a")).filter("a <> b").distinct()
    groups = components(near)

    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    tasks = max(1, -(-groups.count() // TILE_DOCS))
    parts = F.ceil(F.col("size") / TILE_DOCS).cast("int")
    part = F.when(parts > 1, F.pmod(F.xxhash64("node"), parts)).otherwise(0).cast("int")
    members = groups.join(sizes, "root").select("node", "root", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"), parts.alias("parts"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    task = F.when(F.col("parts") > 1, F.xxhash64("root", low, high)).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks)))
    members = members.select("node", "root", "part", low.alias("low"), high.alias("high"), task.alias("task"))
    tiles = rows.join(members.withColumnRenamed("node", "id").hint("merge"), "id")  # members grow with the table

    def compared(rows: pa.Table) -> pa.Table:
        out = {"node": [], "root": [], "links": []}
        nodes, roots, part, low, high, text = (np.asarray(rows[x]) for x in ("id", "root", "part", "low", "high", "h1"))
        sets = []
        for hashes, sizes in shingles(rows["text"]):
            sets += [np.unique(x) for x in np.split(hashes, np.cumsum(sizes)[:-1])]
        order = np.lexsort((text, nodes, high, low, roots))
        new = np.diff(np.stack([roots, low, high, nodes, text])[:, order], prepend=-1) != 0
        order, keys = order[new.any(0)], np.stack([roots, low, high])  # repeated rows count once
        cuts = np.flatnonzero(np.diff(keys[:, order]).any(0)) + 1
        for group in np.split(order, cuts):
            group = group[[len(sets[i]) > 0 for i in group]]
            a, b = np.triu_indices(len(group), 1)
            if low[group[:1]] != high[group[:1]]:
                a, b = (x[part[group[a]] != part[group[b]]] for x in (a, b))
            if len(a):
                a, b = alike_pairs([sets[i] for i in group], a, b)
                root = _roots(len(group), a, b)
                links = np.bincount(np.concatenate([a, b]), minlength=len(group))
                out["node"].append(nodes[group][links > 0])
                out["root"].append(nodes[group][root][links > 0])
                out["links"].append(links[links > 0])
        return pa.table({k: np.concatenate(x or [np.zeros(0)]).astype(np.int64) for k, x in out.items()})

    found = cut_lineage(tiles.select("id", "h1", "root", "part", "low", "high", "task", "text").groupBy("task").applyInArrow(compared, "node long, root long, links long"))
    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links")).join(classes, "node")
    named = texts.join(links, "node", "left").select("h1", "h2", F.coalesce("root", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return known.select("id", "h1", "h2").join(named, ["h1", "h2"]).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
