"""Language-model scores of texts, from word pairs kept in Elias-Fano tries that are spread over the cluster."""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.llm.blocks import (answered, ask, bucket_count, dealt, opened, pack, press, press_keys, unpress, unpress_keys,
                                   with_answers)
from returnwise.llm.words import BLANKS, hash_words, scramble, slices
from returnwise.session import cut_lineage

#: The weight of a word pair's own frequency; the rest is the word's.
PAIR_WEIGHT = 0.2
PRIOR = 0.1
END = np.uint64(0x51ED270B7F4A7C15)
#: Steps of a power of ten in which pair probabilities are kept.
STEPS = 4000
_LOW = np.uint64(0xFFFFFFFF)


def mapped(values: np.ndarray) -> np.ndarray:
    """The array as a memory-mapped file that goes with it."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(values))
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Level:
    """Rising numbers in Elias-Fano form: low parts as they are, high parts as pointers in unary.

    In ``bits`` every number is a one and every step of the high part a zero, so the zeros around a high part
    point to its numbers.
    """

    def __init__(self, values: np.ndarray):
        n, most = len(values), int(values[-1]) if len(values) else 0
        room = (most // max(1, n)).bit_length()
        self.shift, kind = next((s, k) for s, k in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (64, np.uint64)) if s >= room)
        high = (values >> np.uint64(self.shift) if self.shift < 64 else values * np.uint64(0)).astype(np.int64)
        self.steps = int(high[-1]) + 1 if n else 0
        bits = np.zeros(-(-(n + self.steps + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        zeros = 64 - bits.reshape(-1, 64).sum(1, dtype=np.int64)
        self.before = np.cumsum(zeros) - zeros
        self.low, self.bits = mapped(values.astype(kind)), mapped(np.packbits(bits).reshape(-1, 8))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Where the k-th zero is."""
        word = np.searchsorted(self.before, k, "right") - 1
        rank = np.cumsum(1 - np.unpackbits(self.bits[word], axis=1), axis=1, dtype=np.uint8)
        return word * 64 + (rank == (k - self.before[word] + 1)[:, None]).argmax(1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1: a search among the numbers that share its high part."""
        out = np.full(len(values), -1, np.int64)
        for at in range(0, len(values) if self.steps else 0, 1 << 16):
            part = values[at:at + (1 << 16)]
            high = (part >> np.uint64(self.shift) if self.shift < 64 else part * np.uint64(0)).astype(np.int64)
            there = np.flatnonzero(high < self.steps)
            high, low = high[there], part[there].astype(self.low.dtype)
            first = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
            last = end = self._zero(high) - high
            while (size := last - first).max(initial=0) > 0:  # halve every range that is left
                middle = first + size // 2
                less = (size > 0) & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
                first, last = np.where(less, middle + 1, first), np.where((size > 0) & ~less, middle, last)
            hit = (first < end) & (self.low[np.minimum(first, len(self.low) - 1)] == low)
            out[at + there[hit]] = first[hit]
        return out


class PairTrie:
    """Contexts on one level, the words that follow them on the next, with quantised probabilities.

    A word is stored and sought relative to its context: behind the context's rank.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        contexts, rank = np.unique(pairs >> np.uint64(32), return_inverse=True)
        self.contexts = Level(contexts)
        self.successors = Level(rank.astype(np.uint64) << np.uint64(32) | pairs & _LOW)
        self.codes = mapped(counts)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The code of each pair, 0 for unseen ones."""
        rank = self.contexts.find(pairs >> np.uint64(32))
        at = self.successors.find(np.maximum(rank, 0).astype(np.uint64) << np.uint64(32) | pairs & _LOW)
        seen = (rank >= 0) & (at >= 0)
        return np.where(seen, self.codes[np.maximum(at, 0)], 0).astype(np.uint16) if len(self.codes) else np.zeros(len(pairs), np.uint16)


def is_held_out(doc_id: int | None, folds: int) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == 0


def _tokens(row: dict, buf: np.ndarray, offsets: np.ndarray, folds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block, each text's own count of them, and which of them are learnt from."""
    parts = [hash_words(buf[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], BLANKS) for a, b in slices(offsets)]
    words, sizes = (np.concatenate(x) for x in zip(*parts))
    sizes = sizes + 1
    tokens = np.full(sizes.sum(), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(sizes) - 1] = False
    tokens[inner] = words
    return tokens, sizes, np.repeat([not is_held_out(x, folds) for x in row["doc_ids"]], sizes)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token behind the one before it, in half of the bits each; a text begins behind the end of another."""
    before = np.append(END, tokens[:-1])
    return before & ~_LOW | tokens >> np.uint64(32)


def _counted(values: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values, how many of them are learnt from, and where each value is among them."""
    found, at = np.unique(values, return_inverse=True)
    return found, np.bincount(at, learnt, len(found)).astype(np.uint32), at


def _questions(found: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    order, at = dealt(scramble(found), buckets)
    for i, (a, b) in enumerate(zip(at, at[1:])):
        if a < b:
            keys = press_keys(found[order[a:b]])
            yield i, len(keys).to_bytes(8, "little") + keys + press(counts[order[a:b]])


def _merged(bodies: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each body, and all keys that were learnt, in order, with their counts."""
    cut = [8 + int.from_bytes(b[:8], "little") for b in bodies]
    keys = [unpress_keys(b[8:c]) for b, c in zip(bodies, cut)]
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([unpress(b[c:], np.uint32) for b, c in zip(bodies, cut)]), len(every)).astype(np.int64)
    return keys, every[counts > 0], counts[counts > 0]


def _word_counts(bucket: int, bodies: list[bytes]) -> tuple[list[bytes], int, int]:
    keys, known, counts = _merged(bodies)
    at = [np.searchsorted(known, k) for k in keys]
    known, counts = np.append(known, 0), np.append(counts, 0)
    return [press(np.where(known[i] == k, counts[i], 0)) for i, k in zip(at, keys)], int(counts.sum()), len(known) - 1


def _answers(found: np.ndarray, buckets: int, bodies: list[bytes], kind: type) -> np.ndarray:
    out = np.zeros(len(found), kind)
    out[dealt(scramble(found), buckets)[0]] = np.concatenate([unpress(x, kind) for x in bodies])
    return out


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words between ASCII blanks, with A-Z lower-cased, and one end.  Counts come from all documents
    but those whose id's checksum is divisible by ``folds``.  ``base_score`` sums the log10 of the smoothed word
    frequencies; ``score`` mixes them with the frequency of the word after the one before it.  Null and empty texts
    are one end; a null id counts as empty text.  Every row of the table gives one row.

    Counts and tries are spread by hash.  Blocks of texts ask them for each distinct word and pair once.
    """
    blocks = pack(docs)
    buckets = bucket_count(blocks)

    def words(row, buf, offsets):
        tokens, _, learnt = _tokens(row, buf, offsets, folds)
        return _questions(*_counted(tokens, learnt)[:2], buckets)

    counts = cut_lineage(answered(ask(blocks, words), _word_counts))
    n_train, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def pairs(row, buf, offsets):
        tokens, _, learnt = _tokens(row, buf, offsets, folds)
        return _questions(*_counted(_pairs(tokens), learnt)[:2], buckets)

    def pair_codes(bucket: int, bodies: list[bytes]) -> tuple[list[bytes], int, int]:
        keys, known, counts = _merged(bodies)
        trie = PairTrie(known, np.minimum(1 - np.round(STEPS * np.log10(counts / max(1, n_train))), 65_535).astype(np.uint16))
        return [press(trie.find(k)) for k in keys], 0, 0

    asked = with_answers(with_answers(blocks, counts, "words"), answered(ask(blocks, pairs), pair_codes), "pairs")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buf, offsets in opened(batch):
                tokens, sizes, learnt = _tokens(row, buf, offsets, folds)
                found, _, at = _counted(tokens, learnt)
                count = _answers(found, buckets, row["words"], np.int64)
                before = np.append(count[np.searchsorted(found, END)], count[at][:-1])
                base = (count[at] + PRIOR) / (n_train + PRIOR * (distinct + 1))
                found, _, place = _counted(_pairs(tokens), learnt)
                code = _answers(found, buckets, row["pairs"], np.uint16)[place].astype(float)
                own = np.where(code > 0, 10 ** ((1 - code) / STEPS) * n_train / np.maximum(before, 1), 0)
                chance = np.where(before > 0, PAIR_WEIGHT * np.minimum(own, 1) + (1 - PAIR_WEIGHT) * base, base)
                begin = np.cumsum(sizes) - sizes
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array([is_held_out(x, folds) for x in row["doc_ids"]]),
                    "n_tokens": sizes, "n_known": np.add.reduceat((count[at] > 0).astype(np.int64), begin), "train_tokens": np.full(len(sizes), n_train),
                    "base_score": np.add.reduceat(np.log10(base), begin), "score": np.add.reduceat(np.log10(chance), begin)})

    return asked.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learnt from nine tenths of them."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
