"""Passages that repeat across documents, found with suffix arrays, and the texts without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.llm.blocks import answered, ask, bucket_count, dealt, opened, pack, press, press_keys, unpress, unpress_keys, with_answers
from returnwise.llm.words import scramble, slices

#: Bytes that a repeated passage has at least, and those of the pieces whose hashes lead equal passages together.
LEAST = 50
GRAM = 20
_TIMES = np.random.default_rng(50).integers(1, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST = np.iinfo(np.int64).min
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number each that sorts like the bytes."""
    padded = np.concatenate([text, np.zeros(LEAST + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(np.uint64)


def runs(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``LEAST`` bytes that lie in one text, in runs of neighbours: starts, lengths and keys.

    A window's key is the least hash of its grams, so windows with equal bytes have equal keys everywhere.
    """
    parts = []
    for a in range(0, len(buf), 1 << 20):
        part = buf[a:a + (1 << 20) + LEAST - 1]
        if len(part) < LEAST:
            break
        words = _words_at(part)[:len(part) - 7]
        last = len(part) - GRAM + 1
        least = scramble(sum(words[at:at + last] * times for at, times in zip((0, 8, GRAM - 8), _TIMES)))
        width = 1
        while width < LEAST - GRAM + 1:
            step = min(width, LEAST - GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = np.ones(len(least) + 1, bool)
        inside[-1] = False
        for end in offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, a + len(least) + LEAST)]:
            inside[max(0, end - a - LEAST + 1):max(0, min(end - a, len(least)))] = False
        new = inside[:-1].copy()
        new[1:] &= ~inside[:-2] | (least[1:] != least[:-1])
        starts = np.flatnonzero(new)
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | np.append(new[1:], False))) + 1
        parts.append((starts + a, stops - starts, least[starts]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _firsts(text: np.ndarray, sizes: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pieces with equal bytes the one of the smallest document: the pieces that stand for others, and for which."""
    if not len(sizes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.append(0, np.cumsum(sizes))
    content = np.empty(len(sizes), np.uint64)
    for a, b in slices(ends, 1 << 20):
        step = np.arange(ends[b] - ends[a]) - np.repeat(ends[a:b] - ends[a], sizes[a:b])
        values = (text[ends[a]:ends[b]] + np.uint64(1)) * _POWERS[step % len(_POWERS)] + (step // len(_POWERS)).astype(np.uint64)
        content[a:b] = np.add.reduceat(values, ends[a:b] - ends[a])
    order = np.lexsort((docs, content, keys, sizes))
    new = np.ones(len(order), bool)
    for x in (content, keys, sizes):
        new[1:] &= x[order][1:] == x[order][:-1]
    new[1:] = ~new[1:]
    first = order[new]
    stands = np.empty(len(order), np.int64)
    stands[order] = np.cumsum(new) - 1
    return first, stands


def _by_first_bytes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The positions ``at`` in the order of the ``LEAST`` bytes from each: sorted by eight bytes, then only ties by further ones."""
    at = at[np.argsort(words[at])]
    new = np.diff(words[at], prepend=np.uint64(0)) != 0
    new[:1] = True
    known = 8
    while known < LEAST:
        tied = ~new
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        # One number holds a tie's place among the ties and as many further bytes as fit.
        group = np.cumsum(new[places]).astype(np.uint64)
        more = min((64 - int(group[-1]).bit_length()) // 8, LEAST - known)
        key = group << np.uint64(8 * more) | words[at[places] + known] >> np.uint64(64 - 8 * more)
        order = np.argsort(key)
        at[places], key = at[places[order]], key[order]
        new[places] = np.diff(key, prepend=np.uint64(0)) != 0
        known += more
    return at


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All suffixes in the order of their first ``LEAST`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly.  The others follow from one scan over the
    buckets of first bytes: a suffix in order puts the one before it, if that is larger, next in its bucket.
    """
    n = len(text)
    change = np.diff(text.astype(np.int16), append=-1)
    place = np.where(change != 0, np.arange(n), n)
    following = np.minimum.accumulate(place[::-1])[::-1]
    smaller = change[following] > 0
    direct = np.flatnonzero(smaller)
    direct = _by_first_bytes(words, direct)
    first = np.searchsorted(text[direct], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        bucket = list(queues[c])
        last = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(last):  # runs of one byte: each suffix leads to the one before it in the same bucket
            last = last[last > 0] - 1
            last = last[text[last] == c]
            bucket.append(last)
        bucket.append(direct[first[c]:first[c + 1]])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[text[before] > c]
        before = before[np.argsort(text[before], kind="stable")]
        ends = np.searchsorted(text[before], np.arange(c + 1, 257))
        for d, (a, b) in enumerate(zip(ends, ends[1:]), c + 1):
            if a < b:
                queues[d].append(before[a:b])
    return np.concatenate(out)


def smallest_documents(text: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the smallest document among all windows with the same ``LEAST`` bytes.

    Neighbours in the suffix array with a common prefix that long are the same passage.
    """
    words = _words_at(text)
    owner = np.full(len(text), -1, np.int64)
    owner[windows] = np.arange(len(windows))
    order = suffix_order(text, words)
    order = order[owner[order] >= 0]
    new = np.ones(len(order), bool)
    alike = np.arange(1, len(order))
    for k in (0, 8, 16, 24, 32, 40, LEAST - 8):
        alike = alike[words[order[alike] + k] == words[order[alike - 1] + k]]
    new[alike] = False
    least = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(new)) if len(order) else docs
    out = np.empty(len(windows), np.int64)
    out[owner[order]] = least[np.cumsum(new) - 1] if len(order) else 0
    return out


def _shared(bucket: int, bodies: list[bytes]) -> tuple[list[bytes], int, int]:
    """Of the keys of each block, those that another block has too."""
    keys = [unpress_keys(b) for b in bodies]
    every, counts = np.unique(np.concatenate(keys), return_counts=True)
    common = every[counts > 1]
    return [press_keys(np.intersect1d(k, common, assume_unique=True)) for k in keys], 0, 0


def _unpack(body: bytes) -> tuple[np.ndarray, ...]:
    """Starts in the block, windows, keys, documents and text of the pieces in a body."""
    n = int.from_bytes(body[:8], "little")
    table = unpress(body[16:16 + int.from_bytes(body[8:16], "little")], np.int64).reshape(4, n)
    return (*table, unpress(body[16 + int.from_bytes(body[8:16], "little"):], np.uint8))


def _pack(starts: np.ndarray, windows: np.ndarray, keys: np.ndarray, docs: np.ndarray, text: np.ndarray) -> bytes:
    table = press(np.stack([starts, windows, keys.view(np.int64), docs]))
    return len(starts).to_bytes(8, "little") + len(table).to_bytes(8, "little") + table + press(text)


def _judged(bucket: int, bodies: list[bytes]) -> tuple[list[bytes], int, int]:
    """For each block's pieces, the windows that a smaller document has too: their starts in the block.

    Buckets below 0 hold what blocks tell themselves; it goes back as it is.
    """
    if bucket < 0:
        return bodies, 0, 0
    parts = [_unpack(b) for b in bodies]
    starts, windows, keys, docs, text = (np.concatenate(x) for x in zip(*parts))
    sizes = windows + LEAST - 1
    first, stands = _firsts(text, sizes, keys, docs)
    begin = np.cumsum(sizes) - sizes
    least = smallest_documents(text[_spread(begin[first], sizes[first])], _spread(np.cumsum(sizes[first]) - sizes[first], windows[first]),
                               np.repeat(docs[first], windows[first]))
    known = np.cumsum(windows[first]) - windows[first]
    gone = least[_spread(known[stands], windows)] < np.repeat(docs, windows)
    places = _spread(starts, windows)
    ends = np.cumsum([p[1].sum() for p in parts])[:-1].astype(np.int64)
    return [press(p[g]) for p, g in zip(np.split(places, ends), np.split(gone, ends))], 0, 0


def _ids(row: dict) -> np.ndarray:
    return np.array([_FIRST if x is None else x for x in row["doc_ids"]], np.int64)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain.

    A byte goes if a string of 50 bytes around it also starts in a document with a smaller doc_id; strings never
    cross documents and are judged on the texts as given.  Null texts are empty, texts under 50 bytes stay whole,
    a null id counts as the smallest, and documents with equal ids do not touch each other.

    Blocks first ask which keys of their windows other blocks have.  Only passages with such keys travel, one
    copy per block; those that meet are put in a suffix array, whose common prefixes show the repeats.
    """
    blocks = pack(docs)
    buckets = bucket_count(blocks)

    def keys(row, buf, offsets):
        found = np.unique(runs(buf, offsets)[2])
        order, at = dealt(found, buckets)
        return [(i, press_keys(found[order[a:b]])) for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]

    asked = with_answers(blocks, answered(ask(blocks, keys), _shared), "shared")

    def pieces(row, buf, offsets):
        starts, windows, keys = runs(buf, offsets)
        number = np.searchsorted(offsets, starts, "right") - 1
        docs = _ids(row)[number]
        order = np.lexsort((number, keys))
        twice = np.flatnonzero((keys[order][1:] == keys[order][:-1]) & (number[order][1:] != number[order][:-1]))
        common = np.concatenate([keys[order][twice], *map(unpress_keys, row["shared"] or [])])
        some = np.isin(keys, common)
        starts, windows, keys, docs = starts[some], windows[some], keys[some], docs[some]
        sizes = windows + LEAST - 1
        text = buf[_spread(starts, sizes)]
        first, stands = _firsts(text, sizes, keys, docs)
        begin = np.cumsum(sizes) - sizes
        others = np.setdiff1d(np.arange(len(starts)), first)
        stand = first[stands[others]]
        yield -1 - row["block"] % buckets, press(np.stack([starts[others], windows[others], starts[stand], docs[others] > docs[stand]]).astype(np.int64))
        order, at = dealt(keys[first], 2 * buckets)
        for i, (a, b) in enumerate(zip(at, at[1:])):
            if a < b:
                x = first[order[a:b]]
                yield i, _pack(starts[x], windows[x], keys[x], docs[x], text[_spread(begin[x], sizes[x])])

    back = with_answers(blocks, answered(ask(asked, pieces), _judged), "gone")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buf, offsets in opened(batch):
                gone = np.zeros(len(buf), bool)
                copies, *places = row["gone"]
                for x in places:
                    gone[unpress(x, np.int64)] = True
                starts, windows, stand, later = unpress(copies, np.int64).reshape(4, -1)
                gone[_spread(starts, windows)] = gone[_spread(stand, windows)] | np.repeat(later > 0, windows)
                edge = np.zeros(len(buf) + LEAST, np.int32)
                edge[:len(buf)] += gone
                edge[LEAST:] -= gone
                removed = np.cumsum(edge[:len(buf)]) > 0
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                heads = offsets[:-1][offsets[:-1] < offsets[1:]]
                begins[heads] = removed[heads]
                count = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": np.diff(offsets), "n_removed": count(removed), "n_spans": count(begins),
                    "kept": pa.array([buf[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())})

    return back.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of earlier documents, and the digest of what it keeps."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
