"""Benchmark passages in texts, a few edits apart: exact hits of pieces, verified by bit-parallel edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed for each 20 characters of an item, and the items' text that one pass over the documents looks for.
CHARS_PER_EDIT = 20
BLOCK_BYTES = 8 << 20
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: bytes | None) -> str:
    """Lower-case words with single blanks between them; ASCII marks count as blanks."""
    return b" ".join((text or b"").translate(_PLAIN).split()).decode("utf-8", "replace")


def least_distance(item: str, text: str) -> int:
    """Edit distance between the item and the part of the text that is closest to it (Myers' bit vectors)."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, best = every, 0, len(item), len(item)
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(across | up) & every, up & across
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(vertical | rise) & every, rise & vertical
    return best


class Passages:
    """Finds the items of a benchmark in texts, each with one edit allowed for every ``CHARS_PER_EDIT`` characters.

    An item too short for an edit is sought with the blanks around it, so that it is not found inside words.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            if not text:
                continue
            edits = len(text) // CHARS_PER_EDIT
            bounds = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(bounds, bounds[1:]) if edits else ():
                pieces[text[a:b]].append((len(self.items), a))
            if not edits:
                pieces[f" {text} "].append((len(self.items), -1))
            self.items.append((item_id, text, edits))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The least distance of each item found in the text."""
        windows = defaultdict(list)
        for end, (size, places) in self.pieces.iter(f" {text} ") if self.items else ():
            for item, at in places:
                _, body, edits = self.items[item]
                start = end - size - at
                a, b = max(0, start - edits), start + len(body) + edits
                if windows[item] and a <= windows[item][-1][1]:
                    windows[item][-1] = (min(a, windows[item][-1][0]), max(b, windows[item][-1][1]))
                else:
                    windows[item].append((a, b))
        found = {}
        for item, spans in windows.items():
            item_id, body, edits = self.items[item]
            distance = min(0 if body in text[a:b] else least_distance(body, text[a:b]) for a, b in spans)
            if distance <= edits:
                found[item_id] = min(distance, found.get(item_id, distance))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_BYTES``: what each pass over the documents takes to its tasks."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).filter("item_id is not null and text is not null").distinct()
    n = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for i in range(n):
        yield [(r.item_id, plain(r.text)) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item in it: doc_id, item_id and distance, the least number of edits.

    Both are compared as lower-case words without ASCII marks.  An item of n characters may differ by n // 20
    edits, so at least one of its n // 20 + 1 pieces is found as it is, and no place is missed.  Items under 20
    characters are found as whole words without edits: 'no' is in every text with that word, but not in 'know'.
    Null and empty texts hold nothing, items without words or id are never found, and repeated documents each give their rows.
    """
    out = None
    for block in _blocks(benchmark):
        def found(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for batch in batches:
                rows = [(doc.as_py(), item, distance) for doc, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()))
                        for item, distance in passages.find(plain(text.as_py())).items()]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "distance"), r)) for r in rows], schema)

        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32())])
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, "doc_id long, item_id long, distance int")
        out = rows if out is None else out.unionByName(rows)
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance int")
    return none if out is None else out


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see :func:`find_passages`."""
    for block in _blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for batch in batches:
                yield batch.filter(pa.array([not passages.find(plain(t.as_py())) for t in batch["text"].cast(pa.binary())], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its distance."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
