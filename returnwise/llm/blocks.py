"""Texts in blocks of a few megabytes, and questions that all blocks ask about their hashes.

A job that looks up facts about the whole corpus (how often does this occur elsewhere?) asks once for each
distinct value of a block, not once for each place.  So the rows that meet in one task are bounded by the number
of blocks, however frequent a value is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.llm.words import slices, text_bytes
from returnwise.session import cut_lineage

BLOCK_BYTES = 4 << 20
#: Packed text of the corpus for each bucket of questions.
BUCKET_BYTES = 4 << 20
_BLOCK = "block long, doc_ids array<long>, ends binary, text binary"


def press(data: np.ndarray) -> bytes:
    raw = np.ascontiguousarray(data).tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpress(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.Codec("zstd").decompress(data[8:], size, asbytes=True) if size else b"", kind)


def press_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes byte by byte: their leading bytes repeat, so they shrink."""
    return press(keys.view(np.uint8).reshape(-1, 8).T)


def unpress_keys(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpress(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def pack(docs: DataFrame) -> DataFrame:
    """The doc_id and text of all documents as blocks of about ``BLOCK_BYTES``, kept in the checkpoint folder."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            buf, offsets = text_bytes(batch["text"])
            for a, b in slices(offsets, BLOCK_BYTES):
                yield pa.record_batch({
                    "block": pa.array([block], pa.int64()), "doc_ids": pa.array([batch["doc_id"][a:b].to_pylist()], pa.list_(pa.int64())),
                    "ends": pa.array([(offsets[a:b + 1] - offsets[a]).tobytes()], pa.binary()),
                    "text": pa.array([press(buf[offsets[a]:offsets[b]])], pa.binary())})
                block += 1

    return cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(packed, _BLOCK))


def bucket_count(blocks: DataFrame) -> int:
    """So many buckets that the questions of one fit into a task."""
    total = blocks.agg(F.sum(F.expr("length(text)"))).first()[0] or 0
    return max(1, -(-total // BUCKET_BYTES))


def opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each row of a batch of blocks, with its text bytes and the offsets of its texts."""
    for i in range(batch.num_rows):
        row = {name: batch[name][i].as_py() for name in batch.schema.names}
        yield row, unpress(row["text"], np.uint8), np.frombuffer(row["ends"], np.int64)


def dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings hashes of one bucket together, and where each bucket begins in it."""
    bucket = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def ask(blocks: DataFrame, questions: Callable[[dict, np.ndarray, np.ndarray], Iterable[tuple[int, bytes]]]) -> DataFrame:
    """The questions of every block as rows of bucket, block and body; ``questions`` gives buckets and bodies."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buf, offsets in opened(batch):
                rows = list(questions(row, buf, offsets))
                yield pa.record_batch({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([row["block"]] * len(rows), pa.int64()),
                                       "body": pa.array([r[1] for r in rows], pa.binary())})

    return blocks.mapInArrow(asked, "bucket int, block long, body binary")


def answered(questions: DataFrame, answer: Callable[[int, list[bytes]], tuple[list[bytes], int, int]]) -> DataFrame:
    """The answer to each question: ``answer`` takes a bucket and all its bodies, and gives theirs and two totals."""
    def answers(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.argsort(np.asarray(rows["block"]), kind="stable")))
        bodies, *totals = answer(rows["bucket"][0].as_py(), rows["body"].to_pylist())
        first = np.arange(len(bodies)) == 0
        return pa.table({"bucket": rows["bucket"], "block": rows["block"], "body": pa.array(bodies, pa.binary()),
                         "total": pa.array(first * totals[0], pa.int64()), "distinct": pa.array(first * totals[1], pa.int64())})

    return questions.groupBy("bucket").applyInArrow(answers, "bucket int, block long, body binary, total long, distinct long")


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``blocks`` plus their answers in the order of the buckets."""
    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "body"))).alias("all"))
    return blocks.join(gathered.select("block", F.transform("all", lambda x: x["body"]).alias(name)), "block", "left")
