"""Running medians over ordered rows, in one pass: each value costs the logarithm of its history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class RunningMedian:
    """The median of all values so far; nulls are skipped, and two middle values count half each.

    ``known`` are values seen before, in ascending order.
    """

    def __init__(self, known: Sequence[float] = ()):
        half = (len(known) + 1) // 2
        self.low, self.high = [-x for x in reversed(known[:half])], list(known[half:])  # the lower half is negated, its largest value first

    def add(self, value: float | None) -> float | None:
        if value is not None:
            heappush(self.high, -heappushpop(self.low, -value))
            if len(self.high) > len(self.low):
                heappush(self.low, -heappop(self.high))
        if not self.low:
            return None
        return -self.low[0] * 1.0 if len(self.low) > len(self.high) else -self.low[0] * 0.5 + self.high[0] * 0.5


def with_running_medians(rows: DataFrame, position: str, medians: dict[str, str]) -> DataFrame:
    """``rows`` plus, for each (new column: value column), the median of the group's values up to the row.

    The rows of a group must follow each other in their order, as after a window; ``position`` is 1 at the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = [RunningMedian() for _ in medians]
        for batch in batches:
            first = [p == 1 for p in batch[position].to_pylist()]
            added = []
            for i, value in enumerate(medians.values()):
                out = []
                for new, x in zip(first, batch[value].to_pylist()):
                    if new:
                        running[i] = RunningMedian()
                    out.append(running[i].add(x))
                added.append(pa.array(out, pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *medians])

    schema = T.StructType([*rows.schema, *[T.StructField(name, T.DoubleType()) for name in medians]])
    return rows.mapInArrow(run, schema)
