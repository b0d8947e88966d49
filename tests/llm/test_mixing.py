"""The source mix against targets that the test works out on its own."""

from collections import defaultdict

import numpy as np
import pytest

from returnwise.llm import mixing

RNG = np.random.default_rng(21)


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if share[s] >= 2 * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]


@pytest.mark.parametrize("block_rows", [20_000, 400])
def test_every_source_comes_within_a_small_document_of_its_target(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    names = ["a", "b", "c", "d", None, "é"]
    rows = [(i, names[min(5, int(RNG.exponential(1.2)))], int(10 ** RNG.uniform(1, 3.7)), i * 7919, "x", 1.0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, place long, ratio string, target double")
    got = mixing.mix(docs).collect()
    assert len(got) == 3000 and {r.copies for r in got} <= {0, 1, 2} and {r.ratio for r in got} == {"x"}
    sizes, taken, smallest = defaultdict(int), defaultdict(int), defaultdict(lambda: 10**9)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        smallest[r.source] = min(smallest[r.source], r["size"])
    for source, target in plain_targets(sizes).items():
        assert all(abs(r.target - target) < 1e-6 * target for r in got if r.source == source)
        assert abs(taken[source] - target) <= max(3 * smallest[source], 0.001 * target)


def test_few_large_documents(spark):
    rows = [(i, "one", size, i) for i, size in enumerate([5000, 3000, 40, 30, 20, 0])] + [(9, "two", 9000, 9)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, place long")).collect()
    taken = sum(r["size"] * r.copies for r in got if r.source == "one")
    assert abs(taken - got[0].target) <= 3000
    assert mixing.mix(spark.createDataFrame([], "source string, size long, place long")).count() == 0
