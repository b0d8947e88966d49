"""Repeating stretches against a search that tries every period at every word."""

import numpy as np

from returnwise.llm.periodic import find_runs, repetition_report, without_repetitions

RNG = np.random.default_rng(5)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            shorter = any(s <= start and start + length <= s + m and q % r == 0 for s, m, r in found)
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    for _ in range(2000):
        words = RNG.integers(0, RNG.integers(1, 4), RNG.integers(0, 60))
        if len(words) > 3 and RNG.random() < 0.7:
            a, p = RNG.integers(0, len(words)), RNG.integers(1, 9)
            words = words[[i if i < a else min(len(words) - 1, a + (i - a) % p) for i in range(len(words))]]
        assert [tuple(r) for r in find_runs(words).tolist()] == plain_runs(words.tolist())


def test_one_word_fills_a_long_text():
    assert find_runs(np.zeros(200_000, int)).tolist() == [[0, 200_000, 1]]


def test_texts_of_all_kinds(spark):
    texts = [None, "", " \t\n", "one two", "a " * 6, "a " * 5, "A a " * 5, "x y z " * 4 + "end", "x y z " * 4 + "end", "é é " * 7]
    texts += [" ".join(RNG.choice(["a", "b"], 40)) for _ in range(20)]
    rows = [(i if i < 9 else None, t, 1, "kept apart") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, collapsed string").repartition(3)
    got = sorted((r.doc_id or 99, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in without_repetitions(docs).collect())
    want = []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words)
        gone = {k for s, m, q in runs for k in range(s + q, s + m)}
        want.append(((i if i < 9 else None) or 99, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)
    assert without_repetitions(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "b " * 7 + "x y " * 5 + "c c c"), (2, "none"), (3, "b " * 8 + "c " * 8)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert rows[1][1:6] == (2, 7, 10, 2, 5000)
    assert rows[2][1:6] == (0, None, None, None, None)
    assert rows[3][1:6] == (2, 0, 8, 1, 8000)
