"""Near words and their forms against a comparison of every two words."""

import string
from collections import Counter

import numpy as np

from returnwise.llm.variants import near_words, spelling_forms, spelling_variants

RNG = np.random.default_rng(8)
LETTERS = list("abcé")


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> dict[str, int]:
    """Random words, neighbours of some, words of the same letters in another order, and one very long word."""
    words = {"".join(RNG.choice(LETTERS, RNG.integers(7, 11))) for _ in range(250)} | {"a" * 300, "a" * 301, "abcabcabc", "bcabcabca"}
    for word in sorted(words)[:80]:
        i = int(RNG.integers(0, len(word)))
        words |= {word[:i] + word[i + 1:] + "b", word[:i] + "é" + word[i:], word[:i] + "a" + word[i + 1:]}
    return {w: int(10 ** RNG.uniform(0.4, 5)) for w in sorted(words) if len(w) >= 7}


def test_forms_equal_a_comparison_of_all_words(spark):
    n = made_up_words()
    near = {a: {b for b in n if one_apart(a, b)} for a in n}
    table = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    pairs = [frozenset((r.a, r.b)) for r in near_words(table).collect()]
    assert len(pairs) == len(set(pairs)) > 100 and set(pairs) == {frozenset((a, b)) for a in n for b in near[a]}

    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    got = {r.word: tuple(r) for r in spelling_forms(table).collect()}
    assert any(form[w] and form[form[w]] for w in n)
    assert got == {w: (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_words_of_texts(spark):
    texts = [None, "", "Hospital hospital HOSPITAL," * 9, "hospitel hospitel", "École-normale école NORMALE", "x" * 8, "short words only"]
    docs = spark.createDataFrame([(t, 1, "ignored") for t in texts + texts[2:3]], "text string, n long, word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {"hospital": (None, "hospital", 54, 1, None), "hospitel": ("hospital", "hospital", 2, 1, 54), "normale": (None, "normale", 2, 0, None)}
    assert spelling_variants(docs.limit(0)).count() == 0


def test_only_capitals_of_ascii_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCOLESÀ " * 2 + string.ascii_uppercase + " " + string.ascii_lowercase,)], "text string")
    assert Counter(r.word for r in spelling_variants(docs).collect()) == Counter(["ÉcolesÀ", string.ascii_lowercase])
