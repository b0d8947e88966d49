"""Identifiers of known form against plain regular expressions, and others that their surroundings give away."""

import hashlib
import re

import numpy as np
import pytest

from returnwise.llm.personal import find_personal_data, personal_data_report

RNG = np.random.default_rng(12)
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            found.append((kind, m.start(), m.end()))
    return found


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up identifiers, right and wrong ones, alone and run together, and random strings of their characters."""
    card = "4111 1111-1111 1111"
    out = [None, "", "no data", "a@b.c_d@e.f.g", "x@y.com@z.org a@b", "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.1", card + " 4111111111111112", card + card,
           "𝒳 é +49 (30) 1234-5678. +1 2", "+1 (017) 555-7713 +1 (017) 555-7713", "z" * 30_000 + "@" + "1" * 30_000, "9" * 40 + ".1.1.1"]
    return out + ["".join(RNG.choice(list("ab12.@+- 0()é"), RNG.integers(1, 80))) for _ in range(400)]


def test_known_forms_equal_plain_expressions(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    rows = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        said = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert rows[i].base_sha256 == hashlib.sha256(said.encode()).hexdigest(), text
        assert tuple(rows[i])[1:5] == tuple(sum(k == kind for k, _, _ in want) for kind in PLAIN)
        assert set(said.split(",")) - {""} <= set(rows[i].spans.split(","))


def test_surroundings_give_identifiers_away(spark):
    """Made-up phone numbers: after "call me at" nearly all are complete, after "order number" none is."""
    texts = [f"Please call me at +44 20 7946 {i:04} today" for i in range(400)] + ["Please call me at 020 7946 0999 today", "our order number 020 7946 0998 today"]
    texts += [f"the order number {i}55512345 today" for i in range(10)]
    # A value learnt in one place makes a second pattern good, which finds values that no seed stands near.
    texts += [f"Please call me at 030 5550 {i:04} or so" for i in range(30)] + [f"ring us on 030 5550 {i:04} please" for i in range(30)]
    texts += ["ring us on 0171 555 2368 please"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.seed) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[400] == [("phone", "020 7946 0999", False)] and got[len(texts) - 1] == [("phone", "0171 555 2368", False)]
    assert all(not got[i] for i in range(401, 412))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.com"), (1, "a@b.com"), (None, "1.1.1.1"), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.spans)) for r in find_personal_data(docs).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert find_personal_data(docs.limit(0)).count() == 0
