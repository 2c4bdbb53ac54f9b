"""All addresses and numbers in these tests are made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.boosting import BoostedTrees, fit_by_kind
from ledgerline.llm.personal_data import KINDS, add_personal_data, document_personal_data, find_spans, fit_detector, strict_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checked(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_plain_patterns(text):
    found = [(m.start(), KINDS.index(k), k, m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if checked(k, m.group())]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("0123456789012345678901.@+-() ab_é\n"), max_size=60))
def test_strict_spans_equal_plain_patterns(text):
    assert strict_spans(text) == by_plain_patterns(text)


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = by_plain_patterns(texts[r.doc_id])
        written = [f"{kind}:{start}:{end}" for start, kind, end in expected]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in expected) for kind in KINDS]
        assert r.base_sha256 == sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(",")) | ({""} if not written else set())


@pytest.fixture(scope="module")
def detector(spark):
    dice = random.Random(5)
    words = "we met near the old bridge and talked about boats until it was dark".split()
    shapes = [lambda: f"{dice.choice(words)}{dice.randrange(99)}@mail{dice.randrange(9)}.example.com", lambda: ".".join(str(dice.randrange(256)) for _ in range(4)),
              lambda: f"+1 ({dice.randrange(200, 999)}) 555-{dice.randrange(10000):04}", lambda: card(dice)]
    texts = [" ".join([*dice.sample(words, 6), dice.choice(shapes)(), *dice.sample(words, 6)]) for _ in range(3000)]
    return fit_detector(spark.createDataFrame([(t,) for t in texts], "text string"))


def card(dice):
    while True:
        number = f"4{dice.randrange(10 ** 15):015}"
        if checked("card", number):
            return number


def test_unusual_spelling_is_found(detector):
    dice = random.Random(6)
    number = card(dice)
    cases = {"please write to anna (at) example (dot) org soon": "anna (at) example (dot) org", "the host 10[.]20[.]30[.]40 is down": "10[.]20[.]30[.]40",
             f"we took {'.'.join(number[i:i + 4] for i in range(0, 16, 4))} for it": ".".join(number[i:i + 4] for i in range(0, 16, 4)),
             f"there were 12 {number} on it": number, "you can reach us at (614) 555-8001 today": "(614) 555-8001"}
    for text, span in cases.items():
        strict, further = find_spans([text], detector)[0]
        assert [text[s.start:s.end] for s in [*strict, *further]] == [span], text


def test_harmless_numbers_are_left_alone(detector):
    texts = ["on 2024-01-15 we sold 1.250.000 pieces", "version 2.14.3 of 12.05.2021", "he came at noon. Then he left", "order 4512345678901235 was late", "pages 1990-2005 and 10/12/1999"]
    assert [(a, b) for a, b in find_spans(texts, detector)] == [([], [])] * len(texts)


def test_odd_rows(spark, detector):
    long = "call +1 (614) 555-8001 or " * 20_000 + "1" * 300_000 + "." * 100_000 + "a" * 300_000 + "@"
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "y"), (None, "a@b.co", None), (3, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, strict_spans string")
    found = sorted(add_personal_data(docs, detector).collect(), key=lambda r: (r.doc_id or 0))
    assert [len(r.strict_spans) for r in found] == [1, 0, 0, 0, 20_000]
    assert found[0].strict_spans[0].asDict() == {"kind": "email", "start": 0, "end": 6}
    empty = fit_detector(docs.limit(0))
    assert not empty.trees and add_personal_data(docs.limit(0), empty).count() == 0
    assert [len(r.further_spans) for r in add_personal_data(docs.where("doc_id < 3"), empty).collect()] == [0, 0, 0]


def test_boosted_trees_learn_what_no_line_separates():
    x = np.random.default_rng(1).normal(size=(4000, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    trees = BoostedTrees().fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_trees_of_a_table_equal_those_of_its_array(spark):
    x = np.random.default_rng(2).integers(0, 60, (900, 3)).astype(float)
    y = (x[:, 0] > x[:, 1]).astype(int)
    rows = [("ab"[i % 2], int(y[i]), x[i].tolist()) for i in range(900)]
    found = fit_by_kind(spark.createDataFrame(rows, "kind string, label int, features array<double>").repartition(5))
    for i, kind in enumerate("ab"):
        assert (found[kind].score(x) == BoostedTrees().fit(x[i::2], y[i::2]).score(x)).all()


def test_few_addresses_among_very_many_numbers_are_learned(spark):
    dice = random.Random(7)
    numbers = ["".join(f"{dice.randrange(10 ** dice.randrange(1, 6))}{dice.choice(' -./')}" for _ in range(200)) for _ in range(300)]
    addresses = [f"write to {'a' * (1 + i % 40)}@{'b' * (1 + i // 40)}.example.com" for i in range(160)]
    detector = fit_detector(spark.createDataFrame([(t,) for t in numbers + addresses], "text string"))
    assert "email" in detector.trees
