import random

import pytest

from ledgerline.operators.near_text import nearest_texts
from tests.test_country_rules import lines


def fold(text):
    return "".join(c.upper() if "a" <= c <= "z" else c for c in text)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abAB9é😀") for _ in range(n))

    def changed(text):
        for place in rng.sample(range(len(text) - 2), 2):
            text = text[:place] + rng.choice(["", "Z", text[place] + "Z"]) + text[place + 1:]
        return text

    long = [word(40) for _ in range(15)]
    asked = [("g", w) for w in ["", "a", "ß", *(word(rng.randrange(3, 9)) for _ in range(120)), *long]] + [("h", "abab"), (None, "abab"), ("g", None)]
    known = [("g", w) for w in ["", "Ab", *(word(rng.randrange(3, 9)) for _ in range(120)), *(changed(t) for t in long * 6)]] + [(None, "abab"), ("h", None)]
    want = {}
    for group, text in {a for a in asked if None not in a}:
        near = [(edits(fold(text), fold(k)), k) for g, k in known if g == group and k is not None]
        if near and min(near)[0] <= 2:
            want[group, text] = min(near)
    found = nearest_texts(spark.createDataFrame(asked * 2, "g string, t string"), spark.createDataFrame(known * 2, "g string, t string"), ["g"], "t").collect()
    assert {(r.g, r.t): (r.distance, r.suggested) for r in found} == want and len(found) == len(want)
    assert any(len(t) == 40 and d == 2 for (_, t), (d, _) in want.items())
