import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, least=30, top=50):
    counts, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        counts[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, groups in counts.items():
        terms = [t for t, n in docs[lang].items() if n >= least]

        def rates(count):
            size = sum(count[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (size + 5 * len(terms)) for t in terms}

        whole = rates(sum(groups.values(), Counter()))
        p = {g: rates(count) for g, count in groups.items()}
        for g, count in groups.items():
            pairs = [(-sum(abs(p[g][t] - p[h][t]) for t in terms), h.encode(), h) for h in groups if h != g]
            typical = [(whole[t] - p[g][t], t.encode(), t) for t in terms if count[t] and p[g][t] > whole[t]]
            out |= {(lang, g, "pair", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(pairs))}
            out |= {(lang, g, "term", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(typical)[:top])}
    return out


def found(df, **kwargs):
    rows = [tuple(r) for r in source_divergence(df, **kwargs).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_brute_force(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    assert found(docs) == brute_force([(r.text, r.lang, r.source) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [("The cat, the CAT", "en", "a", 1), ("the dogÉ", "en", "b", 2), (None, "en", "c", 3), ("the dog", None, None, 4), ("", None, "x", 5),
            ("12 34", "de", "y", 6), ("the " * 50_000, "en", "a", 7), ("the cat", "en", "b", 8), ("the cat", "en", "b", 8)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    for least in (1, 2, 3, 99):
        assert found(docs, least_documents=least, top_terms=2) == brute_force([r[:3] for r in rows], least, 2)
    assert found(docs.limit(0)) == set()


def test_many_levels_in_several_blocks(spark, monkeypatch):
    """Made-up sources that use each of 300 terms a different number of times."""
    monkeypatch.setattr("ledgerline.llm.divergence.BLOCK_CELLS", 200)
    terms = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)]
    rows = [(" ".join(f"{t} " * ((i * k + k) % 97) for i, t in enumerate(terms)), "en", f"s{k}") for k in range(1, 8)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert found(docs, least_documents=1) == brute_force(rows, 1)
