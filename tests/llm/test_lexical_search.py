import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import lexical_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def brute_force(documents, queries, k=50):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    total, held = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) for t in set(words(text))}
        scores = []
        for doc_id, c, n in counts:
            m = 100 - 50 + 50 * n * len(counts) // total
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            scores.append((-score, doc_id))
        out += [(item, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out)


def found(documents, queries, **kwargs):
    return sorted(tuple(r) for r in search.lexical_search(documents, queries, **kwargs).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_brute_force(spark, request, folder, monkeypatch):
    monkeypatch.setattr(search, "RUN_QUERIES", 30)
    docs, items = (spark.read.parquet(f"{request.getfixturevalue(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(docs, items) == expected


def test_odd_rows(spark):
    documents = [(1, "the cat", "x"), (2, None, "x"), (3, "", "x"), (4, "The CAT sat", "x"), (5, "!!", "x"), (7, "the cat", "x"), (6, "the cat", "x"),
                 (8, "É 12 " * 30_000, "x"), (9, "é a b c d", "x")]
    queries = [("a", "cat cat sat", 1), ("b", None, 1), ("c", "?", 1), ("d", "12 É unknown", 1), ("e", " ".join(f"w{i}" for i in range(20_000)) + " cat", 1)]
    docs = spark.createDataFrame([*documents, (None, "cat cat", "x")], "doc_id long, text string, score string")
    items = spark.createDataFrame([*queries, queries[0]], "item_id string, text string, rank int")
    for k in (1, 2, 50):
        assert found(docs, items, k=k) == brute_force([d[:2] for d in documents], [q[:2] for q in queries], k)
    assert found(docs.limit(0), items) == found(docs, items.limit(0)) == []


def test_whole_nodes_are_left_out_and_no_match_is_lost():
    random = np.random.default_rng(3)
    topic = np.repeat(np.arange(40), 50)  # made-up documents, each about one of 40 topics of 5 terms
    documents = np.zeros((2000, 200))
    for i, t in enumerate(topic):
        documents[i, 5 * t:5 * t + 5] = random.integers(1, 1000, 5)
    queries = np.zeros((40, 200))
    for t in range(40):
        queries[t, 5 * t:5 * t + 5] = random.integers(1, 9, 5)
    best = search.Best(40, 3, np.ones(40, np.int64))
    scored = search.search_trees(search.Tree(queries, 2), search.Tree(documents, 8), np.arange(2000), best)
    assert scored < 0.2 * documents.shape[0] * queries.shape[0]
    scores = (queries @ documents.T).astype(int)
    for t in range(40):
        assert best.ids[t].tolist() == np.lexsort((np.arange(2000), -scores[t]))[:3].tolist()
