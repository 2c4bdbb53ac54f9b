import math

import numpy as np

from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import PROBED_SHARE, SAMPLE_VECTORS, balanced_parts, embedding_neighbours, fit_router, nearest_neighbours, neighbour_graph


def brute_force(rows, asks, k=5):
    """All cosines of usable rows in double precision."""
    usable = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            usable[vec_id] = np.array(vector, np.float64)
    ids = np.array(sorted(usable))
    matrix = np.stack([usable[i] for i in ids])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    out = {}
    for i in ids[[asks(x) for x in ids]]:
        scores = matrix @ matrix[np.searchsorted(ids, i)]
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def results(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_cuts_are_balanced_and_follow_clusters():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 16)) * 4
    which = np.repeat(np.arange(4), 64)
    points = centres[which] + rng.standard_normal((256, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    parts = balanced_parts(neighbour_graph(points), 256, 4)
    assert np.bincount(parts).tolist() == [64] * 4
    assert all(np.bincount(parts[which == c]).max() > 60 for c in range(4))
    many = np.repeat(points, 20, axis=0) + rng.standard_normal((5120, 16)) * 0.01
    router = fit_router(many, 4000)
    assert router.weights.shape[1] == 4 and router.probes <= 2


def test_probed_parts_hold_the_neighbours_of_vectors_outside_the_sample():
    vectors = np.random.default_rng(5).standard_normal((40_000, 768)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    router = fit_router(vectors[:2 * SAMPLE_VECTORS].astype(np.float64), 1_000_000)
    others = vectors[2 * SAMPLE_VECTORS:]
    scores = others[:1000] @ others.T
    scores[np.arange(1000), np.arange(1000)] = -2
    nearest = np.argpartition(-scores, 5, axis=1)[:, :5]
    probed, home = router.most_probable(others[:1000], router.probes), router.most_probable(others, 1)[:, 0]
    assert (home[nearest][:, :, None] == probed[:, None, :]).any(2).mean() >= PROBED_SHARE


def test_recall_on_given_embeddings(spark, tiny):
    tables = tiny.replace("sf0.001", "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    expected, found = brute_force(rows, lambda i: i % 50 == 0), results(embedding_neighbours(spark, tables))
    assert found.keys() == expected.keys() and all(len(x) == 5 for x in found.values())
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in found[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    scores = {(q, i): s for q, own in expected.items() for i, s in own}
    assert all(abs(scores[q, i] - s) < 1e-12 for q, own in found.items() for i, s in own if (q, i) in scores)


def test_many_queries_of_one_part_are_searched_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    indexed = spark.range(1000).selectExpr("cast(id as string) AS key", "cast(id % 2 as int) AS part")
    asked = spark.range(2000).selectExpr("cast(id as string) AS key", "0 AS part")
    groups = {}
    for r in neighbours.in_blocks(indexed, asked, 2).collect():
        groups.setdefault((r.part, r.block, r.ask_block), ([], []))[r.asks].append(r.key)
    assert max(len(rows) for group in groups.values() for rows in group) < 200
    met = [(one, ask) for known, asks in groups.values() for one in known for ask in asks]
    assert len(met) == len(set(met)) == 500 * 2000

    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).standard_normal((600, 8)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected, found = brute_force(rows, lambda i: True), results(nearest_neighbours(df, "true"))
    assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for i, _ in own] for q, own in expected.items()}


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 0.0]), (7, [1.0, 2.0, 3.0]),
            (8, [-1.0, 0.0]), (9, [0.0, 1.0]), (10, [0.0, 5.0]), (10, [0.0, 5.0]), (50, [3.0, 3.0])] + [(i, [2.0, 0.0]) for i in range(100, 140)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, rank int, key string")
    expected = brute_force([r for r in rows if r[0] != 7], lambda i: i % 50 == 0)
    found = results(nearest_neighbours(df, "vec_id % 50 = 0"))
    assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for i, _ in own] for q, own in expected.items()}
    assert nearest_neighbours(df.limit(0), "vec_id % 50 = 0").count() == 0
    assert nearest_neighbours(df.where("vec_id = 0"), "vec_id % 50 = 0").count() == 0
