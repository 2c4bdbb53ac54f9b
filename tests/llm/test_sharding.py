from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.sharding import hypergeometric, matrix_row, permute, sharded_documents, shuffle_into_shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000])
def test_permutations_are_complete(n):
    images = [tuple(permute(np.arange(n), n, key)) for key in range(20)]
    assert all(sorted(x) == list(range(n)) for x in images)
    assert n < 5 or len(set(images)) > 10


def test_matrix_keeps_row_and_column_sums():
    counts, sizes = np.array([7, 0, 100, 13, 1, 55]), np.array([44, 44, 44, 44])
    rows = [matrix_row(np.cumsum(counts), sizes, i, 3) for i in range(len(counts))]
    matrix = np.array([own for own, _ in rows])
    assert matrix.sum(1).tolist() == counts.tolist() and matrix.sum(0).tolist() == sizes.tolist()
    assert [before.tolist() for _, before in rows] == [matrix[:i].sum(0).tolist() for i in range(len(counts))]


def test_draws_beyond_the_generator_follow_the_same_law(monkeypatch):
    rng = np.random.default_rng(1)
    plain = np.array([hypergeometric(rng, 400, 600, 300) for _ in range(4000)])
    monkeypatch.setattr("ledgerline.llm.sharding._NUMPY_LIMIT", 0)
    other = np.array([hypergeometric(rng, 400, 600, 300) for _ in range(4000)])
    assert abs(plain.mean() - other.mean()) < 0.6 and abs(plain.std() - other.std()) < 0.4
    assert hypergeometric(rng, 5 * 10**10, 5 * 10**10, 10**10) == pytest.approx(5 * 10**9, rel=1e-4)
    assert hypergeometric(rng, 3, 0, 2) == 2 and hypergeometric(rng, 0, 3, 2) == 0


def test_shards_are_even_gapless_and_uniform(spark):
    df = spark.range(20_011).selectExpr("id", "IF(id % 3 = 0, NULL, 'same') AS slot").repartition(7)
    rows = shuffle_into_shards(df, 5).collect()
    assert len({r.id for r in rows}) == len(rows) == 20_011
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert sorted(map(len, slots.values())) == [4002] * 4 + [4003]
    # Neighbours of the input are as far apart as chance puts them, in shard and slot.
    shard, slot = np.zeros(20_011, int), np.zeros(20_011, int)
    for r in rows:
        shard[r.id], slot[r.id] = r.shard, r.slot
    assert abs((shard[1:] == shard[:-1]).mean() - 0.2) < 0.02
    assert abs(np.corrcoef(slot[1:], slot[:-1])[0, 1]) < 0.03
    blocks = Counter(zip(shard.tolist(), (np.arange(20_011) // 2002).tolist(), strict=True))
    assert max(blocks.values()) < 520 and min(blocks.values()) > 290


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "doc_id long")
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(df).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shuffle_into_shards(df.limit(0)).count() == 0


def test_given_documents(spark, sf001):
    rows = sharded_documents(spark, sf001).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    assert sorted(Counter(r.shard for r in rows).values()) == [62] * 8 + [63] * 8
