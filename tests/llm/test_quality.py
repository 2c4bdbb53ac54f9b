import zlib

import numpy as np
import pyarrow as pa

from ledgerline.llm.quality import add_quality, feature_bag, feature_groups, fit_quality, score_texts, scored_documents, train_weights


def test_features_follow_their_texts():
    texts = ["a b b", "", "Zwölf ab", "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    alone = []
    for text in texts:
        own = np.frombuffer(text.encode(), np.uint8)
        alone.append(sorted(int(r) for rows, _ in feature_groups(own, np.array([0, len(own)])) for r in rows))
    together = [[] for _ in texts]
    for rows, counts in feature_groups(data, offsets):
        assert len(rows) == counts.sum()
        for i, part in enumerate(np.split(rows, np.cumsum(counts)[:-1])):
            together[i] += part.tolist()
    assert [sorted(x) for x in together] == alone


def test_scores_are_the_softmax_of_the_mean_vector():
    texts = ["good plain words here", "bad bad bad", "Zwölf ab"]
    weights = np.random.default_rng(2).normal(size=1 << 17)
    for text, score in zip(texts, score_texts(pa.array(texts), weights), strict=True):
        data = text.encode()
        rows = [0]
        for rows_of_kind, _ in feature_groups(np.frombuffer(data, np.uint8), np.array([0, len(data)])):
            rows += rows_of_kind.tolist()
        odds = np.exp([0, sum(weights[r] for r in rows) / len(rows)])
        assert abs(score - odds[1] / odds.sum()) < 1e-12
        found, shares = feature_bag(text)
        assert found.tolist() == sorted(set(rows)) and np.allclose(shares, [rows.count(r) / len(rows) for r in found])


def test_bag_of_a_long_text_has_a_bound():
    found, shares = feature_bag(" ".join(str(i) for i in range(30_000)))
    assert len(found) == 4096 and abs(shares.sum() - 1) < 1e-4


def test_one_label_teaches_nothing():
    weights = train_weights([feature_bag("a"), feature_bag("b")], np.array([1, 1]))
    assert score_texts(pa.array(["a", None, ""]), weights).tolist() == [0.5] * 3


def test_held_out_documents_are_told_apart(spark, tiny):
    tables = tiny.replace("sf0.001", "sf0.1")
    found = {r.doc_id: r for r in scored_documents(spark, tables).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    assert np.mean([found[i].predicted == labels[i] for i in held]) > 0.98
    assert np.mean([found[i].predicted for i in held if labels[i]]) > 0.99


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "w " * 300_000, "y"), (2, "good text", "z")],
                               "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    rows = add_quality(df, fit_quality(df, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.quality_score <= 1 for r in rows)
    assert add_quality(df.limit(0), fit_quality(df.limit(0), labels)).count() == 0
