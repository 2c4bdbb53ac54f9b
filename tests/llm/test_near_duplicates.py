import re

import numpy as np
import pytest

from ledgerline.llm.near_duplicates import document_groups, near_duplicate_groups

SCHEMA = "doc_id long, text string, n_shingles string, node int"


def shingles(text, size):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    """Smallest reachable id per row, by comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                label[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), lowest[root(i)]) for i, (doc_id, _) in enumerate(rows))


def groups_of(spark, rows, **options):
    df = spark.createDataFrame([(i, t, "other", 3) for i, t in rows], SCHEMA)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(df, **options).collect())


def made_up_rows():
    """Families of edited copies around the threshold, with a passage that all share."""
    rng = np.random.default_rng(5)
    shared = [f"common{i}" for i in range(20)]
    rows = []
    for family in range(12):
        base = [f"w{x}" for x in rng.integers(0, 5000, 120)]
        for _ in range(12):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 9)):
                words[at] = f"new{rng.integers(0, 10**6)}"
            rows.append((int(rng.integers(0, 10**6)), " ".join(words + shared)))
    return rows


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_comparison_of_all_pairs(spark, size):
    rows = made_up_rows()
    assert groups_of(spark, rows, shingle_words=size) == brute_force(rows, size, 80)


def test_odd_rows(spark):
    long_text = " ".join(f"word{i % 5000}x{i % 7}" for i in range(200_000))
    rows = [(9, None), (8, ""), (7, " \t\n"), (6, "one two"), (5, "ONE  two\n"), (4, "one"), (3, long_text),
            (2, long_text + " end"), (2, long_text + " end"), (1, "Ärger ärger Ω"), (0, "ärger ärger ω")]
    assert groups_of(spark, rows) == brute_force(rows, 5, 80)


def test_single_long_words_are_told_apart(spark):
    """Two texts of one long word each, made so that every polynomial hash with an odd base modulo 2**64 gives both the same."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    rows = [(1, one), (2, one.translate({97: 98, 98: 97})), (3, one)]
    assert groups_of(spark, rows) == [(1, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_empty_table_and_missing_ids(spark):
    assert groups_of(spark, []) == []
    df = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(df).collect()] == [None] * 3


def test_blocks_of_large_groups_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.near_duplicates.BUCKET_BLOCK", 5)
    monkeypatch.setattr("ledgerline.llm.near_duplicates.CLUSTER_BLOCK_SHINGLES", 400)
    rows = made_up_rows()
    assert groups_of(spark, rows, shingle_words=4) == brute_force(rows, 4, 80)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_documents(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in document_groups(spark, tables).collect())
    assert found == brute_force(docs, 4, 80)
