"""Ranked lexical search for many queries at once, by a tree over queries and a tree over documents.

A document's part for a term grows with the term's count and shrinks with the document's length;
a query's score of a document is the sum of its terms' weights times the document's parts. Every
node of the query tree holds the largest weight of each term below it, and every node of the document
tree the largest part. The product of the two nodes' vectors is a bound on all scores between them.
Where it doesn't reach the weakest k-th score among the node's queries, the pair of nodes is
left out as a whole; no such document can enter a list. What remains is scored exactly.

The first lists come from a bounded sample of the documents, so that later tasks start with scores to beat and
pass on few rows. Weights and parts are whole numbers, and sums stay below 2**53, where doubles are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import byte_set, terms, text_slices
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Queries are searched in runs of so many at most, and of so many characters; each run is one pass over the documents.
RUN_QUERIES, RUN_CHARACTERS = 256, 1 << 16
#: Documents whose scores set the first thresholds.
SAMPLE_DOCUMENTS = 1024
#: Numbers that a tree over documents holds at most: documents times terms.
TREE_CELLS = 1 << 22
LEAF_QUERIES, LEAF_DOCUMENTS = 8, 32
PART_SCALE = 1_000_000_000


def _count_known(known: pa.Array):
    """Count each document's terms, and those that the queries hold (``terms`` are places in ``known``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words, counts = terms(data, offsets, WORDS)
                places = pc.index_in(words, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                rows = np.repeat(np.arange(len(counts)), counts)[places >= 0]
                cells, repeats = np.unique(rows * len(known) + places[places >= 0], return_counts=True)
                stops = np.searchsorted(cells, np.arange(len(counts) + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(stops), pa.array((cells % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(stops), pa.array(repeats.astype(np.int64)))], ["doc_id", "n", "terms", "counts"])

    return run


class Tree:
    """A binary tree over the rows of a matrix: each node holds the largest value of each column below it."""

    def __init__(self, rows: np.ndarray, leaf: int):
        self.levels = [rows]
        size = leaf
        while True:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), size), axis=0))
            size = 2
            if len(self.levels[-1]) == 1:
                break
        self.leaf = leaf

    def children(self, level: int, node: int) -> range:
        """The nodes, or at level 1 the rows, right below a node."""
        size = self.leaf if level == 1 else 2
        return range(node * size, min(len(self.levels[level - 1]), (node + 1) * size))


class Best:
    """Each query's best documents so far: highest score first, equal ones by document id."""

    def __init__(self, queries: int, k: int, floors: np.ndarray):
        self.k = k
        self.floors = floors.copy()  # only scores of at least this can still enter a list
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.floors[query]
        if not enough.any():
            return
        scores, ids = np.concatenate([self.scores[query], scores[enough]]), np.concatenate([self.ids[query], ids[enough]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.floors[query] = max(self.floors[query], scores[order[-1]])


def search_trees(queries: Tree, documents: Tree, ids: np.ndarray, best: Best) -> int:
    """Score all pairs that can enter a list, the most promising nodes first. Returns how many pairs were scored."""
    scored, open_pairs = 0, [(len(queries.levels) - 1, 0, len(documents.levels) - 1, 0)]
    while open_pairs:
        q_level, q, d_level, d = open_pairs.pop()
        own = slice(q * queries.leaf << (q_level - 1), (q + 1) * queries.leaf << (q_level - 1))
        if queries.levels[q_level][q] @ documents.levels[d_level][d] < best.floors[own].min():
            continue
        if q_level > 1 and q_level >= d_level:
            open_pairs += [(q_level - 1, x, d_level, d) for x in queries.children(q_level, q)]
        elif d_level > 1:
            below = documents.children(d_level, d)
            bounds = documents.levels[d_level - 1][below.start:below.stop] @ queries.levels[q_level][q]
            open_pairs += [(q_level, q, d_level - 1, below[i]) for i in np.argsort(bounds, kind="stable")]
        else:
            asked, found = queries.children(1, q), documents.children(1, d)
            scores = queries.levels[0][asked.start:asked.stop] @ documents.levels[0][found.start:found.stop].T
            scored += scores.size
            for i, query in enumerate(asked):
                best.add(query, scores[i].astype(np.int64), ids[found.start:found.stop])
    return scored


def _best_documents(weights: np.ndarray, n_documents: int, n_terms: int, k: int, floors: np.ndarray):
    """Each task's best documents of every query that can still enter its list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = Tree(weights, LEAF_QUERIES), Best(len(weights), k, floors)
        step = max(LEAF_DOCUMENTS, TREE_CELLS // weights.shape[1])
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                sizes = pc.list_value_length(part.column("terms")).to_numpy()
                rows, places = np.repeat(np.arange(part.num_rows), sizes), part.column("terms").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy()
                length = 50 + np.array([50 * n * n_documents // n_terms for n in part.column("n").to_pylist()], np.int64)
                values = PART_SCALE * counts // (1000 * counts + 20 * length[rows])
                # Documents that share their weightiest term lie together, so that nodes hold alike ones.
                worth = values * weights.max(axis=0)[places]
                top = np.lexsort((-worth, rows))
                heads = np.full(part.num_rows, -1)
                first = np.flatnonzero(np.diff(rows[top], prepend=-1))
                heads[rows[top[first]]] = places[top[first]]
                order = np.lexsort((length, heads))
                place = np.argsort(order)
                matrix = np.zeros((part.num_rows, weights.shape[1]))
                matrix[place[rows], places] = values
                search_trees(queries, Tree(matrix, LEAF_DOCUMENTS), part.column("doc_id").to_numpy()[order], best)
        sizes = [len(x) for x in best.ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            ["query", "doc_id", "score"])

    return run


def _search_run(counted: DataFrame, rows: np.ndarray, places: np.ndarray, n_queries: int, n_known: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query as (query, doc_id, score, rank); query ``rows[i]`` holds the term ``places[i]``."""
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_known)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.zeros((n_queries, n_known))
    weights[rows, places] = np.floor(1000 * np.log((2.0 * n_documents + 2) / (2 * holding + 1)))[places]

    matching = counted.where("size(terms) > 0")
    schema = "query long, doc_id long, score long"
    floors = np.ones(n_queries, np.int64)
    sample = matching.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    first = sample.mapInArrow(_best_documents(weights, n_documents, n_terms, k, floors), schema)
    for query, scores in first.groupBy("query").agg(F.sort_array(F.collect_list("score"), False)).collect():
        if len(scores) >= k:
            floors[query] = scores[k - 1]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = matching.mapInArrow(_best_documents(weights, n_documents, n_terms, k, floors), schema)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _runs(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in runs of bounded size; a longer text is a run of its own."""
    run, size = [], 0
    for row in queries.where("text IS NOT NULL").distinct().orderBy(*queries.columns).toLocalIterator():
        if run and (len(run) == RUN_QUERIES or size + len(row.text) > RUN_CHARACTERS):
            yield run
            run, size = [], 0
        run.append(row)
        size += len(row.text)
    if run:
        yield run


def lexical_search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """Rank the ``k`` documents that match each query best.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``queries`` needs ``item_id`` and ``text``; other columns play no part.
    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Returns ``item_id, rank, doc_id, score``,
    scores above 0 only, equal ones by ascending doc_id. Documents without text or terms, and queries without them, give no rows.
    Documents without an id can't be named and are left out. Repeated documents are ranked each; repeated queries are
    answered once, and those that share an id but not a text each have a list. One query may hold up to 300,000 different terms.
    """
    named = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    asked = queries.select("item_id", "text")
    out = documents.sparkSession.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for run in _runs(asked):
        words, counts = [], []
        for _, data, offsets in text_slices(pa.array([row.text for row in run], pa.large_string())):
            for found, into in zip(terms(data, offsets, WORDS), (words, counts), strict=True):
                into.append(found)
        words, counts = pa.chunked_array(words), np.concatenate(counts)
        known = words.unique()
        if not len(known):
            continue
        counted = materialize(named.mapInArrow(_count_known(known), "doc_id long, n long, terms array<int>, counts array<long>"), "search-counts")
        places = pc.index_in(words, value_set=known).to_numpy()
        found = _search_run(counted, np.repeat(np.arange(len(run)), counts), places, len(run), len(known), k)
        names = documents.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(run)], f"query long, {out.schema['item_id'].simpleString().replace(':', ' ', 1)}")
        out = out.unionByName(materialize(found.join(F.broadcast(names), "query").select(*out.columns), "search-results"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find copied passages."""
    return lexical_search(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
