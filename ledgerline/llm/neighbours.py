"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors gives a neighbour graph. The graph is cut into equal
halves again and again, each time where few neighbours are torn apart, and a small
classifier learns which part a vector belongs to. All vectors are then indexed under their most
probable part. A query looks into its several most probable parts, and what it finds there is
ranked by exact cosine. How many parts are enough is measured on as many other vectors, which the
classifier has not seen: few where vectors lie in clusters, most of them where vectors hardly have any structure.

Equal vectors are one entry of the index with their smallest ids, so masses of copies cost
nothing. Large parts are cut into blocks, and so are the queries sent to a part; each pair of blocks is searched on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import sorted_groups
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

NEAREST = 5
SAMPLE_VECTORS = 8192
PART_VECTORS = 1000
MOST_PARTS = SAMPLE_VECTORS // 64
#: Share of the neighbours among unseen vectors that the probed parts must hold; it sets how many parts a query looks into.
PROBED_SHARE = 0.97
BLOCK_VECTORS = 4096
GRAPH_NEIGHBOURS = 10

USABLE = ("size({0}) > 0 AND forall({0}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
          "AND exists({0}, x -> x != 0)")


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Edges (one row each) from every unit vector to its nearest others."""
    found = []
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    for start in range(0, len(vectors), 128):  # a block's scores are 8 MB for the largest sample
        scores = vectors[start:start + 128] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -2
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())
    return np.stack([np.repeat(np.arange(len(vectors)), k), np.concatenate(found).ravel()], axis=1)


def balanced_parts(edges: np.ndarray, n: int, parts: int, seed: int = 1) -> np.ndarray:
    """Cut a graph of ``n`` nodes into ``parts`` (a power of two) parts whose sizes differ by one at most per cut.

    Each cut orders the nodes by a slowly varying vector over the graph, found by repeated averaging over
    neighbours, and parts them in the middle.
    """
    rng = np.random.default_rng(seed)
    label = np.zeros(n, np.int64)
    for _ in range(parts.bit_length() - 1):
        inside = edges[label[edges[:, 0]] == label[edges[:, 1]]]
        left, right = np.concatenate([inside, inside[:, ::-1]]).T
        degree = np.bincount(left, minlength=n) + 1.0
        weight = np.bincount(label, degree)
        value = rng.standard_normal(n)
        for _ in range(100):
            value = (np.bincount(left, value[right], n) + value) / degree
            value -= (np.bincount(label, value * degree) / weight)[label]
            value /= np.sqrt(np.bincount(label, value * value) + 1e-300)[label]
        order = np.lexsort((value, label))
        first = np.searchsorted(label[order], np.arange(label.max() + 1))
        sizes = np.bincount(label)
        upper = np.zeros(n, np.int64)
        upper[order] = (np.arange(n) - first[label[order]]) >= (sizes[label[order]] + 1) // 2
        label = 2 * label + upper
    return label


class Router:
    """A softmax classifier from unit vectors to parts."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, parts: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights, self.probes = np.zeros((vectors.shape[1] + 1, parts)), 1
        if parts == 1:
            return
        inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
        first, second, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        for rate in np.linspace(0.1, 0.003, 30):
            order = rng.permutation(len(inputs))
            for batch in np.split(order, range(256, len(order), 256)):
                chances = self._softmax(inputs[batch] @ self.weights)
                chances[np.arange(len(batch)), labels[batch]] -= 1
                slope = inputs[batch].T @ chances / len(batch)
                step += 1
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
                self.weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        chances = np.exp(scores - scores.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)

    def most_probable(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Each vector's ``n`` most probable parts, most probable first."""
        scores = _unit(vectors) @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def fit_router(sample: np.ndarray, vectors: int) -> Router:
    """Learn parts for a table of so many distinct vectors from every other vector of a sample of them.

    The rest of the sample sets how many parts a query looks into. A classifier places the vectors
    it has learned from better than others, so these would make too few parts look enough.
    """
    unit = _unit(sample) if len(sample) else sample
    learned, unseen = unit[::2], unit[1::2]
    wanted = min(MOST_PARTS, max(1, vectors // PART_VECTORS), max(1, len(learned) // 64))
    parts = 1 << (wanted.bit_length() - 1)
    if parts == 1:
        return Router(learned, np.zeros(len(learned), np.int64), 1)
    router = Router(learned, balanced_parts(neighbour_graph(learned), len(learned), parts), parts)
    edges = neighbour_graph(unseen)
    ranked = router.most_probable(unseen, parts)
    place = np.argsort(ranked, axis=1)[edges[:, 0], ranked[edges[:, 1], 0]]
    router.probes = 1 + int(np.quantile(place, PROBED_SHARE, method="higher"))
    return router


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _route(router: Router, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.most_probable(_matrix(batch.column("vector")), n)
                found = batch.take(pa.array(np.repeat(np.arange(len(parts)), parts.shape[1])))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(parts.ravel().astype(np.int32))], [*found.schema.names, "part"])

    return run


def _block_counts(rows: DataFrame, parts: int) -> Column:
    """How many blocks of about ``BLOCK_VECTORS`` rows the part in column ``part`` is cut into."""
    found = {r.part: -(-r["count"] // BLOCK_VECTORS) for r in rows.groupBy("part").count().collect()}
    return F.element_at(F.array(*(F.lit(found.get(i, 1)).cast("long") for i in range(parts))), F.col("part") + 1)


def in_blocks(indexed: DataFrame, asked: DataFrame, parts: int) -> DataFrame:
    """Bring each query (``asks``) together with every indexed vector of its part once, in groups of bounded size.

    Both sides of a part are cut into blocks, and a group (part, block, ask_block) holds one block of each.
    """
    blocks, ask_blocks = _block_counts(indexed, parts), _block_counts(asked, parts)

    def own(n: Column) -> Column:
        return F.pmod(F.xxhash64("key"), n)

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    return (indexed.withColumn("block", own(blocks)).withColumn("ask_block", every(ask_blocks)).withColumn("asks", F.lit(False))
            .unionByName(asked.withColumn("block", every(blocks)).withColumn("ask_block", own(ask_blocks)).withColumn("asks", F.lit(True))))


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["part", "block", "ask_block"]):
            asks = np.array(group.column("asks").to_pylist())
            rows, asked = group.filter(pa.array(~asks)), group.filter(pa.array(asks))
            if not len(rows) or not len(asked):
                continue
            known, queries = _matrix(rows.column("vector")), _matrix(asked.column("vector"))
            ids, keys = rows.column("ids").to_pylist(), asked.column("key").to_pylist()
            lowest = np.array([own[0] for own in ids])
            sizes = np.linalg.norm(known, axis=1)
            out: tuple[list, list, list] = ([], [], [])
            for start in range(0, len(queries), 256):
                scores = queries[start:start + 256] @ known.T / sizes / np.linalg.norm(queries[start:start + 256], axis=1)[:, None]
                for i, own in enumerate(scores):
                    least = np.partition(own, len(own) - k)[len(own) - k] - 1e-12 if len(own) > k else -2
                    near = np.flatnonzero(own >= least)
                    exact = (known[near] * queries[start + i]).sum(1) / (sizes[near] * np.linalg.norm(queries[start + i]))
                    for j in np.lexsort((lowest[near], -exact))[:k]:
                        out[0].append(keys[start + i]), out[1].append(float(exact[j])), out[2].append(ids[near[j]])
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.float64()), pa.array(out[2], pa.list_(pa.int64()))],
                                             ["key", "score", "ids"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = NEAREST) -> DataFrame:
    """Find the ``k`` nearest other rows, by cosine, of every row for which the SQL condition ``queries`` on vec_id holds.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other columns play no part. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties in order of vec_id. Vectors that are null, empty, zero, or hold a null or a number that is not finite
    take no part, nor do those of another length than most, nor rows without vec_id. Repeated rows are one. An id with several vectors is
    found by the nearest of them, and asks once for each.

    The parts are learned from ``SAMPLE_VECTORS`` distinct vectors and tried on as many others, and there is one for each ``PART_VECTORS`` up to ``MOST_PARTS``; beyond
    that, parts grow and are searched in more blocks.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL AND " + USABLE.format("vector"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    key = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "vector")))
    usable = usable.where(F.size("vector") == (lengths.length if lengths else 0)).withColumn("key", key)
    order = Window.partitionBy("key").orderBy("vec_id")
    first = usable.dropDuplicates(["key", "vec_id"]).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    known = materialize(first.groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.any_value("vector").alias("vector")), "vectors")

    sample = known.orderBy(F.xxhash64("key"), "key").limit(2 * SAMPLE_VECTORS).select("vector").toArrow()
    router = fit_router(_matrix(sample.column("vector")) if len(sample) else np.zeros((0, 1)), known.count())
    schema = "key string, ids array<long>, vector array<double>, part int"
    indexed = materialize(known.mapInArrow(_route(router, 1), schema), "vector-parts")

    asking = usable.where(queries).select("vec_id", "key").distinct()
    asked = known.join(asking.select("key").distinct(), "key", "left_semi").mapInArrow(_route(router, router.probes), schema)
    groups = ["part", "block", "ask_block"]
    found = (in_blocks(indexed, asked, router.weights.shape[1]).repartition(*groups).sortWithinPartitions(*groups)
             .mapInArrow(_search(k + 1), "key string, score double, ids array<long>"))
    best = found.select("key", "score", F.explode("ids").alias("vec_id")).groupBy("key", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).drop("n")
    pairs = asking.withColumnRenamed("vec_id", "query_id").join(best, "key").where("query_id != vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all embeddings."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id % 50 = 0")
