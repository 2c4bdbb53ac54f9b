"""Document quality from learned subword embeddings.

Words, pairs of neighbouring words and runs of bytes are hashed to rows of an
embedding table. A document is the mean of its features' vectors, and a softmax layer
turns that into class probabilities. Table and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

The softmax of a mean is linear up to the last step, so for scoring each table row is
reduced to the one number that it adds to the log-odds. That number is all that executors need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbytes import mix, text_slices, word_hashes
from ledgerline.tables import table_path

BUCKET_BITS = 17
DIMENSIONS = 8
#: Labelled documents to learn from, and different features of each: of longer texts, a part chosen by hash.
TRAINING_DOCUMENTS, TRAINING_FEATURES = 5000, 4096
EPOCHS = 4
RATE = 0.5
ACCEPTED_SCORE = 0.3
BYTE_RUNS = (3, 5)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - BUCKET_BITS)
#: The feature of a word that repeats the one before it.
_REPEATED = 1
#: The feature that every document has.
_ALWAYS = 0


def feature_groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all features of some texts, kind by kind, each with the texts' counts of them."""
    words, counts = word_hashes(data, offsets)
    ends = np.cumsum(counts)
    yield (words * _FACTOR >> _SHIFT).astype(np.int64), counts
    if len(words):
        pairs = (mix(words[:-1]) + words[1:]) * _FACTOR >> _SHIFT
        pairs = np.append(np.where(words[:-1] == words[1:], _REPEATED, pairs.astype(np.int64)), 0)
        inside = np.ones(len(words), bool)
        inside[ends[counts > 0] - 1] = False
        yield pairs[inside], np.maximum(counts - 1, 0)
    lengths = np.diff(offsets)
    for size in BYTE_RUNS:
        if len(data) < size:
            continue
        codes = np.full(len(data) - size + 1, size, np.uint64)
        for j in range(size):
            codes |= data[j:len(data) - size + 1 + j].astype(np.uint64) << np.uint64(8 * (j + 1))
        left = np.repeat(offsets[1:], lengths)[:len(codes)] - np.arange(len(codes))
        yield (codes[left >= size] * _FACTOR >> _SHIFT).astype(np.int64), np.maximum(lengths - size + 1, 0)


def feature_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct features and their shares, up to ``TRAINING_FEATURES``."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    rows = np.concatenate([[_ALWAYS], *(found for found, _ in feature_groups(data, np.array([0, len(data)])))])
    found, times = np.unique(rows, return_counts=True)
    if len(found) > TRAINING_FEATURES:
        chosen = np.sort(np.argsort(mix(found.astype(np.uint64) + np.uint64(1)))[:TRAINING_FEATURES])
        found, times = found[chosen], times[chosen]
    return found.astype(np.int32), (times / times.sum()).astype(np.float32)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [feature_bag(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array([b[0] for b in bags], pa.list_(pa.int32())),
                                          pa.array([b[1] for b in bags], pa.list_(pa.float32()))], ["doc_id", "quality", "features", "shares"])


def train_weights(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Train on the features of texts labelled 0 or 1; returns what each table row adds to the log-odds of label 1.

    Without examples of both labels every row adds nothing, and all texts score 0.5.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    if len(np.unique(labels)) < 2:
        return np.zeros(1 << BUCKET_BITS)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rows, shares = bags[i]
            mean = shares @ table[rows]
            scores = layer @ mean
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            chances[labels[i]] -= 1
            rate = RATE * (1 - done / steps)
            pull = chances @ layer
            layer -= rate * np.outer(chances, mean)
            table[rows] -= rate * len(rows) ** 0.5 * shares[:, None] * pull
            done += 1
    return (table @ (layer[1] - layer[0])).astype(np.float64)


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each whole text."""
    out = []
    for _, data, offsets in text_slices(column):
        sums, sizes = np.full(len(offsets) - 1, weights[_ALWAYS]), np.ones(len(offsets) - 1)
        for rows, counts in feature_groups(data, offsets):
            running = np.concatenate([[0.0], np.cumsum(weights[rows])])
            ends = np.cumsum(counts)
            sums += running[ends] - running[ends - counts]
            sizes += counts
        out.append(1 / (1 + np.exp(-np.clip(sums / sizes, -500, 500))))
    return np.concatenate(out) if out else np.zeros(0)


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: str = "false") -> np.ndarray:
    """Learn quality from up to ``TRAINING_DOCUMENTS`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows for which the SQL condition
    ``held_out`` on doc_id holds are never learned from. The sample takes the labelled ids
    with the smallest hashes. An id with several labels counts with the smallest one, one with
    several texts with the first in order, and null labels do not count.
    """
    sample = (labels.where(f"quality IN (0, 1) AND doc_id IS NOT NULL AND NOT ({held_out})")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("quality").cast("int").alias("quality"))
    # The driver gets features only, so what it holds has a bound, however long the texts are.
    bags = texts.mapInArrow(_bags, "doc_id long, quality int, features array<int>, shares array<float>").toArrow().sort_by("doc_id")
    rows = zip(bags.column("features"), bags.column("shares"), strict=True)
    return train_weights([(found.values.to_numpy(), shares.values.to_numpy()) for found, shares in rows], bags.column("quality").to_numpy().astype(np.int64))


def add_quality(documents: DataFrame, weights: np.ndarray, name: str = "quality_score") -> DataFrame:
    """Add each whole text's score from 0 to 1, higher where quality is likelier good.

    All columns of ``documents`` stay, but for one of the new column's name, which is replaced.
    Null and empty texts get the score that the always present feature gives.
    """
    kept = documents.drop(name)
    schema = T.StructType([*kept.schema, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(batch.column("text"), weights), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return kept.mapInArrow(run, schema)


HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out of training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    weights = fit_quality(documents, spark.read.parquet(table_path(tables_dir, "labels")), HELD_OUT)
    scored = add_quality(documents, weights, "score")
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))

