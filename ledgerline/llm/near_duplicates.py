"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them.

Each document's set of word shingles is hashed by ``PERMUTATIONS`` functions, of
which both the smallest and the largest value are kept: two signature values per
evaluation. The values form ``BANDS`` bands of ``ROWS`` values. Two sets of
similarity 0.8 agree on at least one band but for about 3 pairs in a million.

A bucket (documents that agree on a band) never becomes a list of all its pairs.
Inside a bucket a breadth-first search over the signatures emits only a spanning
forest of the likely links. Components of these forests are clusters; inside a
cluster the same search runs over the full shingle sets and keeps a link only if
the exact similarity reaches the threshold. Documents with equal sets are one node
from the start, so masses of copies cost nothing. Large buckets and clusters are
cut into blocks, and every pair of blocks is a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import sorted_groups
from ledgerline.llm.textbytes import mix, shingle_hashes, text_slices, word_hashes
from ledgerline.operators.graph import edge_components
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

ROWS, BANDS = 5, 32
PERMUTATIONS = ROWS * BANDS // 2
#: Signatures of similar pairs scatter by 0.03 around 0.8; this lies almost five times as far below.
LIKELY = 0.65
BUCKET_BLOCK = 2048
CLUSTER_BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 1 << 64, ROWS, dtype=np.uint64) | np.uint64(1)


def min_max_signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of smallest, then largest values under every permutation; rows without shingles are left out."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), 2 * PERMUTATIONS), np.uint32)
    if len(starts):
        for i in range(PERMUTATIONS):
            values = base * _FACTORS[i] + _SHIFTS[i]
            out[:, i] = np.minimum.reduceat(values, starts)
            out[:, PERMUTATIONS + i] = np.maximum.reduceat(values, starts)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    sums = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.zeros((len(signatures), 1), np.uint64)
    for i in range(ROWS):
        sums = mix(sums + parts[:, :, i] * _BAND_FACTORS[i])
    return sums


def _profiles(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                shingles, counts = shingle_hashes(*word_hashes(data, offsets), size)
                signatures = iter(min_max := min_max_signatures(shingles, counts))
                keys = iter(band_keys(min_max).view(np.int64))
                short = iter(min_max.astype(np.uint8))
                stops = np.cumsum(counts)
                sizes, sets, bands, brief = [], [], [], []
                for stop, count in zip(stops.tolist(), counts.tolist(), strict=True):
                    if not count:
                        sizes.append(0), sets.append(None), bands.append(None), brief.append(None)
                        continue
                    own = np.unique(shingles[stop - count:stop])
                    sizes.append(len(own))
                    sets.append(np.array([mix(own).sum(), mix(own ^ np.uint64(0xA5A5A5A5)).sum()]).tobytes())
                    next(signatures), bands.append(next(keys)), brief.append(next(short).tobytes())
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                     pa.array(brief, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "node", "signature", "bands"])

    return run


def _spanning_forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a breadth-first search; ``alike(i, others)`` tells which others row i is linked with.

    A row found once is never compared again from outside, so a dense group costs little more than its size.
    """
    links, rest = [], np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            row = queue.pop()
            found = alike(row, rest)
            links += [(row, int(x)) for x in rest[found]]
            queue += rest[found].tolist()
            rest = rest[~found]
    return links


def _link_batch(left: list[bytes], right: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left, right = [], []
    for group in sorted_groups(batches, ["bucket", "low", "high"]):
        nodes = group.column("node").to_pylist()
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
        least = LIKELY * signatures.shape[1]
        for i, j in _spanning_forest(len(nodes), lambda i, rest: (signatures[rest] == signatures[i]).sum(1) >= least):
            left.append(nodes[i]), right.append(nodes[j])
        if len(left) > 10_000:
            yield _link_batch(left, right)
            left, right = [], []
    yield _link_batch(left, right)


def _confirmed_links(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
        out = []
        for _, data, offsets in text_slices(texts):
            shingles, counts = shingle_hashes(*word_hashes(data, offsets), size)
            out += [np.unique(x) for x in np.split(shingles, np.cumsum(counts)[:-1])]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for group in sorted_groups(batches, ["cluster", "low", "high"]):
            nodes = group.column("node").to_pylist()
            if len(set(nodes)) < len(nodes):  # a document's row may be there more than once
                first = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
                group, nodes = group.take(first), [nodes[i] for i in first]
            own = sets(group.column("text"))
            lengths = np.array([len(x) for x in own])
            signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
            least = LIKELY * signatures.shape[1]

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                found = np.zeros(len(rest), bool)
                near = 100 * np.minimum(lengths[rest], lengths[i]) >= percent * np.maximum(lengths[rest], lengths[i])
                near[near] = (signatures[rest[near]] == signatures[i]).sum(1) >= least
                if near.any():
                    others = rest[near]
                    merged = np.concatenate([own[j] for j in others])
                    place = np.minimum(np.searchsorted(own[i], merged), lengths[i] - 1)
                    stops = np.cumsum(lengths[others])
                    shared = np.add.reduceat((own[i][place] == merged).astype(np.int64), stops - lengths[others])
                    found[near] = 100 * shared >= percent * (lengths[others] + lengths[i] - shared)
                return found

            for i, j in _spanning_forest(len(nodes), alike):
                left.append(nodes[i]), right.append(nodes[j])
            if len(left) > 10_000:
                yield _link_batch(left, right)
                left, right = [], []
        yield _link_batch(left, right)

    return run


def _block_pairs(df: DataFrame, key: str, blocks: str) -> DataFrame:
    """Copy each row to every pair of blocks that holds its own block, and bring each pair together."""
    own = f"pmod(xxhash64(node, 11), {blocks})"
    pairs = F.expr(f"explode(transform(sequence(0L, {blocks} - 1), t -> struct(least(t, {own}) AS low, greatest(t, {own}) AS high)))")
    cut = df.withColumn("pair", pairs).select("*", "pair.low", "pair.high").drop("pair", blocks)
    return cut.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "node")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a similarity of ``percent`` / 100 or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns play no part. Words
    are runs of anything but white space, A-Z in lower case. A text with fewer words
    than a shingle is one shingle. Returns a row per input row: ``doc_id``,
    ``text_key`` (a hash of the text, to tell rows with one id apart),
    ``n_shingles``, ``component_id`` (smallest doc_id of the group, linked directly or
    through others), ``kept`` (the row has that id) and ``group_key``.

    Null and blank texts have no shingles and form groups of their own. Repeated rows
    are one group. Rows that share an id but not a text are told apart. A null id is
    never the smallest unless the group has no other.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = materialize(
        texts.mapInArrow(_profiles(shingle_words), "doc_id long, text_key long, n_shingles long, node binary, "
                         "signature binary, bands array<long>"), "near-profiles")
    columns = ("doc_id", "text_key", "n_shingles", "signature", "bands")
    single = (profiles.where("node IS NOT NULL").groupBy("node")
              .agg(F.min_by(F.struct(*columns), F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("lowest")))
    single = materialize(single.select("node", "first.*", "lowest"), "near-nodes")

    members = single.select("node", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
               .where("n > 1"))
    # Bands often gather the same documents; one bucket of each such kind is enough.
    buckets = buckets.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    buckets = buckets.select("bucket", F.expr(f"CAST(ceil(n / {BUCKET_BLOCK}) AS long)").alias("blocks"))
    filled = materialize(members.join(buckets, "bucket"), "near-buckets")
    likely = _block_pairs(filled.join(single.select("node", "signature"), "node"), "bucket", "blocks")
    clusters = edge_components(likely.mapInArrow(_likely_links, "a binary, b binary"))
    clusters = clusters.unionByName(clusters.select(F.col("label").alias("node"), "label").distinct())
    inside = materialize(clusters.withColumnRenamed("label", "cluster").join(single.drop("bands", "lowest"), "node"), "near-clusters")
    blocks = inside.groupBy("cluster").agg(F.expr(f"CAST(ceil(sum(n_shingles) / {CLUSTER_BLOCK_SHINGLES}) AS long)").alias("blocks"))
    inside = inside.join(blocks, "cluster").select(
        "cluster", "blocks", "node", "signature", F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
    whole = (texts.join(inside, (texts.doc_id.eqNullSafe(inside.own_id)) & (texts.text_key == inside.own_key))
             .select("cluster", "blocks", "node", "signature", "text"))
    links = _block_pairs(whole, "cluster", "blocks").mapInArrow(_confirmed_links(shingle_words, percent), "a binary, b binary")
    groups = edge_components(links).withColumnRenamed("label", "group_key")
    labelled = single.select("node", "lowest").join(groups, "node", "left").withColumn("group_key", F.coalesce("group_key", "node"))
    lowest = labelled.groupBy("group_key").agg(F.min("lowest").alias("component_id"))
    grouped = materialize(labelled.join(lowest, "group_key").select("node", "group_key", "component_id"), "near-groups")
    out = profiles.select("doc_id", "text_key", "n_shingles", "node").join(grouped, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    found = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
