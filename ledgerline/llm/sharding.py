"""Shuffle a table uniformly into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first: the columns of
that communication matrix follow the multivariate hypergeometric law, just as if all rows had
been shuffled as one deck. Each partition then permutes its rows, deals them out by its
row of the matrix, and every shard permutes what it has received. No step compares
rows of different partitions, and every shard's size is known from the start.

The matrix is never stored. It is drawn by halving the list of partitions again and
again, with a generator that depends only on the half; so any task can find its own row in a
few draws, and a repeated task finds the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbytes import mix
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

SHARDS = 16
SLOT_BLOCK = 5_000
#: The largest population that numpy's own generator takes.
_NUMPY_LIMIT = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are among the ``good`` ones.

    Populations beyond numpy's limit are drawn by inversion over all outcomes within 12
    standard deviations, which leaves out less than one chance in 10**30.
    """
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn)) if good + bad else 0
    total = good + bad
    mean = drawn * good / total
    spread = 12 * (mean * bad / total * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    low, high = max(0, drawn - bad, int(mean - spread)), min(good, drawn, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    ratios = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(ratios)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1]))


def _deal(rng: np.random.Generator, columns: np.ndarray, rows: int) -> np.ndarray:
    """Draw how many of ``rows`` random rows fall to each shard, given the shards' places left."""
    out, left = np.zeros(len(columns), np.int64), int(columns.sum())
    for i, places in enumerate(columns.tolist()):
        left -= places
        out[i] = hypergeometric(rng, places, left, rows)
        rows -= out[i]
    return out


def matrix_row(ends: np.ndarray, sizes: np.ndarray, part: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row ``part`` of the matrix, and the sum of all rows before it.

    ``ends`` are the running totals of the partitions' rows, ``sizes`` the shards' sizes.
    """
    low, high, columns, before = 0, len(ends), sizes.astype(np.int64), np.zeros(len(sizes), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        first = ends[low - 1] if low else 0
        left = _deal(np.random.default_rng([seed, low, high]), columns, int(ends[middle - 1] - first))
        if part < middle:
            high, columns = middle, left
        else:
            low, columns, before = middle, columns - left, before + left
    return columns, before


def permute(places: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a random permutation of 0 .. n-1, chosen by ``key``, sends each place.

    Four Feistel rounds permute the next power of four; places that leave the range go
    through them again. So a place's image needs no list of the others.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), mix(np.arange(1, 5, dtype=np.uint64) + np.uint64(key * 8 % (1 << 64)))
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        high, low = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            high, low = low, high ^ (mix(low ^ k) & mask)
        out[todo] = high << np.uint64(half) | low
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Deal all rows out to ``shards`` shards at random; their counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps from 0.
    All other columns stay; input columns of these two names are replaced. What a row
    holds plays no part, so nulls, repeated rows and hot keys need no care. An empty table stays empty.
    The result is partitioned by shard and runs of ``SLOT_BLOCK`` slots, and sorted by slot.

    The input is written to the shared work folder once with each row's partition
    and place, so a repeated task deals its rows out as before.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = materialize(rows.select(F.struct(*names).alias("row"), F.monotonically_increasing_id().alias("place")), "shard-input")
    part = F.shiftright("place", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    parts = {r.part: i for i, r in enumerate(counts)}
    ends = np.cumsum([r["count"] for r in counts], dtype=np.int64)
    total = int(ends[-1]) if counts else 0
    sizes = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            place = batch.column("place").to_numpy()
            shard, slot = np.zeros(len(place), np.int32), np.zeros(len(place), np.int64)
            for number in np.unique(place >> 33).tolist():
                i = parts[number]
                if i not in drawn:
                    drawn = {i: matrix_row(ends, sizes, i, seed)}
                own, before = drawn[i]
                here = np.flatnonzero(place >> 33 == number)
                mixed = permute(place[here] & (1 << 33) - 1, int(own.sum()), seed + 2 * i)
                stops = np.cumsum(own)
                shard[here] = np.searchsorted(stops, mixed, "right")
                slot[here] = mixed - (stops - own)[shard[here]] + before[shard[here]]
            for number in np.unique(shard).tolist():
                here = np.flatnonzero(shard == number)
                slot[here] = permute(slot[here], int(sizes[number]), seed + 2 * number + 1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(shard), pa.array(slot)], ["row", "shard", "slot"])

    schema = T.StructType([placed.schema["row"], T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    dealt = placed.mapInArrow(deal, schema)
    block = F.expr(f"slot div {SLOT_BLOCK}")
    parts_out = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(parts_out, "shard", block).sortWithinPartitions("shard", "slot")
            .select("row.*", "shard", "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, with each text's size and checksum."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return shuffle_into_shards(documents).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
