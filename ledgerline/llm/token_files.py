"""Files of token ids in Simple-8b words, in document order.

A 64-bit word holds a 4-bit selector and 60 bits for as many ids as fit: 60 of one
bit, down to 1 of 60 bits. That last layout is the escape for ids of over 30 bits. Ids are
coded in blocks of ``BLOCK_IDS``, and each block's first word is listed, so a reader can
decode any block alone and all words of one selector at once.

The files are a Parquet dataset, which Spark commits as a whole and any store can
hold. A row is a run of whole documents: their ids' words, the blocks' offsets, and
each document's doc_id and length.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chunk_encoder import library_encoder, text_runs, tokenizer_json
from ledgerline.session import work_dir
from ledgerline.tables import table_path

BLOCK_IDS = 1 << 16
RUN_IDS = 1 << 19
END_ID = 2
#: Texts encoded at once: the more, the fewer times a frequent word is looked up.
RUN_CHARACTERS = 1 << 22

#: Ids per word and bits per id, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_POWERS = np.uint64(1) << np.arange(60, dtype=np.uint64)

_DDL = "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, block_words array<long>, words binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("lengths", pa.list_(pa.int64())), ("block_words", pa.list_(pa.int64())), ("words", pa.binary())])


def encode_block(ids: np.ndarray) -> np.ndarray:
    """Pack non-negative ids below 2**60 into words, each with as many of the next ids as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    chosen = np.full(n, len(LAYOUTS) - 1, np.uint8)
    # The bits of the widest of the next ids, for ever more of them; after the last id come zeros.
    widest, seen = np.searchsorted(_POWERS, ids, "right").astype(np.uint8), 1
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[selector]
        while seen < count:
            more = min(seen, count - seen)
            np.maximum(widest[:-more], widest[more:], out=widest[:-more])
            seen += more
        chosen -= widest <= bits  # ids that fit a layout fit all later ones
    # Where the next word starts after one at each id, and the 2nd, 4th, 8th and 16th: only every 16th is walked to.
    jumps = [np.append(np.arange(n) + np.array([count for count, _ in LAYOUTS])[chosen], n).clip(max=n)]
    for _ in range(4):
        jumps.append(jumps[-1][jumps[-1]])
    walked, at, far = [], 0, jumps.pop()
    while at < n:
        walked.append(at)
        at = far[at]
    starts = np.array(walked, np.int64)
    for jump in reversed(jumps):
        starts = np.column_stack([starts, jump[starts]]).ravel()
    starts = starts[starts < n]
    selectors = chosen[starts]
    words = selectors.astype(np.uint64)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        own = np.flatnonzero(selectors == selector)
        for j in range(count):
            words[own] |= padded[starts[own] + j] << np.uint64(4 + bits * j)
    return words


def decode_block(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of a block's words."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = np.array([count for count, _ in LAYOUTS])[selectors] if len(words) else selectors
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        own = np.flatnonzero(selectors == selector)
        for j in range(count):
            out[starts[own] + j] = words[own] >> np.uint64(4 + bits * j) & np.uint64((1 << bits) - 1)
    return out[:n]


def _write_runs(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, held, size, written = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks = [encode_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            firsts = np.cumsum([0, *map(len, blocks)])[:-1]
            values = [part, written, len(ids), doc_ids, [len(x) // 4 for x in held], firsts.tolist(),
                      np.concatenate(blocks).astype("<u8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _SCHEMA, strict=True)], schema=_SCHEMA)

        for batch in batches:
            own_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_runs(batch.column("text").to_pylist(), RUN_CHARACTERS):
                for doc_id, ids in zip(own_ids[first:], encoder.encode(texts), strict=False):
                    doc_ids.append(doc_id)
                    held.append(ids + END_ID.to_bytes(4, "little"))
                    size += len(held[-1]) // 4
                    if size >= RUN_IDS:
                        yield row()
                        doc_ids, held, size, written = [], [], 0, written + size
        if held:
            yield row()

    return run


def _read_runs(before: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words = np.frombuffer(row["words"], "<u8")
                stops = [*row["block_words"][1:], len(words)]
                ids = np.concatenate([
                    decode_block(words[a:b], min(BLOCK_IDS, row["n_ids"] - k * BLOCK_IDS))
                    for k, (a, b) in enumerate(zip(row["block_words"], stops, strict=True))]).astype("<u4")
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_start"] + before[row["part"]]), pa.array(lengths),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return run


def write_token_files(documents: DataFrame, vocabulary: str, folder: str) -> None:
    """Tokenize ``documents`` and write their ids to the new ``folder`` in ascending order of doc_id.

    ``documents`` needs ``doc_id`` and ``text``; other columns play no part. ``vocabulary`` is
    the text of a tokenizers file. Each document ends with the id ``END_ID``; a null or empty
    text is that id alone. Rows with one doc_id follow in the order of their texts, null
    ids and null texts first. An empty table gives files without rows.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.crc32("text"))
               .sortWithinPartitions("doc_id", F.crc32("text"), "text"))
    ordered.mapInArrow(_write_runs(vocabulary), _DDL).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files to ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. The driver
    reads one total per partition written, to know where each starts.
    """
    runs = spark.read.schema(_DDL).parquet(folder)
    before, total = {}, 0
    for row in sorted(runs.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).collect()):
        before[row.part] = total
        total += row.n_ids
    return runs.mapInArrow(_read_runs(before), "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as files, read them back, and return a checksum of each document's ids."""
    folder = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    write_token_files(documents, tokenizer_json("byte_bpe_50k.json"), folder)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
