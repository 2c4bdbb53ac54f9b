"""Pack tokenized documents into training sequences of a fixed length, online and in bounded space.

Each input partition keeps ``OPEN_WINDOWS`` open windows. A document gives as many
full sequences as it can; its rest goes to the open window that it fills best. When it
fits none, the fullest window is closed and a new one opened. What is still open at a
partition's end is merged with the open windows of neighbouring partitions: their
pieces are joined end to end and cut at the sequence length, so that only one
sequence per merged group is short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import sorted_groups
from ledgerline.llm.chunk_encoder import library_encoder, text_runs, tokenizer_json
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
MERGED_PARTITIONS = 32
END_ID = 2
BATCH_PIECES = 2000

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean")

Piece = tuple[int | None, int, bytes, int]


class _Pieces:
    """Rows of finished sequences, waiting to be sent as a batch."""

    def __init__(self, first_id: int):
        self.next_id, self.rows = first_id, []

    def close(self, window: list[Piece], still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset, still_open))
            offset += len(ids) // 4
        self.next_id += 1

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(_SCHEMA)
        rows = [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)]
        self.rows = []
        return pa.RecordBatch.from_arrays(rows, schema=_SCHEMA)


def _best_fit(vocabulary: str, size: int, windows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        pieces = _Pieces(TaskContext.get().partitionId() << 32)
        held: list[list[Piece]] = []
        room: list[int] = []
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, texts in text_runs(batch.column("text").to_pylist()):
                for doc_id, ids in zip(doc_ids[row:], encoder.encode(texts), strict=False):
                    ids += end
                    total = len(ids) // 4
                    whole = total // size * size
                    for start in range(0, whole, size):
                        pieces.close([(doc_id, start, ids[4 * start:4 * (start + size)], total)])
                    if rest := total - whole:
                        fits = [(free, i) for i, free in enumerate(room) if free >= rest]
                        if fits:
                            i = min(fits)[1]
                        elif len(held) < windows:
                            i = len(held)
                            held.append([]), room.append(size)
                        else:
                            i = room.index(min(room))
                            pieces.close(held[i])
                            held[i], room[i] = [], size
                        held[i].append((doc_id, whole, ids[4 * whole:], total))
                        room[i] -= rest
                    if len(pieces.rows) >= BATCH_PIECES:
                        yield pieces.batch()
        for window, free in zip(held, room, strict=True):
            pieces.close(window, still_open=free > 0)
        yield pieces.batch()

    return run


def _merge(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["merged"]):
            pieces = _Pieces(1 << 62 | group.column("merged")[0].as_py() << 32)
            window, free = [], size
            for row in group.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
                ids, start = row["ids"], row["start"]
                while ids:
                    part, ids = ids[:4 * free], ids[4 * free:]
                    window.append((row["doc_id"], start, part, row["doc_tokens"]))
                    start += len(part) // 4
                    free -= len(part) // 4
                    if not free:
                        pieces.close(window)
                        window, free = [], size
            if window:
                pieces.close(window)
            yield pieces.batch()

    return run


def pack_documents(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenize ``documents`` and place every id in exactly one sequence of at most ``size`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns play no part.
    ``vocabulary`` is the text of a tokenizers file. Each document ends with the id
    ``END_ID``; a null or empty text is that id alone. Returns a row per piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur; an empty table gives no piece.

    The packed pieces are written to the shared work folder once, so the sequences
    stay as they are when an executor is lost.
    """
    packed = documents.select("doc_id", "text").mapInArrow(_best_fit(vocabulary, size, windows), _DDL)
    packed = materialize(packed, "packed-pieces", "zstd")
    left = (packed.where("open").withColumn("merged", F.expr(f"shiftright(sequence_id, 32) div {MERGED_PARTITIONS}"))
            .repartition("merged").sortWithinPartitions("merged", "sequence_id", "offset"))
    merged = left.mapInArrow(_merge(size), _DDL)
    return packed.where("NOT open").unionByName(merged).drop("open")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, a checksum standing for each piece's ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack_documents(documents, tokenizer_json("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
