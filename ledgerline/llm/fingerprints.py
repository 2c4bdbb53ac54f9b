"""Document fingerprints that add up: the hash of a document is the sum of its paragraphs' hashes.

Each paragraph is hashed to a wide vector. A document's fingerprint is the sum of
its paragraphs' vectors, each lane modulo a power of two. The order of paragraphs plays no
part, and inserting or deleting one adds or subtracts its vector, so a fingerprint can follow
edits without the rest of the text.

A vector has two parts. ``EXACT_LANES`` lanes of 64 random bits decide equality. ``SKETCH_LANES``
lanes of 32 bits hold signed counts of the paragraph's word triples, enough for any text that fits
into a row; the cosine of two documents' counts estimates how much of their wording they share. Words of
48 bytes and more also count by their runs of nine bytes, for writing without white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.textbytes import mix, long_word_runs, shingle_hashes, span_hashes, text_slices, word_hashes

EXACT_LANES = 4
SKETCH_LANES = 256
WORDS = 3

BYTES = 8 * EXACT_LANES + 4 * SKETCH_LANES

_RANDOM = np.random.default_rng(11)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 64, (2, 256), dtype=np.uint64)
_LANE_KEYS = _RANDOM.integers(1, 1 << 64, (2, EXACT_LANES), dtype=np.uint64) | np.uint64(1)


def _signed_counts(texts: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Each text's sum of signs in every lane; a hash chooses both the lane and the sign."""
    place = texts * SKETCH_LANES + (hashes & np.uint64(SKETCH_LANES - 1)).astype(np.int64)
    signs = np.where(hashes >> np.uint64(63), 1, -1)
    return np.bincount(place, signs, n_texts * SKETCH_LANES).astype(np.int64).reshape(-1, SKETCH_LANES)


def fingerprint_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Fingerprint of each whole text. Paragraphs are lines; a null text is an empty one."""
    out = []
    for _, data, offsets in text_slices(column):
        breaks = np.flatnonzero(data == 10)
        # A paragraph starts with each text and after each line break. Empty texts have one, too.
        starts = np.concatenate([offsets[:-1], breaks + 1])
        texts = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
        order = np.lexsort((starts, texts))
        starts, texts = starts[order], texts[order]
        last = np.append(texts[1:] != texts[:-1], True)
        stops = np.where(last, offsets[texts + 1], np.append(starts[1:] - 1, 0))

        exact = np.zeros((len(offsets) - 1, EXACT_LANES), np.uint64)
        first = np.searchsorted(texts, np.arange(len(offsets) - 1))
        one, two = (span_hashes(data, starts, stops, values) for values in _BYTE_VALUES)
        length = (stops - starts + 1).astype(np.uint64)  # an empty paragraph counts, too
        for i in range(EXACT_LANES):
            lane = mix(one * _LANE_KEYS[0, i] + mix(two * _LANE_KEYS[1, i] + length))
            exact[:, i] = np.add.reduceat(lane, first)

        shingles, counts = shingle_hashes(*word_hashes(data, np.append(starts, len(data))), WORDS)
        sketch = _signed_counts(np.repeat(texts, counts), shingles, len(offsets) - 1)
        for rows, runs in long_word_runs(data, offsets):
            sketch += _signed_counts(rows, runs, len(offsets) - 1)
        sketch = sketch.astype("<u4")
        out += [a.tobytes() + b.tobytes() for a, b in zip(exact.astype("<u8"), sketch, strict=True)]
    return out


def _lanes(fingerprints: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(fingerprints), np.uint8).reshape(-1, BYTES)
    return rows[:, :8 * EXACT_LANES].copy().view("<u8"), rows[:, 8 * EXACT_LANES:].copy().view("<u4")


def combine(left: list[bytes], right: list[bytes], remove: bool = False) -> list[bytes]:
    """Fingerprints of texts to which paragraphs were added, or from which they were removed.

    ``left`` are the texts' fingerprints, ``right`` those of the paragraphs, joined by line breaks.
    """
    pairs = zip(_lanes(left), _lanes(right), strict=True)
    exact, sketch = (a - b if remove else a + b for a, b in pairs)
    return [a.tobytes() + b.tobytes() for a, b in zip(exact, sketch, strict=True)]


def likeness(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """How much wording each pair of texts shares, from 0 to 1; 1 for equal fingerprints.

    It is the cosine of the two sketches, negative ones counting as 0. Unrelated texts
    scatter around 0 by 0.06.
    """
    if not left:
        return np.zeros(0)
    (_, a), (_, b) = _lanes(left), _lanes(right)
    a, b = a.view("<i4").astype(np.float64), b.view("<i4").astype(np.float64)
    sizes = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.divide((a * b).sum(1), sizes, out=np.zeros(len(a)), where=sizes > 0)
    same = np.array([x == y for x, y in zip(left, right, strict=True)])
    return np.where(same, 1.0, np.clip(cosine, 0, 1))


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprints of text columns: ``columns`` gives each new column's name its text column.

    All columns stay, but for those of the new names, which are replaced. Null texts count as empty.
    Repeated rows get equal fingerprints.
    """
    kept = df.drop(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(fingerprint_texts(batch.column(text)), pa.binary()) for text in columns.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *columns])

    return kept.mapInArrow(run, T.StructType([*kept.schema, *(T.StructField(name, T.BinaryType()) for name in columns)]))


def add_likeness(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the likeness of fingerprint columns: ``columns`` gives each new column's name its two columns."""
    kept = df.drop(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(likeness(*(batch.column(x).to_pylist() for x in pair))) for pair in columns.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *columns])

    return kept.mapInArrow(run, T.StructType([*kept.schema, *(T.StructField(name, T.DoubleType()) for name in columns)]))
