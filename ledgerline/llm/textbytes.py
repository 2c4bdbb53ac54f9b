"""Vectorised work on whole Arrow text columns: their bytes, words, and shingles.

Everything here works on slices of a bounded number of bytes, so a batch of long
documents never needs many times its own size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_RANDOM = np.random.default_rng(20240801)
#: Bytes that are hashed at a time; so few that their numbers stay in a core's own cache.
_CHUNK = 1 << 15
#: Random numbers for a byte's place in its span: for the lower 16 bits of the place, and for the rest.
_PLACES = _RANDOM.integers(1, 1 << 64, 1 << 16, dtype=np.uint64)
_FAR_PLACES = np.append(np.uint64(0), _RANDOM.integers(1, 1 << 64, (1 << 15) - 1, dtype=np.uint64))

#: One random 64-bit value per byte; capital A-Z share the values of a-z.
_BYTE_VALUES = _RANDOM.integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SHINGLE_FACTORS = _RANDOM.integers(1, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's number, the bytes and the rows' offsets in them. Null
    texts count as empty. A single longer text is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes; ``values`` has a random number for each byte.

    Spans are in order and don't overlap. A span's hash is the sum, over its bytes, of a random number for the byte and
    its place in the span together, so there is no rule by which other bytes would give the same sum.
    """
    at_start, at_stop = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    carry = np.uint64(0)
    for low in range(0, len(data) + 1, _CHUNK):
        part = data[low:low + _CHUNK]
        first, last = np.searchsorted(starts, (low, low + len(part)))
        origins = np.append(starts[first - 1] if first else 0, starts[first:last])
        places = np.arange(low, low + len(part)) - np.repeat(origins, np.diff(np.concatenate([[low], starts[first:last], [low + len(part)]])))
        sums = np.zeros(len(part) + 1, np.uint64)
        mixed = values[part] ^ _PLACES[places & 0xFFFF]
        if len(part) and places.max() > 0xFFFF:
            mixed ^= _FAR_PLACES[places >> 16]
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        np.cumsum(mixed, out=sums[1:])
        sums += carry
        for edges, found in ((starts, at_start), (stops, at_stop)):
            own = slice(*np.searchsorted(edges, (low, low + _CHUNK)))
            found[own] = sums[edges[own] - low]
        carry = sums[-1]
    return mix(at_stop - at_start)


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of all words: runs of bytes other than space and the control characters 0x09 to 0x0D."""
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and each row's number of words."""
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    starts, stops = _word_spans(data, offsets)
    return span_hashes(data, starts, stops, _BYTE_VALUES), np.diff(np.searchsorted(starts, offsets))


def long_word_runs(data: np.ndarray, offsets: np.ndarray, least: int = 48, size: int = 9) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of every run of ``size`` bytes in words of at least ``least`` bytes, A-Z in lower case, each with its row.

    Writing without white space has few words or one; its runs tell what these share. They come in parts of bounded size.
    """
    if not len(data):
        return
    starts, stops = _word_spans(data, offsets)
    long = stops - starts >= least
    starts, runs = starts[long], (stops - starts)[long] - size + 1
    ends = np.cumsum(runs)
    for low in range(0, int(runs.sum()), _CHUNK):
        number = np.arange(low, min(low + _CHUNK, ends[-1]))
        word = np.searchsorted(ends, number, "right")
        place = starts[word] + number - (ends - runs)[word]
        hashes = np.full(len(number), size, np.uint64)
        for j in range(size):
            hashes = (hashes ^ _LOWER[data[place + j]]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        yield np.searchsorted(offsets, starts[word], "right") - 1, mix(hashes)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``size`` words in a row, and each row's number of them.

    A row with fewer words gives its whole sequence as one; a row without words gives none.
    """
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - np.repeat(first, counts)
    left = np.repeat(counts, counts) - place
    sums = np.zeros(len(words), np.uint64)
    for j in range(size):
        part = words[j:] * _SHINGLE_FACTORS[j]
        part[left[:len(part)] <= j] = 0
        sums[:len(part)] += part
    keep = (left >= size) | (place == 0)
    return mix(sums[keep]), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte whether it lies in one of the inclusive ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


def terms(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All longest runs of the bytes in ``inside``, A-Z in lower case, and each row's number of them."""
    keep = inside[data]
    first = keep.copy()
    first[1:] &= ~keep[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = keep[heads]
    starts = np.flatnonzero(first)
    body = _LOWER[data[keep]]
    stops = np.append((np.cumsum(keep) - 1)[starts], len(body)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(stops), pa.py_buffer(body)])
    return words, np.diff(np.searchsorted(starts, offsets))
