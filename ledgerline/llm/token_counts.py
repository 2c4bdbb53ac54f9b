"""Token counts that follow edits: a segment tree per document, re-encoded only where an edit touches it.

A text is cut into segments of about ``SEGMENT`` characters, always between a character and the
white space after it, where no token can lie. The leaves of a binary tree hold the segments' token
counts, the inner nodes the sums. An edit re-encodes the segments that it touches, and a
neighbour where a border stops being one, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chunk_encoder import SPACE, WordEncoder, library_encoder, text_runs

SEGMENT = 1000
_BORDER = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

STATE = "doc_id long, text string, segment_chars array<long>, token_sums array<long>"


def cut(text: str) -> list[str]:
    """Segments of at least ``SEGMENT`` characters, up to the next border; the last may be shorter."""
    out, start = [], 0
    while len(text) - start > SEGMENT and (border := _BORDER.search(text, start + SEGMENT)):
        out.append(text[start:border.start()])
        start = border.start()
    return [*out, text[start:]]


def build_sums(counts: list[int]) -> list[int]:
    """A binary tree in one list: node i has the children 2i and 2i+1, node 1 the total, and the leaves come last."""
    sums = [0] * len(counts) + counts
    for i in range(len(counts) - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def apply_edit(encoder: WordEncoder, text: str, chars: list[int], sums: list[int], start: int, removed: int, inserted: str) -> tuple[str, int]:
    """Replace ``removed`` characters from ``start`` by ``inserted``; returns the new text and the characters encoded.

    ``chars`` and ``sums`` are updated in place. The new wording goes to the first segment touched. One that grows
    beyond eight times ``SEGMENT`` is a reason to cut the document anew, which ``edit_tokens`` does.
    """
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    ends = list(accumulate(chars))
    first = next((i for i, end in enumerate(ends) if end > start), len(chars) - 1)
    last = next((i for i, end in enumerate(ends) if end >= stop and i >= first), len(chars) - 1)
    text = text[:start] + inserted + text[stop:]
    change = len(inserted) - (stop - start)

    def border(at: int) -> bool:
        return at <= 0 or at >= len(text) or _BORDER.match(text, at) is not None

    while first and not border(ends[first - 1]):
        first -= 1
    while last < len(chars) - 1 and not border(ends[last] + change):
        last += 1
    begin, end = ends[first - 1] if first else 0, ends[last] + change
    count = len(encoder.encode([text[begin:end]])[0]) // 4
    for i in range(first, last + 1):
        chars[i] = end - begin if i == first else 0
        node = len(chars) + i
        sums[node] = count if i == first else 0
        while node > 1:
            node //= 2
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return text, end - begin


def _state(encoder: WordEncoder, text: str) -> tuple[list[int], list[int]]:
    parts = cut(text)
    counts = [len(ids) // 4 for ids in encoder.encode(parts)]
    return [len(part) for part in parts], build_sums(counts) if len(parts) > 1 else [0, *counts]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Build each document's tree: ``doc_id``, ``text``, ``segment_chars`` and ``token_sums``, whose second entry is the total.

    ``documents`` needs ``doc_id`` and ``text``; other columns play no part. ``vocabulary`` is the text of a byte-level
    tokenizers file. A null text counts as empty and has no tokens. Repeated rows each get their tree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in batches:
            for row, texts in text_runs(batch.column("text").to_pylist()):
                texts = [text or "" for text in texts]
                states = [_state(encoder, text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(texts, pa.string()),
                     pa.array([chars for chars, _ in states], pa.list_(pa.int64())), pa.array([sums for _, sums in states], pa.list_(pa.int64()))],
                    ["doc_id", "text", "segment_chars", "token_sums"])

    return documents.select("doc_id", "text").mapInArrow(run, STATE)


def edit_tokens(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's ``edits`` to its text and tree, one after another.

    ``trees`` has the columns of ``count_tokens`` and ``edits``, an array of (``start``, ``removed``, ``inserted``) in characters
    of the text as the edits before have left it. Returns the columns of ``count_tokens`` after the edits, and
    ``tokens_before``, and ``encoded_chars``, the characters that had to be encoded again. Places outside a text mean its
    nearest end; null edits and null insertions change nothing or insert nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, chars, sums, encoded = row["text"], row["segment_chars"], row["token_sums"], 0
                before = sums[1]
                for edit in row["edits"] or []:
                    if edit is None:
                        continue
                    text, more = apply_edit(encoder, text, chars, sums, edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    encoded += more
                    if max(chars) > 8 * SEGMENT and len(cut(text)) > len(chars):
                        chars, sums = _state(encoder, text)
                        encoded += len(text)
                out.append((row["doc_id"], text, chars, sums, before, encoded))
            columns = zip(*out, strict=True) if out else [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "text", "segment_chars", "token_sums", "tokens_before", "encoded_chars"])

    return trees.select("doc_id", "text", "segment_chars", "token_sums", "edits").mapInArrow(run, f"{STATE}, tokens_before long, encoded_chars long")


def total_tokens(token_sums: str = "token_sums"):
    """The column of a tree's total."""
    return F.element_at(token_sums, 2)
