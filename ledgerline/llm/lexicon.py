"""BPE encoding through a lexicon of frequent words: a minimal acyclic transducer from words to ids.

Frequent words share their beginnings and their endings in one automaton. Each edge
carries a number, and the sum along a word's path is its place in the list of outputs,
which holds its ids. The automaton is a few flat arrays in one file that Spark copies
to every machine and all of its workers map into memory. Many words are looked up at
once, one byte of each per step. Words outside the lexicon are merged by the
vocabulary's own rules, so results never depend on what the lexicon holds.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chunk_encoder import WordEncoder, WordSplitter, id_bytes, text_runs, tokenizer_json
from ledgerline.operators.stage import materialize
from ledgerline.session import work_dir
from ledgerline.tables import table_path

LEXICON_WORDS = 50_000
COUNTED_WORDS = 300_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordMerger:
    """Split words and merge their bytes by a vocabulary file's rules."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self.letters = byte_letters()
        self.tokens = [""] * (1 + max(*self.ids.values(), *self.special.values()))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        from tokenizers import Tokenizer

        self.split = WordSplitter(vocabulary, Tokenizer.from_str(vocabulary).normalizer.normalize_str).words

    def merge(self, word: str) -> list[int]:
        """Ids of one word: join the leftmost pair of the lowest rank again and again, in n log n steps."""
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        parts[-1] += self.word_end
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        ranks = self.ranks
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in ranks]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # an earlier step has used one of the two
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (pair := (parts[k], parts[after[k]])) in ranks:
                    heappush(queue, (ranks[pair], k, *pair))
        return [self.ids[part] for part in parts if part is not None]


def build_transducer(entries: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """Compile words and their ids into the flat arrays of a minimal automaton.

    Words are added in byte order. As soon as a state can get no more edges, it is
    replaced by an equal one if there is any, which is what makes endings shared.
    """
    words = sorted((word.encode(), ids) for word, ids in entries.items() if word)
    equal: dict[tuple, int] = {}
    accepts: list[int] = []  # words below each finished state
    finished: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def finish(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in equal:
            equal[key] = len(finished)
            finished.append(key)
            accepts.append(final + sum(accepts[to] for _, to in edges))
        return equal[key]

    path: list[list] = [[False, []]]
    last = b""
    for word, _ in [*words, (b"", [])]:
        common = len(os.path.commonprefix([word, last]))
        while len(path) > common + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, edges)))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = path[-1][0] or bool(word)
        last = word
    root = finish(*path[0])

    keys, targets, skipped = [], [], []
    for state, (final, edges) in enumerate(finished):
        before = int(final)
        for byte, to in edges:
            keys.append(state << 8 | byte), targets.append(to), skipped.append(before)
            before += accepts[to]
    lengths = [len(ids) for _, ids in words]
    return {
        "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "skipped": np.array(skipped, np.int64),
        "final": np.array([final for final, _ in finished], np.int64), "root": np.array([root], np.int64),
        "starts": np.cumsum([0, *lengths]).astype(np.int64), "ids": np.array([i for _, ids in words for i in ids], np.int64)}


def transducer_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """The arrays one after another behind a line that lists their names and lengths."""
    head = json.dumps({name: len(x) for name, x in arrays.items()}).encode()
    return b"".join([head, b" " * (-(len(head) + 1) % 8), b"\n", *(x.astype("<i8").tobytes() for x in arrays.values())])


class Transducer:
    """A saved transducer, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            head = file.readline()
        data, at = np.memmap(path, "<i8", "r", len(head)), 0
        self.arrays = {}
        for name, n in json.loads(head).items():
            self.arrays[name] = data[at:at + n]
            at += n

    def look_up(self, words: list[str]) -> list[bytes | None]:
        """Id bytes of each word, or None where the lexicon lacks it."""
        a = self.arrays
        if not words or not len(a["keys"]):
            return [None] * len(words)
        raw = [word.encode() for word in words]
        lengths = np.array([len(x) for x in raw])
        data = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, place = np.full(len(raw), int(a["root"][0])), np.zeros(len(raw), np.int64)
        open_words = np.flatnonzero(lengths > 0)
        state[lengths == 0] = -1
        step = 0
        while len(open_words):
            key = state[open_words] << 8 | data[starts[open_words] + step]
            edge = np.minimum(np.searchsorted(a["keys"], key), len(a["keys"]) - 1)
            there = a["keys"][edge] == key
            state[open_words] = np.where(there, a["targets"][edge], -1)
            place[open_words] += a["skipped"][edge]
            step += 1
            open_words = open_words[there]
            open_words = open_words[lengths[open_words] > step]
        known = (state >= 0) & (a["final"][state] > 0)
        outputs = a["ids"].astype("<u4")
        first, stop = a["starts"][np.where(known, place, 0)], a["starts"][np.where(known, place, 0) + 1]
        return [outputs[i:j].tobytes() if k else None for k, i, j in zip(known.tolist(), first.tolist(), stop.tolist(), strict=True)]


@lru_cache(maxsize=2)
def _merger(vocabulary: str) -> WordMerger:
    return WordMerger(vocabulary)


@lru_cache(maxsize=2)
def lexicon_encoder(vocabulary: str, path: str) -> WordEncoder:
    """Encoder of this worker that looks words up in a transducer and merges those it lacks."""
    merger, lexicon = _merger(vocabulary), Transducer(path)

    def encode_words(words: list[str]) -> list[bytes]:
        return [found if found is not None else id_bytes(merger.merge(word))
                for word, found in zip(words, lexicon.look_up(words), strict=True)]

    special = regex.compile("(" + "|".join(map(regex.escape, merger.special)) + ")") if merger.special else None

    def encode_whole(text: str) -> bytes:
        parts = special.split(text)
        return b"".join(id_bytes([merger.special[x]]) if x in merger.special
                        else b"".join(encode_words(merger.split(x))) for x in parts)

    return WordEncoder(merger.split, encode_words, encode_whole, list(merger.special))


def frequent_words(documents: DataFrame, vocabulary: str, n: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``n`` at most.

    Words of about the same frequency are taken together or not at all. So the driver first reads how many words
    each frequency has, in steps of a twentieth, and then receives only the words it wants.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, seen = _merger(vocabulary), Counter()

        def rows() -> pa.RecordBatch:
            found = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(found, ["word", "times"])

        for batch in batches:
            for _, texts in text_runs(batch.column("text").to_pylist()):
                for text in texts:
                    seen.update(merger.split(text or ""))
                if len(seen) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    counted = documents.select("text").mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    counted = materialize(counted.withColumn("step", F.floor(F.log("times") * 20)), "word-counts")
    total, least = 0, None
    for row in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > n:
            break
        least = row.step
    return sorted(r.word for r in counted.where(F.col("step") >= F.lit(least)).select("word").collect())


def ship_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compile a lexicon and have Spark copy it to every machine; returns the name that SparkFiles knows it by.

    The file is written to the shared work folder, from where each executor fetches it once.
    """
    merger = _merger(vocabulary)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/lexicons/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(transducer_bytes(build_transducer({word: merger.merge(word) for word in words}))))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(documents: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text with a vocabulary of word-end BPE, and decode the ids again.

    ``documents`` needs ``doc_id`` and ``text``; other columns play no part. ``vocabulary`` is the text of
    a tokenizers file. The lexicon holds the ``lexicon_words`` most frequent words of all
    ``documents``. Returns a row per input row: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the ids' tokens, a space between them). Null and blank texts have no ids
    and an empty decoded text. Repeated rows come back as often as they occur.
    """
    name = ship_lexicon(documents.sparkSession, frequent_words(documents, vocabulary, lexicon_words), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = lexicon_encoder(vocabulary, SparkFiles.get(name)), _merger(vocabulary).tokens
        for batch in batches:
            for row, texts in text_runs(batch.column("text").to_pylist()):
                ids = encoder.encode(texts)
                decoded = [" ".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(ids)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and the decoded text."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = encode_documents(documents, tokenizer_json("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

