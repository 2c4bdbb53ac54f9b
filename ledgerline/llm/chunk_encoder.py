"""Token ids of whole texts, encoded once per distinct word.

A text's ids are those of its words in a row. A worker keeps the ids of the words it has seen
lately, up to about ``CACHE_WORDS`` of them, and encodes only new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from operator import itemgetter
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex

CACHE_WORDS = 900_000
LONGEST_CACHED = 100
#: Below this, cutting texts one by one is faster than all at once.
FEW_CHARACTERS = 5000

#: Unicode white space, as the tokenizers see it; Python's own class also has 0x1C to 0x1F.
SPACE = "\t-\r \x85\xa0  -     　"
_CHUNKS = re.compile(f"[^{SPACE}]+")

#: How byte-level vocabularies cut texts into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What no Latin text holds, or what Python's own patterns class otherwise: separators, and numbers that are no digits.
_NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")
#: All letters among the rest. A set of characters is matched faster than a class.
_PLAIN_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def id_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


class WordSplitter:
    """Cut texts into words as a vocabulary file says.

    Latin texts go through Python's own patterns, which are much faster and agree there with the
    vocabulary's. ``normal`` brings a text into the vocabulary's form: composed characters in lower case.
    """

    def __init__(self, vocabulary: str, normal: Callable[[str], str] | None):
        steps = json.loads(vocabulary)["pre_tokenizer"].get("pretokenizers", [])
        pattern = next((x["pattern"]["Regex"] for x in steps if x["type"] == "Split"), BYTE_LEVEL_WORDS)
        self.exact, self.normal = regex.compile(pattern), normal
        self.byte_level = pattern == BYTE_LEVEL_WORDS and normal is None
        plain = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\w\s]|_)").replace(r"[\p{L}]", r"\p{L}").replace(r"[\p{N}]", r"\p{N}")
        self.plain = re.compile(plain.replace(r"\p{L}", f"[{_PLAIN_LETTERS}]").replace(r"\p{N}", r"\d"))

    def words(self, text: str) -> list[str]:
        if _NOT_PLAIN.search(text) is None and (self.normal is None or is_normalized("NFC", text)):
            return self.plain.findall(text.lower() if self.normal else text)
        if self.normal is None:
            return self.exact.findall(text)
        return [word for chunk in _CHUNKS.findall(text) for word in self.exact.findall(self.normal(chunk))]


SPACES, LETTERS, NUMBERS, OTHERS, END = range(5)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point, as byte-level vocabularies tell them apart."""
    every = "".join(chr(0 if 0xD800 <= code < 0xE000 else code) for code in range(0x110000))
    kinds = np.full(len(every), OTHERS, np.uint8)
    for kind, pattern in ((SPACES, r"\s+"), (LETTERS, r"\p{L}+"), (NUMBERS, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


def byte_level_words(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cut all texts at once into the words of ``BYTE_LEVEL_WORDS``.

    A word of its own follows each text; the second result marks those.
    """
    joined = "\0".join([*texts, ""])
    n = len(joined)
    codes = np.frombuffer(joined.encode("utf-32-le") + bytes(12), "<u4")  # room to look three characters ahead
    kinds = _kinds()[codes[:n]]
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds[ends] = END
    starts = np.ones(n + 3, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:n])
    # The last white space before a word stands alone, or begins that word if it is a blank.
    before_word = (kinds[:-1] == SPACES) & (kinds[1:] != SPACES) & (kinds[1:] != END)
    starts[:n - 1] |= before_word
    starts[1:n] &= ~(before_word & (codes[:n - 1] == ord(" ")))
    starts[ends] = True
    # An apostrophe that begins a word takes the ending of a contraction, and no more.
    marks = np.flatnonzero(codes[:n] == ord("'"))
    marks = marks[starts[marks]]
    one, two = codes[marks + 1], codes[marks + 2]
    short = marks[np.isin(one, [ord(c) for c in "stmd"])]
    long = marks[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]
    starts[short + 1] = starts[long + 1] = starts[long + 2] = False
    starts[short + 2] = starts[long + 3] = True

    first = np.flatnonzero(starts[:n])
    data = joined.encode()
    offsets = np.append(first, n)
    if len(data) > n:
        sizes = (codes[:n] >= 0x80).astype(np.uint8) + (codes[:n] >= 0x800) + (codes[:n] >= 0x10000) + np.uint8(1)
        np.cumsum(np.add.reduceat(sizes, first, dtype=np.int64), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)), kinds[first] == END


class WordEncoder:
    """Encode texts through ``encode_words``, which gives each new word's id bytes.

    ``special`` holds strings that the tokenizer takes out of a text before anything
    else; a text with one of them goes to ``encode_whole``.
    """

    def __init__(self, split: Callable[[str], list[str]], encode_words: Callable[[list[str]], list[bytes]],
                 encode_whole: Callable[[str], bytes], special: list[str]):
        self.split, self.encode_words, self.encode_whole, self.special = split, encode_words, encode_whole, special
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Id bytes of each text; a null text counts as empty."""
        if len(self.known) > CACHE_WORDS // 2:
            self.known, self.older = {"": b""}, self.known
        out = self._encode_texts(texts)
        for i, text in enumerate(texts):
            if text and any(x in text for x in self.special):
                out[i] = self.encode_whole(text)
        return out

    def _encode_texts(self, texts: list[str | None]) -> list[bytes]:
        words = [self.split(text) if text else [] for text in texts]
        new = self._learn(list(set().union(*words).difference(self.known)))  # a difference from keys() would walk all of them
        out = [b"".join(itemgetter("", "", *own)(self.known)) for own in words]  # with two keys or more it gives a tuple
        self._forget_long(new)
        return out

    def _learn(self, words: list[str]) -> list[str]:
        """Know these words, which are not in ``known``; returns those that had to be encoded."""
        if self.older:
            kept = {word: self.older[word] for word in words if word in self.older}
            self.known.update(kept)
            words = [word for word in words if word not in kept]
        self.known.update(zip(words, self.encode_words(words), strict=True))
        return words

    def _forget_long(self, words: list[str]) -> None:
        for word in words:
            if len(word) > LONGEST_CACHED:
                del self.known[word]


class ByteLevelEncoder(WordEncoder):
    """The same for words of ``BYTE_LEVEL_WORDS``: cuts all texts at once and looks up each of their distinct words once."""

    def _encode_texts(self, texts: list[str | None]) -> list[bytes]:
        if sum(len(text or "") for text in texts) < FEW_CHARACTERS:
            return super()._encode_texts(texts)
        words, ends = byte_level_words([text or "" for text in texts])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self._learn([word for word in distinct if word not in self.known])
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary())
        self._forget_long(new)
        joined = ids.take(coded.indices.filter(pa.array(~ends)))
        _, offsets, data = joined.buffers()
        # The words before each text's end, without the ends themselves.
        stops = np.frombuffer(offsets, np.int64)[np.flatnonzero(ends) - np.arange(len(texts))].tolist()
        return [data[start:stop].to_pybytes() for start, stop in zip([0, *stops], stops, strict=False)]


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> WordEncoder:
    """Encoder of this worker for a vocabulary file's text, by the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
    splitter = WordSplitter(vocabulary, normal)

    def whole(text: str) -> bytes:
        return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_words(words: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    encoder = ByteLevelEncoder if splitter.byte_level else WordEncoder
    return encoder(splitter.words, encode_words, whole, [x.content for x in tokenizer.get_added_tokens_decoder().values()])


def text_runs(texts: list[str | None], characters: int = 1 << 20) -> Iterable[tuple[int, list[str | None]]]:
    """Cut a list of texts into runs of about so many characters, each with its first text's place."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
