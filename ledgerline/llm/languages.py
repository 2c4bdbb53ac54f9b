"""Language identification by rank-order profiles.

A profile lists a language's most frequent runs of one to three letters, most frequent
first. A document's own list is compared with each profile by the out-of-place distance:
the sum, over the document's runs, of how far the run's rank is from its rank in the
profile, a missing run counting as the profile's length. The closest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.tables import table_path

PROFILE_RUNS = 300
UNKNOWN = "und"
#: Distinct runs of letters that a worker holds before it passes their counts on.
HELD_RUNS = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all other characters."""
    out = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            out[code] = ord(low[0])
    return out


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct runs of one to three letters, word borders included, and how often each occurs.

    A run is a number that holds 21 bits for each character, 0 being a border.
    """
    codes = _letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), "<u4")].astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    codes = codes[keep]
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    runs = np.concatenate([codes[codes > 0], pairs[(codes[:-1] > 0) | (codes[1:] > 0)] | np.uint64(1 << 62),
                           triples[codes[1:-1] > 0] | np.uint64(1 << 63)])
    return np.unique(runs, return_counts=True)


def most_frequent(runs: np.ndarray, counts: np.ndarray, n: int = PROFILE_RUNS) -> np.ndarray:
    """The ``n`` most frequent runs, most frequent first, ties by the run's number."""
    if len(runs) > 4 * n:
        least = np.partition(counts, len(counts) - n)[len(counts) - n]
        runs, counts = runs[counts >= least], counts[counts >= least]
    return runs[np.argsort(-counts, kind="stable")[:n]]


class Profiles:
    """Profiles of several languages in one table: a row per run, its rank in each language."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.runs = np.unique(np.concatenate([np.zeros(1, np.uint64), *(profiles[x] for x in self.languages)]))
        self.ranks = np.full((len(self.runs), len(self.languages)), -1, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.runs, profiles[language]), i] = np.arange(len(profiles[language]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance, ties in alphabetical order, and how much of the largest distance is missing."""
        own = most_frequent(*letter_runs(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        place = np.minimum(np.searchsorted(self.runs, own), len(self.runs) - 1)
        ranks = np.where((self.runs[place] == own)[:, None], self.ranks[place], -1)
        apart = np.where(ranks < 0, PROFILE_RUNS, np.abs(ranks - np.arange(len(own))[:, None]))
        distances = apart.sum(0)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PROFILE_RUNS * len(own))


def learn_profiles(documents: DataFrame) -> Profiles:
    """Learn a profile for each non-null ``lang`` from all given texts.

    Workers add up the runs of the texts they read, so what is shuffled is one count per
    run, language and task. The driver receives ``PROFILE_RUNS`` runs per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for language, parts in held.items():
                runs, place = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
                times = np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(times)],
                                                 ["lang", "run", "times"])
            held.clear()

        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                held.setdefault(language, []).append(letter_runs(text.as_py()))
                size += len(held[language][-1][0])
                if size > HELD_RUNS:
                    yield from rows()
                    size = 0
        yield from rows()

    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    times = known.mapInArrow(count, "lang string, run long, times long").groupBy("lang", "run").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "run")
    top = times.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_RUNS)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.run)
    return Profiles({language: np.array(runs, np.int64).view(np.uint64) for language, runs in profiles.items()})


def add_language(documents: DataFrame, profiles: Profiles, name: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add each whole text's closest language and a score from 0 to 1.

    Texts that are null or have no letter get ``UNKNOWN`` and 0. All columns of ``documents``
    stay, but for those of the new columns' names, which are replaced.
    """
    kept = documents.drop(name, score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.closest(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], [*batch.schema.names, name, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(name, T.StringType()), T.StructField(score, T.DoubleType())]))


HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 = 1"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of all documents; a third of the ids is held out of the profiles."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    found = add_language(documents.select("doc_id", "text"), profiles, score="score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
