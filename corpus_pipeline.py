"""Turn raw documents into packed training sequences.

The stages keep the documents in a known language, then those of good quality, then one
of each group of near duplicates, and pack the rest into sequences of token ids. Each stage
takes the documents that the one before has kept; all but the last return their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.chunk_encoder import tokenizer_json
from ledgerline.llm.languages import UNKNOWN, add_language, learn_profiles
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import ACCEPTED_SCORE, add_quality, fit_quality
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

#: Texts that resemble no profile more than this are in none of the known languages; ordinary short texts reach 0.4.
LEAST_LANGUAGE_SCORE = 0.2


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``docs`` has it."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language that ``lang`` names.

    Where no document names its language, there is nothing to compare with, and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    language, score = unused_name(docs, "found_language"), unused_name(docs, "language_score")
    found = add_language(docs, profiles, language, score)
    return found.where((F.col(language) != UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality, learned from the table ``labels``, is likely bad.

    Null and empty texts are scored like any other text. Repeated rows and ids stay or go together where their texts are equal. Without labels of
    both kinds nothing can be learned, and all documents stay.
    """
    weights = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    score = unused_name(docs, "quality_score")
    return add_quality(docs, weights, score).where(F.col(score) >= ACCEPTED_SCORE).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    It is the one with the smallest doc_id. Texts without words are in no group, and all stay.
    """
    found = near_duplicate_groups(docs).where("kept AND group_key IS NOT NULL").groupBy("group_key")
    chosen = found.agg(F.min(F.struct("doc_id", "text_key")).alias("chosen")).select("chosen.*")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False)).alias("has_words"))
    copies = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    single = rows.where("has_words").withColumn("copy", F.row_number().over(copies)).where("copy = 1").alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("r.text_key") == F.col("c.text_key"))
    kept = single.join(chosen.alias("c"), same, "left_semi").select("row")
    return kept.unionByName(rows.where("NOT has_words").select("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096; one row per piece of a document.

    A null or empty text is its end token alone. Repeated rows and rows without an id are packed each.
    """
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("good quality", keep_good_quality),
    ("one of near duplicates", keep_one_of_near_duplicates),
    ("packed sequences", pack_sequences),
]


def stage_results(spark: SparkSession, sf_dir: str, stages: list) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to the table ``documents``, one after the other; each result is written to the shared work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    *_, (_, packed) = stage_results(spark, sf_dir, STAGES)
    return packed


def kept_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many documents of each source are left after each stage, to find sources that lose most of theirs.

    One row per source and stage, also where none is left, with the share of the source's documents. Stage 0 is the
    whole table. Packing keeps every document, so it isn't listed. Documents without a source form a source of their own.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    results = [("all documents", docs), *stage_results(spark, sf_dir, STAGES[:-1])]
    left = None
    for number, (_, kept) in enumerate(results):
        counts = kept.groupBy("source").agg(F.count("*").alias("documents")).withColumn("stage", F.lit(number))
        left = counts if left is None else left.unionByName(counts)
    numbers = [F.coalesce(F.sum(F.when(F.col("stage") == n, F.col("documents"))), F.lit(0)) for n in range(len(results))]
    stages = F.array(*[F.struct(F.lit(n).alias("stage"), F.lit(results[n][0]).alias("name"), numbers[n].alias("documents"),
                                (numbers[n] / numbers[0]).alias("share")) for n in range(len(results))])
    return left.groupBy("source").agg(stages.alias("stages")).select("source", F.inline("stages"))
