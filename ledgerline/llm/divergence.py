"""How far the sources of a language differ in their wording, by count-level bitmaps.

Each (language, source) group gives every kept term a smoothed frequency that depends on
the term's count in the group alone. So a group is a set of count levels, each with the
bitmap of the terms that have this count. For two groups, the popcount of the AND of two
levels' bitmaps is the number of terms with that pair of counts; times the difference of the
two frequencies, and summed over all pairs of levels, this gives the groups' distance. The terms
that a group lacks are one more level, the complement of its others.

Terms are dealt to blocks, and inside a block they are ordered by their frequency, so a
64-bit word holds terms of like counts and few levels. A block is a task's whole work; its size in
cells has a bound, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import byte_set, terms, text_slices
from ledgerline.operators.stage import materialize
from ledgerline.tables import table_path

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SMOOTHING = 5
SCALE = 1_000_000_000
#: Cells (a term's count in one source) of a block; rows of counts that a worker holds before it passes them on.
BLOCK_CELLS, HELD_ROWS = 1 << 16, 1 << 20
#: Pairs of levels that are compared at a time.
LEVEL_PAIRS = 1 << 22


def _slice_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each group's terms in a slice of texts: term, group, occurrences, and texts that hold it."""
    words, counts = terms(data, offsets, LETTERS)
    coded = words.dictionary_encode()
    codes, size = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(1, len(coded.dictionary))
    rows = np.repeat(np.arange(len(counts)), counts)
    in_text, repeats = np.unique(rows * size + codes, return_counts=True)
    cells, place = np.unique(groups[in_text // size] * size + in_text % size, return_inverse=True)
    return coded.dictionary.take(pa.array(cells % size)), cells // size, np.bincount(place, repeats, len(cells)).astype(np.int64), np.bincount(place, minlength=len(cells))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by (lang, source). Each group also has a row with the empty term, so that none is missing."""
    names = ["lang", "source", "term", "n", "docs"]
    held: list[pa.Table] = []
    size = 0

    def merged() -> pa.Table:
        whole = pa.concat_tables(held).group_by(names[:3], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return whole.select([*names[:3], "n_sum", "docs_sum"]).rename_columns(names)

    for batch in batches:
        keys = pa.table({c: batch.column(c).fill_null("") for c in ("lang", "source")})
        known = keys.group_by(["lang", "source"], use_threads=False).aggregate([])
        place = {pair: i for i, pair in enumerate(zip(*(known.column(c).to_pylist() for c in ("lang", "source")), strict=True))}
        groups = np.array([place[pair] for pair in zip(*(keys.column(c).to_pylist() for c in ("lang", "source")), strict=True)], np.int64)
        none = pa.array(np.zeros(known.num_rows, np.int64))
        held.append(pa.table([known.column("lang"), known.column("source"), pa.array([""] * known.num_rows), none, none], names))
        for row, data, offsets in text_slices(batch.column("text")):
            term, group, n, docs = _slice_counts(data, offsets, groups[row:row + len(offsets) - 1])
            own = known.take(pa.array(group))
            held.append(pa.table([own.column("lang"), own.column("source"), term, pa.array(n), pa.array(docs)], names))
            size += len(n)
            if size > HELD_ROWS:
                held = [merged()]
                size = held[0].num_rows
                if size > HELD_ROWS // 2:
                    yield from held[0].to_batches(max_chunksize=1 << 16)
                    held, size = [], 0
    if held:
        yield from merged().to_batches(max_chunksize=1 << 16)


def _levels(source: np.ndarray, term: np.ndarray, count: np.ndarray, p: np.ndarray, absent: np.ndarray, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every 64 terms: the sources' levels as (source, frequency, bitmap), ordered by source."""
    order = np.lexsort((count, source, term >> 6))
    source, term, count, p = source[order], term[order], count[order], p[order]
    new = np.ones(len(term), bool)
    new[1:] = (np.diff(term >> 6) != 0) | (np.diff(source) != 0) | (np.diff(count) != 0)
    first = np.flatnonzero(new)
    bits = np.bitwise_or.reduceat(np.uint64(1) << (term & 63).astype(np.uint64), first) if len(first) else np.zeros(0, np.uint64)
    edges = np.searchsorted(term[first] >> 6, np.arange(((n_terms + 63) >> 6) + 1))
    for word, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        left = min(64, n_terms - 64 * word)
        own, present = source[first[low:high]], np.zeros(len(absent), np.uint64)
        np.bitwise_or.at(present, own, bits[low:high])
        rest = ~present & np.uint64((1 << left) - 1)
        sources = np.concatenate([own, np.arange(len(absent))])
        by_source = np.argsort(sources, kind="stable")
        yield sources[by_source], np.concatenate([p[first[low:high]], absent])[by_source], np.concatenate([bits[low:high], rest])[by_source]


def block_distances(block: pa.Table) -> pa.Table:
    """The distance that one block of terms adds for each pair of a language's sources.

    A row without a term stands for a source and has its frequency for terms that it lacks.
    """
    is_source = block.column("term").is_null().to_numpy()
    listed = block.filter(pa.array(is_source)).sort_by("source")
    cells = block.filter(pa.array(~is_source))
    names = listed.column("source").combine_chunks()
    absent = listed.column("p").to_numpy()
    source = pc.index_in(cells.column("source"), value_set=names).to_numpy().astype(np.int64)
    coded = cells.column("term").combine_chunks().dictionary_encode()
    term = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    totals = np.zeros(len(coded.dictionary), np.int64)
    totals[term] = cells.column("total").to_numpy()
    place = np.empty(len(totals), np.int64)
    place[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
    sums = np.zeros((len(names), len(names)), np.int64)
    for own, p, bits in _levels(source, place[term], cells.column("n").to_numpy(), cells.column("p").to_numpy(), absent, len(totals)):
        starts = np.searchsorted(own, np.arange(len(names)))
        step = max(1, LEVEL_PAIRS // len(own))
        for low in range(0, len(own), step):
            joint = np.bitwise_count(bits[low:low + step, None] & bits).astype(np.int64)
            joint *= np.abs(p[low:low + step, None] - p)
            np.add.at(sums, own[low:low + step], np.add.reduceat(joint, starts, axis=1))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([block.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[a, b])], ["lang", "source", "item", "value"])


def _frequency(count: str, size: str) -> str:
    """SQL of a smoothed frequency in parts of ``SCALE``; decimals, because the product outgrows 64 bits."""
    return f"1L + CAST({SCALE} AS decimal(10,0)) * CAST({count} + {SMOOTHING} AS decimal(20,0)) div CAST(greatest({size} + {SMOOTHING} * terms, 1) AS decimal(20,0))"


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_documents`` of its documents hold.

    ``documents`` needs ``text``, ``lang`` and ``source``; null ones count as empty text, and
    other columns play no part. Terms are runs of letters and of characters beyond ASCII, A-Z in lower case.
    Repeated rows count each. Returns, per (lang, source), two ranked lists: ``part`` "pair" has every other source with its distance,
    largest first; "term" has the terms that the source uses more than the language as a whole, up to ``top_terms``. A language
    without kept terms has distances of 0. An empty table gives no rows. One language may have some thousands of sources; a
    task holds one number for each pair.
    """
    counted = documents.select("lang", "source", "text").mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = materialize(by_source.groupBy("lang", "term")
                       .agg(F.collect_list(F.struct("source", "n")).alias("cells"), F.sum("n").alias("total"), F.sum("docs").alias("docs"))
                       .where((F.col("docs") >= least_documents) | (F.col("term") == "")), "divergence-terms")
    cells = kept.where("term <> ''").select("lang", "term", "total", F.inline("cells"))
    languages = kept.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"), F.sum("total").alias("lang_size"),
        F.expr(f"CAST(1 + sum(size(cells)) DIV {BLOCK_CELLS} AS long)").alias("blocks"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = (kept.where("term = ''").select("lang", F.inline("cells")).drop("n").join(sizes, ["lang", "source"], "left")
              .join(languages, "lang").withColumn("size", F.coalesce("size", F.lit(0))))
    groups = materialize(groups, "divergence-groups")
    rated = cells.join(groups, ["lang", "source"]).withColumns({"p": F.expr(_frequency("n", "size")), "q": F.expr(_frequency("total", "lang_size"))})

    columns = ("lang", "block", "source", "term", "total", "n", "p")
    dealt = rated.withColumn("block", F.expr("pmod(xxhash64(term), blocks)")).select(*columns).unionByName(
        groups.withColumns({"block": F.expr("explode(sequence(0L, blocks - 1))"), "term": F.lit(None).cast("string"), "total": F.lit(0).cast("long"),
                            "n": F.lit(0).cast("long"), "p": F.expr(_frequency("0", "size"))}).select(*columns))
    parts = dealt.groupBy("lang", "block").applyInArrow(block_distances, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    typical = rated.where("n > 0 AND p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
            .unionByName(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
                         .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances of all sources of each language, and each source's typical terms."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
