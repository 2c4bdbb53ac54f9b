from datetime import date

import corpus_pipeline
from corpus_pipeline import keep_good_quality, keep_known_languages, keep_one_of_near_duplicates

SCHEMA = ("doc_id long, text string, lang string, copy string, row int, quality_score string, Found_Language int, "
          "language_score string, text_key date, has_words string")
TEXT = "the cat sat on the mat and looked at the dog in the garden of the house"
OTHER = "two friends went for a long walk by the river and then had tea with their aunt"


OTHER_VALUES = ("c", 1, "s", 7, "l", date(2024, 8, 1), "h")


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, *OTHER_VALUES) for i, t, lang in rows], SCHEMA)


def ids(df):
    assert [f"{f.name} {f.dataType.simpleString()}" for f in df.schema] == SCHEMA.replace(" long", " bigint").split(", ")
    rows = df.collect()
    assert all(tuple(r)[3:] == OTHER_VALUES for r in rows)
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows)


def test_languages(spark):
    docs = table(spark, [(1, TEXT, "en"), (2, "123 !!", "en"), (3, None, None), (4, "", "en"), (None, OTHER, None), (5, "жщ цъ шю", None)])
    assert ids(keep_known_languages(spark, docs, "")) == [(False, 1, TEXT), (True, 0, OTHER)]
    assert ids(keep_known_languages(spark, docs.limit(0), "")) == []


def test_quality(spark, tmp_path):
    good, bad = "a calm and useful text about rivers and boats", "buy now!!! $$$ cheap cheap cheap"
    rows = [(i, f"{good} {i}" if i % 2 else f"{bad} {i}", "en") for i in range(200)]
    odd = [(None, good, None), (None, None, "en"), (1, f"{good} 1", "en"), (900, "", "en"), (901, f"{good} " * 20_000, None)]
    docs = table(spark, rows + odd)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150)] + [(None, 1), (3, None), (5000, 0)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = ids(keep_good_quality(spark, docs, str(tmp_path)))
    assert [x for x in kept if x[2].startswith((good, "buy"))] == sorted((i is None, i or 0, t) for i, t, _ in rows + odd if t and t.startswith(good))
    assert ids(keep_good_quality(spark, docs.limit(0), str(tmp_path))) == []
    labels.where("quality = 1").write.parquet(f"{tmp_path}/one/labels.parquet")
    assert len(ids(keep_good_quality(spark, docs, f"{tmp_path}/one"))) == len(rows + odd)


def test_one_of_each_group_stays(spark):
    docs = table(spark, [(5, TEXT, "en"), (3, TEXT.upper(), "en"), (3, TEXT.upper(), "en"), (3, OTHER, "en"), (7, None, "en"), (7, None, "en"),
                         (8, " ", None), (None, OTHER + " x y z w v u", None), (9, "short", None)])
    assert ids(keep_one_of_near_duplicates(spark, docs, "")) == [
        (False, 3, TEXT.upper()), (False, 3, OTHER), (False, 7, ""), (False, 7, ""), (False, 8, " "), (False, 9, "short"),
        (True, 0, OTHER + " x y z w v u")]


def test_whole_pipeline(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    good = keep_good_quality(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001)
    kept = {r.doc_id for r in good.collect()}
    assert sum(i in kept for i in labels if labels[i]) > 0.99 * sum(labels.values())
    pieces = corpus_pipeline.run(spark, sf001).toPandas()
    assert set(pieces.doc_id) < kept <= docs.keys()
    assert pieces.groupby("sequence_id").length.sum().max() == 4096


def test_what_each_source_keeps(spark, tmp_path):
    """Made-up sources: one with copies, one whose only text has no letters, and documents without a source."""
    rows = [(1, TEXT, "en", "copies"), (2, TEXT, "en", "copies"), (3, OTHER, "en", "copies"), (4, "12 34", "en", "numbers"), (5, f"{OTHER} and {TEXT}", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {}
    for row in corpus_pipeline.kept_by_source(spark, str(tmp_path)).orderBy("stage").collect():
        found.setdefault(row.source, []).append((row.documents, round(row.share, 2)))
    assert found == {"copies": [(3, 1), (3, 1), (3, 1), (2, 0.67)], "numbers": [(1, 1), (0, 0), (0, 0), (0, 0)], None: [(1, 1)] * 4}
