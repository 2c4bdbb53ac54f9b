import pytest
from pyspark.sql import functions as F

from ledgerline.operators.occurrence import number_occurrences, number_occurrences_window
from ledgerline.plans import matching as m
from tests.oracle import assert_same

CASES = [
    (m.line_pairs, m.LINE_PAIRS_SQL),
    (m.key_multiplicity_profile, m.KEY_MULTIPLICITY_PROFILE_SQL),
    (m.unmatched_invoice_lines, m.UNMATCHED_INVOICE_LINES_SQL),
    (m.cross_pair_counts, m.CROSS_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_occurrences_split_hot_key_over_partitions(spark):
    rows = [("HOT" if i % 3 else f"k{i % 17}", i % 5 if i % 7 else None, i) for i in range(3000)]
    rows += [(None, 1, 5000), (None, 1, 5001)]
    df = spark.createDataFrame(rows, "k string, v int, id long")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    fast = {r.id: r.occurrence for r in number_occurrences(df, ["k"], order, partitions=11).collect()}
    plain = {r.id: r.occurrence for r in number_occurrences_window(df, ["k"], order).collect()}
    assert fast == plain
    assert fast[5000] == fast[5001] == 1


def _pairs(spark, declared, invoiced, literal=False):
    # Made-up lines for the test: one key, quantities as given.
    dec = spark.createDataFrame(
        [("PE", "9001", "P1", None, q, "f", i) for i, q in enumerate(declared)],
        "country string, invoice_no string, product string, origin string, pair_qty long, "
        "source_file string, row_no long")
    inv = spark.createDataFrame(
        [("PE", "9001", "P1", None, q, (i + 1) * 10, i) for i, q in enumerate(invoiced)],
        "country string, invoice_no string, product string, origin string, pair_qty long, "
        "line_no int, _tiebreak long")
    out = m.pair_lines(dec, inv, drop_single_vs_many=literal).orderBy("occurrence").collect()
    return [(r.dec_pair_qty, r.inv_pair_qty) for r in out]


def test_positional_pairing_hand_cases(spark):
    assert _pairs(spark, [5, 2], [2, 5]) == [(2, 2), (5, 5)]
    assert _pairs(spark, [2, 5], [5]) == [(2, 5), (5, None)]
    assert _pairs(spark, [5], [2, 5]) == [(5, 2), (None, 5)]
    assert _pairs(spark, [5], [2, 5], literal=True) == [(None, 2), (None, 5)]


def test_keys_are_not_concatenated(spark):
    # Made-up keys for the test: 91+2A and 912+A would collide if concatenated.
    dec = spark.createDataFrame([("PE", "91", "2A", None, 1, "f", 1)],
                                "country string, invoice_no string, product string, origin string, "
                                "pair_qty long, source_file string, row_no long")
    inv = spark.createDataFrame([("PE", "912", "A", None, 1, 10, 0)],
                                "country string, invoice_no string, product string, origin string, "
                                "pair_qty long, line_no int, _tiebreak long")
    assert m.pair_lines(dec, inv).count() == 2


def test_crowded_keys_pair_like_others(spark):
    """Each line moves once; keys with very many lines are spread over tasks and give the same pairs."""
    dec = spark.range(60).selectExpr(
        "'PE' AS country", "if(id % 9 = 0, null, concat('9', id % 4)) AS invoice_no", "'A' AS product", "if(id % 5 = 0, null, 'US') AS origin",
        "id % 7 AS pair_qty", "'f' AS source_file", "id AS row_no")
    inv = spark.range(50).selectExpr(
        "'PE' AS country", "concat('9', id % 6) AS invoice_no", "'A' AS product", "if(id % 3 = 0, null, 'US') AS origin", "id % 8 AS pair_qty",
        "id AS line_no", "1 AS line_amount", "1 AS unit_price", "'h' AS hts", "id AS _tiebreak")
    plain, spread = m.pair_lines(dec, inv), m.pair_lines(dec, inv, crowded_from=12)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(plain) == rows(spread) and plain.columns == spread.columns
    assert plain.where("_dec").count() == 60 and plain.where("_inv").count() == 50
    shuffles = plain.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles == 1
