import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.fill import fill_down
from ledgerline.operators.occurrence import number_occurrences, number_occurrences_window
from ledgerline.operators.period import latest_month_period, month_number_period, period_label
from ledgerline.plans.declarations import FILL_DOWN_DECLARATIONS_SQL
from ledgerline.plans.declared import HEADER_COLUMNS
from ledgerline.tables import read_table
from tests.oracle import assert_same


def test_fill_down_hand_case(spark):
    df = spark.createDataFrame(
        [("f", 1, None), ("f", 2, "A"), ("f", 3, None), ("f", 4, "B"), ("f", 5, None),
         ("g", 1, None), ("g", 2, "C")], "file string, row long, v string")
    out = fill_down(df, ["v"], "file", "row", block_rows=2).orderBy("file", "row")
    assert [r.v for r in out.collect()] == [None, "A", "A", "B", "B", None, "C"]


def test_fill_down_across_small_blocks_matches_single_window(spark, sf001):
    rows = read_table(spark, sf001, "declaration_rows")
    filled = fill_down(rows, HEADER_COLUMNS, "source_file", "row_no", block_rows=7)
    out = filled.select("source_file", "row_no", *HEADER_COLUMNS)
    assert_same(out, sf001, FILL_DOWN_DECLARATIONS_SQL)


def _days(spark, values):
    return spark.createDataFrame([(v,) for v in values], "d date")


def test_period_year_aware_and_literal(spark):
    d = dt.date
    one = _days(spark, [d(2021, 12, 30), d(2021, 12, 31), d(2022, 1, 3)])
    assert latest_month_period(one, "d").first() == (d(2022, 1, 3), d(2022, 1, 3))
    assert month_number_period(one, "d").first() == (d(2022, 1, 3), d(2022, 1, 3))
    two = _days(spark, [d(2021, 12, 31), d(2022, 1, 3), d(2022, 1, 4)])
    assert latest_month_period(two, "d").first() == (d(2022, 1, 3), d(2022, 1, 4))
    assert month_number_period(two, "d").first() == (d(2021, 12, 31), d(2021, 12, 31))


def test_period_label(spark):
    p = spark.createDataFrame([(dt.date(2021, 7, 1), dt.date(2021, 7, 31))], "first_day date, last_day date")
    row = period_label(p).first()
    assert (row.week, row.label) == ("30", "01.07.2021 al 31.07.2021")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_occurrences_do_not_depend_on_reused_exchanges(spark, reuse):
    rows = spark.range(400_000).selectExpr("IF(id % 3 = 0, 'hot', CAST(id % 1000 AS string)) AS key", "hash(id) AS place", "id")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        order = [F.col("place"), F.col("id")]
        found = number_occurrences(rows, ["key"], order).withColumnRenamed("occurrence", "found")
        plain = number_occurrences_window(rows, ["key"], order).select("id", "occurrence")
        assert found.join(plain, "id").where("found != occurrence").count() == 0
        assert found.count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
