from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.functions import compare as C
from ledgerline.functions.parse import day_first_date, plain_decimal, rounded_quantity, truncated_quantity
from ledgerline.functions.tax import expected_duty, expected_vat, round_measure
from ledgerline.functions.text import normalize_product, strip_float_suffix, strip_leading_zeros


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_normalize_product(spark):
    got = _eval(spark, [("AB#1#2",), ("AB C D",), ("AB C#1",), (None,)], "p string", normalize_product("p"))
    assert got == ["AB#1", "AB C", "AB", None]


def test_quantities_truncate_on_invoice_and_round_on_declaration(spark):
    assert _eval(spark, [("       2.960",), ("N/A",), ("3",)], "q string", truncated_quantity("q")) == [2, None, 3]
    assert _eval(spark, [("2.96",), ("2.5",), ("3.5",), ("-",)], "q string", rounded_quantity("q")) == [3, 2, 4, None]


def test_plain_decimal_and_strict_dates(spark):
    got = _eval(spark, [("12.5",), ("-",), ("12,345.60",), (" 5",), ("-3",)], "v string", plain_decimal("v"))
    assert got == [D("12.5000"), None, None, None, D("-3.0000")]
    got = _eval(spark, [("01.07.2021",), ("2021-07-01",), ("31.02.2024",)], "d string", day_first_date("d"))
    assert [str(x) if x else None for x in got] == ["2021-07-01", None, None]


def test_id_cleanup(spark):
    assert _eval(spark, [("800.0",)], "v string", strip_float_suffix("v")) == ["800"]
    assert _eval(spark, [("00120",)], "v string", strip_leading_zeros("v")) == ["120"]


def test_half_even_rounding(spark):
    got = _eval(spark, [(D("0.25"),), (D("0.35"),)], "v decimal(18,4)", round_measure(F.col("v")))
    assert got == [D("0.2"), D("0.4")]


def _taxes(spark, fx, mode, local_duty):
    df = spark.createDataFrame([(D("1000"), D("10"), D("0.06"), D("0.19"), fx)],
                               "a decimal(18,4), fee decimal(18,4), d decimal(9,6), v decimal(9,6), fx decimal(18,6)")
    duty = expected_duty(F.col("a"), F.col("fee"), F.col("d"), F.col("fx") if local_duty else None)
    out = df.withColumn("duty", duty).withColumn(
        "vat", expected_vat(F.col("duty"), F.col("a"), F.col("fee"), F.col("v"), F.col("fx"), mode))
    r = out.select(round_measure(F.col("duty")).alias("duty"), round_measure(F.col("vat")).alias("vat")).first()
    return r.duty, r.vat


def test_tax_formulas_by_country(spark):
    assert _taxes(spark, D("1"), "plain", False) == (D("60.6"), D("203.4"))
    assert _taxes(spark, D("20"), "converted_result", False) == (D("60.6"), D("4068.3"))
    assert _taxes(spark, D("3800"), "converted_base", True) == (D("230280.0"), D("765755.1"))


def _grade(spark, pairs, rule, schema="a double, b double"):
    return _eval(spark, pairs, schema, rule(F.col("a"), F.col("b")))


def test_exact_and_tolerance_rules(spark):
    assert _grade(spark, [(None, None), (1.0, None), (None, 1.0)], C.compare_exact) == [
        C.EQUAL, C.BLANK_IN_DECLARATION, C.BLANK_IN_INVOICE]
    assert _grade(spark, [(100.0, 109.9), (100.0, 110.0)], C.compare_absolute) == [C.EQUAL, C.DIFFERENT]
    rel = lambda a, b: C.compare_relative(a.cast("decimal(18,4)"), b.cast("decimal(18,4)"))
    assert _grade(spark, [(98.5, 101.5), (98.5, 101.6), (-100.0, -200.0)], rel) == [
        C.EQUAL, C.DIFFERENT, C.DIFFERENT]
    zero = lambda a, b: C.with_zero_rule(C.compare_absolute(a, b), a, b)
    assert _grade(spark, [(0.0, 5.0), (0.0, None), (0.0, 0.0)], zero) == [
        C.ZERO_IN_INVOICE, C.ZERO_IN_INVOICE, C.EQUAL]
    zero_after_blanks = lambda a, b: C.with_zero_rule(C.compare_absolute(a, b), a, b, blanks_first=True)
    assert _grade(spark, [(0.0, None)], zero_after_blanks) == [C.BLANK_IN_DECLARATION]


def test_text_rules(spark):
    schema = "a string, b string"
    forbidden = lambda a, b: C.with_forbidden(C.compare_exact(a, b), a)
    assert _grade(spark, [("DDP", "DDP")], forbidden, schema) == [C.INVALID_IN_INVOICE]
    pairs = (("85285220000F", "84714900200J"), ("84715010900N", "84714900200J"))
    accepted = lambda a, b: C.with_accepted_pairs(C.compare_exact(a, b), a, b, pairs)
    assert _grade(spark, [("84715010900N", "84714900200J"), ("84714900200J", "84715010900N")],
                  accepted, schema) == [C.ACCEPTED_PAIR, C.DIFFERENT]
    assert _grade(spark, [("01012100", "1012100")], lambda a, b: C.compare_master(a, b, True), schema) == [C.EQUAL]
    assert _grade(spark, [("01012100", "1012100")], lambda a, b: C.compare_master(a, b, False), schema) == [
        C.DIFFERENT]
    assert _grade(spark, [("X", None)], lambda a, b: C.compare_master(a, b), schema) == [C.BLANK_IN_MASTER]
    assert _grade(spark, [(None, None)], C.compare_basic, schema) == [C.BLANK]
