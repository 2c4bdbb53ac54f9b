from pyspark.sql import functions as F

from ledgerline.functions import compare as C
from ledgerline.functions.tax import expected_duty, expected_vat
from ledgerline.plans import basic as b
from ledgerline.plans.matching import KEY, basic_declarations
from ledgerline.tables import Tables


def test_counts_equal_brute_force_all_pairs(spark, sf001):
    t = Tables(spark, sf001)
    report = b.basic_report(t)
    dec = b._declared_side(t)
    inv = b._invoice_side(t, basic_declarations(t.declaration_rows), b.BASIC_MONTH_TOKEN).dropDuplicates(["line_id"])
    # Brute force on small tables only: every invoice line times every declared line of its key.
    pairs = inv.alias("i").join(dec.alias("d"), KEY, "left")
    checks = {}
    for c in b.VALUE_CHECKS:
        checks[c] = C.compare_basic(F.col(f"i.{c}").cast("string"), F.col(f"d.{c}").cast("string"))
    duty = expected_duty(F.col("i.amount"), F.col("d.fee"), F.col("i.tax_duty_rate"))
    vat = F.when(F.col("country") == "CO", expected_vat(duty, F.col("i.amount"), F.col("d.fee"),
                                                        F.col("i.tax_vat_rate"), F.col("d.fx"), "converted_result")) \
        .otherwise(expected_vat(duty, F.col("i.amount"), F.col("d.fee"), F.col("i.tax_vat_rate")))
    checks["duty"] = C.compare_basic(F.bround(duty, 2), F.col("d.duty"))
    checks["vat"] = C.compare_basic(F.bround(vat, 2), F.col("d.vat"))
    graded = pairs.select(F.col("i.line_id").alias("line_id"), *[v.alias(k) for k, v in checks.items()])
    brute = graded.groupBy("line_id").agg(*[
        F.count_if(F.col(c) == s).alias(f"{s.lower()}_{c}")
        for c in b.CHECKS for s in (C.EQUAL, C.DIFFERENT, C.BLANK)]).collect()
    brute = {r.line_id: r.asDict() for r in brute}
    got = report
    cols = [f"{s}_{c}" for c in b.CHECKS for s in ("equal", "different", "blank")]
    inv_ids = {r.line_id: r for r in inv.select("line_id", *KEY, "line_no").collect()}
    by_line = {}
    for row in got.collect():
        by_line[(row.country, row.invoice_no, row.product, row.line_no)] = {c: row[c] for c in cols}
    assert len(brute) == len(inv_ids)
    for line_id, counts in brute.items():
        r = inv_ids[line_id]
        mine = by_line[(r.country, r.invoice_no, r.product, r.line_no)]
        assert {c: counts[c] for c in cols} == mine, line_id
