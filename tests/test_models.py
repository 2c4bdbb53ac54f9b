from pyspark.sql import functions as F

from ledgerline.plans import models as mo
from ledgerline.plans.audit import MONTH
from ledgerline.tables import Tables
from tests.test_country_rules import folder_of, lines, rate


def test_suggestions_beat_or_match_the_invoice_code_on_held_out_products(spark, sf001):
    for row in mo.holdout_accuracy(spark, sf001).collect():
        assert row.accuracy >= row.invoice_code_accuracy
        assert row.accuracy > 0.9
        assert round(row.coded_accuracy * row.coded_products) >= round(row.invoice_code_accuracy * row.products)


def test_every_unclassified_product_gets_one_suggestion(spark, sf001):
    out = mo.hts_suggestion_model(spark, sf001)
    assert out.groupBy("country", "product").count().where("count > 1").count() == 0
    assert out.where(F.col("suggested_hts").isNull() & F.col("invoice_code").isNotNull()).count() == 0


def test_products_invoiced_without_a_code_are_kept_and_get_suggestions(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame(
        [("PE", "AAA1", "11112222"), ("PE", "AAA1", None), ("PE", "AAA1", ""), ("PE", "AAA1", ""), ("PE", "AAA2", None), ("PE", "AAA2", ""),
         ("PE", "BBB1", ""), ("PE", None, "11112222"), ("US", "CCC1", None)], "ship_to_country string, product_no string, hts string")
    feats = mo.product_features(lines).withColumn("description", F.lit(None).cast("string"))
    assert {r["product"]: r.invoice_code for r in feats.collect()} == {"AAA1": "11112222", "AAA2": None, "BBB1": None}
    known, unknown = feats.where("product = 'AAA1'").withColumn("master_hts", F.lit("99998888")), feats.where("product != 'AAA1'")
    found = {r["product"]: (r.suggested_hts, r.strategy) for r in mo.suggest(unknown, mo.fit_suggestions(known)).collect()}
    assert found == {"AAA2": ("99998888", "family_map"), "BBB1": (None, None)}


def test_words_of_one_letter_tell_products_apart(spark):
    # Made-up products for the test; only the last letter of the description differs.
    rows = [("PE", "AAA1", "adapter a", None, None, "AAA", "1111"), ("PE", "BBB1", "adapter b", None, None, "BBB", "2222"),
            ("PE", "CCC1", "adapter a", None, None, "CCC", None), ("PE", "DDD1", "adapter b", None, None, "DDD", None)]
    names = ["country", "product", "description", "invoice_code", "prefix", "family", "master_hts"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    model = mo.fit_suggestions(df.where("master_hts IS NOT NULL"))
    found = {r["product"]: r.suggested_hts for r in mo.suggest(df.where("master_hts IS NULL").drop("master_hts"), model).collect()}
    assert found == {"CCC1": "1111", "DDD1": "2222"}


def test_risk_model_ranks_held_out_month(spark, sf001):
    scored, auc = mo.discrepancy_scores(Tables(spark, sf001))
    assert auc > 0.6
    rows = scored.collect()
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert len({r[MONTH] for r in rows}) == 1


def test_an_extract_of_one_month_has_no_risks(spark, tmp_path):
    made = lines([{}, {"qty": "7"}], [{}, {}], "PE", ("84713000", "8471300000"))
    rows = mo.discrepancy_risk_model(spark, folder_of(spark, tmp_path, **made, tariff_rates=[rate("PE", "8471300000")])).collect()
    assert [r.risk for r in rows] == [None, None]
