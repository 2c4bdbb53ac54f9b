"""Learned helpers for manual review: classification suggestions and discrepancy risk."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.stage import materialize
from ledgerline.plans.audit import MONTH, backfill_reports
from ledgerline.plans.dimensions import audited_invoice_lines
from ledgerline.plans.reconcile import STATUS_COLUMNS
from ledgerline.sources.classification import classified_products
from ledgerline.tables import Tables

# Candidate strategies for a product's master code, from most to least specific feature.
STRATEGIES = ("own_code", "code_map", "prefix_map", "description_vote", "family_map")


def product_features(lines: DataFrame) -> DataFrame:
    """Per invoiced (country, product): its most frequent invoice code, that code's 6-digit prefix,
    and the product family (first three characters). Products without any code keep NULL for both codes."""
    code = F.when(F.col("hts") != "", F.col("hts"))
    codes = (audited_invoice_lines(lines).where(F.col("product").isNotNull())
             .groupBy("country", "product", code.alias("code")).agg(F.count("*").alias("n"))
             .groupBy("country", "product").agg(
                 F.max_by("code", F.when(F.col("code").isNotNull(), F.struct("n", "code"))).alias("invoice_code")))
    return codes.select("country", "product", "invoice_code",
                        F.substring("invoice_code", 1, 6).alias("prefix"),
                        F.substring("product", 1, 3).alias("family"))


def _majority(train: DataFrame, feature: str) -> DataFrame:
    """Most frequent master code per (country, feature value), ties to the larger code."""
    counts = train.groupBy("country", feature, "master_hts").agg(F.count("*").alias("n"))
    return counts.groupBy("country", feature).agg(
        F.max_by("master_hts", F.struct("n", F.col("master_hts"))).alias(f"{feature}_guess"))


def _words(df: DataFrame) -> DataFrame:
    """Distinct lower-case words of each product's description."""
    return (df.select("country", "product", F.explode(F.split(F.lower(F.coalesce("description", F.lit(""))),
                                                               r"[^a-z0-9]+")).alias("word"))
            .where(F.length("word") > 0).distinct())


def _word_table(train: DataFrame) -> DataFrame:
    """Per (country, word): the code most often classified with it and that code's share."""
    labelled = _words(train).join(train.select("country", "product", "master_hts"), ["country", "product"])
    counts = labelled.groupBy("country", "word", "master_hts").agg(F.count("*").alias("n"))
    return counts.groupBy("country", "word").agg(
        F.max_by(F.struct("master_hts", "n"), F.struct("n", F.col("master_hts"))).alias("top"),
        F.sum("n").alias("total")).select(
        "country", "word", F.col("top.master_hts").alias("word_code"),
        (F.col("top.n") / F.col("total")).alias("precision"))


def _description_votes(df: DataFrame, words: DataFrame) -> DataFrame:
    """Each product's words vote for their codes, weighted by the word's precision."""
    votes = (_words(df).join(words, ["country", "word"])
             .groupBy("country", "product", "word_code").agg(F.sum("precision").alias("weight")))
    return votes.groupBy("country", "product").agg(
        F.max_by("word_code", F.struct("weight", "word_code")).alias("description_vote"))


def _fit_tables(train: DataFrame) -> dict[str, DataFrame]:
    tables = {f: _majority(train, f) for f in ("invoice_code", "prefix", "family")}
    tables["words"] = _word_table(train)
    return tables


def _stored(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: materialize(table, f"suggestions-{name}") for name, table in tables.items()}


def fit_suggestions(train: DataFrame, validation_share: int = 20) -> dict[str, DataFrame]:
    """Learn the lookup tables from ``train`` and each strategy's accuracy per country.

    Accuracies are measured on a slice of products held out of the tables (by a hash
    of the product), so a table is not credited for recalling its own rows; the
    tables used for suggestions are then learned from all of ``train``
    (rows of country, product, description, invoice_code, prefix, family, master_hts).
    All of them are written to the work folder, so that what uses them only looks them up.
    """
    bucket = F.abs(F.xxhash64("country", "product", F.lit("validation"))) % 100
    fit, check = train.where(bucket >= validation_share), train.where(bucket < validation_share)
    scored = _candidates(check, _stored(_fit_tables(fit)))
    acc = scored.groupBy("country").agg(*[
        F.avg(F.when(F.col(s).isNotNull(), (F.col(s) == F.col("master_hts")).cast("double"))).alias(s)
        for s in STRATEGIES])
    return {"tables": _stored(_fit_tables(train)), "accuracy": materialize(acc, "suggestion-accuracy")}


def _candidates(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each strategy's candidate code for every row of ``df``."""
    out = df
    for feature in ("invoice_code", "prefix", "family"):
        out = out.join(tables[feature], ["country", feature], "left")
    out = out.join(_description_votes(df, tables["words"]), ["country", "product"], "left")
    return out.select(*df.columns, F.col("invoice_code").alias(STRATEGIES[0]),
                      F.col("invoice_code_guess").alias("code_map"), F.col("prefix_guess").alias("prefix_map"),
                      "description_vote", F.col("family_guess").alias("family_map"))


def suggest(df: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Apply the strategies in order of their learned accuracy for the product's country."""
    cands = _candidates(df, model["tables"]).join(model["accuracy"].select(
        "country", *[F.col(s).alias(f"acc_{s}") for s in STRATEGIES]), "country", "left")
    ranked = F.array_sort(F.array(*[
        F.struct((F.lit(0.0) - F.coalesce(F.col(f"acc_{s}"), F.lit(0.0))).alias("rank"), F.lit(i).alias("order"),
                 F.lit(s).alias("strategy"), F.col(s).alias("code"), F.col(f"acc_{s}").alias("accuracy"))
        for i, s in enumerate(STRATEGIES)]))
    best = F.get(F.filter(ranked, lambda c: c["code"].isNotNull()), 0)
    return cands.select(*df.columns, best["code"].alias("suggested_hts"), best["strategy"].alias("strategy"),
                        best["accuracy"].alias("expected_accuracy"))


def _labelled_products(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Invoiced products with a master code, and those without; the lookup pages are read once for both."""
    products = materialize(product_features(t.invoice_lines).join(
        classified_products(t.lookup_exports).drop("export_id"), ["country", "product"], "left"), "invoiced-products")
    return products.where("master_hts IS NOT NULL"), products.where("master_hts IS NULL").drop("master_hts")


def holdout_accuracy(spark: SparkSession, tables_dir: str, share: float = 0.2) -> DataFrame:
    """Accuracy on products held out of training (split by a hash of the product).

    Both accuracies are shares of all held-out products, so a missing suggestion or invoice code counts
    as wrong; ``coded_accuracy`` is that of the suggestions for products with an invoice code.
    """
    known, _ = _labelled_products(Tables(spark, tables_dir))
    bucket = F.abs(F.xxhash64("country", "product")) % 100
    train, test = known.where(bucket >= int(share * 100)), known.where(bucket < int(share * 100))
    scored = suggest(test, fit_suggestions(train))
    right, code_right = (F.coalesce(F.col(c) == F.col("master_hts"), F.lit(False)).cast("double")
                         for c in ("suggested_hts", "invoice_code"))
    return scored.groupBy("country").agg(
        F.count("*").alias("products"), F.avg(right).alias("accuracy"), F.avg(code_right).alias("invoice_code_accuracy"),
        F.count("invoice_code").alias("coded_products"),
        F.avg(F.when(F.col("invoice_code").isNotNull(), right)).alias("coded_accuracy"))


def hts_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested master codes for invoiced products the lookup never classified."""
    known, unknown = _labelled_products(Tables(spark, tables_dir))
    return suggest(unknown, fit_suggestions(known)).select(
        "country", "product", "invoice_code", "suggested_hts", "strategy", "expected_accuracy")


RISK_TEXT = ["country", "origin_dec", "incoterm_dec", "currency_dec", "hts_family", "product_family"]
RISK_NUMBERS = ["log_amount", "qty_dec_f", "log_unit_price", "end_users", "no_fee", "no_origin"]


def _risk_rows(history: DataFrame) -> DataFrame:
    different = F.lit(False)
    for c in STATUS_COLUMNS:
        different = different | (F.col(c) == "DIFFERENT")
    return history.select(
        MONTH, "country", "entry_no", "invoice_no_dec", "product_dec", "occurrence",
        F.coalesce("origin_dec", F.lit("?")).alias("origin_dec"),
        F.coalesce("incoterm_dec", F.lit("?")).alias("incoterm_dec"),
        F.coalesce("currency_dec", F.lit("?")).alias("currency_dec"),
        F.coalesce(F.substring("hts_dec", 1, 4), F.lit("?")).alias("hts_family"),
        F.coalesce(F.substring("product_dec", 1, 3), F.lit("?")).alias("product_family"),
        F.log1p(F.abs(F.coalesce(F.col("line_amount_dec").cast("double"), F.lit(0.0)))).alias("log_amount"),
        F.coalesce(F.col("qty_dec").cast("double"), F.lit(0.0)).alias("qty_dec_f"),
        F.log1p(F.abs(F.coalesce(F.col("unit_price_dec").cast("double"), F.lit(0.0)))).alias("log_unit_price"),
        F.coalesce(F.col("end_users_in_entry").cast("double"), F.lit(1.0)).alias("end_users"),
        F.col("fee").isNull().cast("double").alias("no_fee"),
        F.col("origin_dec").isNull().cast("double").alias("no_origin"),
        different.cast("double").alias("label"))


def risk_pipeline() -> Pipeline:
    # One indexer for all columns, which reads the lines once.
    index = StringIndexer(inputCols=RISK_TEXT, outputCols=[f"{c}_i" for c in RISK_TEXT], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in RISK_TEXT], outputCols=[f"{c}_v" for c in RISK_TEXT],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_v" for c in RISK_TEXT] + RISK_NUMBERS, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[index, onehot, assemble, model])


def discrepancy_scores(t: Tables) -> tuple[DataFrame, float]:
    """Train on every month before the latest, score the latest month's lines.

    Returns the scored lines and the area under the ROC curve on that held-out month. Where there is nothing to learn
    from, as in an extract of one month, lines have a null risk and the area is not a number.
    """
    rows = materialize(_risk_rows(backfill_reports(t)), "risk-rows")
    latest = rows.agg(F.max(MONTH)).first()[0]
    train, test = rows.where(F.col(MONTH) < latest), rows.where(F.col(MONTH) == latest)
    if train.isEmpty():
        columns = (MONTH, "country", "entry_no", "invoice_no_dec", "product_dec", "occurrence")
        return rows.select(*columns, F.lit(None).cast("double").alias("risk"), F.col("label").cast("boolean").alias("graded_different")), float("nan")
    scored = risk_pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    out = scored.select(MONTH, "country", "entry_no", "invoice_no_dec", "product_dec", "occurrence",
                        vector_to_array("probability")[1].alias("risk"),
                        F.col("label").cast("boolean").alias("graded_different"))
    return out, auc


def discrepancy_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month's declared lines with the modelled chance of a DIFFERENT grade."""
    scored, _ = discrepancy_scores(Tables(spark, tables_dir))
    return scored
