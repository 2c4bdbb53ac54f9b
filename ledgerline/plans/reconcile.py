"""Line-level reconciliation: pair, recompute taxes, grade 14 criteria, publish editions.

One plan serves any set of countries: each per-country rule is a CASE on the
``country`` column built from ``profiles.PROFILES``, so running all five
countries costs one pass, and its result equals the union of single-country runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import compare as C
from ledgerline.functions.parse import clamped, clamped_decimal, is_plain_decimal, plain_double
from ledgerline.functions.tax import (
    expected_duty, expected_vat, percent_to_fraction, round_measure, safe_ratio)
from ledgerline.functions.text import AUDITED_COUNTRIES, blank_to_null, cut_after_last, normalize_currency
from ledgerline.operators.lookup import first_per_key
from ledgerline.operators.stage import materialize
from ledgerline.plans.declared import in_period_declarations
from ledgerline.plans.dimensions import CL_SPECIAL_CODES, special_tariff_table
from ledgerline.plans.matching import pair_lines, pairing_inputs
from ledgerline.plans.profiles import (
    ACCEPTED_HTS_PAIRS, BROKER_SERIES, DOMINANT_SHARE, PROFILES,
    RECLASSIFIED_PAIR, VAT_EXEMPT_BELOW, VAT_EXEMPT_CODES)
from ledgerline.sources.classification import master_classification
from ledgerline.tables import DECLARATION_NUMBER_COLUMNS, Tables

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)
FX = T.DecimalType(18, 6)

CRITERIA = ("product", "origin", "incoterm", "currency", "hts", "line_amount", "invoice_total",
            "duty_rate", "duty", "vat_rate", "vat", "qty", "unit_price", "master_hts")
STATUS_COLUMNS = tuple(f"status_{c}" for c in CRITERIA)


def _per_country(countries: Sequence[str], pick) -> Column:
    """CASE country WHEN c THEN pick(profile of c) ... END (NULL for other countries)."""
    expr = None
    for c in countries:
        value = pick(PROFILES[c])
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(F.col("country") == c, value) if expr is None else expr.when(F.col("country") == c, value)
    return expr


def _code_form(form: str, code: Column) -> Column:
    if form == "prefix8":
        return F.substring(code, 1, 8)
    if form == "cut_fraction":
        return cut_after_last(code, ".")
    return code


def tariff_lookup(tariffs: DataFrame) -> DataFrame:
    """Complete tariff rows keyed by the code form each country joins on; first row wins."""
    key = _code_form("as_written", F.col("hts"))
    for c, p in PROFILES.items():
        if p.hts_form_before_join:
            key = F.when(F.col("country") == c, _code_form(p.hts_form, F.col("hts"))).otherwise(key)
    keyed = tariffs.na.drop(how="any").withColumn("join_hts", key)
    return first_per_key(keyed, ["country", "join_hts"], "row_no", ["duty_rate", "vat_rate"])


def reconciliation_inputs(t: Tables, countries: Sequence[str]) -> DataFrame:
    """Paired lines of ``countries`` with the invoice side's master classification."""
    dec, inv = pairing_inputs(t, countries)
    codes = master_classification(t.lookup_exports).select("country", "product", "master_hts")
    inv = inv.join(materialize(codes, "master-codes"), ["country", "product"], "left")
    return pair_lines(dec, inv, stage_inputs=False)


def _normalise(pairs: DataFrame, countries: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    empty_blank = _per_country(countries, lambda p: p.empty_is_blank)
    text = lambda c: blank_to_null(F.col(c))
    inv_text = lambda c: F.when(empty_blank, blank_to_null(F.col(c))).otherwise(F.col(c))
    dec_hts = _per_country(countries, lambda p: _code_form(
        p.hts_form, F.translate(F.col("dec_hts"), ".", "") if p.declared_hts_without_dots else F.col("dec_hts")))
    return pairs.select(
        *scope, "country", "invoice_no", "product", "occurrence", "_dec", "_inv",
        F.col("dec_source_file"), F.col("dec_row_no"), F.col("inv_line_no"),
        F.col("dec_entry_no").alias("entry_no"), F.col("dec_end_user").alias("end_user"),
        F.col("dec_entry_day").alias("entry_date"), F.col("dec_ship_ref").alias("ship_ref"),
        F.when(F.col("_inv"), F.col("invoice_no")).alias("invoice_no_inv"),
        F.when(F.col("_dec"), F.col("invoice_no")).alias("invoice_no_dec"),
        F.when(F.col("_inv"), F.col("product")).alias("product_inv"),
        F.when(F.col("_dec"), F.col("product")).alias("product_dec"),
        inv_text("inv_origin").alias("origin_inv"), text("dec_origin").alias("origin_dec"),
        text("inv_incoterm").alias("incoterm_inv"), text("dec_incoterm").alias("incoterm_dec"),
        blank_to_null(normalize_currency("inv_currency")).alias("currency_inv"),
        text("dec_currency").alias("currency_dec"),
        inv_text("inv_hts").alias("hts_raw_inv"), blank_to_null(dec_hts).alias("hts_dec"),
        blank_to_null(F.col("inv_master_hts")).alias("master_raw"),
        F.col("inv_line_amount").alias("line_amount_inv"), clamped_decimal("dec_line_amount").alias("line_amount_dec"),
        F.col("inv_unit_price").alias("unit_price_inv"), clamped_decimal("dec_unit_price").alias("unit_price_dec"),
        F.col("inv_invoice_total").alias("invoice_total_inv"),
        clamped_decimal("dec_invoice_total").alias("invoice_total_dec"),
        F.col("inv_pair_qty").alias("qty_inv"), F.col("dec_pair_qty").alias("qty_dec"),
        clamped_decimal("dec_statistical_value").alias("statistical_value"),
        clamped_decimal("dec_fee").alias("fee"), clamped_decimal("dec_fx_rate", 18, 6).alias("fx"),
        clamped_decimal("dec_duty_amount").alias("duty_dec"), clamped_decimal("dec_vat_amount").alias("vat_dec"),
        percent_to_fraction(clamped_decimal("dec_duty_pct", 18, 6)).alias("duty_rate_dec"),
        percent_to_fraction(clamped_decimal("dec_vat_pct", 18, 6)).alias("vat_rate_dec"))


def _attach_rates(df: DataFrame, tariffs: DataFrame, special: DataFrame, countries) -> DataFrame:
    """Reported rates by the invoice code (CL special codes by code and shipment reference,
    with no fallback) and, for AR's reclassified pair, the declared code's rates for tax."""
    join_form = _per_country(countries, lambda p: _code_form(p.hts_form, F.col("hts_raw_inv"))
                             if p.hts_form_before_join else F.col("hts_raw_inv"))
    lookup = tariff_lookup(tariffs)
    general = lookup.select("country", F.col("join_hts").alias("_t_hts"),
                            F.col("duty_rate").alias("_g_duty"), F.col("vat_rate").alias("_g_vat"))
    out = df.withColumn("_t_hts", join_form).join(general, ["country", "_t_hts"], "left")
    if any(PROFILES[c].special_tariffs for c in countries):
        sp = special_tariff_table(special).select(
            "country", F.col("hts_key").alias("_s_hts"), "ship_ref",
            F.col("duty_rate").alias("_s_duty"), F.col("vat_rate").alias("_s_vat"))
        out = (out.withColumn("_s_hts", F.substring("hts_raw_inv", 1, 8))
               .join(sp, ["country", "_s_hts", "ship_ref"], "left"))
        special_code = _per_country(countries, lambda p: p.special_tariffs) & \
            F.substring("hts_raw_inv", 1, 8).isin(*CL_SPECIAL_CODES)
        special_code = F.coalesce(special_code, F.lit(False))
        out = out.withColumn("duty_rate_inv", F.when(special_code, F.col("_s_duty")).otherwise(F.col("_g_duty"))) \
                 .withColumn("vat_rate_inv", F.when(special_code, F.col("_s_vat")).otherwise(F.col("_g_vat")))
    else:
        out = out.withColumn("duty_rate_inv", F.col("_g_duty")).withColumn("vat_rate_inv", F.col("_g_vat"))
    if any(PROFILES[c].reclassification for c in countries):
        override = general.select("country", F.col("_t_hts").alias("_o_hts"),
                                  F.col("_g_duty").alias("_o_duty"), F.col("_g_vat").alias("_o_vat"))
        reclassified = (_per_country(countries, lambda p: p.reclassification)
                        & (F.col("hts_raw_inv") == RECLASSIFIED_PAIR[0]) & (F.col("hts_dec") == RECLASSIFIED_PAIR[1]))
        out = (out.withColumn("_reclassified", F.coalesce(reclassified, F.lit(False)))
               .withColumn("_o_hts", F.when(F.col("_reclassified"), F.col("hts_dec")))
               .join(override, ["country", "_o_hts"], "left"))
        out = out.withColumn("_tax_duty", F.when(F.col("_reclassified"), F.col("_o_duty")).otherwise(F.col("duty_rate_inv"))) \
                 .withColumn("_tax_vat", F.when(F.col("_reclassified"), F.col("_o_vat")).otherwise(F.col("vat_rate_inv")))
    else:
        out = out.withColumn("_reclassified", F.lit(False)) \
                 .withColumn("_tax_duty", F.col("duty_rate_inv")).withColumn("_tax_vat", F.col("vat_rate_inv"))
    return out


def _expected_taxes(df: DataFrame, countries) -> DataFrame:
    amt, fee, fx = F.col("line_amount_inv"), F.col("fee"), F.col("fx")
    duty = _per_country(countries, lambda p: expected_duty(
        amt, fee, F.col("_tax_duty"), fx if p.duty_in_local_currency else None))
    df = df.withColumn("duty_inv", duty)
    vat = _per_country(countries, lambda p: expected_vat(
        F.col("duty_inv"), amt, fee, F.col("_tax_vat"), fx, p.vat_mode))
    total = _per_country(countries, lambda p: F.col("invoice_total_inv") * fx
                         if p.invoice_total_in_local_currency else F.col("invoice_total_inv"))
    return df.withColumn("vat_inv", vat).withColumn("invoice_total_inv", total)


def _rounded(measure: str) -> Column:
    return clamped(round_measure(F.col(measure)))


def _round(df: DataFrame) -> DataFrame:
    measures = ("line_amount_inv", "line_amount_dec", "unit_price_inv", "unit_price_dec",
                "invoice_total_inv", "invoice_total_dec", "duty_inv", "duty_dec", "vat_inv", "vat_dec",
                "statistical_value", "fee")
    return df.withColumns({m: _rounded(m) for m in measures})


def _vat_exemption(df: DataFrame, countries) -> DataFrame:
    """CO: low-value computers pay no VAT; rounded price x rounded fx, NULL counting as exempt."""
    if not any(PROFILES[c].vat_exemption for c in countries):
        return df.withColumn("vat_exempt", F.lit(False))
    code = _code_form("cut_fraction", F.col("hts_raw_inv"))
    exempt = (_per_country(countries, lambda p: p.vat_exemption) & code.isin(*VAT_EXEMPT_CODES)
              & (F.coalesce(F.col("unit_price_inv") * round_measure(F.col("fx")), F.lit(0)) < F.lit(VAT_EXEMPT_BELOW)))
    exempt = F.coalesce(exempt, F.lit(False))
    return (df.withColumn("vat_exempt", exempt)
            .withColumn("vat_inv", F.when(exempt, F.lit(0).cast(MONEY)).otherwise(F.col("vat_inv")))
            .withColumn("vat_rate_inv", F.when(exempt, F.lit(0).cast(T.DecimalType(9, 6)))
                        .otherwise(F.col("vat_rate_inv"))))


def _rollup_declared_totals(df: DataFrame, countries, scope: Sequence[str] = ()) -> DataFrame:
    """MX: each declared line's invoice total becomes the sum over its declared invoice."""
    mx = [c for c in countries if PROFILES[c].invoice_total_in_local_currency]
    if not mx:
        return df
    own = df.where(F.col("country").isin(*mx))
    sums = (own.where(F.col("invoice_no_dec").isNotNull())
            .groupBy(*scope, "country", "invoice_no_dec").agg(F.sum(_rounded("invoice_total_dec")).alias("_rolled")))
    rolled = own.join(sums, [*scope, "country", "invoice_no_dec"], "left").withColumn("invoice_total_dec", clamped(F.col("_rolled"))).select(*df.columns)
    # Other countries' lines need no sums, so they are not shuffled for them.
    return rolled.unionByName(df.where(~F.col("country").isin(*mx)))


def origin_shares(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each invoice origin's share of its entry's (rounded) invoice line amount.

    Aggregates, not windows: an entry holding many rows costs a partial
    aggregate, never one task holding the entry.
    """
    lines = df.where(F.col("entry_no").isNotNull() & F.col("line_amount_inv").isNotNull())
    by_origin = lines.groupBy(*scope, "country", "entry_no", "origin_inv").agg(
        F.sum(_rounded("line_amount_inv")).alias("amount"))
    by_entry = lines.groupBy(*scope, "country", "entry_no").agg(F.sum(_rounded("line_amount_inv")).alias("entry_amount"))
    return (by_origin.join(by_entry, [*scope, "country", "entry_no"])
            .withColumn("share", safe_ratio(F.col("amount"), F.col("entry_amount"))))


def dominant_origins(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Entries where one origin holds strictly more than half of the line amount."""
    shares = origin_shares(df, scope).where(F.col("origin_inv").isNotNull()
                                            & (F.col("share") > F.lit(DOMINANT_SHARE)))
    return shares.select(*scope, "country", "entry_no", F.col("origin_inv").alias("dominant_origin"), "share")


def _graded_codes(df: DataFrame, countries) -> DataFrame:
    form = lambda col: _per_country(countries, lambda p: _code_form(p.hts_form, F.col(col)))
    return df.withColumn("hts_inv", form("hts_raw_inv")).withColumn("master_hts", form("master_raw"))


def _rule(name: str, a: Column, b: Column) -> Column:
    return {"exact": C.compare_exact, "absolute": C.compare_absolute,
            "relative": C.compare_relative}[name](a, b)


def _grade(df: DataFrame, countries) -> DataFrame:
    a = lambda c: F.col(f"{c}_inv")
    b = lambda c: F.col(f"{c}_dec")
    exact_text = lambda c: C.with_forbidden(C.compare_exact(a(c), b(c)), a(c))
    hts = C.with_forbidden(
        _per_country(countries, lambda p: C.with_accepted_pairs(C.compare_exact(a("hts"), b("hts")),
                                                                a("hts"), b("hts"), ACCEPTED_HTS_PAIRS)
                     if p.reclassification else C.compare_exact(a("hts"), b("hts"))), a("hts"))
    tax = lambda c: _per_country(countries, lambda p: C.with_zero_rule(
        _rule(p.tax_rule, a(c), b(c)), a(c), b(c), blanks_first=True) if p.tax_zero_rule
        else _rule(p.tax_rule, a(c), b(c)))
    amount = lambda c: _per_country(countries, lambda p: C.with_zero_rule(_rule(p.amount_rule, a(c), b(c)), a(c), b(c)))
    statuses = {
        "status_product": exact_text("product"),
        "status_origin": exact_text("origin"),
        "status_incoterm": exact_text("incoterm"),
        "status_currency": exact_text("currency"),
        "status_hts": hts,
        "status_line_amount": amount("line_amount"),
        "status_invoice_total": C.with_zero_rule(C.compare_absolute(a("invoice_total"), b("invoice_total")),
                                                 a("invoice_total"), b("invoice_total")),
        "status_duty_rate": C.compare_exact(a("duty_rate"), b("duty_rate")),
        "status_duty": tax("duty"),
        "status_vat_rate": C.compare_exact(a("vat_rate"), b("vat_rate")),
        "status_vat": tax("vat"),
        "status_qty": _per_country(countries, lambda p: _rule(p.quantity_rule, a("qty"), b("qty"))),
        "status_unit_price": amount("unit_price"),
        "status_master_hts": _per_country(countries, lambda p: C.compare_master(
            a("hts"), F.col("master_hts"), p.master_numeric)),
    }
    return df.withColumns(statuses)


def _entry_rules(df: DataFrame, lines: DataFrame, countries, scope: Sequence[str] = ()) -> DataFrame:
    """What depends on the whole entry, found from the stored ``lines`` and joined to ``df`` at once.

    ``end_users_in_entry`` counts distinct end users, a blank one once; it is NULL for rows without an entry. In Chile, an entry's
    dominant origin replaces the origin of its invoice lines.
    """
    entry = [*scope, "country", "entry_no"]
    entries = (lines.where(F.col("entry_no").isNotNull()).groupBy(*entry)
               .agg((F.count_distinct("end_user") + F.max(F.when(F.col("end_user").isNull(), 1).otherwise(0)))
                    .cast("long").alias("end_users_in_entry")))
    cl = [c for c in countries if PROFILES[c].dominant_origin]
    if not cl:
        return df.join(entries, entry, "left")
    dominant = dominant_origins(lines.where(F.col("country").isin(*cl)), scope).select(*entry, "dominant_origin")
    out = df.join(entries.join(dominant, entry, "left"), entry, "left")
    return out.withColumn("origin_inv", F.when(F.col("dominant_origin").isNotNull() & F.col("line_amount_inv").isNotNull(), F.col("dominant_origin"))
                          .otherwise(F.col("origin_inv"))).drop("dominant_origin")


REPORT_COLUMNS = (
    ["country", "entry_no", "end_user", "entry_date", "invoice_no_inv", "invoice_no_dec", "occurrence"]
    + [x for c in ("product", "origin", "incoterm", "currency", "hts", "line_amount", "invoice_total")
       for x in (f"{c}_inv", f"{c}_dec", f"status_{c}")]
    + ["statistical_value"]
    + [x for c in ("duty_rate", "duty", "vat_rate", "vat", "qty", "unit_price")
       for x in (f"{c}_inv", f"{c}_dec", f"status_{c}")]
    + ["fee", "master_hts", "status_master_hts", "ship_ref", "end_users_in_entry",
       "dec_source_file", "dec_row_no", "inv_line_no"])


def graded_lines(t: Tables, countries: Sequence[str] = AUDITED_COUNTRIES, pairs: DataFrame | None = None,
                 scope: Sequence[str] = ()) -> DataFrame:
    """Every paired line of ``countries`` with expected taxes and 14 statuses (internal columns kept).

    ``pairs`` replaces the in-period pairing (for instance one pairing per month), and
    ``scope`` names its extra key columns, which every entry- or invoice-level rule adds
    to its grouping.
    """
    countries = list(countries)
    pairs = reconciliation_inputs(t, countries) if pairs is None else pairs
    # Entry- and invoice-level rules are aggregates joined back to the lines; they read this copy, not the pairing.
    lines = materialize(_normalise(pairs, countries, scope), "line-pairs", "zstd")
    df = _entry_rules(_rollup_declared_totals(lines, countries, scope), lines, countries, scope)
    df = _attach_rates(df, t.tariff_rates, t.special_rates, countries)
    df = _expected_taxes(df, countries)
    df = _round(df)
    df = _vat_exemption(df, countries)
    df = _graded_codes(df, countries)
    df = df.withColumn("duty_rate_inv", F.col("duty_rate_inv").cast(RATE)) \
           .withColumn("vat_rate_inv", F.col("vat_rate_inv").cast(RATE))
    return _grade(df, countries)


def line_report(t: Tables, countries: Sequence[str] = AUDITED_COUNTRIES, pairs: DataFrame | None = None,
                scope: Sequence[str] = ()) -> DataFrame:
    """Full edition: graded lines whose declared invoice is of a broker series (9 or CR).

    This also drops invoice-only lines, which have no declared invoice.
    """
    graded = graded_lines(t, countries, pairs, scope)
    series = F.lit(False)
    for prefix in BROKER_SERIES:
        series = series | F.col("invoice_no_dec").startswith(prefix)
    return graded.where(F.coalesce(series, F.lit(False))).select(*scope, *REPORT_COLUMNS)


def broker_edition(report: DataFrame) -> DataFrame:
    """Rows with no invoice-side fault in any criterion."""
    faults = F.array(*[F.lit(s) for s in C.INVOICE_FAULTS])
    statuses = F.array(*[F.col(c) for c in STATUS_COLUMNS])
    return report.where(~F.arrays_overlap(statuses, faults))


def scorecard(edition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per country and criterion, the count of each status (0 when absent)."""
    long = edition.select(*scope, "country", F.explode(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(f"status_{c}").alias("status")) for c in CRITERIA
    ])).alias("g")).select(*scope, "country", "g.criterion", "g.status")
    return long.groupBy(*scope, "country", "criterion").agg(*[
        F.count_if(F.col("status") == s).alias(s.lower()) for s in C.STATUSES])


def _country_job(country: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return line_report(Tables(spark, tables_dir), [country])
    job.__name__ = f"reconcile_{country.lower()}"
    job.__doc__ = f"Full-edition line report for {country}."
    return job


reconcile_ar = _country_job("AR")
reconcile_cl = _country_job("CL")
reconcile_co = _country_job("CO")
reconcile_mx = _country_job("MX")
reconcile_pe = _country_job("PE")


def reconcile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five country reports in one pass."""
    return line_report(Tables(spark, tables_dir), AUDITED_COUNTRIES)


def broker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker edition of every country's line report.

    The graded lines are written first: the edition's filter then reads stored statuses, not
    the nested rules behind them, which the optimizer would take apart for minutes.
    """
    return broker_edition(materialize(reconcile_all(spark, tables_dir), "line-report"))


def criterion_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(broker_report(spark, tables_dir))


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker-edition rows per country with the period label sent alongside."""
    from ledgerline.operators.period import period_label
    from ledgerline.plans.declared import declaration_period
    t = Tables(spark, tables_dir)
    counts = broker_report(spark, tables_dir).groupBy("country").agg(F.count("*").alias("rows"))
    label = period_label(declaration_period(t.declaration_rows)).select(
        F.struct("first_day", "last_day", "week", "label")).scalar()
    return counts.select("country", "rows", label.getField("first_day").alias("first_day"),
                         label.getField("last_day").alias("last_day"), label.getField("week").alias("week"),
                         label.getField("label").alias("label"))


def expected_taxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paired line: inputs and the recomputed duty and VAT by country formula."""
    g = graded_lines(Tables(spark, tables_dir))
    return g.where(F.col("_dec") & F.col("_inv")).select(
        "country", "invoice_no", "product", "occurrence", "dec_source_file", "dec_row_no", "inv_line_no",
        "line_amount_inv", "fee", "fx", "hts_inv", "duty_rate_inv", "vat_rate_inv",
        F.col("_tax_duty").cast(RATE).alias("tax_duty_rate"), F.col("_tax_vat").cast(RATE).alias("tax_vat_rate"),
        F.col("duty_inv").alias("expected_duty"), F.col("vat_inv").alias("expected_vat"),
        F.col("duty_dec").alias("declared_duty"), F.col("vat_dec").alias("declared_vat"), "vat_exempt")


def field_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paired line: the 14 statuses by country profile."""
    g = graded_lines(Tables(spark, tables_dir)).where(F.col("_dec") & F.col("_inv"))
    return g.select("country", "invoice_no", "product", "occurrence", "dec_source_file", "dec_row_no",
                    "inv_line_no", *STATUS_COLUMNS)


def unrounded_taxes(amount: Column, fee: Column, fx: Column, duty_rate: Column, vat_rate: Column) -> tuple[Column, Column]:
    """Expected duty and VAT by the formulas of the line's country, as doubles of any size."""
    duty = (amount + fee) * duty_rate * _per_country(AUDITED_COUNTRIES, lambda p: fx if p.duty_in_local_currency else F.lit(1.0))
    vat = _per_country(AUDITED_COUNTRIES, lambda p: {
        "plain": (duty + amount + fee) * vat_rate, "converted_result": (duty + amount + fee) * vat_rate * fx,
        "converted_base": (duty + amount * fx + fee) * vat_rate}[p.vat_mode])
    return duty, vat


#: Amounts of this size don't fit into the reports, which show the largest number they can hold.
OVERSIZED = 10 ** 14


def oversized_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared lines of the period with a number of 10^14 or more, so that a mistyped rate or amount is found.

    These are the extract's number cells, and, for lines with an invoice line, the expected duty and VAT and Mexico's expected
    invoice total, all unrounded. One row per line and number; a line's numbers depend on no other line.
    """
    t = Tables(spark, tables_dir)
    cells = in_period_declarations(t.declaration_rows).select("country", "source_file", "row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in DECLARATION_NUMBER_COLUMNS])).alias("cell"))
    # Fifteen digits before the point, leading zeros apart: exact, where a double would round up to the limit.
    cells = cells.where(is_plain_decimal("cell.text") & F.col("cell.text").rlike("^-?0*[1-9][0-9]{14}")).select(
        "country", "source_file", "row_no", "cell.column", plain_double("cell.text").alias("value"))

    pairs = reconciliation_inputs(t, AUDITED_COUNTRIES).where("_dec AND _inv")
    df = _attach_rates(_normalise(pairs, AUDITED_COUNTRIES, ("dec_fee", "dec_fx_rate")), t.tariff_rates, t.special_rates, AUDITED_COUNTRIES)
    df = _vat_exemption(df.withColumn("vat_inv", F.lit(None).cast(MONEY)), AUDITED_COUNTRIES)
    amount, fee, fx = F.col("line_amount_inv").cast("double"), plain_double("dec_fee"), plain_double("dec_fx_rate")
    duty_rate, vat_rate = F.col("_tax_duty").cast("double"), F.col("_tax_vat").cast("double")
    duty, vat = unrounded_taxes(amount, fee, fx, duty_rate, vat_rate)
    total = _per_country(AUDITED_COUNTRIES, lambda p: F.col("invoice_total_inv").cast("double") * fx if p.invoice_total_in_local_currency else F.lit(None).cast("double"))
    expected = df.select("country", F.col("dec_source_file").alias("source_file"), F.col("dec_row_no").alias("row_no"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), value.alias("value"))
        for name, value in (("expected_duty", duty), ("expected_vat", F.when(~F.col("vat_exempt"), vat)), ("expected_total", total))])).alias("number"))
    return cells.unionByName(expected.select("country", "source_file", "row_no", "number.*").where(F.abs("value") >= OVERSIZED))


def co_vat_exemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colombia: paired lines whose VAT amount and rate were zeroed by the exemption."""
    g = graded_lines(Tables(spark, tables_dir), ["CO"])
    return g.where(F.col("vat_exempt") & F.col("_dec") & F.col("_inv")).select(
        "country", "entry_no", "invoice_no", "product", "occurrence", "hts_inv", "unit_price_inv", "fx",
        (F.col("unit_price_inv") * round_measure(F.col("fx"))).alias("local_unit_price"), "vat_inv", "vat_rate_inv",
        "vat_dec", "status_vat")


def ar_reclassified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Argentina: lines accepted as the known reclassification and taxed at the declared code."""
    g = graded_lines(Tables(spark, tables_dir), ["AR"])
    return g.where(F.col("_reclassified") & F.col("_dec") & F.col("_inv")).select(
        "country", "entry_no", "invoice_no", "product", "occurrence", "hts_raw_inv", "hts_dec", "status_hts",
        "duty_rate_inv", "vat_rate_inv", F.col("_tax_duty").cast(RATE).alias("tax_duty_rate"),
        F.col("_tax_vat").cast(RATE).alias("tax_vat_rate"), "duty_inv", "vat_inv", "duty_dec", "vat_dec")


def _cl_rounded(t: Tables) -> DataFrame:
    countries = ["CL"]
    df = _normalise(reconciliation_inputs(t, countries), countries)
    return df.withColumn("line_amount_inv", _rounded("line_amount_inv"))


def cl_origin_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chile: each invoice origin's share of its entry's invoice line amount over paired lines."""
    return origin_shares(_cl_rounded(Tables(spark, tables_dir)))


def cl_dominant_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chile: entries whose dominant origin replaces the invoice origin, with lines changed."""
    df = _cl_rounded(Tables(spark, tables_dir))
    dom = dominant_origins(df)
    changed = (df.join(dom, ["country", "entry_no"])
               .where(F.col("line_amount_inv").isNotNull())
               .groupBy("country", "entry_no", "dominant_origin", "share")
               .agg(F.count("*").alias("lines"),
                    F.count_if(~F.col("origin_inv").eqNullSafe(F.col("dominant_origin"))).alias("lines_changed")))
    return changed
