"""What the customs entries were charged against what they should have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import clamped_decimal, plain_double
from ledgerline.functions.tax import round_measure
from ledgerline.functions.text import hts_key
from ledgerline.plans.dimensions import (
    CL_SPECIAL_CODES, CL_SPECIAL_TARIFFS_SQL, EFFECTIVE_TARIFFS_SQL, effective_tariff_table, hts_key_sql, special_tariff_table)
from ledgerline.plans.matching import PAIR_INPUTS_SQL, pair_lines, pairing_inputs
from ledgerline.plans.profiles import RECLASSIFIED_PAIR, VAT_EXEMPT_BELOW, VAT_EXEMPT_CODES
from ledgerline.plans.reconcile import unrounded_taxes
from ledgerline.tables import Tables


def with_tax_rates(pairs: DataFrame, tariffs: DataFrame, special: DataFrame) -> DataFrame:
    """Paired lines with ``rate_code``, the code that they are taxed by, and its ``duty_rate`` and ``vat_rate``.

    That is the invoice's code in its country's form, for Argentina's reclassified pair the declared one. Chile's special codes
    have rates by shipment reference alone; without one there, the rates are null.
    """
    invoiced, taxed_as = RECLASSIFIED_PAIR
    reclassified = (F.col("country") == "AR") & (F.col("inv_hts") == invoiced) & (F.translate("dec_hts", ".", "") == taxed_as)
    code = F.when(reclassified, taxed_as).otherwise(hts_key("country", "inv_hts"))
    general = effective_tariff_table(tariffs).select(
        "country", F.col("hts_key").alias("rate_code"), F.col("duty_rate").alias("_duty"), F.col("vat_rate").alias("_vat"))
    by_shipment = special_tariff_table(special).where("country = 'CL'").select(
        "country", F.col("hts_key").alias("rate_code"), F.col("ship_ref").alias("dec_ship_ref"),
        F.col("duty_rate").alias("_special_duty"), F.col("vat_rate").alias("_special_vat"))
    rated = (pairs.withColumn("rate_code", code).join(general, ["country", "rate_code"], "left")
             .join(by_shipment, ["country", "rate_code", "dec_ship_ref"], "left"))
    is_special = (F.col("country") == "CL") & F.col("rate_code").isin(*CL_SPECIAL_CODES)
    rate = lambda name: F.when(is_special, F.col(f"_special_{name}")).otherwise(F.col(f"_{name}"))
    return rated.withColumns({"duty_rate": rate("duty"), "vat_rate": rate("vat")})


def entry_tax_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared duty and VAT of each customs entry in the period against the recomputed amounts.

    More declared than expected is an overpayment to reclaim, less a shortfall to settle. Lines for which one of the four
    amounts is missing are counted as ``unchecked`` and are in no sum. Lines without an entry number form one row per country.
    """
    t = Tables(spark, tables_dir)
    pairs = pair_lines(*pairing_inputs(t), stage_inputs=False).where("_dec AND _inv")
    rated = with_tax_rates(pairs, t.tariff_rates, t.special_rates)
    duty, vat = unrounded_taxes(F.col("inv_line_amount").cast("double"), plain_double("dec_fee"), plain_double("dec_fx_rate"),
                                F.col("duty_rate").cast("double"), F.col("vat_rate").cast("double"))
    local_price = round_measure(F.col("inv_unit_price")) * round_measure(clamped_decimal("dec_fx_rate", 20, 10))
    exempt = (F.col("country") == "CO") & F.col("rate_code").isin(*VAT_EXEMPT_CODES) & F.coalesce(local_price < F.lit(VAT_EXEMPT_BELOW), F.lit(True))
    lines = rated.select(
        "country", F.col("dec_entry_no").alias("entry_no"), plain_double("dec_duty_amount").alias("duty_declared"), duty.alias("duty_expected"),
        plain_double("dec_vat_amount").alias("vat_declared"), F.when(exempt, 0.0).otherwise(vat).alias("vat_expected"))
    amounts = lines.columns[2:]
    checked = F.lit(True)
    for amount in amounts:
        checked = checked & F.col(amount).isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(F.col("checked"), F.col(c))), F.lit(0.0)).alias(c)
    return lines.withColumn("checked", checked).groupBy("country", "entry_no").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("checked")).alias("unchecked"), *map(total, amounts))


def _double_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({text} AS DOUBLE) END"


ENTRY_TAX_BALANCE_SQL = f"""WITH {PAIR_INPUTS_SQL},
general AS ({EFFECTIVE_TARIFFS_SQL}),
special AS ({CL_SPECIAL_TARIFFS_SQL}),
pairs AS (
  SELECT d.country, r.entry_no, r.ship_ref, CAST(i.line_amount AS DOUBLE) AS amount, i.unit_price,
         CASE WHEN d.country = 'AR' AND i.hts = '85285220000F' AND replace(r.hts, '.', '') = '84714900200J' THEN '84714900200J'
              ELSE {hts_key_sql('d.country', 'i.hts')} END AS code,
         {_double_sql('r.fee')} AS fee, {_double_sql('r.fx_rate')} AS fx,
         {_double_sql('r.duty_amount')} AS duty_declared, {_double_sql('r.vat_amount')} AS vat_declared
  FROM dec_num d JOIN declared r ON r.source_file = d.source_file AND r.row_no = d.row_no
  JOIN inv_num i ON d.country = i.country AND d.invoice_no = i.invoice_no AND d.product = i.product AND d.occurrence = i.occurrence
),
rated AS (
  SELECT p.*, CAST(CASE WHEN by_shipment THEN s.duty_rate ELSE g.duty_rate END AS DOUBLE) AS duty_rate,
         CAST(CASE WHEN by_shipment THEN s.vat_rate ELSE g.vat_rate END AS DOUBLE) AS vat_rate
  FROM (SELECT *, coalesce(country = 'CL' AND code IN {CL_SPECIAL_CODES}, false) AS by_shipment FROM pairs) p
  LEFT JOIN general g ON g.country = p.country AND g.hts_key = p.code
  LEFT JOIN special s ON by_shipment AND s.country = 'CL' AND s.hts_key = p.code AND s.ship_ref = p.ship_ref
),
duties AS (SELECT *, (amount + fee) * duty_rate * CASE WHEN country = 'CO' THEN fx ELSE 1 END AS duty_expected FROM rated),
taxes AS (
  SELECT *, CASE
    WHEN country = 'CO' AND code IN ('8471490000', '8471300000')
         AND coalesce(round_even(unit_price, 1) * round_even(fx, 1) < 1900200, true) THEN 0
    WHEN country = 'CO' THEN (duty_expected + amount * fx + fee) * vat_rate
    WHEN country = 'MX' THEN (duty_expected + amount + fee) * vat_rate * fx
    ELSE (duty_expected + amount + fee) * vat_rate END AS vat_expected
  FROM duties
),
marked AS (SELECT *, duty_declared + duty_expected + vat_declared + vat_expected IS NOT NULL AS checked FROM taxes)
SELECT country, entry_no, count(*) AS lines, count(*) FILTER (WHERE NOT checked) AS unchecked,
       coalesce(sum(duty_declared) FILTER (WHERE checked), 0) AS duty_declared, coalesce(sum(duty_expected) FILTER (WHERE checked), 0) AS duty_expected,
       coalesce(sum(vat_declared) FILTER (WHERE checked), 0) AS vat_declared, coalesce(sum(vat_expected) FILTER (WHERE checked), 0) AS vat_expected
FROM marked GROUP BY country, entry_no"""
