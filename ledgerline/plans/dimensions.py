"""Jobs over the reference tables: origin map, tariffs and the classification lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import AUDITED_COUNTRIES, hts_key, normalize_product
from ledgerline.operators.lookup import first_per_key
from ledgerline.sources.classification import CLASSIFICATION_ROWS_SQL, master_classification
from ledgerline.tables import Tables

# Chile's special rates apply to these eight-digit codes only.
CL_SPECIAL_CODES = ("84439930", "84439990", "84717000", "84718000", "85044000", "85285230", "90138000")

# DuckDB twin of ``functions.text.hts_key``.
HTS_KEY_SQL = r"""CASE WHEN {c} IN ('PE', 'CL') THEN substr({h}, 1, 8)
     WHEN {c} = 'CO' THEN regexp_replace({h}, '\.[^.]*$', '') ELSE {h} END"""


def hts_key_sql(country: str, hts: str) -> str:
    return HTS_KEY_SQL.format(c=country, h=hts)


PRODUCT_SQL = "regexp_replace(regexp_replace({p}, '#[^#]*$', ''), ' [^ ]*$', '')"


def product_sql(column: str) -> str:
    return PRODUCT_SQL.format(p=column)


def origin_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared origin codes with several rows in the origin map, and the row that wins."""
    codes = Tables(spark, tables_dir).origin_codes
    return (codes.groupBy("declared_origin")
            .agg(F.count("*").alias("rows"),
                 F.min_by("invoice_origin", "row_no").alias("chosen"),
                 F.count_distinct("invoice_origin").alias("targets"))
            .where(F.col("rows") >= 2))


ORIGIN_MAP_CONFLICTS_SQL = """
SELECT declared_origin, count(*) AS rows, arg_min(invoice_origin, row_no) AS chosen,
       count(DISTINCT invoice_origin) AS targets
FROM origin_codes GROUP BY declared_origin HAVING count(*) >= 2"""


def keyed_tariffs(tariffs: DataFrame) -> DataFrame:
    """Complete tariff rows with the country's comparable code ``hts_key``."""
    return tariffs.na.drop(how="any").withColumn("hts_key", hts_key("country", "hts"))


def effective_tariff_table(tariffs: DataFrame) -> DataFrame:
    """One duty and VAT rate per (country, hts_key): the row with the lowest row_no."""
    return first_per_key(keyed_tariffs(tariffs), ["country", "hts_key"], "row_no",
                         ["duty_rate", "vat_rate", "row_no"])


def effective_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_tariff_table(Tables(spark, tables_dir).tariff_rates)


KEYED_TARIFFS_SQL = f"""
keyed_tariffs AS (
  SELECT *, {hts_key_sql('country', 'hts')} AS hts_key FROM tariff_rates
  WHERE country IS NOT NULL AND hts IS NOT NULL AND duty_rate IS NOT NULL
    AND vat_rate IS NOT NULL AND row_no IS NOT NULL
)"""

EFFECTIVE_TARIFFS_SQL = f"""WITH {KEYED_TARIFFS_SQL}
SELECT country, hts_key, duty_rate, vat_rate, row_no FROM keyed_tariffs
QUALIFY row_number() OVER (PARTITION BY country, hts_key ORDER BY row_no) = 1"""


def special_tariff_table(special: DataFrame) -> DataFrame:
    """Chile's rates by eight-digit code and shipment reference, first row winning."""
    keyed = (special.na.drop(how="any")
             .withColumn("hts_key", F.substring("hts", 1, 8))
             .where(F.col("hts_key").isin(*CL_SPECIAL_CODES)))
    return first_per_key(keyed, ["country", "hts_key", "ship_ref"], "row_no", ["duty_rate", "vat_rate"])


def cl_special_tariffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return special_tariff_table(Tables(spark, tables_dir).special_rates)


CL_SPECIAL_TARIFFS_SQL = f"""
SELECT country, substr(hts, 1, 8) AS hts_key, ship_ref, duty_rate, vat_rate FROM special_rates
WHERE country IS NOT NULL AND hts IS NOT NULL AND ship_ref IS NOT NULL AND duty_rate IS NOT NULL
  AND vat_rate IS NOT NULL AND row_no IS NOT NULL
  AND substr(hts, 1, 8) IN {CL_SPECIAL_CODES}
QUALIFY row_number() OVER (PARTITION BY country, substr(hts, 1, 8), ship_ref ORDER BY row_no) = 1"""


def tariff_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that repeat for a country once shortened, where the first row must win."""
    keyed = keyed_tariffs(Tables(spark, tables_dir).tariff_rates)
    return (keyed.groupBy("country", "hts_key")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("duty_rate", "vat_rate").alias("rate_pairs"),
                 F.min("row_no").alias("first_row_no"))
            .where(F.col("rows") >= 2))


TARIFF_DUPLICATES_SQL = f"""WITH {KEYED_TARIFFS_SQL}
SELECT country, hts_key, count(*) AS rows, count(DISTINCT (duty_rate, vat_rate)) AS rate_pairs,
       min(row_no) AS first_row_no
FROM keyed_tariffs GROUP BY country, hts_key HAVING count(*) >= 2"""


def audited_invoice_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines shipped to an audited country, with ``country`` and cut ``product``."""
    return (lines.where(F.col("ship_to_country").isin(*AUDITED_COUNTRIES))
            .withColumn("country", F.col("ship_to_country"))
            .withColumn("product", normalize_product("product_no")))


def tariff_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice tariff codes with no usable tariff row for their country."""
    t = Tables(spark, tables_dir)
    lines = audited_invoice_lines(t.invoice_lines).where(F.col("hts").isNotNull() & (F.col("hts") != ""))
    keyed = lines.withColumn("hts_key", hts_key("country", "hts"))
    known = keyed_tariffs(t.tariff_rates).select("country", "hts_key")
    return (keyed.join(known, ["country", "hts_key"], "left_anti")
            .groupBy("country", "hts_key")
            .agg(F.count("*").alias("lines"), F.count_distinct("invoice_no").alias("invoices")))


TARIFF_GAPS_SQL = f"""WITH {KEYED_TARIFFS_SQL},
keyed_lines AS (
  SELECT ship_to_country AS country, invoice_no, {hts_key_sql('ship_to_country', 'hts')} AS hts_key
  FROM invoice_lines
  WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE') AND hts IS NOT NULL AND hts <> ''
)
SELECT country, hts_key, count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM keyed_lines l
WHERE NOT EXISTS (SELECT 1 FROM keyed_tariffs t WHERE t.country = l.country AND t.hts_key = l.hts_key)
GROUP BY country, hts_key"""


def extract_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master classification code per country and normalised product."""
    return master_classification(Tables(spark, tables_dir).lookup_exports).select(
        "country", "product", "master_hts", "export_id")


EXTRACT_CLASSIFICATION_SQL = f"""WITH {CLASSIFICATION_ROWS_SQL}
SELECT country, product, master_hts, export_id FROM classification"""


def classification_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced products per country and how many of them have no master code."""
    t = Tables(spark, tables_dir)
    products = (audited_invoice_lines(t.invoice_lines).where(F.col("product").isNotNull())
                .select("country", "product").distinct())
    codes = master_classification(t.lookup_exports).select("country", "product", "master_hts")
    return (products.join(codes, ["country", "product"], "left")
            .groupBy("country")
            .agg(F.count("*").alias("products"),
                 F.count_if(F.col("master_hts").isNull()).alias("unclassified")))


CLASSIFICATION_COVERAGE_SQL = f"""WITH {CLASSIFICATION_ROWS_SQL},
products AS (
  SELECT DISTINCT ship_to_country AS country, {product_sql('product_no')} AS product
  FROM invoice_lines WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE')
)
SELECT p.country, count(*) AS products, count(*) FILTER (WHERE c.master_hts IS NULL) AS unclassified
FROM products p LEFT JOIN classification c USING (country, product)
WHERE p.product IS NOT NULL GROUP BY p.country"""


def master_hts_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose invoice tariff code disagrees with the master classification."""
    t = Tables(spark, tables_dir)
    lines = audited_invoice_lines(t.invoice_lines).select(
        "country", "product", hts_key("country", "hts").alias("invoice_hts"))
    codes = master_classification(t.lookup_exports).select(
        "country", "product", hts_key("country", "master_hts").alias("master_hts"))
    paired = lines.join(codes, ["country", "product"]).where(
        F.col("invoice_hts").isNotNull() & F.col("master_hts").isNotNull())
    digits = F.col("invoice_hts").rlike("^[0-9]+$") & F.col("master_hts").rlike("^[0-9]+$")
    same_number = (F.col("country") == "PE") & digits & (
        F.col("invoice_hts").try_cast("decimal(38,0)") == F.col("master_hts").try_cast("decimal(38,0)"))
    return (paired.where((F.col("invoice_hts") != F.col("master_hts")) & ~F.coalesce(same_number, F.lit(False)))
            .groupBy("country", "product", "invoice_hts", "master_hts").agg(F.count("*").alias("lines")))


MASTER_HTS_CONFLICTS_SQL = f"""WITH {CLASSIFICATION_ROWS_SQL},
lines AS (
  SELECT ship_to_country AS country, {product_sql('product_no')} AS product,
         {hts_key_sql('ship_to_country', 'hts')} AS invoice_hts
  FROM invoice_lines WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE')
),
pairs AS (
  SELECT l.country, l.product, l.invoice_hts, {hts_key_sql('c.country', 'c.master_hts')} AS master_hts
  FROM lines l JOIN classification c USING (country, product)
)
SELECT country, product, invoice_hts, master_hts, count(*) AS lines FROM pairs
WHERE invoice_hts IS NOT NULL AND master_hts IS NOT NULL AND invoice_hts <> master_hts
  AND NOT (country = 'PE' AND regexp_full_match(invoice_hts, '[0-9]+')
           AND regexp_full_match(master_hts, '[0-9]+')
           AND TRY_CAST(invoice_hts AS DECIMAL(38,0)) = TRY_CAST(master_hts AS DECIMAL(38,0)))
GROUP BY ALL"""
