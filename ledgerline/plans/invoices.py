"""Jobs over the invoice report, alone or checked against the declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import (
    PLAIN_DECIMAL_PATTERN, compact_date, plain_decimal, strip_outer_space, truncated_quantity)
from ledgerline.functions.text import normalize_product
from ledgerline.plans.declared import (
    FILLED_SQL, audited, declaration_period, filled_declarations, in_period_declarations,
    plain_decimal_sql)
from ledgerline.plans.dimensions import audited_invoice_lines, product_sql
from ledgerline.operators.period import within
from ledgerline.sources.classification import CLASSIFICATION_ROWS_SQL, master_classification
from ledgerline.tables import Tables

MONEY = T.DecimalType(18, 4)


def declared_invoice_numbers(rows: DataFrame, audited_only: bool = True) -> DataFrame:
    """Distinct filled invoice numbers on in-period declaration rows.

    ``audited_only=False`` keeps rows of every country, as staging does."""
    if audited_only:
        declared = in_period_declarations(rows, ("country", "entry_date", "invoice_no"))
    else:
        cols = rows.select("source_file", "row_no", "entry_date", "invoice_no")
        filled = filled_declarations(cols, ("entry_date", "invoice_no"))
        declared = filled.where(within(F.col("entry_day"), declaration_period(rows)))
    return declared.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()


def declared_invoice_lines(lines: DataFrame, rows: DataFrame, audited_only: bool = True) -> DataFrame:
    """Audited invoice lines whose invoice is declared in the period (a semi-join)."""
    return audited_invoice_lines(lines).join(
        declared_invoice_numbers(rows, audited_only), "invoice_no", "left_semi")


def staged_invoices(lines: DataFrame, rows: DataFrame, exports: DataFrame) -> DataFrame:
    declared = declared_invoice_lines(lines, rows, audited_only=False)
    codes = master_classification(exports).select("country", "product", "master_hts")
    return (declared.join(codes, ["country", "product"], "left")
            .select("invoice_no", "line_no", "country", "product",
                    truncated_quantity("line_qty").alias("qty"), "master_hts"))


def stage_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of invoices declared in the period, with master classification codes."""
    t = Tables(spark, tables_dir)
    return staged_invoices(t.invoice_lines, t.declaration_rows, t.lookup_exports)


STAGE_INVOICES_SQL = f"""WITH {FILLED_SQL}, {CLASSIFICATION_ROWS_SQL},
declared_invoices AS (
  SELECT DISTINCT invoice_no FROM dated
  WHERE entry_day BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period)
    AND invoice_no IS NOT NULL
),
lines AS (
  SELECT invoice_no, line_no, ship_to_country AS country, {product_sql('product_no')} AS product,
         regexp_replace(regexp_replace(line_qty, '^\\s+|\\s+$', '', 'g'), '\\.[^.]*$', '') AS q
  FROM invoice_lines
  WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE')
    AND invoice_no IN (SELECT invoice_no FROM declared_invoices)
)
SELECT l.invoice_no, l.line_no, l.country, l.product,
       CASE WHEN regexp_full_match(q, '[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS qty, c.master_hts
FROM lines l LEFT JOIN classification c USING (country, product)"""


def invoice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice cells that cannot be typed: quantity, invoice date and line amount."""
    lines = Tables(spark, tables_dir).invoice_lines
    qty_ok = strip_outer_space("line_qty").rlike(PLAIN_DECIMAL_PATTERN)
    checks = F.array(
        F.when(~F.coalesce(qty_ok, F.lit(False)),
               F.struct(F.lit("line_qty").alias("column"), F.col("line_qty").alias("value"))),
        F.when(compact_date("invoice_date").isNull(),
               F.struct(F.lit("invoice_date").alias("column"), F.col("invoice_date").alias("value"))),
        F.when(F.col("line_amount").isNull(),
               F.struct(F.lit("line_amount").alias("column"), F.lit(None).cast("string").alias("value"))))
    failing = lines.select("invoice_no", "line_no", F.filter(checks, lambda c: c.isNotNull()).alias("bad"))
    return (failing.where(F.size("bad") > 0)
            .select("invoice_no", "line_no", F.explode("bad").alias("cell"))
            .select("invoice_no", "line_no", "cell.column", "cell.value"))


INVOICE_QUARANTINE_SQL = r"""
SELECT invoice_no, line_no, 'line_qty' AS "column", line_qty AS value FROM invoice_lines
WHERE NOT coalesce(regexp_full_match(regexp_replace(line_qty, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?'), false)
UNION ALL
SELECT invoice_no, line_no, 'invoice_date', invoice_date FROM invoice_lines
WHERE NOT coalesce(regexp_full_match(invoice_date, '[0-9]{8}')
                   AND try_strptime(invoice_date, '%Y%m%d') IS NOT NULL, false)
UNION ALL
SELECT invoice_no, line_no, 'line_amount', NULL FROM invoice_lines WHERE line_amount IS NULL"""


def duplicate_invoice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of invoice rows identical in every column (nulls equal), with their size."""
    lines = Tables(spark, tables_dir).invoice_lines
    return (lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2).select("invoice_no", "line_no", "copies"))


DUPLICATE_INVOICE_ROWS_SQL = """
SELECT invoice_no, line_no, count(*) AS copies FROM invoice_lines
GROUP BY invoice_no, line_no, ship_to_country, invoice_date, product_no, delivery_id, origin, incoterm,
         currency, hts, line_qty, unit_price, line_amount, invoice_total, loaded_at
HAVING count(*) >= 2"""


def invoice_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose stated total disagrees with the sum of their line amounts."""
    lines = Tables(spark, tables_dir).invoice_lines.distinct()
    sums = lines.groupBy("invoice_no").agg(
        F.sum("line_amount").cast(MONEY).alias("line_sum"),
        F.max("invoice_total").alias("stated_total"),
        F.count_distinct("invoice_total").alias("distinct_totals"),
        F.count_if(F.col("line_amount").isNull()).alias("missing_amounts"))
    off = F.abs(F.col("stated_total") - F.col("line_sum")) > F.lit(0.01).cast("decimal(4,2)")
    return sums.where((F.col("distinct_totals") != 1) | (F.col("missing_amounts") > 0)
                      | F.coalesce(off, F.lit(False)))


INVOICE_TOTAL_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_lines),
sums AS (
  SELECT invoice_no, CAST(sum(line_amount) AS DECIMAL(18,4)) AS line_sum, max(invoice_total) AS stated_total,
         count(DISTINCT invoice_total) AS distinct_totals,
         count(*) FILTER (WHERE line_amount IS NULL) AS missing_amounts
  FROM lines GROUP BY invoice_no
)
SELECT * FROM sums
WHERE distinct_totals <> 1 OR missing_amounts > 0 OR coalesce(abs(stated_total - line_sum) > 0.01, false)"""

TOP_PRODUCTS = 10


def top_products_by_lines(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Ten products with the most invoice lines per destination country.

    Ranking every product of a country in one window would put the whole country
    in one task, so the top ten is taken in two levels: first within hash buckets
    of the product, then among those few candidates per country. Each product
    lies in one bucket, so the result is exact.
    """
    lines = Tables(spark, tables_dir).invoice_lines
    counts = (lines.select("ship_to_country", normalize_product("product_no").alias("product"))
              .where(F.col("product").isNotNull())
              .groupBy("ship_to_country", "product").agg(F.count("*").alias("lines")))
    order = [F.desc("lines"), F.asc("product")]
    bucket = F.pmod(F.xxhash64("product"), F.lit(buckets))
    in_bucket = Window.partitionBy("ship_to_country", "_bucket").orderBy(*order)
    candidates = (counts.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(in_bucket))
                  .where(F.col("_r") <= TOP_PRODUCTS).drop("_bucket", "_r"))
    rank = Window.partitionBy("ship_to_country").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") <= TOP_PRODUCTS).select("ship_to_country", "rank", "product", "lines")


TOP_PRODUCTS_BY_LINES_SQL = f"""
WITH counts AS (
  SELECT ship_to_country, {product_sql('product_no')} AS product, count(*) AS lines
  FROM invoice_lines WHERE {product_sql('product_no')} IS NOT NULL GROUP BY ALL
)
SELECT ship_to_country, CAST(row_number() OVER (PARTITION BY ship_to_country
         ORDER BY lines DESC, product) AS INTEGER) AS rank, product, lines
FROM counts QUALIFY rank <= 10"""


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct products per destination (1% standard error)."""
    lines = Tables(spark, tables_dir).invoice_lines
    return (lines.select("ship_to_country", normalize_product("product_no").alias("product"))
            .groupBy("ship_to_country")
            .agg(F.approx_count_distinct("product", rsd=0.01).cast("double").alias("estimate")))


def invoice_side_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults in the invoice report's own data on lines of invoices declared in the period."""
    t = Tables(spark, tables_dir)
    lines = declared_invoice_lines(t.invoice_lines, t.declaration_rows)
    blank = lambda c: F.when(F.col("country") == "CO", F.col(c).isNull()).otherwise(
        F.col(c).isNull() | (F.col(c) == ""))
    faults = F.array(
        F.when(F.col("incoterm") == "DDP", F.lit("DDP")),
        F.when((F.col("line_amount") == 0) | (F.col("unit_price") == 0), F.lit("ZERO_AMOUNT")),
        F.when(blank("origin"), F.lit("BLANK_ORIGIN")),
        F.when(blank("hts"), F.lit("BLANK_HTS")))
    return (lines.select("invoice_no", "line_no", "country", F.explode(faults).alias("fault"))
            .where(F.col("fault").isNotNull()))


DECLARED_INVOICES_SQL = """
declared_invoices AS (SELECT DISTINCT invoice_no FROM declared WHERE invoice_no IS NOT NULL),
declared_lines AS (
  SELECT *, ship_to_country AS country FROM invoice_lines
  WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE')
    AND invoice_no IN (SELECT invoice_no FROM declared_invoices)
)"""

INVOICE_SIDE_FAULTS_SQL = f"""WITH {FILLED_SQL}, {DECLARED_INVOICES_SQL}
SELECT invoice_no, line_no, country, 'DDP' AS fault FROM declared_lines WHERE incoterm = 'DDP'
UNION ALL
SELECT invoice_no, line_no, country, 'ZERO_AMOUNT' FROM declared_lines
WHERE line_amount = 0 OR unit_price = 0
UNION ALL
SELECT invoice_no, line_no, country, 'BLANK_ORIGIN' FROM declared_lines
WHERE origin IS NULL OR (origin = '' AND country <> 'CO')
UNION ALL
SELECT invoice_no, line_no, country, 'BLANK_HTS' FROM declared_lines
WHERE hts IS NULL OR (hts = '' AND country <> 'CO')"""


def invoice_value_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared line amount per invoice against the invoice report, without pairing lines."""
    t = Tables(spark, tables_dir)
    declared = (in_period_declarations(t.declaration_rows, ("country", "entry_date", "invoice_no"))
                .groupBy("country", "invoice_no")
                .agg(F.sum(plain_decimal("line_amount")).alias("declared")))
    invoiced = (t.invoice_lines.distinct()
                .groupBy(F.col("ship_to_country").alias("country"), "invoice_no")
                .agg(F.sum("line_amount").alias("invoiced")))
    joined = declared.join(invoiced, ["country", "invoice_no"], "left")
    return joined.select("country", "invoice_no", F.col("declared").cast(MONEY).alias("declared"),
                         F.col("invoiced").cast(MONEY).alias("invoiced"),
                         (F.col("declared") - F.col("invoiced")).cast(MONEY).alias("gap"))


INVOICE_VALUE_GAPS_SQL = f"""WITH {FILLED_SQL},
dec AS (SELECT country, invoice_no, sum({plain_decimal_sql('line_amount')}) AS declared
        FROM declared GROUP BY country, invoice_no),
inv AS (SELECT ship_to_country AS country, invoice_no, sum(line_amount) AS invoiced
        FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY ALL)
SELECT d.country, d.invoice_no, CAST(declared AS DECIMAL(18,4)) AS declared,
       CAST(invoiced AS DECIMAL(18,4)) AS invoiced, CAST(declared - invoiced AS DECIMAL(18,4)) AS gap
FROM dec d LEFT JOIN inv i ON d.country = i.country AND d.invoice_no = i.invoice_no"""


def entry_lags(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Days from the latest invoice date of an entry's invoices to the entry date.

    One row per (country, entry_no) that has a parsed entry date and at least one
    dated invoice line of the same country. An entry with several parsed dates
    uses the latest.
    """
    filled = audited(filled_declarations(
        rows.select("source_file", "row_no", "country", "entry_no", "entry_date", "invoice_no"),
        ("country", "entry_no", "entry_date", "invoice_no")))
    entries = filled.where(F.col("entry_no").isNotNull())
    entry_day = (entries.groupBy("country", "entry_no").agg(F.max("entry_day").alias("entry_day"))
                 .where(F.col("entry_day").isNotNull()))
    entry_invoices = entries.where(F.col("invoice_no").isNotNull()).select(
        "country", "entry_no", "invoice_no").distinct()
    invoice_day = (lines.select(F.col("ship_to_country").alias("country"), "invoice_no",
                                compact_date("invoice_date").alias("invoice_day"))
                   .groupBy("country", "invoice_no").agg(F.max("invoice_day").alias("invoice_day")))
    latest = (entry_invoices.join(invoice_day, ["country", "invoice_no"])
              .groupBy("country", "entry_no").agg(F.max("invoice_day").alias("invoice_day"))
              .where(F.col("invoice_day").isNotNull()))
    return (entry_day.join(latest, ["country", "entry_no"])
            .select("country", "entry_no",
                    F.datediff("entry_day", "invoice_day").alias("lag")))


def declaration_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: entries, min, max and mean lag, and entries filed over 30 days late."""
    t = Tables(spark, tables_dir)
    lags = entry_lags(t.declaration_rows, t.invoice_lines)
    return lags.groupBy("country").agg(
        F.count("*").alias("entries"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"), F.count_if(F.col("lag") > 30).alias("late"))


ENTRY_LAGS_SQL = """
entry_days AS (
  SELECT country, entry_no, max(entry_day) AS entry_day FROM audited
  WHERE entry_no IS NOT NULL GROUP BY ALL HAVING max(entry_day) IS NOT NULL
),
entry_invoices AS (
  SELECT DISTINCT country, entry_no, invoice_no FROM audited
  WHERE entry_no IS NOT NULL AND invoice_no IS NOT NULL
),
invoice_days AS (
  SELECT ship_to_country AS country, invoice_no,
         max(CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}')
                  THEN CAST(try_strptime(invoice_date, '%Y%m%d') AS DATE) END) AS invoice_day
  FROM invoice_lines GROUP BY ALL
),
latest AS (
  SELECT e.country, e.entry_no, max(i.invoice_day) AS invoice_day
  FROM entry_invoices e JOIN invoice_days i USING (country, invoice_no)
  GROUP BY ALL HAVING max(i.invoice_day) IS NOT NULL
),
lags AS (
  SELECT country, entry_no, CAST(entry_day - invoice_day AS INTEGER) AS lag
  FROM entry_days JOIN latest USING (country, entry_no)
)"""

DECLARATION_LAG_SQL = f"""WITH {FILLED_SQL}, {ENTRY_LAGS_SQL}
SELECT country, count(*) AS entries, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(lag) AS mean_lag, count(*) FILTER (WHERE lag > 30) AS late
FROM lags GROUP BY country"""


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of entry lags per country.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under 0.01%
    of the entry count, well inside the 1% the report needs.
    """
    t = Tables(spark, tables_dir)
    lags = entry_lags(t.declaration_rows, t.invoice_lines)
    q = F.percentile_approx("lag", [0.5, 0.9], 10000)
    return lags.groupBy("country").agg(q.alias("q")).select(
        "country", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
