"""Delivery coverage: was each delivery received in the period invoiced and declared?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import iso_date
from ledgerline.functions.text import AUDITED_COUNTRIES, country_from_name, strip_float_suffix, strip_leading_zeros
from ledgerline.operators.period import within
from ledgerline.plans.declared import FILLED_SQL, audited, declaration_period, filled_declarations, narrowed
from ledgerline.tables import Tables

FEED_COLUMNS = ["country", "house_bill", "delivery_id", "received_at", "incoterm"]
SHIPPED_TERMS = ("DAP", "DDP")
COVERAGE_COLUMNS = FEED_COLUMNS + ["invoice_no", "house_bill_dec", "invoice_no_dec", "entry_date", "status"]


def clean_feed(feed: DataFrame, period: DataFrame) -> DataFrame:
    """One feed: repeats removed, receipts with a valid ISO date in the period and
    shipped DAP or DDP, ids without a trailing '.0'."""
    rows = feed.select(*FEED_COLUMNS).distinct().withColumn("received_at", iso_date("received_at"))
    return (rows.where(F.col("received_at").isNotNull() & within(F.col("received_at"), period)
                       & F.col("incoterm").isin(*SHIPPED_TERMS))
            .withColumn("delivery_id", strip_float_suffix("delivery_id"))
            .select(*FEED_COLUMNS))


def received_deliveries(master: DataFrame, daily: DataFrame, rows: DataFrame) -> DataFrame:
    """Both feeds cleaned and appended; a delivery present in both appears twice."""
    period = declaration_period(rows)
    daily = daily.withColumn("country", country_from_name("country_name"))
    return clean_feed(master, period).unionByName(clean_feed(daily, period))


def union_delivery_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return received_deliveries(t.delivery_master, t.delivery_daily, t.declaration_rows)


FEEDS_SQL = FILLED_SQL + r""",
master_feed AS (SELECT DISTINCT country, house_bill, delivery_id, received_at, incoterm FROM delivery_master),
daily_feed AS (
  SELECT DISTINCT CASE country_name WHEN 'Argentina' THEN 'AR' WHEN 'Chile' THEN 'CL'
           WHEN 'Colombia' THEN 'CO' WHEN 'Mexico' THEN 'MX' WHEN 'Peru' THEN 'PE'
           ELSE country_name END AS country, house_bill, delivery_id, received_at, incoterm
  FROM delivery_daily
),
feeds AS (SELECT * FROM master_feed UNION ALL SELECT * FROM daily_feed),
received AS (
  SELECT country, house_bill, regexp_replace(delivery_id, '\.0$', '') AS delivery_id,
         CAST(try_strptime(received_at, '%Y-%m-%d') AS DATE) AS received_at, incoterm
  FROM feeds
  WHERE regexp_full_match(received_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(received_at, '%Y-%m-%d') IS NOT NULL
    AND CAST(try_strptime(received_at, '%Y-%m-%d') AS DATE)
        BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period)
    AND incoterm IN ('DAP', 'DDP')
)"""

UNION_DELIVERY_FEEDS_SQL = f"""WITH {FEEDS_SQL}
SELECT country, house_bill, delivery_id, received_at, incoterm FROM received"""


def coverage_lookups(lines: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Invoices per delivery, and declarations per invoice (all dates); each combination once."""
    delivered = (lines.select(F.col("ship_to_country").alias("country"), "delivery_id", "invoice_no")
                 .distinct())
    filled = audited(filled_declarations(
        narrowed(rows, "source_file", "row_no", "country", "entry_date", "invoice_no", "house_bill"),
        ("country", "entry_date", "invoice_no")))
    declared = (filled.select("country", F.col("house_bill").alias("house_bill_dec"),
                              F.col("invoice_no").alias("invoice_no_dec"),
                              F.col("entry_day").alias("entry_date"))
                .distinct()
                .withColumn("house_bill_dec", strip_leading_zeros("house_bill_dec")))
    return delivered, declared


def coverage_of(received: DataFrame, delivered: DataFrame, declared: DataFrame) -> DataFrame:
    """Keep the audited countries' deliveries, attach invoices by delivery and country, then declarations by invoice and
    country (every combination kept), and grade each path."""
    with_invoice = received.where(F.col("country").isin(*AUDITED_COUNTRIES)).join(delivered, ["country", "delivery_id"], "left")
    joined = with_invoice.join(
        declared, (with_invoice["country"] == declared["country"])
        & (with_invoice["invoice_no"] == declared["invoice_no_dec"]), "left")
    status = (F.when(F.col("invoice_no").isNull(), F.lit("MISSING_INVOICE"))
              .when(F.col("invoice_no_dec").isNull(), F.lit("MISSING_DECLARATION"))
              .otherwise(F.lit("EQUAL")))
    return joined.select(with_invoice["country"], "house_bill", "delivery_id", "received_at", "incoterm",
                         "invoice_no", "house_bill_dec", "invoice_no_dec", "entry_date",
                         status.alias("status"))


def coverage(received: DataFrame, lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Whether each received delivery was invoiced and declared."""
    return coverage_of(received, *coverage_lookups(lines, rows))


def delivery_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery received in the period: invoiced? declared? (fixed schema, possibly empty)."""
    t = Tables(spark, tables_dir)
    received = received_deliveries(t.delivery_master, t.delivery_daily, t.declaration_rows)
    return coverage(received, t.invoice_lines, t.declaration_rows)


COVERAGE_SQL = FEEDS_SQL + r""",
delivered AS (SELECT DISTINCT ship_to_country AS country, delivery_id, invoice_no FROM invoice_lines),
declared_paths AS (
  SELECT DISTINCT country, house_bill, invoice_no, entry_day FROM audited
),
coverage AS (
  SELECT r.country, r.house_bill, r.delivery_id, r.received_at, r.incoterm, l.invoice_no,
         regexp_replace(d.house_bill, '^0+', '') AS house_bill_dec, d.invoice_no AS invoice_no_dec,
         d.entry_day AS entry_date,
         CASE WHEN l.invoice_no IS NULL THEN 'MISSING_INVOICE'
              WHEN d.invoice_no IS NULL THEN 'MISSING_DECLARATION' ELSE 'EQUAL' END AS status
  FROM received r
  LEFT JOIN delivered l ON l.country = r.country AND l.delivery_id = r.delivery_id
  LEFT JOIN declared_paths d ON d.country = r.country AND d.invoice_no = l.invoice_no
  WHERE r.country IN ('AR', 'CL', 'CO', 'MX', 'PE')
)"""

DELIVERY_COVERAGE_SQL = f"WITH {COVERAGE_SQL} SELECT * FROM coverage"


def coverage_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly coverage counts per country and status (weeks start on Monday)."""
    rows = delivery_coverage(spark, tables_dir)
    return (rows.groupBy("country", F.date_trunc("week", "received_at").cast("date").alias("week_start"),
                         "status")
            .agg(F.count("*").alias("rows"), F.count_distinct("delivery_id").alias("deliveries")))


COVERAGE_BY_WEEK_SQL = f"""WITH {COVERAGE_SQL}
SELECT country, CAST(date_trunc('week', received_at) AS DATE) AS week_start, status,
       count(*) AS rows, count(DISTINCT delivery_id) AS deliveries
FROM coverage GROUP BY ALL"""
