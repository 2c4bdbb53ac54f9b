"""What to chase and what to run again: undeclared invoices, outdated months and odd exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import clamped, clamped_decimal, compact_date, is_plain_decimal, iso_date
from ledgerline.functions.text import AUDITED_COUNTRIES, strip_float_suffix
from ledgerline.operators.median import group_medians
from ledgerline.operators.period import period_bounds
from ledgerline.operators.stage import materialize
from ledgerline.plans.declared import FILLED_SQL, audited, declaration_period, filled_declarations
from ledgerline.tables import Tables


def undeclared_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that no declaration row of their country carries, with age at the period's end, amount and first receipt.

    Exact copies of an invoice line count once. A receipt belongs to an invoice through the delivery ids on its lines.
    """
    t = Tables(spark, tables_dir)
    declared = audited(filled_declarations(t.declaration_rows.select("source_file", "row_no", "country", "invoice_no"), ("country", "invoice_no")))
    lines = t.invoice_lines.where(F.col("ship_to_country").isin(*AUDITED_COUNTRIES)).distinct().withColumnRenamed("ship_to_country", "country")
    lines = lines.join(declared.where("invoice_no IS NOT NULL").select("country", "invoice_no").distinct(), ["country", "invoice_no"], "left_anti")
    lines = materialize(lines.select("country", "invoice_no", "delivery_id", compact_date("invoice_date").alias("day"), "line_amount"), "undeclared-lines")
    invoices = lines.groupBy("country", "invoice_no").agg(
        F.max("day").alias("invoice_date"), F.count("*").alias("lines"), F.sum("line_amount").try_cast("decimal(18,4)").alias("line_amount"))
    feeds = t.delivery_master.select("delivery_id", "received_at").unionByName(t.delivery_daily.select("delivery_id", "received_at"))
    receipts = (feeds.select(strip_float_suffix("delivery_id").alias("delivery_id"), iso_date("received_at").alias("received_at"))
                .where("received_at IS NOT NULL").groupBy("delivery_id").agg(F.min("received_at").alias("received_at")))
    received = (lines.select("country", "invoice_no", "delivery_id").distinct().join(receipts, "delivery_id")
                .groupBy("country", "invoice_no").agg(F.min("received_at").alias("received_at")))
    _, last_day = period_bounds(declaration_period(t.declaration_rows))
    return invoices.join(received, ["country", "invoice_no"], "left").select(
        "country", "invoice_no", "invoice_date", F.date_diff(last_day, "invoice_date").alias("age_days"), "lines", "line_amount", "received_at")


UNDECLARED_INVOICES_SQL = f"""WITH {FILLED_SQL},
lines AS (SELECT DISTINCT * FROM invoice_lines l WHERE ship_to_country IN ('AR', 'CL', 'CO', 'MX', 'PE')
          AND NOT EXISTS (SELECT 1 FROM audited a WHERE a.country = l.ship_to_country AND a.invoice_no = l.invoice_no)),
receipts AS (
  SELECT regexp_replace(delivery_id, '\\.0$', '') AS delivery_id, CAST(try_strptime(received_at, '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT delivery_id, received_at FROM delivery_master UNION ALL SELECT delivery_id, received_at FROM delivery_daily)
  WHERE regexp_full_match(received_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
invoices AS (
  SELECT ship_to_country AS country, invoice_no,
         max(CASE WHEN regexp_full_match(invoice_date, '[0-9]{{8}}') THEN CAST(try_strptime(invoice_date, '%Y%m%d') AS DATE) END) AS invoice_date,
         count(*) AS lines, CAST(sum(line_amount) AS DECIMAL(18,4)) AS line_amount, list(delivery_id) AS ids
  FROM lines GROUP BY ALL
)
SELECT country, invoice_no, invoice_date, (SELECT last_day FROM period) - invoice_date AS age_days, lines, line_amount,
       (SELECT min(day) FROM receipts WHERE list_contains(ids, delivery_id)) AS received_at
FROM invoices"""


def monthly_declarations(t: Tables) -> DataFrame:
    """Dated declaration rows of the audited countries with their month, whose close is the next month's first midnight."""
    rows = t.declaration_rows.select("source_file", "row_no", "country", "entry_no", "entry_date", "invoice_no", "product")
    dated = audited(filled_declarations(rows, ("country", "entry_no", "entry_date", "invoice_no"))).where("entry_day IS NOT NULL")
    return dated.withColumn("month", F.trunc("entry_day", "month").cast("date"))


def outdated_months(t: Tables) -> DataFrame:
    """Closed months whose invoices got lines after the close: late lines, their invoices, and the entries that carry these."""
    declared = materialize(monthly_declarations(t).where("invoice_no IS NOT NULL").select("country", "month", "entry_no", "invoice_no").distinct(), "monthly-invoices")
    first_day, _ = period_bounds(declaration_period(t.declaration_rows))
    lines = (t.invoice_lines.where(F.col("ship_to_country").isin(*AUDITED_COUNTRIES) & F.col("loaded_at").isNotNull()).distinct()
             .groupBy(F.col("ship_to_country").alias("country"), "invoice_no", "loaded_at").agg(F.count("*").alias("n")))
    late = (declared.select("country", "month", "invoice_no").distinct().where(F.col("month") < F.trunc(first_day, "month"))
            .join(lines, ["country", "invoice_no"]).where(F.col("loaded_at") >= F.add_months("month", 1).cast("timestamp_ntz"))
            .groupBy("country", "month", "invoice_no").agg(F.sum("n").alias("n")))
    late = materialize(late, "late-invoices")
    entries = declared.join(late, ["country", "month", "invoice_no"]).groupBy("country", "month").agg(F.count_distinct("entry_no").alias("entries"))
    return (late.groupBy("country", "month").agg(F.sum("n").alias("late_lines"), F.count("*").alias("invoices"))
            .join(entries, ["country", "month"]))


def periods_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed months whose reports are out of date, because invoice lines were loaded after the month had ended."""
    return outdated_months(Tables(spark, tables_dir))


PERIODS_TO_RERUN_SQL = f"""WITH {FILLED_SQL},
months AS (SELECT DISTINCT country, CAST(date_trunc('month', entry_day) AS DATE) AS month, invoice_no, entry_no FROM audited
           WHERE entry_day < (SELECT date_trunc('month', first_day) FROM period)),
late AS (SELECT m.country, m.month, l.* EXCLUDE (ship_to_country)
         FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN (SELECT DISTINCT country, month, invoice_no FROM months) m
           ON m.country = l.ship_to_country AND m.invoice_no = l.invoice_no
         WHERE l.loaded_at >= m.month + INTERVAL 1 MONTH)
SELECT country, month, count(*) AS late_lines, count(DISTINCT invoice_no) AS invoices,
       (SELECT count(DISTINCT entry_no) FROM months m WHERE m.country = late.country AND m.month = late.month
        AND m.invoice_no IN (SELECT invoice_no FROM late x WHERE x.country = m.country AND x.month = m.month)) AS entries
FROM late GROUP BY country, month"""


def fx_rate_outliers(spark: SparkSession, tables_dir: str, percent: int = 3) -> DataFrame:
    """Declared exchange rates more than ``percent`` away from the median of their country, entry date and currency.

    The tax checks reuse the declared rate, so they can't see a wrong one. A rate of a million or more shows as the largest number
    that the column holds.
    """
    rows = Tables(spark, tables_dir).declaration_rows.select("source_file", "row_no", "country", "entry_no", "entry_date", "currency", "fx_rate")
    dated = audited(filled_declarations(rows, ("country", "entry_no", "entry_date"))).where("entry_day IS NOT NULL")
    rated = dated.where(is_plain_decimal("fx_rate")).withColumn("rate", clamped_decimal("fx_rate", 28, 12))
    # A null currency is a group of its own, so it needs a text that no currency has.
    rated = materialize(rated.where("rate > 0").withColumn("money", F.coalesce(F.concat(F.lit("="), "currency"), F.lit(""))), "declared-rates")
    keys = ["country", "entry_day", "money"]
    both = F.col("lower") + F.col("upper")
    far = F.abs(F.col("rate") * 2 - both) * 100 > both * percent
    return rated.join(group_medians(rated, keys, "rate"), keys).where(far).select(
        "source_file", "row_no", "country", "entry_no", F.col("entry_day").alias("entry_date"), "currency",
        clamped(F.col("rate"), 12, 6).alias("fx_rate"), (both.cast("double") / 2).alias("median_rate"))


FX_RATE_OUTLIERS_SQL = f"""WITH {FILLED_SQL},
rated AS (SELECT *, CAST(fx_rate AS DECIMAL(28,12)) AS rate FROM audited
          WHERE entry_day IS NOT NULL AND regexp_full_match(fx_rate, '[0-9]+(\\.[0-9]+)?') AND CAST(fx_rate AS DECIMAL(28,12)) > 0),
placed AS (SELECT *, row_number() OVER (PARTITION BY country, entry_day, currency ORDER BY rate) AS place,
                  count(*) OVER (PARTITION BY country, entry_day, currency) AS n FROM rated),
medians AS (SELECT country, entry_day, currency, avg(CAST(rate AS DOUBLE)) AS median_rate FROM placed
            WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL)
SELECT source_file, row_no, r.country, entry_no, r.entry_day AS entry_date, r.currency, CAST(rate AS DECIMAL(12,6)) AS fx_rate, median_rate
FROM rated r JOIN medians m ON r.country = m.country AND r.entry_day = m.entry_day AND r.currency IS NOT DISTINCT FROM m.currency
WHERE abs(rate - median_rate) > 0.03 * median_rate + 1e-9"""
