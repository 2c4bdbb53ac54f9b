"""Jobs over the declaration extract alone: fill-down, period, staging and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import is_plain_decimal, plain_decimal
from ledgerline.functions.text import normalize_product
from ledgerline.operators.graph import connected_components
from ledgerline.operators.period import period_label, within
from ledgerline.plans.declared import (
    FILLED_SQL, HEADER_COLUMNS, audited, declaration_period, filled_declarations,
    in_period_declarations, map_origin, plain_decimal_sql)
from ledgerline.tables import DECLARATION_NUMBER_COLUMNS, Tables

MONEY = T.DecimalType(18, 4)


def fill_down_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells restored on every row, as raw text, never across files."""
    rows = Tables(spark, tables_dir).declaration_rows
    return filled_declarations(rows, HEADER_COLUMNS).select("source_file", "row_no", *HEADER_COLUMNS)


FILL_DOWN_DECLARATIONS_SQL = f"""WITH {FILLED_SQL}
SELECT source_file, row_no, country, entry_no, entry_date, end_user, invoice_no FROM filled"""


def reporting_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last entry date of the latest month, its ISO week and its label."""
    return period_label(declaration_period(Tables(spark, tables_dir).declaration_rows))


REPORTING_PERIOD_SQL = f"""WITH {FILLED_SQL}
SELECT first_day, last_day, lpad(CAST(week(last_day) AS VARCHAR), 2, '0') AS week,
       strftime(first_day, '%d.%m.%Y') || ' al ' || strftime(last_day, '%d.%m.%Y') AS label
FROM period"""


def month_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months by dated row count across years; position 1 is the busiest month."""
    rows = Tables(spark, tables_dir).declaration_rows.select("source_file", "row_no", "entry_date")
    dated = filled_declarations(rows, ("entry_date",)).where(F.col("entry_day").isNotNull())
    counts = dated.groupBy(F.month("entry_day").alias("month")).agg(F.count("*").alias("rows"))
    # At most twelve rows reach this window.
    rank = Window.orderBy(F.desc("rows"), F.asc("month"))
    return counts.select("month", "rows", F.row_number().over(rank).alias("position"))


MONTH_RANKING_SQL = f"""WITH {FILLED_SQL}
SELECT CAST(month(entry_day) AS INTEGER) AS month, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, month(entry_day)) AS INTEGER) AS position
FROM dated WHERE entry_day IS NOT NULL GROUP BY month(entry_day)"""


def staged_declarations(rows: DataFrame, origin_codes: DataFrame) -> DataFrame:
    """Typed rows of the audited countries with mapped origins and a period flag."""
    filled = audited(filled_declarations(rows))
    in_period = within(F.col("entry_day"), declaration_period(rows))
    mapped = map_origin(filled, origin_codes)
    return mapped.select(
        "source_file", "row_no", "country", "entry_no", F.col("entry_day").alias("entry_date"),
        "end_user", "invoice_no", normalize_product("product").alias("product"), "origin",
        plain_decimal("qty").alias("qty"), plain_decimal("line_amount").alias("line_amount"),
        in_period.alias("in_period"))


def stage_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows for the five audited countries (Peru written PE)."""
    t = Tables(spark, tables_dir)
    return staged_declarations(t.declaration_rows, t.origin_codes)


def unparsed_entry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose filled entry date is present but is not a strict dd.MM.yyyy date."""
    rows = Tables(spark, tables_dir).declaration_rows
    filled = filled_declarations(rows)
    return (filled.where(F.col("entry_date").isNotNull() & F.col("entry_day").isNull())
            .select("source_file", "row_no", "country", "entry_no", "entry_date"))


STAGE_DECLARATIONS_SQL = f"""WITH {FILLED_SQL},
origin_map AS (
  SELECT declared_origin, arg_min(invoice_origin, row_no) AS invoice_origin
  FROM origin_codes GROUP BY declared_origin
)
SELECT a.source_file, a.row_no, a.country, a.entry_no, a.entry_day AS entry_date, a.end_user,
       a.invoice_no, regexp_replace(regexp_replace(a.product, '#[^#]*$', ''), ' [^ ]*$', '') AS product,
       m.invoice_origin AS origin, {plain_decimal_sql('a.qty')} AS qty,
       {plain_decimal_sql('a.line_amount')} AS line_amount,
       coalesce(a.entry_day BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period),
                false) AS in_period
FROM audited a LEFT JOIN origin_map m ON a.origin = m.declared_origin"""


def entry_end_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct end users per in-period entry; a blank end user counts as one value."""
    declared = in_period_declarations(Tables(spark, tables_dir).declaration_rows)
    return (declared.where(F.col("entry_no").isNotNull())
            .groupBy("country", "entry_no")
            .agg((F.count_distinct("end_user")
                  + F.max(F.when(F.col("end_user").isNull(), 1).otherwise(0))).cast("long")
                 .alias("end_users")))


ENTRY_END_USERS_SQL = f"""WITH {FILLED_SQL}
SELECT country, entry_no,
       CAST(count(DISTINCT end_user) + max(CASE WHEN end_user IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS end_users
FROM declared WHERE entry_no IS NOT NULL GROUP BY country, entry_no"""


def entry_invoice_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of each in-period entry as one ', '-joined text in code-point order."""
    declared = in_period_declarations(Tables(spark, tables_dir).declaration_rows)
    grouped = (declared.where(F.col("entry_no").isNotNull())
               .groupBy("country", "entry_no")
               .agg(F.array_sort(F.collect_set("invoice_no")).alias("invoice_set")))
    return grouped.select("country", "entry_no",
                          F.array_join("invoice_set", ", ").alias("invoices"),
                          F.size("invoice_set").cast("long").alias("invoice_count"))


ENTRY_INVOICE_LIST_SQL = f"""WITH {FILLED_SQL}
SELECT country, entry_no,
       coalesce(string_agg(DISTINCT invoice_no, ', ' ORDER BY invoice_no), '') AS invoices,
       count(DISTINCT invoice_no) AS invoice_count
FROM declared WHERE entry_no IS NOT NULL GROUP BY country, entry_no"""


def end_user_declared_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared duty and VAT per end user and country in the period; a sum of over 10^14 is null."""
    declared = in_period_declarations(Tables(spark, tables_dir).declaration_rows)
    return declared.groupBy("country", "end_user").agg(
        F.count_distinct("entry_no").alias("entries"),
        F.sum(plain_decimal("duty_amount")).try_cast(MONEY).alias("duty"),
        F.sum(plain_decimal("vat_amount")).try_cast(MONEY).alias("vat"))


END_USER_DECLARED_TAX_SQL = f"""WITH {FILLED_SQL}
SELECT country, end_user, count(DISTINCT entry_no) AS entries,
       CAST(sum({plain_decimal_sql('duty_amount')}) AS DECIMAL(18,4)) AS duty,
       CAST(sum({plain_decimal_sql('vat_amount')}) AS DECIMAL(18,4)) AS vat
FROM declared GROUP BY country, end_user"""


def product_declared_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared lines, quantity and value per country and product in the period; a sum of over 10^14 is null."""
    declared = in_period_declarations(Tables(spark, tables_dir).declaration_rows)
    return declared.groupBy("country", normalize_product("product").alias("product")).agg(
        F.count("*").alias("lines"),
        F.sum(plain_decimal("qty")).try_cast(MONEY).alias("qty"),
        F.sum(plain_decimal("line_amount")).try_cast(MONEY).alias("line_amount"))


PRODUCT_DECLARED_VALUE_SQL = f"""WITH {FILLED_SQL}
SELECT country, regexp_replace(regexp_replace(product, '#[^#]*$', ''), ' [^ ]*$', '') AS product,
       count(*) AS lines,
       CAST(sum({plain_decimal_sql('qty')}) AS DECIMAL(18,4)) AS qty,
       CAST(sum({plain_decimal_sql('line_amount')}) AS DECIMAL(18,4)) AS line_amount
FROM declared GROUP BY ALL"""


def mx_invoice_total_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mexico: the per-line declared invoice totals summed to one total per invoice; null beyond 10^14."""
    declared = in_period_declarations(Tables(spark, tables_dir).declaration_rows)
    return (declared.where((F.col("country") == "MX") & F.col("invoice_no").isNotNull())
            .groupBy("invoice_no")
            .agg(F.sum(plain_decimal("invoice_total")).try_cast(MONEY).alias("declared_total"),
                 F.count("*").alias("lines")))


MX_INVOICE_TOTAL_ROLLUP_SQL = f"""WITH {FILLED_SQL}
SELECT invoice_no, CAST(sum({plain_decimal_sql('invoice_total')}) AS DECIMAL(18,4)) AS declared_total,
       count(*) AS lines
FROM declared WHERE country = 'MX' AND invoice_no IS NOT NULL GROUP BY invoice_no"""

TRAILING_AS_OF = dt.date(2025, 2, 1)


def trailing_window_rows(rows: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Audited rows filed from ``as_of - days`` to ``as_of - 1``, both inclusive."""
    filled = audited(filled_declarations(rows))
    start, end = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    return filled.where(F.col("entry_day").between(F.lit(start), F.lit(end)))


def trailing_window_declarations(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date = TRAILING_AS_OF) -> DataFrame:
    """Rows and distinct entries filed in the 30 days before ``as_of``, per country."""
    recent = trailing_window_rows(Tables(spark, tables_dir).declaration_rows, as_of)
    return recent.groupBy("country").agg(F.count("*").alias("rows"),
                                         F.count_distinct("entry_no").alias("entries"))


TRAILING_WINDOW_DECLARATIONS_SQL = f"""WITH {FILLED_SQL}
SELECT country, count(*) AS rows, count(DISTINCT entry_no) AS entries
FROM audited WHERE entry_day BETWEEN DATE '2025-01-02' AND DATE '2025-01-31' GROUP BY country"""


def unmapped_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared origin codes the origin map cannot translate, with their row counts."""
    t = Tables(spark, tables_dir)
    rows = t.declaration_rows.select("source_file", "row_no", "country", "origin")
    filled = audited(filled_declarations(rows, ("country",)))
    known = t.origin_codes.select(F.col("declared_origin").alias("origin"))
    return (filled.where(F.col("origin").isNotNull())
            .join(known, "origin", "left_anti")
            .groupBy("country", "origin").agg(F.count("*").alias("rows")))


UNMAPPED_ORIGINS_SQL = f"""WITH {FILLED_SQL}
SELECT country, origin, count(*) AS rows FROM audited
WHERE origin IS NOT NULL AND origin NOT IN (SELECT declared_origin FROM origin_codes)
GROUP BY country, origin"""


def declaration_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that fail typing: the filled entry date and the thirteen number cells."""
    rows = Tables(spark, tables_dir).declaration_rows
    filled = filled_declarations(
        rows.select("source_file", "row_no", "entry_date", *DECLARATION_NUMBER_COLUMNS),
        ("entry_date",))
    checks = [F.when(F.col("entry_date").isNotNull() & F.col("entry_day").isNull(),
                     F.struct(F.lit("entry_date").alias("column"), F.col("entry_date").alias("value")))]
    for name in DECLARATION_NUMBER_COLUMNS:
        checks.append(F.when(F.col(name).isNotNull() & ~is_plain_decimal(name),
                             F.struct(F.lit(name).alias("column"), F.col(name).alias("value"))))
    failing = filled.select("source_file", "row_no",
                            F.filter(F.array(*checks), lambda c: c.isNotNull()).alias("bad"))
    return (failing.where(F.size("bad") > 0)
            .select("source_file", "row_no", F.explode("bad").alias("cell"))
            .select("source_file", "row_no", "cell.column", "cell.value"))


DECLARATION_QUARANTINE_SQL = f"""WITH {FILLED_SQL},
cells AS (
  UNPIVOT (SELECT source_file, row_no, entry_day, entry_date, {', '.join(DECLARATION_NUMBER_COLUMNS)}
           FROM dated)
  ON entry_date, {', '.join(DECLARATION_NUMBER_COLUMNS)} INTO NAME "column" VALUE value
)
SELECT source_file, row_no, "column", value FROM cells
WHERE ("column" = 'entry_date' AND entry_day IS NULL)
   OR ("column" <> 'entry_date' AND NOT regexp_full_match(value, {"'-?[0-9]+(\\.[0-9]+)?'"}))"""


def entry_invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries linked through shared invoices, grouped into connected components."""
    rows = Tables(spark, tables_dir).declaration_rows.select(
        "source_file", "row_no", "country", "entry_no", "invoice_no")
    filled = audited(filled_declarations(rows, ("country", "entry_no", "invoice_no")))
    filled = filled.where(F.col("entry_no").isNotNull()).select("entry_no", "invoice_no")
    labels = connected_components(filled.select("entry_no"), filled, "entry_no", "invoice_no")
    sizes = labels.groupBy("label").agg(F.count("*").alias("entries"))
    invoices = (filled.where(F.col("invoice_no").isNotNull()).join(labels, "entry_no")
                .groupBy("label").agg(F.count_distinct("invoice_no").alias("invoices")))
    return (labels.join(sizes, "label").join(invoices, "label", "left")
            .select("entry_no", F.col("label").alias("group_id"), "entries",
                    F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices")))


ENTRY_INVOICE_GROUPS_SQL = f"""WITH RECURSIVE {FILLED_SQL},
links AS (SELECT DISTINCT entry_no, invoice_no FROM audited
          WHERE entry_no IS NOT NULL AND invoice_no IS NOT NULL),
nodes AS (SELECT DISTINCT entry_no FROM audited WHERE entry_no IS NOT NULL),
pairs AS (SELECT a.entry_no AS src, b.entry_no AS dst FROM links a JOIN links b USING (invoice_no)),
reach(src, dst) AS (
  SELECT entry_no, entry_no FROM nodes
  UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
)
SELECT r.src AS entry_no, min(r.dst) AS group_id, count(DISTINCT r.dst) AS entries,
       count(DISTINCT l.invoice_no) AS invoices
FROM reach r LEFT JOIN links l ON l.entry_no = r.dst
GROUP BY r.src"""
