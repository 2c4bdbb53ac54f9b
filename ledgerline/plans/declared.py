"""Building blocks shared by every job that reads the declaration extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import day_first_date
from ledgerline.functions.text import DECLARED_COUNTRY_CODES, declared_country
from ledgerline.operators.fill import DEFAULT_BLOCK_ROWS, fill_down
from ledgerline.operators.lookup import first_per_key
from ledgerline.operators.period import latest_month_period, month_number_period, within

HEADER_COLUMNS = ("country", "entry_no", "entry_date", "end_user", "invoice_no")


def filled_declarations(rows: DataFrame, columns=HEADER_COLUMNS,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Declaration rows with header cells filled down each file, plus ``entry_day``
    (the filled entry date parsed strictly as dd.MM.yyyy). Staged rows have both already."""
    if "entry_day" in rows.columns:
        return rows
    filled = fill_down(rows, columns, "source_file", "row_no", block_rows)
    if "entry_date" in columns:
        filled = filled.withColumn("entry_day", day_first_date("entry_date"))
    return filled


def declaration_period(rows: DataFrame, rule: str = "latest_month") -> DataFrame:
    """The audit period from the whole extract (every country, repeats included).

    The period is defined on filled-down entry dates, but filling down only
    copies a value to the rows below it: the set of dates present is the same
    before and after the fill. First and last day of the latest month are
    therefore read straight from the raw column, with no window and no shuffle
    beyond a one-row-per-month aggregate.
    ``rule="month_number"`` reproduces the year-blind choice (highest month number,
    or January when only December and January occur, December being busier).
    Staged rows carry the period of the extract that they come from.
    """
    if "entry_day" in rows.columns:
        days = rows.schema["entry_day"].metadata
        return rows.sparkSession.range(1).select(*[F.lit(days[name] or None).cast("date").alias(name) for name in ("first_day", "last_day")])
    dated = rows.select(day_first_date("entry_date").alias("entry_day"))
    if rule == "month_number":
        return month_number_period(dated, "entry_day")
    return latest_month_period(dated, "entry_day")


def with_period(filled: DataFrame, first_day: date | None, last_day: date | None) -> DataFrame:
    """Filled rows that carry their extract's audit period, so that it is known even where no row is left."""
    days = {"first_day": str(first_day or ""), "last_day": str(last_day or "")}
    return filled.withMetadata("entry_day", days)


def narrowed(rows: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and the typed entry date where rows are staged, which spares filling them down again."""
    return rows.select(*columns, *(c for c in ("entry_day",) if c in rows.columns))


def audited(filled: DataFrame) -> DataFrame:
    """Rows of the five audited countries, with Peru written PE."""
    return (filled.where(F.col("country").isin(*DECLARED_COUNTRY_CODES))
            .withColumn("country", declared_country("country")))


def in_period_declarations(rows: DataFrame, columns=HEADER_COLUMNS) -> DataFrame:
    """Audited declaration rows whose filled entry date lies in the audit period."""
    filled = audited(filled_declarations(rows, columns))
    return filled.where(within(F.col("entry_day"), declaration_period(rows)))


def origin_lookup(origin_codes: DataFrame) -> DataFrame:
    """One invoice-side origin per declared code: the row with the lowest row_no."""
    return first_per_key(origin_codes, ["declared_origin"], "row_no", ["invoice_origin"])


def map_origin(df: DataFrame, origin_codes: DataFrame, column: str = "origin") -> DataFrame:
    """Replace the declared origin with its invoice-side code; unmapped codes become NULL."""
    lookup = origin_lookup(origin_codes).withColumnRenamed("declared_origin", "_origin_key")
    joined = df.join(lookup, df[column] == lookup["_origin_key"], "left")
    return joined.withColumn(column, F.col("invoice_origin")).drop("_origin_key", "invoice_origin")


# Reference SQL fragments (DuckDB). They describe the same rows: header cells filled
# down each file, strict day-first dates, the audit period and the in-period rows of
# the audited countries.
FILLED_SQL = r"""
filled AS (
  SELECT * REPLACE (
    last_value(country IGNORE NULLS) OVER w AS country,
    last_value(entry_no IGNORE NULLS) OVER w AS entry_no,
    last_value(entry_date IGNORE NULLS) OVER w AS entry_date,
    last_value(end_user IGNORE NULLS) OVER w AS end_user,
    last_value(invoice_no IGNORE NULLS) OVER w AS invoice_no)
  FROM declaration_rows
  WINDOW w AS (PARTITION BY source_file ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(entry_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                 THEN CAST(try_strptime(entry_date, '%d.%m.%Y') AS DATE) END AS entry_day
  FROM filled
),
period AS (
  SELECT min(entry_day) AS first_day, max(entry_day) AS last_day FROM dated
  WHERE date_trunc('month', entry_day) = (SELECT max(date_trunc('month', entry_day)) FROM dated)
),
audited AS (
  SELECT * REPLACE (CASE country WHEN 'PER' THEN 'PE' ELSE country END AS country)
  FROM dated WHERE country IN ('AR', 'CL', 'CO', 'MX', 'PER')
),
declared AS (
  SELECT * FROM audited
  WHERE entry_day BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period)
)
"""

PLAIN_DECIMAL_SQL = r"'-?[0-9]+(\.[0-9]+)?'"


def plain_decimal_sql(column: str) -> str:
    """DuckDB twin of ``functions.parse.plain_decimal``."""
    return (f"CASE WHEN regexp_full_match({column}, {PLAIN_DECIMAL_SQL}) "
            f"THEN TRY_CAST({column} AS DECIMAL(18,4)) END")
