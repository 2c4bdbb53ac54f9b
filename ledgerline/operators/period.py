"""Reporting period: the latest calendar month that holds a date, and its bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_month_period(df: DataFrame, day_col: str) -> DataFrame:
    """One row ``first_day, last_day``: earliest and latest observed dates of the
    latest month (by year, then month). Both are NULL when no row has a date.

    Partial aggregation reduces every partition to one row per month before the
    single shuffle, so the cost is one scan of one column.
    """
    monthly = (df.where(F.col(day_col).isNotNull())
               .groupBy(F.trunc(day_col, "month").alias("month"))
               .agg(F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day")))
    latest = monthly.agg(F.max_by(F.struct("first_day", "last_day"), F.col("month")).alias("p"))
    return latest.select(F.col("p.first_day").alias("first_day"), F.col("p.last_day").alias("last_day"))


def month_number_period(df: DataFrame, day_col: str) -> DataFrame:
    """The year-blind rule: the highest month number, or January when the months
    ranked by row count are exactly December then January. Bounds are the first
    and last observed dates carrying that month number, across years."""
    counts = (df.where(F.col(day_col).isNotNull())
              .groupBy(F.month(day_col).alias("m"))
              .agg(F.count("*").alias("n"), F.min(day_col).alias("lo"), F.max(day_col).alias("hi")))
    summary = counts.agg(
        F.max("m").alias("top"),
        F.count("*").alias("months"),
        F.max_by("m", F.struct("n", -F.col("m"))).alias("most"),
        F.collect_list(F.struct("m", "lo", "hi")).alias("bounds"))
    chosen = F.when((F.col("months") == 2) & (F.col("most") == 12) & (F.col("top") == 12), F.lit(1)) \
        .otherwise(F.col("top"))
    picked = summary.select(F.filter("bounds", lambda b: b["m"] == chosen).getItem(0).alias("b"))
    return picked.select(F.col("b.lo").alias("first_day"), F.col("b.hi").alias("last_day"))


def period_bounds(period: DataFrame) -> tuple[Column, Column]:
    """Scalar-subquery columns for the period's first and last day."""
    bounds = period.select(F.struct("first_day", "last_day")).scalar()
    return bounds.getField("first_day"), bounds.getField("last_day")


def within(day: Column, period: DataFrame) -> Column:
    """True when ``day`` lies in the period, both ends inclusive; false for NULL."""
    first, last = period_bounds(period)
    return F.coalesce(day.between(first, last), F.lit(False))


def period_label(period: DataFrame) -> DataFrame:
    """Adds the ISO week of the last day (two digits) and 'dd.MM.yyyy al dd.MM.yyyy'."""
    return period.select(
        "first_day", "last_day",
        F.lpad(F.weekofyear("last_day").cast("string"), 2, "0").alias("week"),
        F.concat(F.date_format("first_day", "dd.MM.yyyy"), F.lit(" al "),
                 F.date_format("last_day", "dd.MM.yyyy")).alias("label"))
