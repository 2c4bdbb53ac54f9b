"""Normalisation of codes and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audited destination countries, as two-letter codes.
AUDITED_COUNTRIES = ("AR", "CL", "CO", "MX", "PE")
# The declaration extract writes Peru as PER; every other code is already two letters.
DECLARED_COUNTRY_CODES = {"AR": "AR", "CL": "CL", "CO": "CO", "MX": "MX", "PER": "PE"}
# The daily receipt feed names countries in full.
COUNTRY_NAMES = {"Argentina": "AR", "Chile": "CL", "Colombia": "CO", "Mexico": "MX", "Peru": "PE"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cut_after_last(col: Column | str, delimiter: str) -> Column:
    """Text before the last ``delimiter``; unchanged when it does not occur."""
    escaped = "\\" + delimiter if delimiter in ".#^$|?*+()[]{}\\" else delimiter
    return F.regexp_replace(_c(col), f"{escaped}[^{escaped}]*$", "")


def normalize_product(col: Column | str, cuts: tuple[str, ...] = ("#", " ")) -> Column:
    """Product number without option suffixes: cut at the last '#', then the last space.

    Not idempotent ('AB C#1' gives 'AB'), so apply it once per value.
    """
    c = _c(col)
    for delimiter in cuts:
        c = cut_after_last(c, delimiter)
    return c


def declared_country(col: Column | str) -> Column:
    """Two-letter code for an audited declaration country; NULL for any other text."""
    c = _c(col)
    expr = F.lit(None).cast("string")
    for raw, code in DECLARED_COUNTRY_CODES.items():
        expr = F.when(c == raw, F.lit(code)).otherwise(expr)
    return expr


def country_from_name(col: Column | str) -> Column:
    """Replace an exact full country name with its code; other text stays."""
    c = _c(col)
    expr = c
    for name, code in COUNTRY_NAMES.items():
        expr = F.when(c == name, F.lit(code)).otherwise(expr)
    return expr


def hts_key(country: Column | str, hts: Column | str) -> Column:
    """Comparable tariff code in the country's form.

    PE and CL keep the first 8 characters, CO drops the part after its last dot,
    AR and MX keep the code as written.
    """
    ctry, code = _c(country), _c(hts)
    return (F.when(ctry.isin("PE", "CL"), F.substring(code, 1, 8))
             .when(ctry == "CO", cut_after_last(code, "."))
             .otherwise(code))


def strip_float_suffix(col: Column | str) -> Column:
    """Drop one trailing '.0' left by a spreadsheet that read an id as a number."""
    return F.regexp_replace(_c(col), r"\.0$", "")


def strip_leading_zeros(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"^0+", "")


def normalize_currency(col: Column | str) -> Column:
    """Invoice currency: outer white space removed and 'US Dollar' written USD."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(t == "US Dollar", F.lit("USD")).otherwise(t)


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != "", c)
