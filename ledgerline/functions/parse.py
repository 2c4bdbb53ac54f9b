"""Typing of raw text cells. Every parser returns NULL for text it rejects."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# \z ends each pattern, because $ would also accept a line break at the end.
# A plain decimal: optional minus, digits, optionally a dot and digits; nothing else.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_decimal(col: Column | str) -> Column:
    return _c(col).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal(col: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Decimal value of a plain decimal text; '-', '12,345.60' and ' 5' give NULL."""
    c = _c(col)
    return F.when(is_plain_decimal(c), c.try_cast(T.DecimalType(precision, scale)))


def clamped(value: Column, precision: int = 18, scale: int = 4) -> Column:
    """A number as a decimal of the given type; one that doesn't fit is the type's largest or smallest value.

    So a single absurd number never stops a job, and it still differs from every ordinary one.
    """
    kind = T.DecimalType(precision, scale)
    edge = F.lit(Decimal("9" * precision).scaleb(-scale))
    return F.when(value > edge, edge).when(value < -edge, -edge).otherwise(value.try_cast(kind)).cast(kind)


def clamped_decimal(col: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Like ``plain_decimal``, but a number that is too large becomes the type's largest or smallest value."""
    c = _c(col)
    edge = Decimal("9" * precision).scaleb(-scale)
    return F.when(is_plain_decimal(c), F.coalesce(
        c.try_cast(T.DecimalType(precision, scale)), F.when(c.startswith("-"), F.lit(-edge)).otherwise(F.lit(edge)))).cast(T.DecimalType(precision, scale))


def plain_double(col: Column | str) -> Column:
    """Value of a plain decimal text of any length, as a double."""
    c = _c(col)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def day_first_date(col: Column | str) -> Column:
    """Strict dd.MM.yyyy date; any other text (or an impossible day) gives NULL."""
    c = _c(col)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd.MM.yyyy"))


def iso_date(col: Column | str) -> Column:
    """Strict yyyy-MM-dd date."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def compact_date(col: Column | str) -> Column:
    """Strict yyyyMMdd date, as in the invoice report."""
    c = _c(col)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def strip_outer_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def truncated_quantity(col: Column | str) -> Column:
    """Invoice quantity: outer space removed, cut at the last '.', digits only, as long."""
    t = strip_outer_space(col)
    cut = F.regexp_replace(t, r"\.[^.]*$", "")
    return F.when(cut.rlike(r"^[0-9]+$"), cut.try_cast(T.LongType()))


def rounded_quantity(col: Column | str) -> Column:
    """Declared quantity: plain decimal rounded half to even, as long."""
    return F.bround(plain_decimal(col), 0).try_cast(T.LongType())
