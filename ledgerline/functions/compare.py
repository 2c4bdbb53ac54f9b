"""Grading rules: each returns a status Column for an (invoice, declared) pair.

``a`` is the invoice-side or expected value and ``b`` the declared one. Blanks
are NULLs (text sides are normalised with ``blank_to_null`` first). Statuses are
never NULL, so a filter on status never drops a row silently.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EQUAL = "EQUAL"
DIFFERENT = "DIFFERENT"
BLANK_IN_DECLARATION = "BLANK_IN_DECLARATION"
BLANK_IN_INVOICE = "BLANK_IN_INVOICE"
ZERO_IN_INVOICE = "ZERO_IN_INVOICE"
INVALID_IN_INVOICE = "INVALID_IN_INVOICE"
BLANK_IN_MASTER = "BLANK_IN_MASTER"
ACCEPTED_PAIR = "ACCEPTED_PAIR"
BLANK = "BLANK"
MISSING_INVOICE = "MISSING_INVOICE"
MISSING_DECLARATION = "MISSING_DECLARATION"

STATUSES = (EQUAL, DIFFERENT, BLANK_IN_DECLARATION, BLANK_IN_INVOICE, ZERO_IN_INVOICE,
            INVALID_IN_INVOICE, BLANK_IN_MASTER, ACCEPTED_PAIR)
# Statuses that blame the importer's own invoice data; the broker never sees these rows.
INVOICE_FAULTS = (BLANK_IN_INVOICE, ZERO_IN_INVOICE, INVALID_IN_INVOICE)

ABSOLUTE_TOLERANCE = Decimal("10")
RELATIVE_TOLERANCE = Decimal("0.03")


def _blank_rules(a: Column, b: Column, equal_label: str = EQUAL, b_blank: str = BLANK_IN_DECLARATION):
    return (F.when(a.isNull() & b.isNull(), F.lit(equal_label))
             .when(b.isNull(), F.lit(b_blank))
             .when(a.isNull(), F.lit(BLANK_IN_INVOICE)))


def compare_exact(a: Column, b: Column) -> Column:
    """Same or both blank: EQUAL; one side blank: BLANK_IN_*; else DIFFERENT."""
    return _blank_rules(a, b).when(a == b, F.lit(EQUAL)).otherwise(F.lit(DIFFERENT))


def compare_absolute(a: Column, b: Column, tolerance: Decimal = ABSOLUTE_TOLERANCE) -> Column:
    """Blank rules, then EQUAL when |a - b| is strictly below ``tolerance``."""
    return (_blank_rules(a, b).when(F.abs(a - b) < F.lit(tolerance), F.lit(EQUAL))
            .otherwise(F.lit(DIFFERENT)))


def compare_relative(a: Column, b: Column, tolerance: Decimal = RELATIVE_TOLERANCE) -> Column:
    """Blank rules, then EQUAL when a = b or |b - a| <= tolerance x mean(a, b) in size.

    Written without division (2|b - a| <= t|a + b|), so a zero or negative mean
    neither fails nor passes by accident.
    """
    close = F.lit(2) * F.abs(b - a) <= F.lit(tolerance) * F.abs(a + b)
    return (_blank_rules(a, b).when((a == b) | close, F.lit(EQUAL)).otherwise(F.lit(DIFFERENT)))


def zero_in_invoice(a: Column, b: Column) -> Column:
    """Condition: the invoice value is 0 while the declared one is non-zero or blank."""
    return (a == 0) & ~b.eqNullSafe(F.lit(0))


def with_zero_rule(rule: Column, a: Column, b: Column, blanks_first: bool = False) -> Column:
    """Put the ZERO_IN_INVOICE test before ``rule`` (or after its blank rules)."""
    if blanks_first:
        return F.when(a.isNull() | b.isNull(), rule).when(zero_in_invoice(a, b), F.lit(ZERO_IN_INVOICE)) \
            .otherwise(rule)
    return F.when(zero_in_invoice(a, b), F.lit(ZERO_IN_INVOICE)).otherwise(rule)


def with_forbidden(rule: Column, a: Column, values=("DDP",)) -> Column:
    """An invoice value in ``values`` grades INVALID_IN_INVOICE, even when both agree."""
    return F.when(a.isin(*values), F.lit(INVALID_IN_INVOICE)).otherwise(rule)


def with_accepted_pairs(rule: Column, a: Column, b: Column, pairs) -> Column:
    """Known (invoice, declared) code pairs grade ACCEPTED_PAIR, in that direction only."""
    accepted = F.lit(False)
    for inv_code, dec_code in pairs:
        accepted = accepted | ((a == inv_code) & (b == dec_code))
    return F.when(accepted, F.lit(ACCEPTED_PAIR)).otherwise(rule)


def compare_master(a: Column, master: Column, numeric: bool | Column = False) -> Column:
    """Invoice code against the master code; a blank master is BLANK_IN_MASTER.

    With ``numeric``, two all-digit codes compare as numbers (leading zeros ignored).
    """
    digits = a.rlike("^[0-9]+$") & master.rlike("^[0-9]+$")
    same_number = digits & (a.try_cast("decimal(38,0)") == master.try_cast("decimal(38,0)"))
    num = F.lit(numeric) if isinstance(numeric, bool) else numeric
    return (_blank_rules(a, master, b_blank=BLANK_IN_MASTER)
            .when(a == master, F.lit(EQUAL))
            .when(num & F.coalesce(same_number, F.lit(False)), F.lit(EQUAL))
            .otherwise(F.lit(DIFFERENT)))


def compare_basic(a: Column, b: Column) -> Column:
    """Basic variant: either side blank is BLANK; otherwise EQUAL or DIFFERENT."""
    return (F.when(a.isNull() | b.isNull(), F.lit(BLANK)).when(a == b, F.lit(EQUAL))
            .otherwise(F.lit(DIFFERENT)))


def delivery_status(invoice: Column, declared: Column) -> Column:
    return (F.when(invoice.isNull(), F.lit(MISSING_INVOICE))
             .when(declared.isNull(), F.lit(MISSING_DECLARATION)).otherwise(F.lit(EQUAL)))
