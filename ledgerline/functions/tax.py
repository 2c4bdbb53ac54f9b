"""Duty and VAT recomputation as decimal Column arithmetic.

Products of three decimals widen quickly, so the expected duty is cast to
decimal(24,8) before it enters the VAT base. A NULL input gives a NULL result, and
an amount beyond 10^14, as from a mistyped exchange rate, is taken to be 10^14: it
stays far from any declared amount, and later steps never overflow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import clamped

LARGEST = Decimal("99999999999999.99999999")
PERCENT = Decimal("0.01")


def _within_reports(value: Column) -> Column:
    edge = F.lit(LARGEST)
    return F.when(value > edge, edge).when(value < -edge, -edge).otherwise(value).cast(T.DecimalType(24, 8))


def expected_duty(amount: Column, fee: Column, rate: Column, fx: Column | None = None) -> Column:
    """(amount + fee) x duty rate, times fx when the duty is due in local currency."""
    duty = (amount + fee) * rate
    if fx is not None:
        duty = duty * fx
    return _within_reports(duty)


def expected_vat(duty: Column, amount: Column, fee: Column, rate: Column, fx: Column | None = None,
                 mode: str = "plain") -> Column:
    """VAT on duty + amount + fee.

    ``plain``: (duty + amount + fee) x rate. ``converted_result``: plain x fx.
    ``converted_base``: (duty + amount x fx + fee) x rate, the fee left unconverted.
    """
    if mode == "plain":
        vat = (duty + amount + fee) * rate
    elif mode == "converted_result":
        vat = (duty + amount + fee) * rate * fx
    elif mode == "converted_base":
        vat = (duty + amount * fx + fee) * rate
    else:
        raise ValueError(f"unknown VAT mode {mode!r}")
    return _within_reports(vat)


def percent_to_fraction(col: Column) -> Column:
    return clamped(col * F.lit(PERCENT), 18, 8)


def round_measure(col: Column, scale: int = 1) -> Column:
    """Half-to-even rounding, as the audit reports round."""
    return F.bround(col, scale)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when the division is undefined."""
    return F.coalesce(F.try_divide(a, b), F.lit(0))
