"""Country profiles: every per-country difference of the audit, as data."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class CountryProfile:
    country: str
    # Form of graded tariff codes: "prefix8", "cut_fraction" or "as_written".
    hts_form: str
    # Whether the invoice code takes that form before the tariff join (else the full code joins).
    hts_form_before_join: bool = True
    # Declared codes written with dots (8471.49.00.200J) lose them.
    declared_hts_without_dots: bool = False
    # Duty due in local currency (x fx) and how VAT is converted.
    duty_in_local_currency: bool = False
    vat_mode: str = "plain"
    # Rule for duty and VAT amounts: "exact", "absolute" or "relative".
    tax_rule: str = "absolute"
    # For duty and VAT, test a zero expected value after the blank rules.
    tax_zero_rule: bool = False
    # Rule for line amount and unit price, and for quantity.
    amount_rule: str = "absolute"
    quantity_rule: str = "exact"
    # Master code compared as a number when both codes are digits.
    master_numeric: bool = False
    # An empty invoice origin or code counts as blank.
    empty_is_blank: bool = True
    special_tariffs: bool = False
    dominant_origin: bool = False
    vat_exemption: bool = False
    reclassification: bool = False
    # Invoice totals converted to local currency, declared totals summed per invoice.
    invoice_total_in_local_currency: bool = False


PROFILES = {
    "AR": CountryProfile("AR", "as_written", declared_hts_without_dots=True, tax_zero_rule=True,
                         reclassification=True),
    "CL": CountryProfile("CL", "prefix8", hts_form_before_join=False, tax_rule="relative",
                         amount_rule="relative", quantity_rule="absolute", special_tariffs=True,
                         dominant_origin=True),
    "CO": CountryProfile("CO", "cut_fraction", duty_in_local_currency=True, vat_mode="converted_base",
                         tax_rule="relative", empty_is_blank=False, vat_exemption=True),
    "MX": CountryProfile("MX", "as_written", vat_mode="converted_result", tax_zero_rule=True,
                         invoice_total_in_local_currency=True),
    "PE": CountryProfile("PE", "prefix8", tax_rule="exact", master_numeric=True),
}

# AR: invoice codes the customs broker may declare as another code (invoice, declared).
ACCEPTED_HTS_PAIRS = (("85285220000F", "84714900200J"), ("84715010900N", "84714900200J"))
# AR: of those, the pair taxed at the declared code's rates.
RECLASSIFIED_PAIR = ("85285220000F", "84714900200J")
# CO: computer codes whose low-value imports are exempt from VAT, and the threshold
# on rounded unit price times exchange rate.
VAT_EXEMPT_CODES = ("8471490000", "8471300000")
VAT_EXEMPT_BELOW = Decimal("1900200")
# CL: a single origin above this share of an entry's line amount becomes the entry's origin.
DOMINANT_SHARE = Decimal("0.5")
# Invoice series sent to the broker: declared invoice numbers starting with these.
BROKER_SERIES = ("9", "CR")
