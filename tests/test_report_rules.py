"""Report queries on a few made-up lines whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.plans import audit, reconcile
from ledgerline.plans.dimensions import CL_SPECIAL_CODES
from tests.test_country_rules import folder_of, lines, rate


def test_series_currency_blanks_and_totals(spark, tmp_path):
    """Peru: three invoice series, a currency in words, and an empty invoice origin, which is a fault of the invoice."""
    declared = [{"invoice_no": n, "duty_amount": "60.6", "vat_amount": "203.4"} for n in ("9001", "CR01", "5001", "9002")]
    invoiced = [{"invoice_no": "9001", "currency": "\tUS Dollar "}, {"invoice_no": "CR01"}, {"invoice_no": "5001"}, {"invoice_no": "9002", "origin": ""}]
    folder = folder_of(spark, tmp_path, **lines(declared, invoiced, "PE", ("84713000", "8471300000")), tariff_rates=[rate("PE", "8471300000")])
    day = dt.date(2025, 1, 15)
    assert [tuple(r) for r in reconcile.report_totals(spark, folder).collect()] == [("PE", 2, day, day, "03", "15.01.2025 al 15.01.2025")]
    taxes = reconcile.expected_taxes(spark, folder).collect()
    assert {(r.expected_duty, r.expected_vat, r.declared_duty, r.tax_duty_rate) for r in taxes} == {(D("60.6"), D("203.4"), D("60.6"), D("0.06"))} and len(taxes) == 4
    grades = {r.invoice_no: r for r in reconcile.field_grades(spark, folder).collect()}
    assert {n: r.status_origin for n, r in grades.items()} == {"9001": "EQUAL", "CR01": "EQUAL", "5001": "EQUAL", "9002": "BLANK_IN_INVOICE"}
    equal = ("currency", "duty_rate", "vat_rate", "duty", "vat", "qty", "hts")
    assert {getattr(r, f"status_{c}") for r in grades.values() for c in equal} == {"EQUAL"}
    assert grades["9001"].status_master_hts == "BLANK_IN_MASTER"


def test_colombia_and_argentina_lists(spark, tmp_path):
    exempt = lines([{"fx_rate": "3800"}, {"fx_rate": "3900"}], [{"unit_price": D(500)}] * 2, "CO", ("8471300000", "8471300000.0"))
    folder = folder_of(spark, tmp_path / "co", **exempt, tariff_rates=[rate("CO", "8471300000")])
    assert [(r.product, r.local_unit_price, r.vat_inv, r.vat_rate_inv) for r in reconcile.co_vat_exemptions(spark, folder).collect()] == [("P0", 1_900_000, 0, 0)]
    known = lines([{}, {"hts": "1111.11"}], [{}, {}], "AR", ("8471.49.00.200J", "85285220000F"))
    folder = folder_of(spark, tmp_path / "ar", **known, tariff_rates=[rate("AR", "85285220000F"), rate("AR", "84714900200J", "0.16", "0.105", 2)])
    assert [(r.product, r.status_hts, r.duty_rate_inv, r.tax_duty_rate, r.duty_inv) for r in reconcile.ar_reclassified_lines(spark, folder).collect()] == [
        ("P0", "ACCEPTED_PAIR", D("0.06"), D("0.16"), D("161.6"))]


def test_chile_origin_shares(spark, tmp_path):
    """One entry with amounts of 60 and 40, and one whose amounts are zero, where a share is 0 instead of undefined."""
    amounts = [(60, "CN", "E1"), (40, "US", "E1"), (0, "CN", "E2")]
    made = lines([{"entry_no": e} for *_, e in amounts], [{"line_amount": D(a), "origin": o} for a, o, _ in amounts], "CL", (sorted(CL_SPECIAL_CODES)[0],) * 2)
    folder = folder_of(spark, tmp_path, **made)
    shares = {(r.entry_no, r.origin_inv): (r.amount, float(r.share)) for r in reconcile.cl_origin_shares(spark, folder).collect()}
    assert shares == {("E1", "CN"): (60, 0.6), ("E1", "US"): (40, 0.4), ("E2", "CN"): (0, 0)}
    assert [(r.entry_no, r.dominant_origin, r.lines, r.lines_changed) for r in reconcile.cl_dominant_origin(spark, folder).collect()] == [("E1", "CN", 2, 1)]


def test_scorecards_of_every_month(spark, tmp_path):
    declared = [{"invoice_no": "9001", "entry_date": "10.12.2024", "qty": "7"}, {"invoice_no": "9002"}, {"invoice_no": "9003"}]
    made = lines(declared, [{"invoice_no": f"900{i}"} for i in (1, 2, 3)], "PE", ("84713000", "8471300000"))
    folder = folder_of(spark, tmp_path, **made, tariff_rates=[rate("PE", "8471300000")])
    found = {(r.period_month.month, r.criterion): (r.equal, r.different) for r in audit.backfill_scorecards(spark, folder).collect()}
    assert len(found) == 28
    assert (found[12, "qty"], found[1, "qty"], found[12, "product"], found[1, "product"]) == ((0, 1), (2, 0), (1, 0), (2, 0))
