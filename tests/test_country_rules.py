"""Country rules on single lines whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import reconcile
from ledgerline.plans.deliveries import union_delivery_feeds
from ledgerline.plans.dimensions import CL_SPECIAL_CODES
from ledgerline.streaming.invoices import dedupe_invoice_stream
from ledgerline.tables import SCHEMAS

DECLARED = {"source_file": "made-up.xlsx", "entry_no": "E1", "entry_date": "15.01.2025", "end_user": "U1", "invoice_no": "9001", "line_item": 1,
            "product": "AB", "origin": "CHN", "incoterm": "DAP", "currency": "USD", "qty": "1", "fx_rate": "1", "fee": "10", "vat_pct": "19",
            "duty_pct": "6", "line_amount": "1000", "unit_price": "1000", "invoice_total": "1000"}
INVOICED = {"invoice_no": "9001", "line_no": 10, "invoice_date": "20250110", "product_no": "AB", "delivery_id": "D1", "origin": "CN", "incoterm": "DAP",
            "currency": "USD", "line_qty": "1.000", "unit_price": D(1000), "line_amount": D(1000), "invoice_total": D(1000),
            "loaded_at": dt.datetime(2025, 1, 11)}


def folder_of(spark, path, **tables):
    """Write all input tables; columns that a row leaves out are null."""
    tables["origin_codes"] = [{"declared_origin": "CHN", "invoice_origin": "CN", "row_no": 1}, {"declared_origin": "USA", "invoice_origin": "US", "row_no": 2}]
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rate(country, hts, duty="0.06", vat="0.19", row_no=1):
    return {"country": country, "hts": hts, "duty_rate": D(duty), "vat_rate": D(vat), "row_no": row_no}


def lines(declared, invoiced, country, codes):
    """Pair rows one to one: product P0, P1 ... unless a row names its own."""
    extract = {"PE": "PER"}.get(country, country)
    dec = [{**DECLARED, "country": extract, "hts": codes[0], "row_no": 3 + i, "product": f"P{i}", **d} for i, d in enumerate(declared)]
    inv = [{**INVOICED, "ship_to_country": country, "hts": codes[1], "line_no": 10 * (i + 1), "product_no": f"P{i}", **d} for i, d in enumerate(invoiced)]
    return {"declaration_rows": dec, "invoice_lines": inv}


def report(job, spark, path, **tables):
    return sorted(job(spark, folder_of(spark, path, **tables)).collect(), key=lambda r: r.product_inv)


def test_peru_taxes_are_plain_and_exact(spark, tmp_path):
    declared = [{"duty_amount": "60.6", "vat_amount": "203.4"}, {"duty_amount": "60.6", "vat_amount": "203.5"}]
    one, two = report(reconcile.reconcile_pe, spark, tmp_path, **lines(declared, [{}, {}], "PE", ("84713000", "8471300000")),
                      tariff_rates=[rate("PE", "8471300000")])
    assert (one.duty_inv, one.vat_inv, one.hts_inv) == (D("60.6"), D("203.4"), "84713000")
    assert (one.status_duty, one.status_vat, one.status_hts, one.status_origin) == ("EQUAL",) * 4
    assert (two.status_duty, two.status_vat) == ("EQUAL", "DIFFERENT")


def test_mexico_converts_and_sums_totals(spark, tmp_path):
    declared = [{"fx_rate": "20", "invoice_total": "10"}, {"fx_rate": "20", "invoice_total": "20", "end_user": "U2"}]
    rows = report(reconcile.reconcile_mx, spark, tmp_path, **lines(declared, [{"invoice_total": D("1.5")}] * 2, "MX", ("84713000", "84713000")),
                  tariff_rates=[rate("MX", "84713000")])
    assert [(r.duty_inv, r.vat_inv) for r in rows] == [(D("60.6"), D("4068.3"))] * 2
    assert [(r.invoice_total_inv, r.invoice_total_dec, r.status_invoice_total) for r in rows] == [(D(30), D(30), "EQUAL")] * 2
    assert [r.end_users_in_entry for r in rows] == [2, 2]


def test_colombia_exempts_cheap_computers_by_the_rounded_rate(spark, tmp_path):
    declared = [{"fx_rate": fx} for fx in ("3800", "3800.4", "3800.36", "3800.34", None)] + [{"fx_rate": "3800", "hts": "9999"}]
    prices = [{"unit_price": D(500)}] * 5 + [{"unit_price": D(500), "hts": "9999"}]
    rows = report(reconcile.reconcile_co, spark, tmp_path, **lines(declared, prices, "CO", ("8471300000", "8471300000.0")),
                  tariff_rates=[rate("CO", "8471300000"), rate("CO", "9999", row_no=2)])
    assert [r.vat_inv == 0 and r.vat_rate_inv == 0 for r in rows] == [True, False, False, True, True, False]
    assert (rows[5].duty_inv, rows[5].vat_inv) == (D("230280.0"), D("765755.1"))


@pytest.mark.parametrize(("job", "country"), [(reconcile.reconcile_co, "CO"), (reconcile.reconcile_mx, "MX")])
def test_an_absurd_rate_changes_its_own_line_only(spark, tmp_path, job, country):
    fine = {"fx_rate": "3800", "vat_amount": "1", "duty_amount": "1", "invoice_total": "5"}
    absurd = [{**fine, "fx_rate": "380000000000"}, {**fine, "fx_rate": "9" * 40, "duty_pct": "9" * 12}, {**fine, "fx_rate": "380000000000", "invoice_total": "9" * 20}]
    prices = [{"line_amount": D("12345678901"), "invoice_total": D("12345678901"), "invoice_no": f"9{i}"} for i in range(4)]
    tariffs = [rate(country, "1234")]

    def graded(name, lines_declared):
        made = lines([{**d, "invoice_no": f"9{i}"} for i, d in enumerate(lines_declared)], prices, country, ("1234", "1234"))
        return report(job, spark, tmp_path / name, **made, tariff_rates=tariffs), f"{tmp_path / name}"

    usual, folder = graded("usual", [fine] * 4)
    mistyped, mistyped_folder = graded("mistyped", [fine, *absurd])
    assert mistyped[0] == usual[0]
    assert [(r.status_vat, r.status_duty) for r in mistyped] == [("DIFFERENT", "DIFFERENT")] * 4
    assert {r.vat_inv for r in mistyped[1:]} == {D("99999999999999.9999")}
    found = {(r.row_no, r.column): r.value for r in reconcile.oversized_amounts(spark, mistyped_folder).collect()}
    assert {row for row, _ in found} == {4, 5, 6}
    assert found[5, "fx_rate"] == 1e40 and found[6, "expected_vat"] > 1e20 and ((6, "invoice_total") in found) and (5, "duty_pct") not in found
    assert reconcile.oversized_amounts(spark, folder).count() == 0


def test_argentina_taxes_the_reclassified_pair_at_the_declared_code(spark, tmp_path):
    rows = report(reconcile.reconcile_ar, spark, tmp_path, **lines([{}, {"hts": "1111.11"}], [{}, {}], "AR", ("8471.49.00.200J", "85285220000F")),
                  tariff_rates=[rate("AR", "85285220000F"), rate("AR", "84714900200J", "0.16", "0.105", 2)])
    assert [(r.duty_inv, r.vat_inv, r.duty_rate_inv, r.vat_rate_inv) for r in rows] == [
        (D("161.6"), D("123.0"), D("0.06"), D("0.19")), (D("60.6"), D("203.4"), D("0.06"), D("0.19"))]
    assert [r.status_hts for r in rows] == ["ACCEPTED_PAIR", "DIFFERENT"]


@pytest.mark.parametrize(("amounts", "origins"), [((60, 40), ["CN", "CN"]), ((50, 50), ["CN", "US"])])
def test_chile_special_rates_and_dominant_origin(spark, tmp_path, amounts, origins):
    special = sorted(CL_SPECIAL_CODES)[0]
    declared = [{"ship_ref": "SR01"}, {"ship_ref": "SR02"}]
    invoiced = [{"line_amount": D(a), "origin": o} for a, o in zip(amounts, ("CN", "US"), strict=True)]
    rows = report(reconcile.reconcile_cl, spark, tmp_path, **lines(declared, invoiced, "CL", (special, special)),
                  tariff_rates=[rate("CL", special, "0.5", "0.5")], special_rates=[{**rate("CL", special, "0.01", "0.02"), "ship_ref": "SR01"}])
    assert [r.origin_inv for r in rows] == origins
    assert [(r.duty_rate_inv, r.vat_rate_inv) for r in rows] == [(D("0.01"), D("0.02")), (None, None)]


def test_feeds_keep_every_country(spark, tmp_path):
    received = {"house_bill": "1", "delivery_id": "7.0", "received_at": "2025-01-15", "incoterm": "DAP"}
    folder = folder_of(spark, tmp_path, declaration_rows=[{**DECLARED, "country": "CL", "row_no": i, "entry_date": d} for i, d in ((3, "02.01.2025"), (4, "30.01.2025"))],
                       delivery_master=[{**received, "country": "BR"}, {**received, "country": "BR"}, {**received, "country": "CL", "incoterm": "FCA"}],
                       delivery_daily=[{**received, "country_name": "Perú"}, {**received, "country_name": "Peru"}])
    assert sorted((r.country, r.delivery_id) for r in union_delivery_feeds(spark, folder).collect()) == [("BR", "7"), ("PE", "7"), ("Perú", "7")]


def test_late_invoice_files_are_kept_once(spark, tmp_path):
    schema = SCHEMAS["invoice_lines"]

    def load(*days):
        rows = [{**INVOICED, "ship_to_country": "CL", "loaded_at": dt.datetime(2025, 1, day) if day else None} for day in days]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        dedupe_invoice_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        return sorted(r.loaded_at.day if r.loaded_at else 0 for r in spark.read.schema(schema).parquet(f"{tmp_path}/out").collect())

    assert load(31, 31, None) == [0, 31]
    assert load(1, 31, None) == [0, 1, 31]
    assert load(1) == [0, 1, 31]
