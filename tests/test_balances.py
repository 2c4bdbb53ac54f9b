from decimal import Decimal as D

import pytest

from ledgerline.plans import audit, balances, reconcile
from ledgerline.plans.dimensions import CL_SPECIAL_CODES
from tests.oracle import duck_rows
from tests.test_country_rules import folder_of, lines, rate


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_balances_equal_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    columns, expected = duck_rows(tables, balances.ENTRY_TAX_BALANCE_SQL)
    found = balances.entry_tax_balance(spark, tables)
    assert found.columns == columns
    want = {row[:2]: row[2:] for row in expected}
    got = {tuple(row)[:2]: tuple(row)[2:] for row in found.collect()}
    assert got.keys() == want.keys() and len(want) == len(expected)
    assert all(got[key] == pytest.approx(want[key], rel=1e-9, abs=1e-6) for key in want)
    assert any(row[2] > row[3] for row in expected)


def balance(spark, path, declared, invoiced, country, codes, **tables):
    folder = folder_of(spark, path, **lines(declared, invoiced, country, codes), **tables)
    return {r.entry_no: tuple(r)[2:] for r in balances.entry_tax_balance(spark, folder).collect()}


def test_formulas_and_lines_that_cannot_be_checked(spark, tmp_path):
    """Made-up lines of 1000 with a fee of 10, taxed at 6% and 19%."""
    taxes = {"duty_amount": "70", "vat_amount": "200.5"}
    declared = [taxes, {**taxes, "duty_amount": "-"}, {**taxes, "entry_no": "E2", "fee": "1,0"}, {**taxes, "entry_no": None, "source_file": "other.xlsx"}]
    found = balance(spark, tmp_path / "pe", declared, [{}] * 4, "PE", ("84713000", "8471300000"), tariff_rates=[rate("PE", "8471300000")])
    assert found == {"E1": (2, 1, 70, pytest.approx(60.6), 200.5, pytest.approx(203.414)), "E2": (1, 1, 0, 0, 0, 0),
                     None: (1, 0, 70, pytest.approx(60.6), 200.5, pytest.approx(203.414))}
    mexico = balance(spark, tmp_path / "mx", [{**taxes, "fx_rate": "20"}], [{}], "MX", ("1", "1"), tariff_rates=[rate("MX", "1")])
    assert mexico["E1"][3::2] == (pytest.approx(60.6), pytest.approx(4068.28))
    colombia = [{**taxes, "fx_rate": fx, "entry_no": fx} for fx in ("3800.34", "3800.4")]
    found = balance(spark, tmp_path / "co", colombia, [{"unit_price": D(500)}] * 2, "CO", ("1", "8471300000.0"), tariff_rates=[rate("CO", "8471300000")])
    assert {fx: row[5] for fx, row in found.items()} == {"3800.34": 0, "3800.4": pytest.approx((1010 * 0.06 * 3800.4 + 1000 * 3800.4 + 10) * 0.19)}


def test_special_and_reclassified_codes(spark, tmp_path):
    code = sorted(CL_SPECIAL_CODES)[0]
    taxes = {"duty_amount": "0", "vat_amount": "0"}
    chile = [{**taxes, "ship_ref": "S1"}, {**taxes, "ship_ref": "S2", "entry_no": "E2"}]
    found = balance(spark, tmp_path / "cl", chile, [{}, {}], "CL", (code, f"{code}00"), tariff_rates=[rate("CL", code)],
                    special_rates=[{**rate("CL", code, "0.01"), "ship_ref": "S1"}])
    assert found == {"E1": (1, 0, 0, pytest.approx(10.1), 0, pytest.approx(1020.1 * 0.19)), "E2": (1, 1, 0, 0, 0, 0)}
    argentina = balance(spark, tmp_path / "ar", [taxes], [{}], "AR", ("8471.49.00.200J", "85285220000F"),
                        tariff_rates=[rate("AR", "85285220000F"), rate("AR", "84714900200J", "0.16", "0.105", 2)])
    assert argentina["E1"][3] == pytest.approx(161.6)


def test_history_of_every_month(spark, tiny):
    rows = audit.entry_period_history(spark, tiny).collect()
    counts = ("equal", "different", "blank_in_declaration", "blank_in_master", "accepted")
    assert len({(r.country, r.month) for r in rows}) == len(rows) > 5
    assert all(sum(r[c] for c in counts) == 14 * r.broker_lines <= 14 * r.lines and r.entries <= r.lines for r in rows)
    latest = max(r.month for r in rows)
    card = reconcile.criterion_scorecard(spark, tiny).groupBy("country").sum("equal", "different", "accepted_pair").collect()
    assert {r.country: tuple(r[c] for c in ("equal", "different", "accepted")) for r in rows if r.month == latest and r.broker_lines} == {r.country: tuple(r)[1:] for r in card}
    _, expected = duck_rows(tiny, balances.PAIR_INPUTS_SQL.join(("WITH ", """
        SELECT country, CAST(date_trunc('month', entry_day) AS DATE) AS month, count(DISTINCT entry_no), count(*) FROM audited
        WHERE entry_day IS NOT NULL AND (invoice_no LIKE '9%' OR invoice_no LIKE 'CR%') GROUP BY ALL""")))
    assert {(r.country, r.month, r.entries, r.lines) for r in rows} == set(expected)
