import pytest

from ledgerline.plans import dimensions as dim
from ledgerline.plans import invoices as inv
from ledgerline.plans.declared import FILLED_SQL
from tests.oracle import assert_same, duck_rows

CASES = [
    (dim.origin_map_conflicts, dim.ORIGIN_MAP_CONFLICTS_SQL),
    (dim.effective_tariffs, dim.EFFECTIVE_TARIFFS_SQL),
    (dim.cl_special_tariffs, dim.CL_SPECIAL_TARIFFS_SQL),
    (dim.tariff_duplicates, dim.TARIFF_DUPLICATES_SQL),
    (dim.tariff_gaps, dim.TARIFF_GAPS_SQL),
    (dim.extract_classification, dim.EXTRACT_CLASSIFICATION_SQL),
    (dim.classification_coverage, dim.CLASSIFICATION_COVERAGE_SQL),
    (dim.master_hts_conflicts, dim.MASTER_HTS_CONFLICTS_SQL),
    (inv.stage_invoices, inv.STAGE_INVOICES_SQL),
    (inv.invoice_quarantine, inv.INVOICE_QUARANTINE_SQL),
    (inv.duplicate_invoice_rows, inv.DUPLICATE_INVOICE_ROWS_SQL),
    (inv.invoice_total_check, inv.INVOICE_TOTAL_CHECK_SQL),
    (inv.top_products_by_lines, inv.TOP_PRODUCTS_BY_LINES_SQL),
    (inv.invoice_side_faults, inv.INVOICE_SIDE_FAULTS_SQL),
    (inv.invoice_value_gaps, inv.INVOICE_VALUE_GAPS_SQL),
    (inv.declaration_lag, inv.DECLARATION_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_distinct_products_within_five_percent(spark, request, where):
    folder = request.getfixturevalue(where)
    est = {r.ship_to_country: r.estimate for r in inv.approx_distinct_products(spark, folder).collect()}
    _, exact = duck_rows(folder, """
        SELECT ship_to_country, count(DISTINCT regexp_replace(regexp_replace(product_no, '#[^#]*$', ''),
               ' [^ ]*$', '')) FROM invoice_lines GROUP BY 1""")
    assert len(est) == len(exact)
    for country, n in exact:
        assert abs(est[country] - n) <= 0.05 * n, (country, est[country], n)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_lag_quantiles_rank_within_one_percent(spark, request, where):
    folder = request.getfixturevalue(where)
    got = {r.country: (r.p50, r.p90) for r in inv.approx_lag_quantiles(spark, folder).collect()}
    _, lags = duck_rows(folder, f"WITH {FILLED_SQL}, {inv.ENTRY_LAGS_SQL} SELECT country, lag FROM lags")
    by_country = {}
    for country, lag in lags:
        by_country.setdefault(country, []).append(lag)
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[country]):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (country, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (country, q, v)
