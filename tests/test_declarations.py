import pytest

from ledgerline.plans import declarations as d
from tests.oracle import assert_same

CASES = [
    (d.fill_down_declarations, d.FILL_DOWN_DECLARATIONS_SQL),
    (d.reporting_period, d.REPORTING_PERIOD_SQL),
    (d.month_ranking, d.MONTH_RANKING_SQL),
    (d.stage_declarations, d.STAGE_DECLARATIONS_SQL),
    (d.entry_end_users, d.ENTRY_END_USERS_SQL),
    (d.entry_invoice_list, d.ENTRY_INVOICE_LIST_SQL),
    (d.end_user_declared_tax, d.END_USER_DECLARED_TAX_SQL),
    (d.product_declared_value, d.PRODUCT_DECLARED_VALUE_SQL),
    (d.mx_invoice_total_rollup, d.MX_INVOICE_TOTAL_ROLLUP_SQL),
    (d.trailing_window_declarations, d.TRAILING_WINDOW_DECLARATIONS_SQL),
    (d.unmapped_origins, d.UNMAPPED_ORIGINS_SQL),
    (d.declaration_quarantine, d.DECLARATION_QUARANTINE_SQL),
    (d.entry_invoice_groups, d.ENTRY_INVOICE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
