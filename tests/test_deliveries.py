import pytest

from ledgerline.plans import deliveries as dl
from tests.oracle import assert_same

CASES = [
    (dl.union_delivery_feeds, dl.UNION_DELIVERY_FEEDS_SQL),
    (dl.delivery_coverage, dl.DELIVERY_COVERAGE_SQL),
    (dl.coverage_by_week, dl.COVERAGE_BY_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_coverage_schema_is_fixed_when_nothing_qualifies(spark, sf001):
    from ledgerline.tables import Tables
    t = Tables(spark, sf001)
    empty = dl.received_deliveries(t.delivery_master.limit(0), t.delivery_daily.limit(0), t.declaration_rows)
    out = dl.coverage(empty, t.invoice_lines, t.declaration_rows)
    assert out.columns == dl.COVERAGE_COLUMNS
    assert out.count() == 0
