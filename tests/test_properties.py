import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.fill import fill_down
from ledgerline.operators.occurrence import number_occurrences, number_occurrences_window
from ledgerline.plans import declarations, deliveries, dimensions, invoices, matching, reconcile

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(0, 3))),
                min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 7))
def test_numbering_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(data)], "k string, v int, id long")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    fast = {r.id: r.occurrence for r in number_occurrences(df, ["k"], order, partitions=parts).collect()}
    plain = {r.id: r.occurrence for r in number_occurrences_window(df, ["k"], order).collect()}
    assert fast == plain


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["x", "y"])), min_size=1, max_size=40),
       block=st.integers(1, 9))
def test_fill_down_ignores_block_size(spark, values, block):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "f string, r long, v string")
    got = [r.v for r in fill_down(df, ["v"], "f", "r", block_rows=block).orderBy("r").collect()]
    expected, last = [], None
    for v in values:
        last = v if v is not None else last
        expected.append(last)
    assert got == expected


FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


def test_plans_have_no_cartesian_products_or_row_udfs(spark, tiny):
    jobs = [declarations.entry_end_users, declarations.stage_declarations, invoices.invoice_side_faults,
            invoices.stage_invoices, dimensions.master_hts_conflicts, matching.key_multiplicity_profile,
            matching.line_pairs, deliveries.delivery_coverage, reconcile.reconcile_all]
    for job in jobs:
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert not FORBIDDEN.search(plan), job.__name__
