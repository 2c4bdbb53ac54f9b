import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import audit as a
from ledgerline.plans import reconcile as r
from ledgerline.tables import Tables


def _rows(df):
    return sorted(tuple(x) for x in df.collect())


def test_audit_run_resumes_after_a_lost_step(spark, tiny):
    out = tempfile.mkdtemp(prefix="audit-test-")
    first = _rows(a.audit_run(spark, tiny, out))
    run = [d for d in os.listdir(out) if d.startswith("run=")][0]
    # Simulate a run that died before writing its scorecards: the marker file is gone.
    os.remove(os.path.join(out, run, "scorecards", "_SUCCESS"))
    again = _rows(a.audit_run(spark, tiny, out))
    assert first == again
    assert first


def test_publication_replaces_only_countries_run(spark, tiny):
    out = tempfile.mkdtemp(prefix="publish-test-")
    a.publish_reports_to(spark, tiny, out, ["PE", "CL"])
    before = a.read_published(spark, out, "lines").where("country = 'CL'").count()
    a.publish_reports_to(spark, tiny, out, ["PE"])
    after = a.read_published(spark, out, "lines")
    assert after.where("country = 'CL'").count() == before
    assert after.where("country = 'PE'").count() == r.reconcile_pe(spark, tiny).count()


def test_editions_and_scorecard(spark, tiny):
    full = [row.asDict() for row in r.reconcile_all(spark, tiny).collect()]
    faults = {"BLANK_IN_INVOICE", "ZERO_IN_INVOICE", "INVALID_IN_INVOICE"}
    assert all(row[c] is not None for row in full for c in r.STATUS_COLUMNS)
    expected_broker = [row for row in full if not faults & {row[c] for c in r.STATUS_COLUMNS}]
    broker = r.broker_edition(spark.createDataFrame(full, schema=r.reconcile_all(spark, tiny).schema))
    kept = broker.collect()
    assert len(kept) == len(expected_broker)
    totals = {}
    for row in kept:
        totals[row.country] = totals.get(row.country, 0) + 1
    for row in r.scorecard(broker).collect():
        assert sum(row[s.lower()] for s in r.C.STATUSES) == totals[row.country]


def test_one_pass_equals_union_of_countries(spark, tiny):
    t = Tables(spark, tiny)
    together = r.line_report(t)
    single = None
    for c in ("AR", "CL", "CO", "MX", "PE"):
        part = r.line_report(t, [c])
        single = part if single is None else single.unionByName(part)
    assert together.exceptAll(single).count() == 0 and single.exceptAll(together).count() == 0


def test_backfill_latest_month_equals_current_report(spark, tiny):
    t = Tables(spark, tiny)
    hist = a.backfill_reports(t)
    latest = hist.agg(F.max(a.MONTH)).first()[0]
    assert hist.where(F.col(a.MONTH) == latest).drop(a.MONTH).exceptAll(r.line_report(t)).count() == 0


def test_history_merge_is_idempotent(spark, tiny):
    hist_dir = os.path.join(tempfile.mkdtemp(prefix="history-test-"), "lines")
    t = Tables(spark, tiny)
    a.merge_history(a.backfill_reports(t), hist_dir)
    first = spark.read.parquet(hist_dir).count()
    a.merge_history(a.backfill_reports(t), hist_dir)
    stored = spark.read.parquet(hist_dir)
    assert stored.count() == first
    assert stored.groupBy(a.MONTH, *a.HISTORY_KEY).count().where("count > 1").count() == 0


def test_monthly_scorecards_count_stored_statuses(spark, tiny):
    """The rules behind the statuses are no part of the plan that counts them, where they would run once per criterion."""
    cards = a.backfill_scorecards(spark, tiny)
    assert "Join" not in cards._jdf.queryExecution().optimizedPlan().toString()
    latest = cards.agg(F.max(a.MONTH)).first()[0]
    own = cards.where(F.col(a.MONTH) == latest).drop(a.MONTH)
    assert own.count() and sorted(own.collect()) == sorted(r.criterion_scorecard(spark, tiny).collect())
