import datetime as dt

import pytest

from ledgerline.operators.median import group_medians
from ledgerline.operators.stage import materialize, path_exists, temporary_copies
from ledgerline.plans import audit, followup
from ledgerline.plans.audit import read_history
from ledgerline.plans.declarations import stage_declarations
from ledgerline.plans.invoices import stage_invoices
from ledgerline.plans.publication import newest_manifest, read_published
from ledgerline.session import work_dir
from ledgerline.tables import Tables
from tests.oracle import assert_same
from tests.test_country_rules import INVOICED, folder_of, lines, rate


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (followup.undeclared_invoices, followup.UNDECLARED_INVOICES_SQL), (followup.periods_to_rerun, followup.PERIODS_TO_RERUN_SQL),
    (followup.fx_rate_outliers, followup.FX_RATE_OUTLIERS_SQL)])
def test_equals_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_medians_of_hot_and_tiny_groups(spark):
    values = {"hot": [1000 + (i * 7919) % 10_007 / 1000 for i in range(10_007)], "same": [5.5] * 1000 + [9.0], "two": [0.000001, 10.0 ** 12], "one": [3.0]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v double").selectExpr("k", "CAST(v AS decimal(28,12)) AS v")
    found = {r.k: (float(r.lower), float(r.upper)) for r in group_medians(df, ["k"], "v").collect()}
    assert found == {k: (sorted(own)[(len(own) - 1) // 2], sorted(own)[len(own) // 2]) for k, own in values.items()}


def two_months():
    """Made-up lines: one invoice of each month, where the December one got a line in January."""
    made = lines([{"invoice_no": "9001", "entry_date": "10.12.2024"}, {"invoice_no": "9002"}], [{"invoice_no": "9001"}, {"invoice_no": "9002"}], "PE", ("1234", "1234"))
    made["invoice_lines"][0]["loaded_at"] = dt.datetime(2025, 1, 1)
    return made


def test_outdated_months_are_run_again(spark, tmp_path):
    folder = folder_of(spark, tmp_path, **two_months(), tariff_rates=[rate("PE", "1234")])
    rows = audit.restate_months(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("PE", dt.date(2024, 12, 1), 1, 0, 1)]
    like = audit.backfill_reports(Tables(spark, folder))
    stored = read_history(spark, f"{audit._folder_for(spark, folder, 'history')}/lines", like)
    assert [(r.period_month, r.invoice_no_dec) for r in stored.collect()] == [(dt.date(2024, 12, 1), "9001")]


def test_reports_without_rows_can_be_published_and_read(spark, tmp_path):
    for name, tables in (("no_deliveries", two_months()), ("nothing", {})):
        folder = folder_of(spark, tmp_path / name, **tables)
        found = {(r.country, r.report): (r.full_rows, r.broker_rows) for r in audit.publish_reports(spark, folder).collect()}
        assert len(found) == 10
        assert {k: v for k, v in found.items() if v != (0, 0)} == ({("PE", "lines"): (1, 0)} if tables else {})
        assert audit.monthly_audit_run(spark, folder).count() == 0
        assert audit.report_history_merge(spark, folder).count() == (2 if tables else 0)


def test_a_country_that_loses_all_rows_loses_its_report(spark, tmp_path):
    out = f"{work_dir(spark)}/made-up-publication-{tmp_path.name}"
    delivery = {"country": "PE", "house_bill": "1", "delivery_id": "D1", "received_at": "2025-01-15", "incoterm": "DAP"}
    full = folder_of(spark, tmp_path / "full", **two_months(), delivery_master=[delivery, {**delivery, "country": "CL"}])
    audit.publish_reports_to(spark, full, out)
    assert {r.country for r in read_published(spark, out, "coverage").collect()} == {"CL", "PE"}
    first = newest_manifest(spark, out)
    audit.publish_reports_to(spark, folder_of(spark, tmp_path / "empty", invoice_lines=[{**INVOICED, "ship_to_country": "PE"}]), out, ["PE"])
    left = read_published(spark, out, "coverage")
    assert [r.country for r in left.collect()] == ["CL"]
    assert read_published(spark, out, "lines").columns == audit.line_report(Tables(spark, full)).columns
    # A publication that stops before its manifest leaves no trace in what readers see.
    with pytest.raises(ZeroDivisionError):
        audit.publish_set(spark, out, {("coverage", "full"): left, ("lines", "full"): FailingReport()}, ["CL"], None, None)
    assert read_published(spark, out, "coverage").count() == 1 and len(newest_manifest(spark, out)) == len(first)


class FailingReport:
    def where(self, _):
        raise ZeroDivisionError


def test_staged_tables_hold_what_the_reports_need(spark, tiny, tmp_path):
    staged = audit.stage_tables(spark, tiny, f"{work_dir(spark)}/made-up-staging-{tmp_path.name}")
    t = Tables(spark, tiny)
    for job in (lambda t: audit.line_report(t), lambda t: audit.line_report(t, ["CL"]),
                lambda t: audit.coverage(audit.received_deliveries(t.delivery_master, t.delivery_daily, t.declaration_rows), t.invoice_lines, t.declaration_rows)):
        assert sorted(map(repr, job(staged).collect())) == sorted(map(repr, job(t).collect()))


def test_staging_counts(spark, tiny):
    found = {(r.dataset, r.country): r.rows for r in audit.audit_staging(spark, tiny).collect()}
    assert len(found) == 20 and {tuple(r) for r in audit.audit_staging(spark, tiny).collect()} == {(*k, n) for k, n in found.items()}
    rows = stage_declarations(spark, tiny).collect()
    lines, period_lines = Tables(spark, tiny).invoice_lines.collect(), stage_invoices(spark, tiny).collect()
    for country in ("AR", "CL", "CO", "MX", "PE"):
        own = [r.in_period for r in rows if r.country == country]
        assert [found[name, country] for name in ("declarations_all", "declarations_period", "invoices_all", "invoices_period")] == [
            len(own), sum(own), sum(r.ship_to_country == country for r in lines), sum(r.country == country for r in period_lines)]


def test_intermediate_tables_are_removed(spark, tmp_path):
    with temporary_copies(spark):
        copy = materialize(spark.range(3), "made-up")
        folder = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert path_exists(spark, folder)
    assert not path_exists(spark, folder)
