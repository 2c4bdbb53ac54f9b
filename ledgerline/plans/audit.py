"""The monthly audit run: staging, reports, publication, history and backfill.

Every step writes its output under one run folder and is skipped when a
previous run already completed it (Spark writes ``_SUCCESS`` last), so a run
that failed half-way resumes from the first unfinished step. Reports are published
as one set (``plans.publication``). History uses dynamic partition overwrite: a run
replaces only the periods and countries it produced.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.compare import ACCEPTED_PAIR, BLANK_IN_DECLARATION, BLANK_IN_MASTER, DIFFERENT, EQUAL
from ledgerline.functions.text import AUDITED_COUNTRIES, DECLARED_COUNTRY_CODES, declared_country, normalize_product
from ledgerline.operators.period import period_label
from ledgerline.operators.stage import materialize, path_exists, temporary_copies
from ledgerline.plans.declarations import unparsed_entry_dates
from ledgerline.plans.declared import audited, declaration_period, filled_declarations, with_period
from ledgerline.plans.deliveries import coverage, received_deliveries
from ledgerline.plans.dimensions import audited_invoice_lines
from ledgerline.plans.followup import monthly_declarations, outdated_months
from ledgerline.plans.invoices import declared_invoice_lines
from ledgerline.plans.matching import INVOICE_PAIR_COLUMNS, KEY, keyed_declarations, pair_lines
from ledgerline.plans.publication import MANIFEST, newest_manifest, publish_set, read_published
from ledgerline.plans.reconcile import STATUS_COLUMNS, broker_edition, line_report, scorecard
from ledgerline.functions.parse import truncated_quantity
from ledgerline.sources.classification import master_classification
from ledgerline.session import work_dir
from ledgerline.tables import SCHEMAS, StagedTables, Tables, table_path

MONTH = "period_month"


def run_step(spark: SparkSession, path: str, build: Callable[[], DataFrame],
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``build()`` to ``path`` unless a completed copy is there; return what is stored."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df = build()
        # A partitioned table without rows has no file that could tell its columns.
        spark.createDataFrame([(df.schema.json(),)], "columns string").coalesce(1).write.mode("overwrite").text(f"{path}-columns")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}-columns").first()[0]))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ("country",),
            replaced: Sequence[tuple] = ()) -> None:
    """Write ``df`` replacing only the partitions it holds and those that ``replaced`` names.

    A dynamic overwrite leaves partitions alone that have no new rows, so a named one
    without rows is overwritten with an empty table.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    held = {tuple(row) for row in df.select(*partition_by).distinct().collect()} if replaced else set()
    for values in replaced:
        folder = "/".join([path, *(f"{c}={v}" for c, v in zip(partition_by, values, strict=True))])
        if tuple(values) not in held and path_exists(df.sparkSession, folder):
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def _inputs_tag(spark: SparkSession, tables_dir: str, countries: Sequence[str]) -> str:
    """A short name for the countries and the present state of the input tables' files."""
    jvm = spark.sparkContext._jvm
    state = [",".join(sorted(countries))]
    for name in sorted(SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            state += sorted(f"{name}/{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files.listStatus(path))
    return hashlib.sha1("\n".join(state).encode()).hexdigest()[:12]


def _folder_for(spark: SparkSession, tables_dir: str, kind: str) -> str:
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/ledgerline-{kind}/{tag}"


def publish_reports_to(spark: SparkSession, tables_dir: str, out_dir: str,
                       countries: Sequence[str] = AUDITED_COUNTRIES, staged: Tables | None = None) -> DataFrame:
    """Publish line and coverage reports of ``countries`` in full and broker editions, as one set.

    Other countries' reports stay. ``staged`` are the same tables, staged for an audit. Returns ``published_rows``.
    """
    t = staged or Tables(spark, tables_dir)
    with temporary_copies(spark):
        full = materialize(line_report(t, countries), "line-full")
        cover = coverage(received_deliveries(t.delivery_master, t.delivery_daily, t.declaration_rows), t.invoice_lines, t.declaration_rows)
        period = declaration_period(t.declaration_rows).first()
        reports = {("lines", "full"): full, ("lines", "broker"): broker_edition(full), ("coverage", "full"): cover, ("coverage", "broker"): cover}
        publish_set(spark, out_dir, reports, countries, period.first_day, period.last_day)
    return published_rows(spark, out_dir)


def published_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """What readers find: the rows of each country's reports in both editions, and the period that they cover."""
    entries = spark.createDataFrame(newest_manifest(spark, out_dir), MANIFEST)
    rows = lambda edition: F.max(F.when(F.col("edition") == edition, F.col("rows"))).alias(f"{edition}_rows")
    return entries.groupBy("country", "report", "first_day", "last_day").agg(rows("full"), rows("broker"))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all five countries' reports under the work folder; returns what readers find there."""
    return publish_reports_to(spark, tables_dir, _folder_for(spark, tables_dir, "published"))


def publication_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the period's reports as one set and list what readers find: a row per country and report, also for empty ones."""
    return publish_reports(spark, tables_dir).select("country", "report", "first_day", "last_day", "full_rows", "broker_rows")


def stage_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> StagedTables:
    """Write the four cleaned tables that the reports of an audit read, unless completed copies are there.

    These are the extract's rows and the invoice lines of the audited countries, for all dates and for the period, by country. Rows
    whose entry date can't be read are in no period; they are also listed in a table of their own, ``unparsed_dates``.
    """
    t = Tables(spark, tables_dir)
    period = declaration_period(t.declaration_rows).first()
    bounds = period.first_day, period.last_day

    def every_row() -> DataFrame:
        filled = filled_declarations(t.declaration_rows)
        return with_period(filled.where(F.col("country").isin(*DECLARED_COUNTRY_CODES)), *bounds)

    def period_lines() -> DataFrame:
        codes = master_classification(t.lookup_exports).select("country", "product", "master_hts")
        return declared_invoice_lines(t.invoice_lines, t.declaration_rows, audited_only=False).join(codes, ["country", "product"], "left")

    rows = run_step(spark, f"{out_dir}/declarations_all", every_row, ["country"])
    in_period = F.col("entry_day").between(*map(F.lit, bounds))
    staged = {
        "declarations_all": rows, "declarations_period": run_step(spark, f"{out_dir}/declarations_period", lambda: rows.where(in_period), ["country"]),
        "invoices_all": run_step(spark, f"{out_dir}/invoices_all", lambda: t.invoice_lines.where(F.col("ship_to_country").isin(*AUDITED_COUNTRIES)), ["ship_to_country"]),
        "invoices_period": run_step(spark, f"{out_dir}/invoices_period", period_lines, ["country"])}
    run_step(spark, f"{out_dir}/unparsed_dates", lambda: unparsed_entry_dates(spark, tables_dir))
    return StagedTables(t, staged)


def audit_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the four tables of an audit and count their rows per country.

    A second run over the same input finds the completed tables; a changed input is staged anew, in a folder of its own.
    """
    folder = f"{_folder_for(spark, tables_dir, 'staging')}/{_inputs_tag(spark, tables_dir, AUDITED_COUNTRIES)}"
    staged = stage_tables(spark, tables_dir, folder).staged
    names = spark.createDataFrame([(name, country) for name in staged for country in AUDITED_COUNTRIES], "dataset string, country string")
    counts = None
    for name, df in staged.items():
        country = "ship_to_country" if name == "invoices_all" else "country"
        own = df.select(F.lit(name).alias("dataset"), (declared_country(country) if name.startswith("declarations") else F.col(country)).alias("country"))
        counts = own if counts is None else counts.unionByName(own)
    counts = counts.groupBy("dataset", "country").agg(F.count("*").alias("rows"))
    return names.join(counts, ["dataset", "country"], "left").na.fill(0, ["rows"])


def audit_run(spark: SparkSession, tables_dir: str, out_dir: str,
              countries: Sequence[str] = AUDITED_COUNTRIES) -> DataFrame:
    """Stage both sources, build every report from the staged tables, publish them and the scorecards.

    The run folder is named after the audit period, the countries and the state of the
    input files. So a rerun on the same inputs resumes (completed steps, publication
    included, are read back, not recomputed), and changed inputs start a new folder. Returns the scorecard of the broker edition with the period label.
    """
    t = Tables(spark, tables_dir)
    label = period_label(declaration_period(t.declaration_rows)).first()
    run = f"{out_dir}/run={label.first_day}_{label.last_day}_{_inputs_tag(spark, tables_dir, countries)}"
    staged = stage_tables(spark, tables_dir, f"{run}/staging")
    run_step(spark, f"{run}/published-rows", lambda: publish_reports_to(spark, tables_dir, f"{run}/published", countries, staged))
    cards = run_step(spark, f"{run}/scorecards", lambda: scorecard(read_published(spark, f"{run}/published", "lines", "broker")))
    return cards.select("*", F.lit(label.week).alias("week"), F.lit(label.label).alias("period"))


def monthly_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's audit under the work folder; rerunning resumes where a failed run stopped."""
    return audit_run(spark, tables_dir, _folder_for(spark, tables_dir, "audit"))


def monthly_lines(t: Tables, months: Sequence[date] | None = None) -> DataFrame:
    """Declared lines of all audited countries, ready to pair and written once, with their month: every one, or some ``months`` (their first days)."""
    filled = audited(filled_declarations(t.declaration_rows)).where(F.col("entry_day").isNotNull())
    if months is not None:
        filled = filled.where(F.trunc("entry_day", "month").isin(*months))
    return materialize(keyed_declarations(filled, t.origin_codes), "declared", "zstd").withColumn(MONTH, F.trunc("entry_day", "month"))


def monthly_pairs(t: Tables, countries: Sequence[str] = AUDITED_COUNTRIES, declared: DataFrame | None = None) -> DataFrame:
    """Pairings for every month of the extract, or for those of the ``declared`` lines: each declared line in its entry month,
    each invoice line in every month whose declarations, of any audited country, name its invoice."""
    every = monthly_lines(t) if declared is None else declared
    named = every.where(F.col("invoice_no").isNotNull()).select(MONTH, "invoice_no").distinct()
    wanted = F.col("country").isin(*countries)
    codes = master_classification(t.lookup_exports).select("country", "product", "master_hts")
    inv = (audited_invoice_lines(t.invoice_lines).where(wanted).join(named, "invoice_no").join(codes, ["country", "product"], "left")
           .withColumn("pair_qty", truncated_quantity("line_qty"))
           .withColumn("_tiebreak", F.xxhash64(*t.invoice_lines.columns))
           .select(MONTH, *INVOICE_PAIR_COLUMNS, "master_hts"))
    return pair_lines(every.where(wanted), materialize(inv, "invoiced", "zstd"), stage_inputs=False, keys=[MONTH, *KEY])


def backfill_reports(t: Tables, countries: Sequence[str] = AUDITED_COUNTRIES, declared: DataFrame | None = None) -> DataFrame:
    """Full-edition line reports for every month, or for those of the ``declared`` lines, with ``period_month``."""
    return line_report(t, countries, monthly_pairs(t, countries, declared), [MONTH])


def reconcile_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of line reports: every month of the extract, not only the latest."""
    return backfill_reports(Tables(spark, tables_dir))


def backfill_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecards of the broker edition for every month.

    The statuses are written first, as for ``broker_report``: the edition's filter and the counts then read them
    stored, rather than evaluate the nested rules behind them again for every criterion.
    """
    graded = backfill_reports(Tables(spark, tables_dir)).select(MONTH, "country", *STATUS_COLUMNS)
    return scorecard(broker_edition(materialize(graded, "every-month")), [MONTH])


def entry_period_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, declared lines and graded outcomes per country and month, to follow how accurately the broker declares.

    Outcomes are counted over all criteria of the broker edition's lines, those without a fault of the invoice.
    """
    reports = backfill_reports(Tables(spark, tables_dir)).select(MONTH, "country", "entry_no", *STATUS_COLUMNS)
    report = materialize(reports, "every-month")
    lines = report.groupBy("country", F.col(MONTH).alias("month")).agg(F.count_distinct("entry_no").alias("entries"), F.count("*").alias("lines"))
    statuses = F.array(*STATUS_COLUMNS)
    outcomes = {"equal": EQUAL, "different": DIFFERENT, "blank_in_declaration": BLANK_IN_DECLARATION, "blank_in_master": BLANK_IN_MASTER, "accepted": ACCEPTED_PAIR}
    number = lambda status: F.size(F.filter(statuses, lambda s: s == status)).cast("long")
    graded = broker_edition(report).groupBy("country", F.col(MONTH).alias("month")).agg(
        F.count("*").alias("broker_lines"), *[F.sum(number(status)).alias(name) for name, status in outcomes.items()])
    return lines.join(graded, ["country", "month"], "left").na.fill(0, ["broker_lines", *outcomes])


HISTORY_KEY = ["country", "entry_no", "invoice_no_dec", "product_dec", "occurrence"]


def merge_history(run: DataFrame, history_dir: str, replaced: Sequence[tuple] = ()) -> None:
    """Upsert a run's line reports: the periods it holds, and the (month, country) pairs in ``replaced``, lose their stored rows.

    History is partitioned by period and country, so replacing a re-run period is a
    dynamic partition overwrite; rows of other periods are never rewritten.
    """
    publish(run, history_dir, [MONTH, "country"], replaced)


def read_history(spark: SparkSession, history_dir: str, like: DataFrame) -> DataFrame:
    """The stored history with the columns of ``like``; a history without rows has no file that could tell them."""
    return spark.read.schema(like.schema).parquet(history_dir).select(*like.columns)


def report_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history from every month, then re-run the latest month over it."""
    t = Tables(spark, tables_dir)
    history_dir = f"{_folder_for(spark, tables_dir, 'history')}/lines"
    with temporary_copies(spark):
        declared = monthly_lines(t)
        every = backfill_reports(t, declared=declared)
        merge_history(every, history_dir)
        latest = read_history(spark, history_dir, every).agg(F.max(MONTH)).first()[0]
        if latest is not None:
            rerun = materialize(backfill_reports(t, declared=declared.where(F.col(MONTH) == latest)), "rerun-month", "zstd")
            merge_history(rerun, history_dir, [(latest, country) for country in AUDITED_COUNTRIES])
    return read_history(spark, history_dir, every)


def restated_pairs(t: Tables, months: DataFrame) -> DataFrame:
    """Declared lines of the given (country, month) pairs, and how many have a partner now and had one at the month's close.

    Lines of one invoice and product pair one to one, so a key with d declared and i invoice lines has the smaller number of pairs.
    """
    keys = ["country", "month", "invoice_no", "product"]
    declared = monthly_declarations(t).join(months.select("country", "month"), ["country", "month"]).withColumn("product", normalize_product("product"))
    declared = materialize(declared.groupBy(*keys).agg(F.count("*").alias("d")), "restated-lines")
    asked = declared.where("invoice_no IS NOT NULL AND product IS NOT NULL")
    lines = audited_invoice_lines(t.invoice_lines).groupBy("country", "invoice_no", "product", "loaded_at").agg(F.count("*").alias("i"))
    on_time = F.coalesce(F.col("loaded_at") < F.add_months("month", 1).cast("timestamp_ntz"), F.lit(True))
    found = asked.join(lines, ["country", "invoice_no", "product"]).groupBy(*keys, "d").agg(
        F.sum("i").alias("now"), F.sum(F.when(on_time, F.col("i")).otherwise(0)).alias("at_close"))
    pairs = found.groupBy("country", "month").agg(F.sum(F.least("d", "at_close")).alias("paired_at_close"), F.sum(F.least("d", "now")).alias("paired_now"))
    return declared.groupBy("country", "month").agg(F.sum("d").alias("lines")).join(pairs, ["country", "month"], "left").na.fill(0, ["paired_at_close", "paired_now"])


def restate_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the closed months again that late invoice lines made out of date, and put their reports in place of the stored ones.

    Only these months and countries are run and replaced in the history; all others stay. Returns, per country and month,
    the declared lines and how many had a partner at the month's close and have one now.
    """
    t = Tables(spark, tables_dir)
    outdated = materialize(outdated_months(t), "outdated-months")
    found = [(row.month, row.country) for row in outdated.select("month", "country").collect()]  # a row per country and month
    if found:
        with temporary_copies(spark):
            reports = backfill_reports(t, sorted({country for _, country in found}), monthly_lines(t, sorted({month for month, _ in found})))
            rerun = reports.join(outdated.select(F.col("month").alias(MONTH), "country"), [MONTH, "country"], "left_semi").select(*reports.columns)
            merge_history(materialize(rerun, "rerun-months", "zstd"), f"{_folder_for(spark, tables_dir, 'history')}/lines", found)
    return restated_pairs(t, outdated)
