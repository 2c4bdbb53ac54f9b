"""Basic reconciliation: invoice-driven checks for one month token (PE, CO, MX, AR).

The basic matcher pairs every invoice line with every declared line of its key,
so a key with d declared and i invoiced lines stands for d x i graded pairs
(``i`` when nothing is declared). Rather than emitting those pairs, this job
keeps one row per invoice line and counts, for each of the 13 checks, how many
of its d partners grade EQUAL, DIFFERENT or BLANK. The counts are exact:
value checks join on (key, check, value) counts. The expected duty and VAT grow with
the invoice amount, so for one pair of tariff rates a declared line agrees with every
amount in a short interval. Counting the intervals around each amount replaces the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import plain_decimal, rounded_quantity, truncated_quantity
from ledgerline.functions.tax import percent_to_fraction
from ledgerline.functions.text import blank_to_null, normalize_currency
from ledgerline.operators.intervals import count_covering
from ledgerline.operators.lookup import first_per_key
from ledgerline.operators.stage import materialize
from ledgerline.plans.declared import map_origin
from ledgerline.plans.matching import BASIC_MONTH_TOKEN, KEY, basic_declarations, basic_invoice_lines
from ledgerline.tables import Tables

BASIC_COUNTRIES = ("PE", "CO", "MX", "AR")
VALUE_CHECKS = ("product", "origin", "incoterm", "currency", "hts", "line_amount", "qty", "unit_price",
                "invoice_total", "duty_rate", "vat_rate")
TAX_CHECKS = ("duty", "vat")
CHECKS = VALUE_CHECKS[:9] + ("duty_rate", "duty", "vat_rate", "vat")
TWO = T.DecimalType(18, 2)
#: Beyond every amount, in 1/10,000.
FARTHEST = 4 * 10 ** 18


def _r2(col):
    return F.bround(col, 2).cast(TWO)


def _basic_hts(country, code):
    return (F.when(country == "PE", F.substring(code, 1, 8))
             .when(country == "AR", F.translate(code, ".", "")).otherwise(code))


def _declared_side(t: Tables) -> DataFrame:
    dec = basic_declarations(t.declaration_rows).where(F.col("country").isin(*BASIC_COUNTRIES))
    dec = map_origin(dec, t.origin_codes)
    return dec.select(
        *KEY, "origin", "incoterm", "currency", _basic_hts(F.col("country"), F.col("hts")).alias("hts"),
        _r2(plain_decimal("line_amount")).alias("line_amount"), rounded_quantity("qty").alias("qty"),
        _r2(plain_decimal("unit_price")).alias("unit_price"), _r2(plain_decimal("invoice_total")).alias("invoice_total"),
        _r2(percent_to_fraction(plain_decimal("duty_pct", 18, 6))).alias("duty_rate"),
        _r2(percent_to_fraction(plain_decimal("vat_pct", 18, 6))).alias("vat_rate"),
        plain_decimal("fee").alias("fee"), plain_decimal("fx_rate", 18, 6).alias("fx"),
        _r2(plain_decimal("duty_amount")).alias("duty"), _r2(plain_decimal("vat_amount")).alias("vat"))


def _invoice_side(t: Tables, declared_rows: DataFrame, month_token: str) -> DataFrame:
    inv = basic_invoice_lines(t.invoice_lines, declared_rows, month_token).where(
        F.col("country").isin(*BASIC_COUNTRIES))
    tariffs = t.tariff_rates.na.drop(how="any").withColumn("join_hts", _basic_hts(F.col("country"), F.col("hts")))
    tariffs = first_per_key(tariffs, ["country", "join_hts"], "row_no", ["duty_rate", "vat_rate"])
    inv = inv.withColumn("join_hts", _basic_hts(F.col("country"), F.col("hts")))
    inv = inv.join(tariffs, ["country", "join_hts"], "left")
    columns = t.invoice_lines.columns
    return inv.select(
        *KEY, "line_no", "invoice_date",
        F.struct(*KEY, "line_no", F.xxhash64(*columns).alias("one"), F.xxhash64(F.lit(1), *columns).alias("two")).alias("line_id"),
        blank_to_null("origin").alias("origin"), "incoterm", normalize_currency("currency").alias("currency"),
        blank_to_null("join_hts").alias("hts"),
        _r2(F.col("line_amount")).alias("line_amount"), truncated_quantity("line_qty").alias("qty"),
        _r2(F.col("unit_price")).alias("unit_price"), _r2(F.col("invoice_total")).alias("invoice_total"),
        _r2(F.col("duty_rate")).alias("duty_rate"), _r2(F.col("vat_rate")).alias("vat_rate"),
        F.col("line_amount").alias("amount"), F.col("duty_rate").alias("tax_duty_rate"),
        F.col("vat_rate").alias("tax_vat_rate"))


def _as_text(col):
    return col.cast("string")


def _least(value: int, parts: int) -> int:
    """The smallest number of fine units that rounds, half away from zero, to at least ``value`` units of so many ``parts``."""
    return value * parts - parts // 2 + (value <= 0)


def least_sum(cents: int, rate: int, vat_rate: int | None = None, fx: int | None = None) -> int | None:
    """The smallest amount plus fee whose expected duty, or VAT with a ``vat_rate``, rounds to at least ``cents``.

    Sums are in 1/10,000, rates and ``fx`` in millionths. It undoes ``functions.tax``, whose results have eight decimals (six where
    a rate converts them), and the half-even rounding of reports, one step after the other. None if no sum is enough.
    """
    # In 10**-8; half a cent less rounds up only to an even number of cents.
    wanted = cents * 10 ** 6 - 5 * 10 ** 5 + cents % 2
    if vat_rate is None:
        if not rate:
            return None if wanted > 0 else -FARTHEST
        return -(-_least(wanted, 100) // rate)
    factor = vat_rate * (1 if fx is None else fx)
    if not factor:
        return None if wanted > 0 else -FARTHEST
    taxed = _least(wanted, 10 ** 6) if fx is None else _least(-(-wanted // 100), 10 ** 14)
    return -(-_least(-(-taxed // factor), 100) // (rate + 10 ** 6))


def _agreeing_amounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each declared line and pair of rates: the invoice amounts, in 1/10,000, for which duty and VAT agree."""
    def units(column: pa.Array, places: int) -> list[int | None]:
        return [None if x is None else int(x.scaleb(places)) for x in column.to_pylist()]

    for batch in batches:
        rows = zip(units(batch.column("fee"), 4), units(batch.column("fx"), 6), units(batch.column("duty"), 2), units(batch.column("vat"), 2),
                   units(batch.column("tax_duty_rate"), 6), units(batch.column("tax_vat_rate"), 6), batch.column("country").to_pylist(), strict=True)
        place, check, start, stop = [], [], [], []
        for i, (fee, fx, duty, vat, duty_rate, vat_rate, country) in enumerate(rows):
            converted = (fx,) if country == "CO" else ()
            for name, cents, rates in (("duty", duty, (duty_rate,)), ("vat", vat, (duty_rate, vat_rate, *converted))):
                if fee is None or cents is None or None in rates:
                    continue
                low, high = least_sum(cents, *rates), least_sum(cents + 1, *rates)
                edges = [FARTHEST if x is None else min(max(x - fee, -FARTHEST), FARTHEST) for x in (low, high)]
                if edges[0] < edges[1]:
                    place.append(i), check.append(name), start.append(edges[0]), stop.append(edges[1])
        found = batch.select([*KEY, "tax_duty_rate", "tax_vat_rate", "n"]).take(pa.array(place, pa.int64()))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(check, pa.string()), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                                         [*found.schema.names, "check", "start", "stop"])


def _tax_counts(lines: DataFrame, dec: DataFrame) -> DataFrame:
    """How each line's declared partners grade on duty and VAT."""
    rates = ["tax_duty_rate", "tax_vat_rate"]
    rated = lines.select(*KEY, "line_id", *rates, (F.col("amount") * 10_000).cast("long").alias("at"))
    declared = dec.groupBy(*KEY, "fee", "fx", "duty", "vat").agg(F.count("*").alias("n"))
    # Lines of one product have few different rates, and a tariff sheet has few in all.
    declared = declared.join(rated.na.drop(subset=rates).select(*KEY, *rates).distinct(), KEY)
    keys = [*KEY, *rates]
    schema = T.StructType([*declared.select(*keys, "n").schema, *T.StructType.fromDDL("check string, start long, stop long")])
    intervals = declared.mapInArrow(_agreeing_amounts, schema)
    points = rated.where("at IS NOT NULL").select(*keys, "at").withColumn("check", F.explode(F.array(*map(F.lit, TAX_CHECKS))))
    agreeing = count_covering(points, intervals, [*keys, "check"])

    usable = F.col("fee").isNotNull()
    per_key = dec.groupBy(*KEY).agg(
        F.count("*").alias("d"), F.count_if(usable & F.col("duty").isNotNull()).alias("duty"),
        F.count_if(usable & F.col("vat").isNotNull() & ((F.col("country") != "CO") | F.col("fx").isNotNull())).alias("vat"))
    asked = rated.join(per_key, KEY, "left").select(*keys, "line_id", "at", "d", F.explode(F.array(
        F.struct(F.lit("duty").alias("check"), F.when(F.col("tax_duty_rate").isNotNull(), F.col("duty")).alias("usable")),
        F.struct(F.lit("vat").alias("check"), F.when(F.col("tax_duty_rate").isNotNull() & F.col("tax_vat_rate").isNotNull(), F.col("vat")).alias("usable")))).alias("x"))
    asked = asked.select(*keys, "line_id", "at", F.coalesce("d", F.lit(0)).alias("d"), "x.check",
                         F.when(F.col("at").isNull(), 0).otherwise(F.coalesce("x.usable", F.lit(0))).alias("usable"))
    equal = F.coalesce("covering", F.lit(0))
    return asked.join(agreeing, [*keys, "check", "at"], "left").select(
        "line_id", "check", equal.alias("equal"), (F.greatest("d", F.lit(1)) - F.col("usable")).alias("blank"), (F.col("usable") - equal).alias("different"))


def basic_report(t: Tables, month_token: str = BASIC_MONTH_TOKEN) -> DataFrame:
    # Every check reads both sides again, so each is worked out once.
    dec = materialize(_declared_side(t), "basic-declared")
    inv = materialize(_invoice_side(t, dec, month_token), "basic-invoiced")
    per_key = dec.groupBy(*KEY).agg(F.count("*").alias("declared_lines"))

    def explode(df, cols):
        keep = [c for c in df.columns if c not in VALUE_CHECKS or c in KEY]
        return df.select(*keep, F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), _as_text(F.col(c)).alias("value")) for c in cols])).alias("x")) \
            .select("*", "x.check", "x.value").drop("x")

    dec_values = (explode(dec.select(*KEY, *VALUE_CHECKS), VALUE_CHECKS)
                  .groupBy(*KEY, "check", "value").agg(F.count("*").alias("n")))
    dec_blank = dec_values.where(F.col("value").isNull()).select(*KEY, "check", F.col("n").alias("blank_n"))
    dec_equal = dec_values.where(F.col("value").isNotNull()).select(*KEY, "check", "value", F.col("n").alias("equal_n"))
    # Exact copies of an invoice line share ``line_id`` and grade alike: count once, report each.
    distinct_lines = inv.dropDuplicates(["line_id"])
    inv_values = explode(distinct_lines.select(*KEY, "line_id", *VALUE_CHECKS), VALUE_CHECKS)
    graded_values = (inv_values.join(per_key, KEY, "left")
                     .join(dec_equal, [*KEY, "check", "value"], "left")
                     .join(dec_blank, [*KEY, "check"], "left"))
    d = F.coalesce(F.col("declared_lines"), F.lit(0))
    blank = F.when(d == 0, 1).when(F.col("value").isNull(), d).otherwise(F.coalesce(F.col("blank_n"), F.lit(0)))
    equal = F.when((d == 0) | F.col("value").isNull(), 0).otherwise(F.coalesce(F.col("equal_n"), F.lit(0)))
    value_counts = graded_values.select("line_id", "check", equal.alias("equal"), blank.alias("blank"),
                                        (F.greatest(d, F.lit(1)) - equal - blank).alias("different"))

    counts = value_counts.unionByName(_tax_counts(distinct_lines, dec))
    wide = counts.groupBy("line_id").pivot("check", list(CHECKS)).agg(
        F.first("equal").alias("equal"), F.first("different").alias("different"), F.first("blank").alias("blank"))
    base = inv.join(per_key, KEY, "left").select(
        *KEY, "line_no", "invoice_date", "line_id",
        F.coalesce("declared_lines", F.lit(0)).alias("declared_lines"),
        F.greatest(F.coalesce("declared_lines", F.lit(0)), F.lit(1)).alias("pair_rows"),
        *[F.col(c).alias(f"{c}_inv") for c in VALUE_CHECKS])
    report = base.join(wide, "line_id", "left")
    ordered = [*KEY, "line_no", "invoice_date", "declared_lines", "pair_rows"]
    for c in CHECKS:
        if c in VALUE_CHECKS:
            ordered.append(f"{c}_inv")
        ordered += [F.col(f"{c}_equal").cast("long").alias(f"equal_{c}"),
                    F.col(f"{c}_different").cast("long").alias(f"different_{c}"),
                    F.col(f"{c}_blank").cast("long").alias(f"blank_{c}")]
    return report.select(*ordered)


def reconcile_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice-driven basic report for the default month token."""
    return basic_report(Tables(spark, tables_dir), BASIC_MONTH_TOKEN)
