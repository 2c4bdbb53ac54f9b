"""Pairing declared lines with invoice lines by (country, invoice, product).

The key is not unique on either side. Within a key both sides are sorted the
same way and the n-th rows pair, so a key with d declared and i invoiced lines
gives max(d, i) rows and every line appears exactly once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import plain_decimal, rounded_quantity, truncated_quantity
from ledgerline.functions.text import normalize_product
from ledgerline.operators.occurrence import number_occurrences
from ledgerline.operators.stage import materialize
from ledgerline.plans.declared import FILLED_SQL, audited, filled_declarations, in_period_declarations, map_origin
from ledgerline.plans.dimensions import audited_invoice_lines, product_sql
from ledgerline.plans.invoices import DECLARED_INVOICES_SQL, declared_invoice_lines
from ledgerline.tables import StagedTables, Tables

KEY = ["country", "invoice_no", "product"]
# Columns the pairing and the reconciliation read from each side; staging only these
# keeps free text such as the declared description out of the shuffles.
DECLARED_PAIR_COLUMNS = [
    *KEY, "source_file", "row_no", "origin", "pair_qty", "entry_no", "end_user", "entry_day", "ship_ref",
    "incoterm", "currency", "hts", "statistical_value", "invoice_total", "qty", "fx_rate", "duty_amount",
    "vat_amount", "vat_pct", "line_amount", "unit_price", "fee", "duty_pct"]
INVOICE_PAIR_COLUMNS = [
    *KEY, "line_no", "origin", "incoterm", "currency", "hts", "line_qty", "unit_price", "line_amount",
    "invoice_total", "pair_qty", "_tiebreak"]

# How lines of one key, origin and quantity are ordered.
DECLARED_ORDER = ("source_file", "row_no")
INVOICE_ORDER = ("line_no", "line_amount", "unit_price", "hts", "_tiebreak")
#: Lines of one key that a single task still sorts with ease.
CROWDED_FROM = 100_000


def declared_lines(rows: DataFrame, origin_codes: DataFrame) -> DataFrame:
    """In-period declared lines of the audited countries, keyed and ready to pair."""
    return keyed_declarations(in_period_declarations(rows), origin_codes)


def keyed_declarations(declared: DataFrame, origin_codes: DataFrame) -> DataFrame:
    """Declaration rows with what the pairing needs.

    Adds ``product`` (cut), ``origin`` (mapped) and ``pair_qty`` (rounded half-even).
    """
    declared = declared.withColumn("product", normalize_product("product"))
    declared = map_origin(declared, origin_codes)
    return declared.withColumn("pair_qty", rounded_quantity("qty")).select(*DECLARED_PAIR_COLUMNS)


def invoice_lines_to_pair(lines: DataFrame, rows: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Audited invoice lines of invoices on any in-period declared line.

    ``declared`` (the declared lines, already computed) saves filling the extract
    down a second time just to list their invoices.
    """
    if declared is None:
        declared = declared_invoice_lines(lines, rows)
    else:
        invoices = declared.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()
        declared = audited_invoice_lines(lines).join(invoices, "invoice_no", "left_semi")
    return (declared.withColumn("pair_qty", truncated_quantity("line_qty"))
            .withColumn("_tiebreak", F.xxhash64(*lines.columns))
            .select(*INVOICE_PAIR_COLUMNS))


def pair_lines(declared: DataFrame, invoiced: DataFrame, stage_inputs: bool = True,
               keys: list[str] = KEY, drop_single_vs_many: bool = False, crowded_from: int = CROWDED_FROM) -> DataFrame:
    """Full outer pairing by key and occurrence.

    Declared rows sort by mapped origin, rounded quantity (nulls last), then file
    and row; invoice rows by origin, truncated quantity (nulls last), then line
    number, line amount, unit price and code. Returns the key, ``occurrence`` and every column of both sides,
    prefixed ``dec_`` and ``inv_``. With ``stage_inputs`` both sides are first
    written to the work folder, since they are read more than once. Keys with at least ``crowded_from`` lines
    are spread over several tasks.

    ``drop_single_vs_many`` leaves a key with one declared and several invoice
    lines without pairs: its declared line is dropped and the invoice lines stay
    unpaired. By default that declared line pairs with the first invoice line.
    """
    if drop_single_vs_many:
        single = declared.groupBy(*keys).agg(F.count("*").alias("_d")).where(F.col("_d") == 1)
        many = invoiced.groupBy(*keys).agg(F.count("*").alias("_i")).where(F.col("_i") >= 2)
        lost = single.join(many, keys).select(*keys)
        declared = declared.join(lost, keys, "left_anti")
    if stage_inputs:
        declared, invoiced = materialize(declared, "declared", "zstd"), materialize(invoiced, "invoiced", "zstd")
    sides = {"dec": declared, "inv": invoiced}
    fields = {side: [c for c in df.columns if c not in keys] for side, df in sides.items()}
    kinds = {side: df.select(*fields[side]).schema for side, df in sides.items()}
    either = [df.select(*keys, *[(F.struct(*fields[s]) if s == side else F.lit(None).cast(kinds[s])).alias(s) for s in sides])
              for side, df in sides.items()]
    lines = either[0].unionByName(either[1])
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])
    key_hash = F.xxhash64(*keys)
    counts = lines.where(has_key).groupBy(key_hash.alias("key")).count()
    crowded = [row.key for row in counts.where(F.col("count") >= crowded_from).collect()]

    # Both sides of a key meet in one task, so each line is shuffled once.
    value = lambda name: F.coalesce(f"dec.{name}", f"inv.{name}").asc_nulls_last()
    own = [F.col(f"dec.{c}").asc() for c in DECLARED_ORDER] + [F.col(f"inv.{c}").asc_nulls_last() for c in INVOICE_ORDER if c in fields["inv"]]
    position = F.row_number().over(Window.partitionBy(*keys, F.col("dec").isNull()).orderBy(value("origin"), value("pair_qty"), *own))
    pairs = (lines.where(has_key & ~key_hash.isin(crowded)).repartition(*keys).withColumn("occurrence", position)
             .groupBy(*keys, "occurrence").agg(*[F.first(side, ignorenulls=True).alias(side) for side in sides]))
    pairs = pairs.unionByName(lines.where(~has_key).withColumn("occurrence", F.lit(1)))
    out = pairs.select(*keys, "occurrence", *[column for side in sides for column in (
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in fields[side]], F.when(F.col(side).isNotNull(), True).alias(f"_{side}"))])
    if not crowded:
        return out
    return out.unionByName(_pair_crowded(declared.where(key_hash.isin(crowded)), invoiced.where(key_hash.isin(crowded)), keys))


def _pair_crowded(declared: DataFrame, invoiced: DataFrame, keys: list[str]) -> DataFrame:
    """The same pairing for keys with so many lines that each key is spread over several tasks."""
    first = [F.col("origin").asc_nulls_last(), F.col("pair_qty").asc_nulls_last()]
    dec = number_occurrences(declared, keys, [*first, *[F.col(c).asc() for c in DECLARED_ORDER]])
    inv = number_occurrences(invoiced, keys, [*first, *[F.col(c).asc_nulls_last() for c in INVOICE_ORDER if c in invoiced.columns]])
    at = [*keys, "occurrence"]
    named = lambda df, side: df.select(*at, *[F.col(c).alias(f"{side}_{c}") for c in df.columns if c not in at], F.lit(True).alias(f"_{side}"))
    return named(dec, "dec").join(named(inv, "inv"), at, "full_outer")


def pairing_inputs(t: Tables, countries=None) -> tuple[DataFrame, DataFrame]:
    """Declared lines and invoice lines to pair, both staged to the work folder.

    The invoice side takes the invoices that any audited country declares, from the declared lines already written;
    ``countries`` narrows both sides. An audit's staged tables have the period's rows ready.
    """
    wanted = F.lit(True) if countries is None else F.col("country").isin(*countries)
    if isinstance(t, StagedTables):
        rows, lines = audited(t.declarations_period), t.invoices_period.select(*t.invoice_lines.columns)
    else:
        rows, lines = in_period_declarations(t.declaration_rows), t.invoice_lines
    dec = materialize(keyed_declarations(rows, t.origin_codes), "declared")
    inv = materialize(invoice_lines_to_pair(lines, t.declaration_rows, dec).where(wanted), "invoiced")
    return dec.where(wanted), inv


def paired_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    dec, inv = pairing_inputs(Tables(spark, tables_dir))
    return pair_lines(dec, inv, stage_inputs=False)


def line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which declared row pairs with which invoice line, by key and position."""
    pairs = paired_lines(spark, tables_dir)
    return pairs.select(*KEY, "occurrence", F.col("dec_source_file"), F.col("dec_row_no"),
                        F.col("inv_line_no"))


PAIR_INPUTS_SQL = f"""{FILLED_SQL}, {DECLARED_INVOICES_SQL},
origin_map AS (
  SELECT declared_origin, arg_min(invoice_origin, row_no) AS invoice_origin
  FROM origin_codes GROUP BY declared_origin
),
dec_lines AS (
  SELECT d.source_file, d.row_no, d.country, d.invoice_no, {product_sql('d.product')} AS product,
         m.invoice_origin AS origin,
         TRY_CAST(round_even({"CASE WHEN regexp_full_match(d.qty, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(d.qty AS DECIMAL(18,4)) END"}, 0) AS BIGINT) AS pair_qty
  FROM declared d LEFT JOIN origin_map m ON d.origin = m.declared_origin
),
inv_lines AS (
  SELECT *, {product_sql('product_no')} AS product,
         CASE WHEN regexp_full_match(regexp_replace(regexp_replace(line_qty, '^\\s+|\\s+$', '', 'g'),
                '\\.[^.]*$', ''), '[0-9]+')
              THEN TRY_CAST(regexp_replace(regexp_replace(line_qty, '^\\s+|\\s+$', '', 'g'),
                '\\.[^.]*$', '') AS BIGINT) END AS pair_qty
  FROM declared_lines
),
dec_num AS (
  SELECT *, CASE WHEN country IS NULL OR invoice_no IS NULL OR product IS NULL THEN 1
            ELSE row_number() OVER (PARTITION BY country, invoice_no, product
                 ORDER BY origin NULLS LAST, pair_qty NULLS LAST, source_file, row_no) END AS occurrence
  FROM dec_lines
),
inv_num AS (
  SELECT *, CASE WHEN country IS NULL OR invoice_no IS NULL OR product IS NULL THEN 1
            ELSE row_number() OVER (PARTITION BY country, invoice_no, product
                 ORDER BY origin NULLS LAST, pair_qty NULLS LAST, line_no,
                          line_amount NULLS LAST, unit_price NULLS LAST, hts NULLS LAST) END AS occurrence
  FROM inv_lines
)"""

LINE_PAIRS_SQL = f"""WITH {PAIR_INPUTS_SQL}
SELECT coalesce(d.country, i.country) AS country, coalesce(d.invoice_no, i.invoice_no) AS invoice_no,
       coalesce(d.product, i.product) AS product,
       CAST(coalesce(d.occurrence, i.occurrence) AS INTEGER) AS occurrence,
       d.source_file AS dec_source_file, d.row_no AS dec_row_no, i.line_no AS inv_line_no
FROM dec_num d FULL OUTER JOIN inv_num i
  ON d.country = i.country AND d.invoice_no = i.invoice_no AND d.product = i.product
 AND d.occurrence = i.occurrence"""


def key_multiplicity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys by how many declared and invoiced lines share them, per country."""
    t = Tables(spark, tables_dir)
    dec = (in_period_declarations(t.declaration_rows)
           .select("country", "invoice_no", normalize_product("product").alias("product"))
           .na.drop(subset=KEY).groupBy(*KEY).agg(F.count("*").alias("d")))
    inv = (declared_invoice_lines(t.invoice_lines, t.declaration_rows)
           .na.drop(subset=KEY).groupBy(*KEY).agg(F.count("*").alias("i")))
    counts = dec.join(inv, KEY, "full_outer").select(
        "country", F.coalesce("d", F.lit(0)).alias("d"), F.coalesce("i", F.lit(0)).alias("i"))
    cls = lambda c: F.when(F.col(c) == 0, "0").when(F.col(c) == 1, "1").otherwise("2+")
    return (counts.groupBy("country", cls("d").alias("declared_class"), cls("i").alias("invoiced_class"))
            .agg(F.count("*").alias("keys"), F.sum(F.col("d") + F.col("i")).cast("long").alias("lines")))


KEY_MULTIPLICITY_PROFILE_SQL = f"""WITH {PAIR_INPUTS_SQL},
dc AS (SELECT country, invoice_no, product, count(*) AS d FROM dec_lines
       WHERE country IS NOT NULL AND invoice_no IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
ic AS (SELECT country, invoice_no, product, count(*) AS i FROM inv_lines
       WHERE country IS NOT NULL AND invoice_no IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
counts AS (SELECT coalesce(dc.country, ic.country) AS country, coalesce(d, 0) AS d, coalesce(i, 0) AS i
           FROM dc FULL OUTER JOIN ic USING (country, invoice_no, product))
SELECT country, CASE WHEN d = 0 THEN '0' WHEN d = 1 THEN '1' ELSE '2+' END AS declared_class,
       CASE WHEN i = 0 THEN '0' WHEN i = 1 THEN '1' ELSE '2+' END AS invoiced_class,
       count(*) AS keys, CAST(sum(d + i) AS BIGINT) AS lines
FROM counts GROUP BY ALL"""


def unmatched_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of declared invoices whose key no in-period declared line shares."""
    t = Tables(spark, tables_dir)
    dec = (in_period_declarations(t.declaration_rows)
           .select("country", "invoice_no", normalize_product("product").alias("product")))
    inv = declared_invoice_lines(t.invoice_lines, t.declaration_rows)
    return inv.join(dec, KEY, "left_anti").select("country", "invoice_no", "line_no", "product")


UNMATCHED_INVOICE_LINES_SQL = f"""WITH {PAIR_INPUTS_SQL}
SELECT country, invoice_no, line_no, product FROM inv_lines i
WHERE NOT EXISTS (SELECT 1 FROM dec_lines d WHERE d.country = i.country
                  AND d.invoice_no = i.invoice_no AND d.product = i.product)"""

BASIC_MONTH_TOKEN = "202501"


def basic_declarations(rows: DataFrame) -> DataFrame:
    """Basic variant: country and invoice filled down, products cut at the last space."""
    filled = filled_declarations(rows, ("country", "invoice_no"))
    return (filled.withColumn("country", F.when(F.col("country") == "PER", "PE").otherwise(F.col("country")))
            .withColumn("product", normalize_product("product", (" ",))))


def basic_invoice_lines(lines: DataFrame, declarations: DataFrame, month_token: str) -> DataFrame:
    """Basic variant: lines of invoices on their country's declarations, in the month
    token, with products cut at the last '#'."""
    invoices = declarations.where(F.col("invoice_no").isNotNull()).select("country", "invoice_no").distinct()
    return (lines.withColumn("country", F.col("ship_to_country"))
            .join(invoices, ["country", "invoice_no"], "left_semi")
            .where(F.col("invoice_date").contains(month_token))
            .withColumn("product", normalize_product("product_no", ("#",))))


def cross_pair_counts(spark: SparkSession, tables_dir: str,
                      month_token: str = BASIC_MONTH_TOKEN) -> DataFrame:
    """Rows the basic all-pairs matcher yields per key: i when nothing is declared, else d x i."""
    t = Tables(spark, tables_dir)
    dec = basic_declarations(t.declaration_rows)
    inv = basic_invoice_lines(t.invoice_lines, dec, month_token)
    d = dec.na.drop(subset=KEY).groupBy(*KEY).agg(F.count("*").alias("declared"))
    i = inv.groupBy(*KEY).agg(F.count("*").alias("invoiced"))
    joined = i.join(d, [i[k] == d[k] for k in KEY], "left")
    declared = F.coalesce(d["declared"], F.lit(0))
    return joined.select(*[i[k] for k in KEY], declared.alias("declared"), i["invoiced"],
                         F.when(declared == 0, i["invoiced"]).otherwise(declared * i["invoiced"])
                         .alias("pair_rows"))


CROSS_PAIR_COUNTS_SQL = r"""WITH filled AS (
  SELECT * REPLACE (
    CASE last_value(country IGNORE NULLS) OVER w WHEN 'PER' THEN 'PE'
         ELSE last_value(country IGNORE NULLS) OVER w END AS country,
    last_value(invoice_no IGNORE NULLS) OVER w AS invoice_no,
    regexp_replace(product, ' [^ ]*$', '') AS product)
  FROM declaration_rows
  WINDOW w AS (PARTITION BY source_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
inv AS (
  SELECT ship_to_country AS country, invoice_no, regexp_replace(product_no, '#[^#]*$', '') AS product
  FROM invoice_lines l
  WHERE contains(invoice_date, '202501')
    AND EXISTS (SELECT 1 FROM filled f WHERE f.country = l.ship_to_country AND f.invoice_no = l.invoice_no)
),
i AS (SELECT country, invoice_no, product, count(*) AS invoiced FROM inv GROUP BY ALL),
d AS (SELECT country, invoice_no, product, count(*) AS declared FROM filled
      WHERE country IS NOT NULL AND invoice_no IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
SELECT i.country, i.invoice_no, i.product, coalesce(d.declared, 0) AS declared, i.invoiced,
       CASE WHEN coalesce(d.declared, 0) = 0 THEN i.invoiced ELSE d.declared * i.invoiced END AS pair_rows
FROM i LEFT JOIN d ON i.country = d.country AND i.invoice_no = d.invoice_no AND i.product = d.product"""


def best_fit_pairs(declared: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Pair repeated-key lines by closeness of quantity and amount instead of position.

    Round one pairs lines that agree exactly on quantity and amount; round two pairs
    the leftovers of each key in order of quantity, then amount. A line missing on one
    side therefore leaves the exact matches of its key in place instead of shifting
    every later pair, as positional pairing does. Both rounds use the skew-safe
    occurrence numbering, so no key is ever gathered in one task.
    """
    dec = declared.select(*KEY, "source_file", "row_no", F.col("pair_qty").alias("qty"),
                          plain_decimal("line_amount").alias("amount"))
    inv = invoiced.select(*KEY, "line_no", "_tiebreak", F.col("pair_qty").alias("qty"),
                          F.col("line_amount").cast("decimal(18,4)").alias("amount"))
    # Copies of an invoice row are distinct lines: give each a copy number.
    inv = number_occurrences(inv, ["invoice_no", "line_no", "_tiebreak"], [], out="_copy")
    dec = materialize(dec, "bestfit-declared")
    inv = materialize(inv, "bestfit-invoiced")
    exact_keys = [*KEY, "qty", "amount"]
    d1 = number_occurrences(dec, exact_keys, [F.col("source_file").asc(), F.col("row_no").asc()], out="_n")
    i1 = number_occurrences(inv, exact_keys, [F.col("line_no").asc(), F.col("_tiebreak").asc(), F.col("_copy").asc()],
                            out="_n")
    exact = (d1.alias("d").join(i1.alias("i"), [*exact_keys, "_n"])
             .select(*KEY, F.col("source_file").alias("dec_source_file"), F.col("row_no").alias("dec_row_no"),
                     F.col("line_no").alias("inv_line_no"), F.col("_tiebreak"), F.col("_copy"),
                     F.col("qty").alias("dec_qty"), F.col("qty").alias("inv_qty"),
                     F.col("amount").alias("dec_amount"), F.col("amount").alias("inv_amount"),
                     F.lit("EXACT").alias("fit")))
    exact = materialize(exact, "bestfit-exact")
    dec_left = dec.join(exact.select(*KEY, F.col("dec_source_file").alias("source_file"),
                                     F.col("dec_row_no").alias("row_no")), [*KEY, "source_file", "row_no"], "left_anti")
    inv_left = inv.join(exact.select(*KEY, F.col("inv_line_no").alias("line_no"), "_tiebreak", "_copy"),
                        [*KEY, "line_no", "_tiebreak", "_copy"], "left_anti")
    order = [F.col("qty").asc_nulls_last(), F.col("amount").asc_nulls_last()]
    d2 = number_occurrences(dec_left, KEY, order + [F.col("source_file").asc(), F.col("row_no").asc()], out="_n")
    i2 = number_occurrences(inv_left, KEY, order + [F.col("line_no").asc(), F.col("_tiebreak").asc(),
                                                    F.col("_copy").asc()], out="_n")
    d2 = d2.select(*KEY, "_n", F.col("source_file").alias("dec_source_file"), F.col("row_no").alias("dec_row_no"),
                   F.col("qty").alias("dec_qty"), F.col("amount").alias("dec_amount"), F.lit(True).alias("_d"))
    i2 = i2.select(*KEY, "_n", F.col("line_no").alias("inv_line_no"), "_tiebreak", "_copy",
                   F.col("qty").alias("inv_qty"), F.col("amount").alias("inv_amount"), F.lit(True).alias("_i"))
    cond = [d2[k] == i2[k] for k in KEY] + [d2["_n"] == i2["_n"]]
    rest = d2.join(i2, cond, "full_outer").select(
        *[F.coalesce(d2[k], i2[k]).alias(k) for k in KEY], "dec_source_file", "dec_row_no", "inv_line_no",
        "_tiebreak", "_copy", "dec_qty", "inv_qty", "dec_amount", "inv_amount",
        F.when(F.col("_d") & F.col("_i"), F.lit("NEAREST")).otherwise(F.lit("UNMATCHED")).alias("fit"))
    both = exact.unionByName(rest).drop("_tiebreak", "_copy")
    gap = (F.abs(F.col("dec_qty") - F.col("inv_qty")).cast("decimal(20,4)")
           + F.abs(F.col("dec_amount") - F.col("inv_amount")))
    return both.withColumn("difference", gap)


def best_fit_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-period declared and invoice lines paired by best fit rather than position."""
    return best_fit_pairs(*pairing_inputs(Tables(spark, tables_dir)))
