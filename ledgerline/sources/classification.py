"""Master classification codes from the lookup site's HTML exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_product
from ledgerline.operators.lookup import first_per_key
from ledgerline.sources.html_tables import first_table

PRODUCT_CELL, DESCRIPTION_CELL, CODE_CELL = 0, 1, 6


def classification_rows(exports: DataFrame) -> DataFrame:
    """One row per product row of each page's first table (header skipped):
    ``export_id, country, row_pos, product, master_hts`` with cell text decoded
    and trimmed, products cut like invoice products and empty codes NULL."""
    # Few pages fill a file block but take long to parse, so they are dealt out first.
    tasks = int(exports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = exports.select("export_id", "country", "html").repartition(tasks, "export_id")
    rows = pages.select("export_id", "country", F.explode(first_table(F.col("html"))).alias("r"))
    cells = rows.where(F.col("r.row_pos") > 0).select(
        "export_id", "country", F.col("r.row_pos").alias("row_pos"),
        F.trim(F.regexp_replace(F.get(F.col("r.cells"), PRODUCT_CELL), r"^\s+|\s+$", "")).alias("raw_product"),
        F.regexp_replace(F.get(F.col("r.cells"), CODE_CELL), r"^\s+|\s+$", "").alias("code"),
        F.regexp_replace(F.get(F.col("r.cells"), DESCRIPTION_CELL), r"^\s+|\s+$", "").alias("description"))
    return (cells.where(F.col("raw_product") != "")
            .select("export_id", "country", "row_pos",
                    normalize_product("raw_product").alias("product"),
                    F.when(F.col("code") != "", F.col("code")).alias("master_hts"), "description"))


def classified_products(exports: DataFrame) -> DataFrame:
    """One ``master_hts``, its ``export_id`` and the ``description`` per (country, product): the earliest export, then row, wins."""
    return first_per_key(classification_rows(exports), ["country", "product"], ["export_id", "row_pos"],
                         ["master_hts", "export_id", "description"])


def master_classification(exports: DataFrame) -> DataFrame:
    """One ``master_hts`` per (country, product): the earliest export, then row, wins."""
    rows = classification_rows(exports)
    return first_per_key(rows, ["country", "product"], ["export_id", "row_pos"],
                         ["master_hts", "export_id"])


# DuckDB twin of the extraction: first table, rows split on '<tr', cells on '<td'/'<th',
# tags stripped and the three entities the exports use decoded.
CLASSIFICATION_ROWS_SQL = r"""
pages AS (
  SELECT export_id, country,
         string_split(regexp_extract(html, '(?s)<table[^>]*>(.*?)</table>', 1), '<tr') AS trs
  FROM lookup_exports
),
page_rows AS (
  SELECT export_id, country, unnest(trs) AS tr, unnest(range(len(trs))) AS row_pos FROM pages
),
cells AS (
  SELECT export_id, country, row_pos - 1 AS row_pos,
         list_transform(regexp_extract_all(tr, '(?s)<t[dh][^>]*>(.*?)</t[dh]>', 1),
           lambda x: regexp_replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^\s+|\s+$', '', 'g')) AS c
  FROM page_rows WHERE row_pos >= 2
),
class_rows AS (
  SELECT export_id, country, row_pos,
         regexp_replace(regexp_replace(c[1], '#[^#]*$', ''), ' [^ ]*$', '') AS product,
         nullif(c[7], '') AS master_hts
  FROM cells WHERE coalesce(c[1], '') <> ''
),
classification AS (
  SELECT country, product, master_hts, export_id FROM class_rows
  QUALIFY row_number() OVER (PARTITION BY country, product ORDER BY export_id, row_pos) = 1
)
"""
