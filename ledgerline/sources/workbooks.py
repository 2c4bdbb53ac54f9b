"""Declaration workbooks (.xlsx) read on the executors, one file per task.

Spark has no spreadsheet source, so files are read with ``binaryFile`` and each
file's sheet is decoded row by row with ``zipfile`` and ``xml.etree``: shared and
inline strings, skipped cells and formula strings. Spark gets the rows in small batches. A sheet holds at most 1,048,576 rows, which bounds the work of one task. The
decoded rows carry their file and sheet row number, so row order survives as data.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import SCHEMAS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_SHEET_DATA, _ROW, _CELL, _INLINE, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("sheetData", "row", "c", "is", "v", "t"))

ROWS_SCHEMA = "source_file string, sheet string, row_no long, cells array<string>, width int"
BATCH_ROWS = 2000


@cache
def column_index(letters: str) -> int:
    """0-based column index of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_TEXT))


def iter_sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[dict]:
    """Rows of one sheet (the first when ``sheet`` is None) as dicts of sheet, row_no, cells, read one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        sheets = workbook.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[0] if sheet is None else next(s for s in sheets if s.get("name") == sheet)
        rel_id = chosen.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.findall("m:si", _NS)]
        with book.open(path) as data:
            rows = None
            for event, node in ElementTree.iterparse(data, ("start", "end")):
                if event == "start" and node.tag == _SHEET_DATA:
                    rows = node
                elif event == "end" and node.tag == _ROW:
                    yield {"sheet": chosen.get("name"), "row_no": int(node.get("r")), "cells": _cells(node, shared)}
                    rows.clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    values: list[str | None] = []
    for cell in row.iterfind(_CELL):
        kind = cell.get("t")
        if kind == "inlineStr":
            node = cell.find(_INLINE)
            value = _text(node) if node is not None else None
        else:
            v = cell.find(_VALUE)
            value = None if v is None else v.text
            if kind == "s" and value is not None:
                value = shared[int(value)]
        column = column_index(cell.get("r").rstrip("0123456789"))
        values.extend([None] * (column + 1 - len(values)))
        values[column] = value
    return values


def sheet_rows(content: bytes, sheet: str | None = None) -> list[dict]:
    """All rows of one sheet at once."""
    return list(iter_sheet_rows(content, sheet))


def _decoder(sheet: str | None, size: int, skip_rows: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                width = None
                for rows in batched((r for r in iter_sheet_rows(content.as_py(), sheet) if r["row_no"] > skip_rows), size):
                    width = len(rows[0]["cells"]) if width is None else width
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(rows), pa.string()), pa.array([r["sheet"] for r in rows], pa.string()),
                         pa.array([r["row_no"] for r in rows], pa.int64()), pa.array([r["cells"] for r in rows], pa.list_(pa.string())),
                         pa.array([width] * len(rows), pa.int32())],
                        ["source_file", "sheet", "row_no", "cells", "width"])
    return decode


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None, skip_rows: int = 0) -> DataFrame:
    """``source_file, sheet, row_no, cells, width`` for every row of every ``.xlsx`` under ``path``;
    rows numbered up to ``skip_rows`` (banner and header) are left out.

    ``width`` is the number of cells in the sheet's first given row, which is its header. Rows carry it so that
    sheets are chosen by it without decoding them twice.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(name.alias("source_file"), "content").mapInArrow(_decoder(sheet, BATCH_ROWS, skip_rows), ROWS_SCHEMA)


def apply_layout(rows: DataFrame, names: list[str | None]) -> DataFrame:
    """Name cells by position. Sheets whose header is wider or narrower than the layout are
    rejected (see ``rejected_sheets``); shorter rows below it just end in skipped cells."""
    return rows.where(F.col("width") == len(names)).select("source_file", "sheet", "row_no", *[
        F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names) if n])


def rejected_sheets(rows: DataFrame, names: list[str | None]) -> DataFrame:
    return rows.where(F.col("width") != len(names)).select("source_file", "sheet", "width").distinct()


# Positions of the declaration extract's 47 columns (0-based); unnamed positions are unused.
DECLARATION_POSITIONS = {
    5: "country", 8: "entry_no", 9: "entry_date", 13: "end_user", 18: "invoice_no", 19: "line_item",
    20: "product", 21: "description", 22: "origin", 26: "ship_ref", 28: "house_bill", 30: "incoterm",
    31: "currency", 32: "hts", 33: "statistical_value", 34: "invoice_total", 35: "statistical_value_cu",
    36: "qty", 37: "fx_rate", 38: "duty_amount", 39: "vat_amount", 40: "vat_pct", 41: "line_amount",
    42: "logistics_charge", 43: "unit_price", 44: "vat_amount_usd", 45: "fee", 46: "duty_pct",
}
DECLARATION_WIDTH = 47
DECLARATION_LAYOUT = [DECLARATION_POSITIONS.get(i) for i in range(DECLARATION_WIDTH)]
BANNER_AND_HEADER = 2


def read_declaration_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Declaration rows from a folder of extract workbooks, typed like ``declaration_rows``."""
    rows = read_workbooks(spark, path, skip_rows=BANNER_AND_HEADER - 1)
    named = apply_layout(rows, DECLARATION_LAYOUT).where(F.col("row_no") > BANNER_AND_HEADER)
    schema = SCHEMAS["declaration_rows"]
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
