"""Cells of the first <table> of an HTML page, parsed on the executors.

Each page is parsed by the standard-library HTML parser inside an Arrow-batched
pandas UDF; only the first table's rows are returned, so page footers and later
tables never leak into the result.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_TYPE = T.ArrayType(T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
]))


class _FirstTable(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.depth = 0
        self.done = False
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self._close_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag == "table" and self.depth:
            self._close_cell()
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None:
            self.rows[-1].append("".join(self.cell))
            self.cell = None


def first_table_rows(html: str | None) -> list[dict]:
    """Rows of the first table, each with its position (0 is the header row)."""
    if html is None:
        return []
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    parser._close_cell()
    return [{"row_pos": i, "cells": row} for i, row in enumerate(parser.rows)]


@F.pandas_udf(ROW_TYPE)
def _first_table_udf(pages: pd.Series) -> pd.Series:
    return pages.map(first_table_rows)


def first_table(html: Column) -> Column:
    """Array of ``struct(row_pos, cells)`` for the first table of each page."""
    return _first_table_udf(html)
