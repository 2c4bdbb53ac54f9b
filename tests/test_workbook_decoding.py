import io
import zipfile

import pyarrow as pa

from ledgerline.sources.workbooks import _decoder, column_index, sheet_rows

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Cover" sheetId="1" r:id="rId2"/><sheet name="Sheet1" sheetId="2" r:id="rId1"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/cover.xml"/>
</Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>PER</t></si><si><r><t>RICH </t></r><r><t>TEXT</t></r></si></sst>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3"><v>12.5</v></c><c r="D3" t="s"><v>1</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>inline</t></is></c><c r="AB4" t="str"><v>formula</v></c></row>
</sheetData></worksheet>"""
COVER = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>cover</t></is></c></row></sheetData></worksheet>"""


def _book() -> bytes:
    # A made-up two-sheet workbook for the test, shaped like a spreadsheet program's output.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
        z.writestr("xl/worksheets/cover.xml", COVER)
    return buf.getvalue()


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AB", "AU")] == [0, 25, 26, 27, 46]


def test_shared_inline_numeric_and_skipped_cells():
    rows = sheet_rows(_book(), "Sheet1")
    assert rows[0] == {"sheet": "Sheet1", "row_no": 3, "cells": ["PER", None, "12.5", "RICH TEXT"]}
    assert rows[1]["row_no"] == 4
    assert rows[1]["cells"][1] == "inline" and rows[1]["cells"][27] == "formula"
    assert len(rows[1]["cells"]) == 28 and rows[1]["cells"][0] is None


def test_first_sheet_is_the_default():
    assert sheet_rows(_book())[0]["cells"] == ["cover"]


def test_rows_come_in_small_batches():
    files = pa.RecordBatch.from_pydict({"source_file": ["a.xlsx"], "content": [_book()]})
    assert [b.column("row_no").to_pylist() for b in _decoder("Sheet1", 1)(iter([files]))] == [[3], [4]]


def test_rows_carry_the_width_of_their_sheets_header():
    """The header is the first row that is not skipped, and one decoding tells it for all rows."""
    files = pa.RecordBatch.from_pydict({"source_file": ["a.xlsx"], "content": [_book()]})
    assert [b.column("width").to_pylist() for b in _decoder("Sheet1", 1)(iter([files]))] == [[4], [4]]
    assert [b.column("width").to_pylist() for b in _decoder("Sheet1", 1, skip_rows=3)(iter([files]))] == [[28]]
