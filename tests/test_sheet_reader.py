"""Sheets whose rows and cells leave out their references; the workbook is made up for the test."""

from __future__ import annotations

import io
import zipfile

from bedside.sources.workbook import read_sheet

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(rows: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} {RELS}><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        rels = "http://schemas.openxmlformats.org/package/2006/relationships"
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rels}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_missing_references_and_large_integers():
    text = lambda s: f'<c t="inlineStr"><is><t>{s}</t></is></c>'
    rows = f"<row>{text('id')}{text('rate')}</row><row><c><v>9007199254740993</v></c><c><v>80.5</v></c></row><row r=\"5\"><c r=\"B5\"><v>70</v></c></row>"
    got = list(read_sheet(workbook(rows), {"id": ("id", "bigint"), "rate": ("rate", "double")}))
    assert got == [(2, {"id": 9007199254740993, "rate": 80.5}), (5, {"id": None, "rate": 70.0})]
