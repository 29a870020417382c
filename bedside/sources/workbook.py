"""Intake workbooks (.xlsx): named columns of the first sheet, read in parallel.

Spark has no spreadsheet source, so each workbook is read whole as a binary
file and decoded in a task: one workbook per row of ``binaryFile``, spread
over the executors by Spark.  Decoding needs only the zip container and the
sheet XML: shared strings, inline strings, numbers, booleans and blanks.
Only the requested columns are kept, so large note cells are never copied.
"""

from __future__ import annotations

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# The two intake columns the preparation step needs, with their output names.
INTAKE_COLUMNS = {"Patient Number": ("patient_number", "bigint"), "Heart Rate (bpm)": ("heart_rate_bpm", "double")}


def _column_number(ref: str) -> int:
    """1 for A1, 27 for AA1."""
    number = 0
    for ch in filter(str.isalpha, ref):
        number = number * 26 + ord(ch.upper()) - 64
    return number


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_NS}sheets/{_NS}sheet")
    if first is None:
        raise ValueError("workbook has no sheet")
    rel_id = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_NS}t")) for si in root.iter(f"{_NS}si")]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_NS}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{_NS}t"))
    value = cell.find(f"{_NS}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "e":
        return None
    return value.text


def _convert(text: str | None, kind: str):
    if text is None or text.strip() == "":
        return None
    if kind == "double":
        return float(text)
    if kind in ("bigint", "int"):
        number = Decimal(text.strip())
        return int(number) if number == number.to_integral_value() else None
    return text


def read_sheet(content: bytes, columns: dict[str, tuple[str, str]]) -> Iterator[tuple[int, dict]]:
    """Yield ``(sheet row, {output name: value})`` for every data row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        wanted: dict[int, tuple[str, str]] = {}
        with book.open(_first_sheet_path(book)) as sheet:
            row_no = 0
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{_NS}row":
                    continue
                # Rows and cells may leave out their reference; they then follow the one before.
                row_no = int(row.get("r", row_no + 1))
                cells, column = {}, 0
                for cell in row.iter(f"{_NS}c"):
                    column = _column_number(cell.get("r")) if cell.get("r") else column + 1
                    cells[column] = cell
                if row_no == 1:
                    for column, cell in cells.items():
                        name = _cell_text(cell, shared)
                        if name in columns:
                            wanted[column] = columns[name]
                    missing = set(columns) - {_cell_text(cells[k], shared) for k in wanted}
                    if missing:
                        raise ValueError(f"workbook lacks columns {sorted(missing)}")
                else:
                    values = {out: None for out, _ in columns.values()}
                    for column, (out, kind) in wanted.items():
                        if column in cells:
                            values[out] = _convert(_cell_text(cells[column], shared), kind)
                    yield row_no, values
                row.clear()


def read_workbooks(
    spark: SparkSession, paths: list[str] | str, columns: dict[str, tuple[str, str]] = INTAKE_COLUMNS
) -> DataFrame:
    """``source_file``, ``row_no`` and the named columns of every workbook.

    ``paths`` names workbooks (or a folder of them); a missing workbook is
    an error.  ``columns`` maps header text to ``(output name, type)``.
    """
    out_fields = ", ".join(f"{name} {kind}" for name, kind in columns.values())
    schema = f"source_file string, row_no int, {out_fields}"
    names = [name for name, _ in columns.values()]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                base = path.rsplit("/", 1)[-1]
                rows = [(base, r, *[v[n] for n in names]) for r, v in read_sheet(bytes(content), columns)]
                yield pd.DataFrame(rows, columns=["source_file", "row_no", *names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths if isinstance(paths, list) else [paths])
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no workbook in {paths}")
    # One workbook per task slot: each row carries a whole file.
    files = files.select("path", "content").repartition(max(1, spark.sparkContext.defaultParallelism))
    return files.mapInPandas(decode, schema)
