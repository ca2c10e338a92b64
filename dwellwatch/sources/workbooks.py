"""Reading spreadsheet workbooks (``.xlsx``) as rows of text cells.

Each workbook is decoded by one task, row by row, so that a large one is
never held as a whole table.  The rows have the layout of ``export_rows`` and
go through the same header binding and parsing, or straight into a load.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.sources import exports

FILE_KEY = ("file_id",)
BATCH_ROWS = 2000
_ROW_SCHEMA = ("file_id long, file_name string, received_at timestamp_ntz, typed_period string, row_num long, "
               "cells array<string>, problem string")
_DAMAGED = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError,
            NotImplementedError, OverflowError, RuntimeError)
_OFFICE = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
# Numbers of the built-in formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _local(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """Complete elements called ``name`` of an XML part, each freed after use."""
    with book.open(part) as stream:
        events = ElementTree.iterparse(stream, events=("start", "end"))
        parents = []
        for event, element in events:
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _local(element) == name:
                yield element
                if parents:
                    parents[-1].remove(element)


def _text(element: ElementTree.Element) -> str:
    """Text of a string item, its formatted parts joined, without reading aids."""
    parts = []
    for child in element:
        if _local(child) == "t":
            parts.append(child.text or "")
        elif _local(child) == "r":
            parts.extend(t.text or "" for t in child if _local(t) == "t")
    return "".join(parts)


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose format shows a date or a time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    dates = set(_DATE_FORMATS)
    for f in _elements(book, "xl/styles.xml", "numFmt"):
        # Quoted text, escaped characters and colours or conditions in brackets are no date parts.
        shown = re.sub(r'"[^"]*"|\\.|_.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", f.get("formatCode", ""), flags=re.I)
        if re.search("[ymdhs]", shown, re.I) and shown.lower() != "general":
            dates.add(int(f.get("numFmtId")))
    styles = next(_elements(book, "xl/styles.xml", "cellXfs"), ())
    return {i for i, xf in enumerate(styles) if int(xf.get("numFmtId", 0)) in dates}


def _number(text: str) -> str:
    """Whole numbers without decimals, others as the shortest decimal."""
    if re.fullmatch(r"-?\d+", text):
        return str(int(text))
    value = float(text)
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def _cell(cell: ElementTree.Element, strings: list[str], dates: set[int], epoch: dt.datetime) -> str | None:
    kind, value = cell.get("t", "n"), None
    for child in cell:
        if _local(child) == "is":
            return _text(child)
        if _local(child) == "v":
            value = child.text
    if value is None or kind == "e":
        return None
    if kind == "s":
        return strings[int(value)]
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "d":
        return dt.datetime.fromisoformat(value).strftime("%Y-%m-%d %H:%M:%S")
    if kind != "n":
        return value
    if int(cell.get("s", 0)) in dates:
        return str(epoch + dt.timedelta(seconds=round(float(value) * 86400)))
    return _number(value)


def _column(reference: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_num, cells)`` of a workbook's first sheet; the header row is row 0."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        first = next(_elements(book, "xl/workbook.xml", "sheet")).get(f"{_OFFICE}id")
        settings = next(_elements(book, "xl/workbook.xml", "workbookPr"), {})
        epoch = dt.datetime(1904, 1, 1) if settings.get("date1904") in ("1", "true") else dt.datetime(1899, 12, 30)
        links = {r.get("Id"): r.get("Target") for r in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship")}
        part = posixpath.normpath(posixpath.join("/xl", links[first])).lstrip("/")
        strings = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = [_text(s) for s in _elements(book, "xl/sharedStrings.xml", "si")]
        dates, number = _date_styles(book), 0
        for row in _elements(book, part, "row"):
            number = int(row.get("r", number + 1))
            cells: list[str | None] = []
            for cell in row:
                at = _column(cell.get("r")) if cell.get("r") else len(cells)
                cells.extend([None] * (at - len(cells)))
                cells.append(_cell(cell, strings, dates, epoch))
            if cells:
                yield number - 1, cells


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("received_at", pa.timestamp("us")),
                        ("typed_period", pa.string()), ("row_num", pa.int64()), ("cells", pa.list_(pa.string())),
                        ("problem", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            *key, content = (column[i].as_py() for column in batch.columns)
            rows, headers, problem = [], False, None
            try:
                for number, cells in sheet_rows(content):
                    headers |= number == 0
                    rows.append((*key, number, cells, None))
                    if len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            except _DAMAGED as e:
                problem = f"unreadable: {type(e).__name__}: {e}"
            if not headers and problem is None:
                problem = "no header row"
            if problem:
                rows.append((*key, None, None, problem))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) \
                if rows else pa.RecordBatch.from_pylist([], schema=schema)


def decode_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of all readable workbooks, and ``(file_id, file_name, received_at, problem)`` of the others.

    A file that turns out to be damaged half-way gives no rows at all.
    """
    # Decoding costs far more than moving the compressed files, so they are spread first.
    decoded = (files.select("file_id", "file_name", "received_at", "typed_period", "content").repartition("file_id")
               .mapInArrow(_decode, _ROW_SCHEMA).checkpoint(eager=True))
    problems = decoded.where(F.col("problem").isNotNull()).select("file_id", "file_name", "received_at", "problem")
    return decoded.drop("problem").join(problems.select("file_id"), "file_id", "left_anti"), problems


def import_workbooks(files: DataFrame, contract: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Payload rows of all accepted workbooks, the unreadable files, and the header problems.

    The period is the one typed by the person who sent the file, else that of its name.
    """
    rows, unreadable = decode_workbooks(files)
    bindings = exports.header_bindings(rows, contract, FILE_KEY)
    accepted = bindings.where(~F.col("rejected")).select(*FILE_KEY, "cell_index")
    parsed = exports.parse_rows(rows.withColumn("period", F.coalesce(
        "typed_period", exports.period_from_filename("file_name"))), accepted, FILE_KEY, ["period"])
    return (parsed.select("file_id", "row_num", "period", "payload"), unreadable,
            exports.validate_headers(bindings, contract, FILE_KEY))
