"""Read delivered spreadsheet workbooks (.xlsx) on the executors.

A workbook is a zip of XML parts that cannot be split, so one task decodes one
file. Its rows are parsed as they stream by and leave the task in batches, so memory
doesn't grow with the sheet (only with the workbook's table of distinct texts):

* :func:`workbook_rows` gives the wanted columns of a sheet with a header row;
* :func:`workbook_cells` gives a free-form sheet as cells in long form.

A file shows only at its end whether it is whole. Until then its batches wait in
a temporary file of the task; a file that is no readable workbook gives a single
row that names the error.
"""

from __future__ import annotations

import datetime
import io
import pickle
import re
import sys
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveytab.functions.expressions import NUMBER_PATTERN, col_of

# The decoder runs in Python workers. Shipping this module's functions by value
# means executors need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

CELL_SCHEMA = ("file_name string, sheet string, sheet_no int, row long, col int, text string, num double, "
               "is_bool boolean, error string")

# Rows or cells emitted per pandas batch.
_BATCH_ROWS = 50_000

_NUMBER = re.compile(NUMBER_PATTERN)
_UNREADABLE = (zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError, ValueError, IndexError, EOFError, OverflowError)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _number_text(x: float) -> str:
    if x == int(x) and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def _inline_text(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> zip path of its XML part."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship")}
    out = {}
    for s in wb.iter(f"{_NS}sheet"):
        target = targets.get(s.get(f"{_REL_NS}id"), "")
        target = target.lstrip("/")
        out[s.get("name")] = target if target.startswith("xl/") else "xl/" + target
    return out


def _elements(z: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one kind in an XML part, each forgotten once the next one is asked for."""
    parents: list[ET.Element] = []
    with z.open(path) as part:
        for event, elem in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(elem)
                continue
            parents.pop()
            if elem.tag == f"{_NS}{tag}":
                yield elem
                parents[-1].remove(elem)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_inline_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    # Quoted, bracketed and escaped parts of a format are text, not date fields.
    own = {f.get("numFmtId"): re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", "")) for f in root.iter(f"{_NS}numFmt")}
    dates = {i for i, code in own.items() if re.search("[ymdhs]", code.lower())} | {str(i) for i in (*range(14, 23), *range(45, 48))} - own.keys()
    styles = root.find(f"{_NS}cellXfs")
    return {str(i) for i, xf in enumerate(styles if styles is not None else ()) if xf.get("numFmtId") in dates}


def _date_text(days: float) -> str:
    """A stored date (days since the end of 1899), to the second."""
    return str(datetime.datetime(1899, 12, 30) + datetime.timedelta(seconds=round(days * 86400)))


def _sheet_cells(z: zipfile.ZipFile, path: str, shared: list[str], dates: set[str]) -> Iterator[tuple[int, int, str | None, float | None, bool]]:
    """(row, col, text, num, is_bool) per non-empty cell, plus (row, 0, ...) for every row seen."""
    row_no = 0
    for elem in _elements(z, path, "row"):
        row_no = int(elem.get("r") or row_no + 1)
        yield row_no, 0, None, None, False
        col_no = 0
        for c in elem.iter(f"{_NS}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col_no = _col_index(m.group(1)) if m else col_no + 1
            kind = c.get("t", "n")
            v = c.find(f"{_NS}v")
            raw = v.text if v is not None else None
            if kind == "inlineStr":
                is_ = c.find(f"{_NS}is")
                text = _inline_text(is_) if is_ is not None else None
                yield row_no, col_no, text, None, False
            elif kind == "s" and raw is not None:
                yield row_no, col_no, shared[int(raw)], None, False
            elif kind == "b" and raw is not None:
                yield row_no, col_no, "true" if raw.strip() == "1" else "false", None, True
            elif kind in ("str", "e") and raw is not None:
                yield row_no, col_no, raw, None, False
            elif raw is not None:
                x = float(raw)
                if c.get("s") in dates:
                    yield row_no, col_no, _date_text(x), None, False
                    continue
                yield row_no, col_no, _number_text(x), x, False


def _sheets(content: bytes, wanted: Sequence[str | int] | None) -> Iterator[tuple[str, int, Iterator[tuple]]]:
    """Name, number and cells of the wanted sheets, by name or number, that a workbook has."""
    z = zipfile.ZipFile(io.BytesIO(content))
    paths = _sheet_paths(z)
    if not paths:
        raise ValueError("workbook has no sheets")
    shared, dates = _shared_strings(z), _date_styles(z)
    for number, (name, path) in enumerate(paths.items(), start=1):
        if wanted is None or name in wanted or number in wanted:
            yield name, number, _sheet_cells(z, path, shared, dates)


def _cells(content: bytes, sheets: Sequence[str | int] | None) -> Iterator[tuple]:
    for name, number, cells in _sheets(content, sheets):
        for cell in cells:
            yield name, number, *cell


def _header(cells: Iterator[tuple], header_row: int) -> tuple[dict[int, str], tuple | None]:
    """The column names of a sheet by position, and the first cell below them."""
    names = {}
    for cell in cells:
        if cell[0] > header_row:
            return names, cell
        if cell[0] == header_row and cell[1] and cell[2]:
            names[cell[1]] = cell[2]
    return names, None


def _rows(content: bytes, sheet: str | int, fields: Sequence[tuple[str, bool]], header_row: int) -> Iterator[tuple]:
    """Number and values of the rows below the header in which a named column holds something."""
    for _, _, cells in _sheets(content, [sheet]):
        names, cell = _header(cells, header_row)
        found = {}
        for col, name in names.items():
            found.setdefault(name, col)
        places = {found[name]: (i, is_text) for i, (name, is_text) in enumerate(fields) if name in found}
        row_no, values, filled = None, [], False
        while cell is not None:
            row, col, text, num, _ = cell
            if row != row_no:
                if filled:
                    yield row_no, *values
                row_no, values, filled = row, [None] * len(fields), False
            if col in names and text is not None:
                filled = True
                if col in places:
                    i, is_text = places[col]
                    values[i] = text if is_text else num if num is not None else float(text) if _NUMBER.match(text) else None
            cell = next(cells, None)
        if filled:
            yield row_no, *values


def _spooled(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """The rows in batches, the first of them once the last one is decoded."""
    with tempfile.TemporaryFile() as spool:
        batch, written = [], 0
        for row in rows:
            batch.append(row)
            if len(batch) == _BATCH_ROWS:
                pickle.dump(batch, spool)
                batch, written = [], written + 1
        spool.seek(0)
        for _ in range(written):
            yield pickle.load(spool)
        if batch:
            yield batch


def _decoded(files: DataFrame, decode: Callable[[bytes], Iterator[tuple]], schema: str | T.StructType) -> DataFrame:
    """What ``decode`` finds in each workbook, between its file_name and an error; one file per task.

    The file list is range-partitioned on file_name into as many slices as
    there are files, so the decoding spreads over the cluster.
    """
    columns = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                try:
                    for batch in _spooled(decode(bytes(content))):
                        yield pd.DataFrame([(name, *row, None) for row in batch], columns=columns)
                except _UNREADABLE as exc:
                    yield pd.DataFrame([(name, *[None] * (len(columns) - 2), f"{type(exc).__name__}: {exc}")], columns=columns)

    n_files = max(1, files.select("file_name").count())
    spread = files.select("file_name", "content").repartitionByRange(n_files, "file_name")
    return spread.mapInPandas(run, schema)


def workbook_cells(files: DataFrame, sheets: Sequence[str | int] | None = None) -> DataFrame:
    """The cells of the wanted sheets of all (file_name, content) rows, in long form."""
    return _decoded(files, lambda content: _cells(content, sheets), CELL_SCHEMA)


def workbook_rows(files: DataFrame, sheet: str | int, schema: T.StructType, header_row: int = 1) -> DataFrame:
    """One typed row per non-empty row of a sheet: file_name, row_no, the columns of ``schema`` and error.

    Columns are found by header name, the first of equal names counting. Numbers
    stored as text count as numbers, and a number in a text column becomes its
    stub text. An absent cell, or a number that doesn't fit its column, is NULL;
    a text cell that is empty stays empty. Only the wanted columns leave the task.
    """
    fields = [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields]
    decoded = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType()),
                            *[T.StructField(n, T.StringType() if text else T.DoubleType()) for n, text in fields],
                            T.StructField("error", T.StringType())])
    rows = _decoded(files, lambda content: _rows(content, sheet, fields, header_row), decoded)
    return rows.select("file_name", "row_no", *[col_of(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "error")


def workbook_headers(files: DataFrame, sheet: str | int, header_row: int = 1) -> DataFrame:
    """(file_name, col, header, error): the column names of a sheet; no row below them is read."""
    def decode(content: bytes) -> Iterator[tuple]:
        for _, _, cells in _sheets(content, [sheet]):
            yield from _header(cells, header_row)[0].items()

    return _decoded(files, decode, "file_name string, col int, header string, error string")


def quarantine(decoded: DataFrame) -> DataFrame:
    """(file_name, error) of files that could not be read as workbooks."""
    return decoded.where(F.col("error").isNotNull()).select("file_name", "error").distinct()

