"""Decode a folder of spreadsheet workbooks (.xlsx) into landed sheet rows on the executors, at once or as files arrive.

Spark lists and reads the files (``binaryFile``); each workbook is decoded in
one task with ``zipfile`` and an XML parser: the sheet is found by name, the
header row names the columns, and every later row becomes one text row with
its file, row number and the file's modification time. Cells keep the text
as stored (shared or inline strings, or the number as written). A file that is no
readable workbook with that sheet gives one blank row, so that a load lists it with no rows.
"""

from __future__ import annotations

import functools
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S

SHEET_NAME = "Wait times 2008 to 2023"
HEADER_ROW = 3
# Sheet header text -> landed column name.
HEADER_NAMES = {
    "Province/territory": "province_territory",
    "Reporting level": "reporting_level",
    "Region": "region_name",
    "Indicator": "indicator",
    "Metric": "metric",
    "Data year": "data_year",
    "Unit of measurement": "unit_of_measurement",
    "Indicator result": "indicator_result",
}
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: What reading a damaged, encrypted or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, NotImplementedError, RuntimeError)
_REF = re.compile(r"([A-Z]+)(\d+)")
_ROW, _CELL, _TEXT, _VALUE = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "t", "v"))
#: Rows that go back to Spark at a time; small workbooks share a batch.
BATCH_ROWS = 10_000


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join([t.text or "" for t in el.iter(_TEXT)])


def decode_workbook(content: bytes, sheet_name: str = SHEET_NAME, header_row: int = HEADER_ROW):
    """Yield (row number, {landed column: text}) for every row below the header of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        sheets = {s.get("name"): s.get(f"{{{_NS['r']}}}id") for s in book.iter(f"{{{_NS['m']}}}sheet")}
        target = targets[sheets[sheet_name]].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(path))
    columns: dict[int, str] = {}
    number = 0
    for row in sheet.iter(_ROW):
        number = int(row.get("r", number + 1))  # rows and cells without a reference follow the one before them
        cells: dict[int, str] = {}
        at = -1
        for c in row:
            if c.tag != _CELL:
                continue
            ref = _REF.match(c.get("r", ""))
            at = _column_index(ref[1]) if ref else at + 1
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find(_VALUE)
                if v is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else (v.text or "")
            cells[at] = value
        if number == header_row:
            columns = {i: HEADER_NAMES.get(name.strip(), name.strip()) for i, name in cells.items()}
        elif number > header_row:
            yield number, {columns[i]: v for i, v in cells.items() if i in columns}


def _decode_batches(sheet_name: str, header_row: int, prefix: str):
    names = S.SHEET_ROWS_SCHEMA.names
    kinds = pa.schema([(n, {"source_row": pa.int64(), "file_modified_at": pa.timestamp("us")}.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in batches:
            for path, modified, content in zip(*batch.columns):
                name = path.as_py().removeprefix(prefix)
                stamp = modified.as_py()
                try:
                    rows = list(decode_workbook(content.as_py(), sheet_name, header_row))
                except UNREADABLE:
                    rows = [(None, {})]
                found += [(name, number, stamp, *map(cells.get, S.SHEET_COLUMNS)) for number, cells in rows]
                while len(found) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found[:BATCH_ROWS]), kinds.types)], schema=kinds)
                    found = found[BATCH_ROWS:]
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found), kinds.types)], schema=kinds)
    return run


def _decoded(files: DataFrame, sheet_name: str, header_row: int, strip_prefix: str | None) -> DataFrame:
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz"), "content").mapInArrow(
        _decode_batches(sheet_name, header_row, strip_prefix or ""), S.SHEET_ROWS_SCHEMA)


def decode_workbooks(spark: SparkSession, folder: str, sheet_name: str = SHEET_NAME,
                     header_row: int = HEADER_ROW, strip_prefix: str | None = None) -> DataFrame:
    """Landed sheet rows of every ``.xlsx`` file under ``folder`` (searched recursively)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return _decoded(files, sheet_name, header_row, strip_prefix)


def follow_workbooks(spark: SparkSession, folder: str, sheet_name: str = SHEET_NAME, header_row: int = HEADER_ROW,
                     strip_prefix: str | None = None, files_per_trigger: int = 1_000) -> DataFrame:
    """The same rows as a stream that follows the folder.

    Spark deals each micro-batch's files out by size, so a large workbook has a task of its own. A file that is written again
    under its name comes again, with its new modification time.
    """
    files = (spark.readStream.format("binaryFile").schema(FILES_SCHEMA).option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_trigger).load(folder))
    return _decoded(files, sheet_name, header_row, strip_prefix)
