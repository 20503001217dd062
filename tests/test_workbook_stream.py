"""A folder of workbooks, read at once and followed as a stream; unreadable files are reported and stop nothing."""

import datetime as dt
import io
import os
import zipfile

import pyarrow as pa

from waitlens.sources.workbooks import BATCH_ROWS, HEADER_NAMES, SHEET_NAME, _decode_batches, decode_workbooks, follow_workbooks
from waitlens.streaming.stream_load import finish_stream_load, load_stream

from .small import small_warehouse

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(*rows, sheet=SHEET_NAME, kind="inlineStr"):
    """A made-up workbook: two empty rows, the header, then ``rows``. Its cells have no references."""
    text = "".join("<row>" + "".join(f'<c t="{kind}"><is><t>{v}</t></is><v>{v}</v></c>' for v in row) + "</row>"
                   for row in [[], [], list(HEADER_NAMES), *rows])
    parts = {"xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="{sheet}" r:id="a"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                           '<Relationship Id="a" Target="worksheets/one.xml"/></Relationships>',
             "xl/worksheets/one.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{text}</sheetData></worksheet>'}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        for name, part in parts.items():
            file.writestr(name, part)
    return out.getvalue()


def land(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(f"{folder}/{name}.xlsx", "wb") as file:
            file.write(content)


def test_stream_follows_a_folder(spark, scratch_dir):
    folder, root = f"{scratch_dir}/books", f"{scratch_dir}/warehouse"
    row = lambda value, year="2023": ("Ontario", "Provincial", "N/A", "CT Scan", "50th Percentile", year, "Days", value)
    good = workbook(row("5"), row("6", "2022"))
    damaged = bytearray(good)
    start = good.index(b"xl/worksheets/one.xml") + len("xl/worksheets/one.xml")
    damaged[start:start + 40] = b"\xff" * 40  # made-up damage inside the compressed sheet
    wh = small_warehouse(spark, [])
    steps = [{"a": good, "damaged": bytes(damaged), "other_sheet": workbook(row("5"), sheet="Notes")},
             {"b": workbook(row("7")), "no_workbook": b"plain text", "bad_string": workbook(row("5"), kind="s")}]
    for files in steps:
        land(folder, **files)
        rows = follow_workbooks(spark, folder, strip_prefix=f"file:{folder}/")
        assert rows.isStreaming
        load_stream(rows, wh, root, f"{scratch_dir}/log").awaitTermination()
    got = {r.source_file: r for r in finish_stream_load(spark, wh, root).collect()}
    assert set(got) == {f"{name}.xlsx" for files in steps for name in files}
    decoded = decode_workbooks(spark, folder, strip_prefix=f"file:{folder}/").where("source_row is not null")
    assert sorted((r.source_file, r.source_row, r.indicator_result) for r in decoded.collect()) == [
        ("a.xlsx", 4, "5"), ("a.xlsx", 5, "6"), ("b.xlsx", 4, "7")]
    assert {name: r.records_inserted for name, r in got.items() if r.records_processed} == {"a.xlsx": 2, "b.xlsx": 1}


def test_small_workbooks_share_a_batch():
    book = workbook(*[("Ontario", "Provincial", "N/A", "CT Scan", "50th Percentile", "2023", "Days", str(n)) for n in range(3_000)])
    files = pa.record_batch([[f"in/{n}.xlsx" for n in range(4)], [dt.datetime(2024, 1, 1)] * 4, [book] * 4], names=["path", "modified", "content"])
    batches = list(_decode_batches(SHEET_NAME, 3, "in/")(iter([files])))
    assert [len(batch) for batch in batches] == [BATCH_ROWS, 2_000]
    rows = pa.Table.from_batches(batches).to_pylist()
    assert [(r["source_file"], r["source_row"], r["indicator_result"]) for r in rows] == [
        (f"{file}.xlsx", n + 4, str(n)) for file in range(4) for n in range(3_000)]
