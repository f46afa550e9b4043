"""Workbook decoding, fetching, directory scans and per-file reports on files
and rows the tests build themselves."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from starledger.sources.fetch import UriFetcher, fetch_report, fetch_sources
from starledger.sources.status import check_headers, file_report, guard_runs

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(sheets: list[tuple[str, str]], shared: list[str] = (), date1904: bool = False) -> bytes:
    """A workbook from raw sheet XML bodies (``<sheetData>`` content)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="worksheet"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
            "</Relationships>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="d/m/yyyy h:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="4"/></cellXfs>'
            "</styleSheet>",
        )
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
        for i, (_, body) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


TYPED_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Note</t></is></c>'
    '<c r="D1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45296</v></c><c r="B2"><v>120</v></c><c r="C2" t="str"><f>A1&amp;B1</f>'
    '<v>x y</v></c><c r="D2" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="A4" s="2"><v>45296.375</v></c><c r="B4" s="3"><v>12.5</v></c><c r="C4" t="e"><v>#DIV/0!</v>'
    '</c></row>'
    '<row r="5"/>'
)


def test_fetch_file_uris(spark):
    folder = tempfile.mkdtemp(prefix="fetch-", dir="/tmp")
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(b"12345")
    manifest = spark.createDataFrame(
        [(1, f"file://{folder}/a.xlsx"), (2, f"file://{folder}/missing.xlsx"), (3, f"file://{folder}/a.xlsx")],
        "src_id long, uri string",
    )
    report = {r["src_id"]: tuple(r)[1:] for r in fetch_report(fetch_sources(manifest, UriFetcher())).collect()}
    assert report == {1: (True, 5, None), 2: (False, None, "status 404"), 3: (True, 5, None)}


def test_reports_on_built_rows(build_tables):
    files = [
        {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"},
        {"src_id": 2, "run_id": 1, "Branch_ID": 2, "kind": "expense", "http_status": 404, "sheets": None},
        {"src_id": 3, "run_id": 2, "Branch_ID": 1, "kind": "inventory"},
        {"src_id": 4, "run_id": 3, "Branch_ID": 1, "kind": "inventory", "http_status": 500, "sheets": None},
        {"src_id": 5, "run_id": 2, "Branch_ID": 2, "kind": "inventory", "sheets": None},
    ]
    exp_manifest, exp_rows = build_tables(files, {1: [["TransactionDate", "type", "Payment ", "type"], ["x", "y", "z", "w"]]})
    _, inv_rows = build_tables(files, {3: [["Description", "cost", "QtyOutStock"], ["a", "1", "2"], [None, None, None]]})
    report = {r["src_id"]: (r["status"], r["data_rows"]) for r in file_report(exp_manifest, exp_rows, inv_rows).collect()}
    assert report == {1: ("ok", 1), 2: ("not_found", 0), 3: ("missing_columns", 0), 4: ("fetch_failed", 0),
                      5: ("not_workbook", 0)}
    guard = {r["run_id"]: (r["files"], r["files_read"], r["proceeds"]) for r in guard_runs(exp_manifest, exp_rows, inv_rows).collect()}
    assert guard == {1: (2, 1, True), 2: (2, 0, False), 3: (1, 0, False)}
    headers = {r["src_id"]: (r["missing"], r["near_miss"], r["case_clash"]) for r in check_headers(exp_manifest, exp_rows, inv_rows).collect()}
    assert headers == {
        1: (["Type", "Payment"], ["type", "Payment ", "type"], True),
        3: (["Cost"], ["cost"], False),
    }
