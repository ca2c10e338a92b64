"""Workbook cells of every kind, made up for the test."""

import io
import zipfile

from conftest import folder
from dwellwatch import jobs
from dwellwatch.sources.workbooks import decode_workbooks, sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINK}"><sheets><sheet name="b" r:id="x2"/>'
                           '<sheet name="a" r:id="x1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="x1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="x2" Target="/xl/worksheets/sheet9.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="[Red]0.0&quot;days&quot;"/>'
                         '<numFmt numFmtId="171" formatCode="dd/mm/yy"/></numFmts><cellXfs><xf numFmtId="0"/>'
                         '<xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst {MAIN}><si><t> plain </t></si><si><r><t>two </t></r><r><rPr><b/></rPr>'
                                '<t>parts</t></r><rPh><t>aid</t></rPh></si></sst>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        "xl/worksheets/sheet9.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


ROWS = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c t="inlineStr"><is><t>in</t></is></c><c><v>12.0</v></c><c s="1"><v>0.1</v></c>'
        '<c s="2"><v>46113</v></c><c s="3"><v>46113.9999999</v></c><c t="e"><v>#N/A</v></c><c r="AA3"><v>1E-7</v></c></row>')


def test_cells_become_text():
    header, row = sheet_rows(workbook(ROWS))
    assert header == (0, [" plain ", None, "two parts"])
    assert row == (2, ["in", "12", "0.1", "2026-04-01 00:00:00", "2026-04-02 00:00:00", None, *[None] * 20, "0.0000001"])


def test_damaged_files_are_reported_and_give_no_rows(spark):
    good, late = workbook(ROWS), workbook(ROWS + "<row><c><v>no number</v></c></row>")
    rows = [(1, good), (2, late), (3, good[:-50]), (4, b""), (5, workbook(""))]
    files = spark.createDataFrame(rows, "file_id long, content binary").selectExpr(
        "*", "'f.xlsx' AS file_name", "timestamp_ntz'2026-04-04 10:00:00' AS received_at", "'' AS typed_period")
    decoded, problems = decode_workbooks(files)
    assert {r["file_id"] for r in decoded.collect()} == {1}
    assert {r["file_id"] for r in problems.collect()} == {2, 3, 4, 5}


def test_import_keeps_the_reports(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.import_workbooks(spark, folder("sf0.001"), out)
    assert rows.count() == rows.select("file_id", "row_num").distinct().count() > 0
    refused = spark.read.parquet(f"{out}/unreadable", ).select("file_id").union(
        spark.read.parquet(f"{out}/header_problems").where("rejected").select("file_id"))
    assert refused.count() > 0 and rows.join(refused, "file_id").isEmpty()
