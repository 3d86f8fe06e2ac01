"""Workbook decoding on small hand-built xlsx files: shared strings, inline strings, blank cells."""

import os
import tempfile
import zipfile

from ledgerlens.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, sheet_rows_xml, shared=None):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{DOC_RELS}"><sheets>'
                   '<sheet name="Datos" sheetId="1" r:id="rId7"/><sheet name="Otra" sheetId="2" r:id="rId8"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{RELS}">'
                   '<Relationship Id="rId8" Type="x" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId7" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')


def test_first_sheet_decoded_with_blanks(spark):
    d = tempfile.mkdtemp(prefix="wb-", dir="/tmp")
    # Made-up export: two weeks, one blank cell, headers from shared and inline strings.
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="s"><v>2</v></c><c r="D1" t="inlineStr"><is><t>SUMA Margen -1</t></is></c></row>'
        '<row r="2"><c r="A2"><v>2025</v></c><c r="B2"><v>25</v></c><c r="C2"><v>1.5</v></c></row>'
        '<row r="3"><c r="A3"><v>2025</v></c><c r="B3"><v>26</v></c><c r="C3"><v>0</v></c><c r="D3"><v>7</v></c></row>'
    )
    _workbook(os.path.join(d, "a.xlsx"), rows, ["Año", "Semana", "SUMA Venta Ult. 3"])
    _workbook(os.path.join(d, "ignored.xls"), rows, ["Año", "Semana", "SUMA Venta Ult. 3"])
    got = sorted((r["row_idx"], r["anio"], r["semana"], r["column_name"], r["value"])
                 for r in read_workbooks(spark, d).collect())
    assert got == [
        (0, 2025, 25, "SUMA Margen -1", None),
        (0, 2025, 25, "SUMA Venta Ult. 3", 1.5),
        (1, 2025, 26, "SUMA Margen -1", 7.0),
        (1, 2025, 26, "SUMA Venta Ult. 3", 0.0),
    ]


def test_error_cells_are_blank(spark):
    d = tempfile.mkdtemp(prefix="wb-", dir="/tmp")
    # Made-up export with a failed formula.
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>2025</v></c><c r="B2"><v>25</v></c><c r="C2" t="e"><v>#DIV/0!</v></c></row>')
    _workbook(os.path.join(d, "a.xlsx"), rows, ["Año", "Semana", "SUMA Venta"])
    assert [(r.semana, r.value) for r in read_workbooks(spark, d).collect()] == [(25, None)]
