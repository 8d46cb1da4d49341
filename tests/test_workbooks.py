"""The XLSX reader on a workbook written by the test (made-up rows)."""

import datetime as dt
import zipfile

from pyspark.sql import types as T

from fleet_spark.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(path):
    # made-up workbook: shared strings, an inline string, a sparse row and a date serial
    shared = ["CARID", "Brand", "InvoiceDate", "GrandTotal", "Norvik", "Ibéralta, \"GT\""]
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s.replace('&', '&amp;')}</t></si>" for s in shared) + "</sst>"
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>338</t></is></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>44197.5</v></c><c r="D2"><v>135.64</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>12</t></is></c><c r="B3" t="s"><v>5</v></c><c r="D3"><v>-20</v></c></row>'
        "</sheetData></worksheet>"
    )
    workbook = f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_first_sheet_by_header(spark, workdir):
    write_book(f"{workdir}/invoices_2021-01.xlsx")
    schema = T.StructType([
        T.StructField("CARID", T.StringType()), T.StructField("Brand", T.StringType()), T.StructField("Model", T.StringType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()), T.StructField("GrandTotal", T.DoubleType()),
    ])
    rows = sorted(read_workbooks(spark, workdir, schema).collect(), key=lambda r: r["row_number"])
    assert [r["CARID"] for r in rows] == ["338", "12"]
    assert rows[0]["InvoiceDate"] == dt.datetime(2021, 1, 1, 12, 0) and rows[1]["InvoiceDate"] is None
    assert rows[1]["Brand"] == 'Ibéralta, "GT"' and rows[0]["Model"] is None
    assert [r["GrandTotal"] for r in rows] == [135.64, -20.0] and rows[0]["row_number"] == 1
