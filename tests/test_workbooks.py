"""Workbook decoding on small made-up .xlsx files, and the CSV round trip."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources.files import read_csv, write_csv
from ledgerlens.sources.tables import INVOICE_LINES_SCHEMA

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]


def _xlsx(rows):
    """rows: list of lists of cells; a cell is None (missing), ("s", text) shared string,
    ("i", text) inline string or a number."""
    shared = []
    sheet = []
    for r, cells in enumerate(rows, start=1):
        out = []
        for c, cell in enumerate(cells):
            ref = f"{chr(65 + c)}{r}"
            if cell is None:
                continue
            if isinstance(cell, tuple) and cell[0] == "s":
                shared.append(cell[1])
                out.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(cell, tuple):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{cell[1]}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{cell}</v></c>')
        sheet.append(f'<row r="{r}">{"".join(out)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.'
                   'org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                   'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f"<worksheet {NS}><sheetData>{''.join(sheet)}</sheetData></worksheet>")
    return buf.getvalue()


def test_csv_round_trip_keeps_values_exactly(spark, scratch):
    # Made-up rows with edge spaces, quotes, commas, non-ASCII text and nulls.
    rows = [("1", "A", ' QUOTE "X", Y ', 1.0, "2011-01-01 10:00:00", 0.1, 17850.0, " uk "),
            ("2", "B", "CAFÉ MUG", None, "", None, None, None),
            ("3", "C", "LINE\nBREAK", -2.5, "01/12/2010 08:00", 1e-7, 1.0, "United Kingdom")]
    df = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", INVOICE_LINES_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = spark.read.text(f"{scratch}/csv").agg(F.concat_ws("\n", F.collect_list("value")))
    assert "NA" in text.first()[0]
