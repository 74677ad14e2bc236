"""Workbooks written here (made-up sales rows) decode into the six sales columns."""

import zipfile

from cartwise.plans import catalog
from cartwise.sources.workbooks import scan_workbooks, write_workbooks

CONTENT_TYPES = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
                 'content-types"><Default Extension="xml" ContentType="application/xml"/></Types>')
WORKBOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def write_workbook(path, rows):
    letters = "ABCDEFGH"
    body = "".join(
        f'<row r="{i + 1}">' + "".join(_cell(f"{letters[j]}{i + 1}", v) for j, v in enumerate(row)) + "</row>"
        for i, row in enumerate(rows))
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


HEADER = ["Row ID", "Ship Mode", "Category", "Sub-Category", "Product Name", "Sales", "Quantity", "Profit"]


def test_workbooks_decode_and_prepare(spark, scratch):
    write_workbook(f"{scratch}/a.xlsx", [
        HEADER,
        [1, "Standard Class", "Furniture", "Seats", "Chair", 200.0, 2, 5.0],
        [2, "Second Class", "Furniture", "Seats", "Chair", 80.0, 1, 1.0],
    ])
    write_workbook(f"{scratch}/b.xlsx", [
        HEADER,
        [3, "First Class", "Office", "Paper", "Clip", 0.30, 5, 0.1],
        [4, "Same Day", "Office", "Paper", "Notebook", 10.0, 4, None],
        [5, "Same Day", "Office", "Paper", None, 1.0, None, None],
    ])
    rows = scan_workbooks(spark, scratch).orderBy("seq").collect()
    assert [r.product for r in rows] == ["Chair", "Chair", "Clip", "Notebook", None]
    assert [r.quantity for r in rows] == [2, 1, 5, 4, None]
    assert len({r.seq for r in rows}) == 5
    prepared = {r.product: r for r in catalog.prepare_catalog(scan_workbooks(spark, scratch)).collect()}
    # The chair's price is the mean of the per-row prices (100 and 80), not 280 / 3.
    assert prepared["Chair"].price == 90.0
    assert prepared["Chair"].production_price == 67.5
    # 0.06 * 0.75 = 0.045 rounds half to even: 0.04.
    assert prepared["Clip"].price == 0.06 and prepared["Clip"].production_price == 0.04
    assert prepared["Notebook"].warehouse_quantity == 400
    tariff = [tuple(r) for r in catalog.ship_mode_tariff(scan_workbooks(spark, scratch)).collect()]
    assert tariff == [("Standard Class", 3), ("Second Class", 0), ("First Class", 7), ("Same Day", 15)]


def test_text_survives_a_workbook(spark, scratch):
    # Made-up texts that a spreadsheet or its XML could change.
    texts = [" NA ", "None", "007", "1.50", "a\r\nb\tc", "x<&>\"'", "_x0041_", "\x01\x1f", "Zoe\u0308", "\U0001f600", "", None, "y" * 32767]
    rows = spark.createDataFrame([(k, t, 0.1 + k, 2 ** 53 + k) for k, t in enumerate(texts)], "seq long, product string, sales double, quantity long")
    rows = rows.selectExpr("quantity", "seq", "sales", "product", "'m' ship_mode", "null category", "'s' sub_category")
    assert write_workbooks(rows, scratch, sheet_rows=4) >= 4
    got = scan_workbooks(spark, scratch).orderBy("seq").collect()
    assert [r.product for r in got] == [t or None for t in texts]
    assert [(r.sales, r.quantity, r.category) for r in got] == [(0.1 + k, 2 ** 53 + k, None) for k in range(len(texts))]


def test_catalog_files_written(spark, data_root, scratch):
    from cartwise.sources.csv_files import scan_csv
    from cartwise.sources.tables import read_table
    sales = read_table(spark, f"{data_root}/sf0.01", "sales_rows")
    paths = catalog.write_catalog_files(spark, sales, scratch)
    back = scan_csv(spark, paths["catalog"], catalog.CATALOG_SCHEMA)
    assert back.count() == catalog.prepare_catalog(sales).count()
    types = [tuple(r) for r in spark.read.option("header", "true").csv(paths["ship_types"]).collect()]
    assert sorted(types) == [("Courier", "10"), ("Parcel Machine", "0"), ("Pick-up Point", "0")]
    modes = spark.read.option("header", "true").csv(paths["ship_modes"]).collect()
    assert [r.price for r in modes] == ["3", "0", "7", "15"]
