"""Sales rows read from, and written to, a folder of .xlsx workbooks, on the executors.

A workbook is a zip archive of XML parts. The first sheet is parsed piece by
piece: each row is let go once its wanted cells are taken, so memory does not
follow the length of the sheet. Workbooks are spread over tasks. ``seq`` numbers
rows in file-path order and then row order, so it is unique and repeatable.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The pandas functions here run on executors; shipping them by value means
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Workbook headers of the six sales columns, and the column each becomes.
SALES_HEADERS = {
    "Ship Mode": "ship_mode",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product",
    "Sales": "sales",
    "Quantity": "quantity",
}

_SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
# Characters that XML cannot hold are written as _xHHHH_, and so is the underscore of text that looks like that.
_UNWRITABLE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ROWS_AT_ONCE = 10_000
SHEET_ROWS = 1_000_000

# Row offset per file: a workbook holds at most this many rows (the sheet limit is 2^20).
ROWS_PER_FILE = 1 << 21

CELLS_SCHEMA = StructType([
    StructField("path", StringType(), True), StructField("row_number", LongType(), True),
    *[StructField(col, StringType(), True) for col in SALES_HEADERS.values()]])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _plain(text: str) -> str | None:
    """Cell text as it was before it was written; empty text is null."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) or None


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _plain("".join(t.text or "" for t in cell.iter(f"{_SHEET}t")))
    value = cell.find(f"{_SHEET}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return _plain(shared[int(value.text)])
    return value.text


def first_sheet_rows(content: bytes, headers: dict[str, str]) -> Iterator[dict[str, str | None]]:
    """The rows below the header row of a workbook's first sheet, as texts of the columns headed ``headers``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared, positions = _shared_strings(archive), None
        with archive.open(_first_sheet_path(archive)) as sheet:
            data = None
            for event, element in ElementTree.iterparse(sheet, ("start", "end")):
                if event == "start":
                    data = element if element.tag == f"{_SHEET}sheetData" else data
                elif element.tag == f"{_SHEET}row":
                    cells = {_column_index(c.get("r")): c for c in element.iterfind(f"{_SHEET}c")}
                    if positions is None:
                        found = {(_cell_text(c, shared) or "").strip(): k for k, c in cells.items()}
                        missing = [h for h in headers if h not in found]
                        if missing:
                            raise ValueError(f"missing columns {missing}")
                        positions = {name: found[header] for header, name in headers.items()}
                    else:
                        yield {name: _cell_text(cells[k], shared) if k in cells else None for name, k in positions.items()}
                    data.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for number, row in enumerate(first_sheet_rows(bytes(content), SALES_HEADERS), start=1):
                rows.append({"path": path, "row_number": number, **row})
                if len(rows) == _ROWS_AT_ONCE:
                    yield pd.DataFrame(rows)
                    rows = []
            if rows:
                yield pd.DataFrame(rows)


def _column_name(k: int) -> str:
    return chr(65 + k) if k < 26 else _column_name(k // 26 - 1) + chr(65 + k % 26)


def _cell(ref: str, value) -> str:
    if value is None or value != value or value in (float("inf"), float("-inf")):
        return ""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = escape(_UNWRITABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


_PARTS = {
    "[Content_Types].xml": """<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_NS['p']}"><Relationship Id="rId1" Type="{_NS['r']}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_NS['m']}" xmlns:r="{_NS['r']}"><sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_NS['p']}"><Relationship Id="rId1" Type="{_NS['r']}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>""",
}


def write_workbooks(rows: DataFrame, path: str, order_by: str = "seq", sheet_rows: int = SHEET_ROWS) -> int:
    """Write ``rows`` as workbooks under ``path``, in the order of ``order_by`` by file name and then row; returns how many.

    Every column gets a header: the workbook's own for sales columns, otherwise
    its name. Each task writes its range of rows, in files of at most
    ``sheet_rows``. Nulls and numbers that are not finite leave their cell out.
    """
    headers = {name: header for header, name in SALES_HEADERS.items()}
    names = rows.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
        store.create_dir(folder, recursive=True)
        files, archive, sheet, out, at = [], None, None, None, 0

        def finish():
            sheet.write(b"</sheetData></worksheet>")
            sheet.close()
            archive.close()
            out.close()

        for batch in batches:
            for row in batch.to_pylist():
                if at % sheet_rows == 0:
                    if sheet:
                        finish()
                    files.append(f"part-{TaskContext.get().partitionId():05d}-{len(files):05d}.xlsx")
                    out = store.open_output_stream(f"{folder}/{files[-1]}")
                    archive = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
                    for name, text in _PARTS.items():
                        archive.writestr(name, text)
                    sheet = archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
                    sheet.write(f'<worksheet xmlns="{_NS["m"]}"><sheetData>'.encode())
                    _write_row(sheet, 1, [headers.get(name, name) for name in names])
                _write_row(sheet, at % sheet_rows + 2, [row[name] for name in names])
                at += 1
        if sheet:
            finish()
        yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.string())})

    # Only range partitioning and a sort in between: file names follow the order of the rows.
    return rows.repartitionByRange(order_by).sortWithinPartitions(order_by).mapInArrow(write, "file STRING").count()


def _write_row(sheet, number: int, values: list) -> None:
    cells = "".join(_cell(f"{_column_name(k)}{number}", v) for k, v in enumerate(values))
    sheet.write(f'<row r="{number}">{cells}</row>'.encode())


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sales rows (seq and the six sales columns) of every workbook under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    cells = files.select("path", "content").mapInPandas(_decode, CELLS_SCHEMA)
    order = files.select("path").withColumn("_file", F.row_number().over(Window.orderBy("path")) - 1)
    typed = cells.join(order, "path").select(
        (F.col("_file") * F.lit(ROWS_PER_FILE) + F.col("row_number")).cast("long").alias("seq"),
        "ship_mode", "category", "sub_category", "product",
        F.col("sales").try_cast("double").alias("sales"),
        F.coalesce(F.col("quantity").try_cast("long"), F.col("quantity").try_cast("double").try_cast("long")).alias("quantity"))
    return typed
