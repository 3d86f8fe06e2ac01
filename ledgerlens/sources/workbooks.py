"""BI export workbooks (xlsx) to the long cell table, in parallel over a folder.

Each file is one ``binaryFile`` row; a ``mapInPandas`` task decodes the first
sheet of the workbooks in its partition with the standard ``zipfile`` and
``xml.etree`` modules and emits one row per (data row, measure column), blank
cells included as NULL values. A workbook that cannot be read becomes a row
that says so, and the others are read. Sheet layout: a header row, then one row per
week with the year in the first column, the week in the second and measures
after them. A workbook is decoded whole inside one task, so the work spreads
across files, not within one.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

CELL_SCHEMA = StructType(
    [
        StructField("export_id", StringType(), False),
        StructField("row_idx", IntegerType(), False),
        StructField("anio", IntegerType(), True),
        StructField("semana", IntegerType(), True),
        StructField("column_name", StringType(), False),
        StructField("value", DoubleType(), True),
    ]
)

# One more row per workbook has no column: it tells that the workbook was there, and what made it unreadable.
DECODED_SCHEMA = StructType([StructField(f.name, f.dataType, True) for f in CELL_SCHEMA.fields] + [StructField("problem", StringType(), True)])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _cell_value(c: ET.Element, strings: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None or kind == "e":  # an error such as #DIV/0! counts as blank
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "str":
        return v.text
    return float(v.text)


def decode_first_sheet(data: bytes) -> list[list]:
    """Rows of the first sheet as lists (sheet order), missing cells as None."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for r in sheet.iter(f"{{{NS['m']}}}row"):
        cells = {}
        for c in r.findall("m:c", NS):
            cells[_col_index(c.get("r"))] = _cell_value(c, strings)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _to_int(v):
    if v is None:
        return None
    try:
        return int(float(v))
    except (TypeError, ValueError):
        return None


def _to_float(v):
    if v is None or v == "":
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _cells(path: str, content: bytes) -> list[tuple]:
    header, *rows = decode_first_sheet(content) or [[]]
    names = [(i, str(h)) for i, h in enumerate(header) if i >= 2 and h is not None]
    return [(path, idx, _to_int(row[0]) if row else None, _to_int(row[1]) if len(row) > 1 else None, name,
             _to_float(row[i]) if i < len(row) else None, None) for idx, row in enumerate(rows) for i, name in names]


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells, problem = [], None
            try:
                cells = _cells(path, bytes(content))
            except Exception as error:  # whatever a damaged file raises, the other workbooks go on
                problem = f"{type(error).__name__}: {error}"
            cells.append((path, None, None, None, None, None, problem))
            yield pd.DataFrame(cells, columns=DECODED_SCHEMA.fieldNames()).astype(
                {"row_idx": "Int32", "anio": "Int32", "semana": "Int32", "value": "float64"})


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """(path, content) of every workbook under ``folder`` (recursive)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder).select(
        "path", "content")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of the first sheet of each workbook in (path, content), and a row without a column for each workbook.

    That row's ``problem`` is NULL unless the workbook could not be read.
    """
    return files.mapInPandas(_decode_partition, DECODED_SCHEMA)


def cells_of(decoded: DataFrame) -> DataFrame:
    return decoded.where("column_name IS NOT NULL").drop("problem")


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Long cell table of the first sheet of every readable workbook; ``export_id`` is its path as listed by Spark."""
    return cells_of(decode_workbooks(workbook_files(spark, folder, glob)))
