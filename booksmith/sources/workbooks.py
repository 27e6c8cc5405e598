"""The master ledger read from ``.xlsx`` workbooks, decoded on the executors.

Workbooks are listed with Spark's ``binaryFile`` source, one row per file,
and decoded by ``mapInPandas`` with the standard library (a workbook is a
zip of XML parts), so files are decoded in parallel, one per task slot.  The
named sheet's header row gives the column names; cells are returned as text
and typed by the same cleaning as every other ledger source.

Handled: sheet lookup by name, shared and inline strings, skipped cells,
booleans, cached formula values, and serial dates in the date column (day 0
is 1899-12-30).  Integral numbers are written without a fraction, so an id
of ``7.0`` reads as ``7``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booksmith.schemas import LEDGER_FIELDS, LEDGER_HEADERS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    for s in book.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _number(text: str) -> str:
    try:
        value = float(text)
    except ValueError:
        return text
    return str(int(value)) if value.is_integer() and abs(value) < 2 ** 63 else text


def decode_sheet(content: bytes, sheet: str, date_headers: tuple[str, ...] = ()) -> list[dict[str, str | None]]:
    """Rows of one sheet as dictionaries keyed by the header row's text."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    path = _sheet_path(zf, sheet)
    if path is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    grid: list[dict[int, str | None]] = []
    for row in ET.fromstring(zf.read(path)).iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "true" if v.text.strip() == "1" else "false"
            elif kind == "e":
                value = None
            elif kind in ("str", "inlineStr"):
                value = v.text
            else:
                value = _number(v.text)
            cells[col] = value
        grid.append(cells)
    if not grid:
        return []
    header = grid[0]
    names = {i: (h or "").strip() for i, h in header.items()}
    out = []
    for cells in grid[1:]:
        record: dict[str, str | None] = {}
        for i, name in names.items():
            value = cells.get(i)
            if name in date_headers and value is not None:
                try:
                    value = (_EPOCH + dt.timedelta(days=float(value))).isoformat()
                except ValueError:
                    pass
            record[name] = value
        if any(v not in (None, "") for v in record.values()):
            out.append(record)
    return out


def read_workbooks(spark: SparkSession, path: str, sheet: str, headers: list[str],
                   date_headers: tuple[str, ...] = (), glob: str = "*.xlsx") -> DataFrame:
    """One text column per header (plus the workbook path) over every workbook under ``path``."""
    schema = T.StructType([T.StructField("workbook", T.StringType())]
                          + [T.StructField(h, T.StringType()) for h in headers])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = decode_sheet(bytes(content), sheet, date_headers)
                missing = [h for h in headers if rows and h not in rows[0]]
                if missing:
                    raise ValueError(f"{file_path} lacks column(s): {', '.join(missing)}")
                yield pd.DataFrame([[file_path] + [r.get(h) for h in headers] for r in rows],
                                   columns=schema.fieldNames(), dtype=object)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(decode, schema)


def scan_ledger_workbooks(spark: SparkSession, path: str, sheet: str = "Master Ledger") -> DataFrame:
    """The ledger sheet of every workbook under ``path``, cleaned as the refresh expects."""
    from booksmith.sources.tables import clean_ledger

    names = [n for n, _ in LEDGER_FIELDS]
    headers = [LEDGER_HEADERS[n] for n in names]
    raw = read_workbooks(spark, path, sheet, headers, date_headers=(LEDGER_HEADERS["txn_date"],))
    typed = raw.select(*[F.col(LEDGER_HEADERS[n]).alias(n) for n in names])
    typed = typed.withColumn("id", F.col("id").try_cast("decimal(20,0)").cast("long"))
    return clean_ledger(typed.withColumn("credit_limit", F.lit(None).cast("double")))
