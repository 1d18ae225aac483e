"""Spreadsheet workbooks (``.xlsx``) read in parallel on the executors.

A workbook is a zip of XML parts.  ``binaryFile`` lists the folder and hands
each file's bytes to one task; :func:`sheet_rows` parses the first sheet
there with the standard library, so no workbook is ever read on the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from carebook.shipping import ship_by_value

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# characters that XML cannot hold are written as _x and four hexadecimal digits and _
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_CHUNK = 10_000


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def sheet_rows(content: bytes, keep_empty: bool = False) -> Iterator[list[str | None]]:
    """Rows of the first sheet as text, read one by one; cells without text are ``None``.

    With ``keep_empty``, a cell that holds a text of no characters stays a text.
    """
    def text_of(node: ET.Element) -> str:
        text = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
        return _ESCAPED.sub(lambda found: chr(int(found[1], 16)), text)

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        with z.open(_first_sheet_part(z)) as sheet:
            parent = None
            for event, node in ET.iterparse(sheet, events=("start", "end")):
                if event == "start" and node.tag == f"{{{_NS['m']}}}sheetData":
                    parent = node
                if event == "start" or node.tag != f"{{{_NS['m']}}}row":
                    continue
                cells: dict[int, str | None] = {}
                for c in node.findall("m:c", _NS):
                    kind = c.get("t")
                    inline, v = c.find("m:is", _NS), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        val = None if inline is None else text_of(inline)
                    else:
                        val = None if v is None else v.text
                        if kind == "s" and val is not None:
                            val = shared[int(val)]
                    cells[_col_index(_REF.match(c.get("r")).group(1))] = val if val or keep_empty else None
                parent.remove(node)  # a full sheet has a million rows
                yield [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def clean_header(text: str | None, aliases: dict[str, str] | None = None) -> str:
    """Header to column name: outer spaces stripped, then snake case of its words."""
    raw = (text or "").strip()
    name = re.sub(r"[^0-9a-z]+", "_", raw.lower().replace("'s", "")).strip("_")
    return (aliases or {}).get(name, name)


def read_workbooks(spark: SparkSession, folder: str, columns: list[str], aliases: dict[str, str] | None = None,
                   glob: str = "*.xlsx", keep_empty: bool = False) -> DataFrame:
    """Every workbook's first sheet (header row, then data rows) as one table.

    ``columns`` are the cleaned names to return, all as strings; headers are
    cleaned with :func:`clean_header` and matched by name, so column order in
    a workbook does not matter.  ``keep_empty`` is that of :func:`sheet_rows`.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]])
    wanted = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), keep_empty)
                pos = {clean_header(h, aliases): i for i, h in enumerate(next(rows, []))}
                while part := list(islice(rows, _CHUNK)):
                    out = {c: [r[pos[c]] if c in pos and pos[c] < len(r) else None for r in part] for c in wanted}
                    yield pd.DataFrame(out | {"source_file": path}, columns=[*wanted, "source_file"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(parse, schema)


ship_by_value(__name__)
