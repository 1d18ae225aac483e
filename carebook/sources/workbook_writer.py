"""Spreadsheet workbooks written in parallel on the executors, one or more for each value of a column."""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.shipping import ship_by_value

#: Lines that a sheet can hold, its header included.
SHEET_LINES = 1_048_576

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml"
#: The parts around a workbook's only sheet.
_PARTS = {
    "[Content_Types].xml":
        f'{_XML}<Types xmlns="{_PACKAGE}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_KIND}.worksheet+xml"/></Types>',
    "_rels/.rels":
        f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml":
        f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels":
        f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
# what XML cannot hold or would change, and texts that look like its replacement
_SPECIAL = re.compile("_(?=x[0-9A-Fa-f]{4}_)|[\x00-\x08\x0b-\x1f￾￿]")


def _letters(column: int) -> str:
    name = ""
    while column >= 0:
        column, rest = divmod(column, 26)
        name, column = chr(65 + rest) + name, column - 1
    return name


def _cell(value: object, at: str) -> str:
    """A number cell or a text cell; a null has none."""
    if value is None:
        return ""
    if isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value):
        return f'<c r="{at}"><v>{value!r}</v></c>'
    text = escape(_SPECIAL.sub(lambda found: f"_x{ord(found[0]):04X}_", str(value)))
    return f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class _Workbook:
    """One workbook, compressed in memory line by line."""

    def __init__(self, header: list[str]):
        self.content, self.lines = io.BytesIO(), 0
        self.package = zipfile.ZipFile(self.content, "w", zipfile.ZIP_DEFLATED)
        for name, text in _PARTS.items():
            self.package.writestr(name, text)
        self.sheet = self.package.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
        self.add(header)

    def add(self, row: list) -> None:
        self.lines += 1
        cells = "".join(_cell(value, f"{_letters(i)}{self.lines}") for i, value in enumerate(row))
        self.sheet.write(f'<row r="{self.lines}">{cells}</row>'.encode())

    def save(self, folder: str, name: str) -> None:
        """Write the file under another name first, so that a lost task leaves no half workbook."""
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.package.close()
        # Spark also writes local addresses with a single slash
        system, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        system.create_dir(root, recursive=True)
        draft = f"{root}/{uuid.uuid4().hex}.tmp"
        with system.open_output_stream(draft) as out:
            out.write(self.content.getbuffer())
        system.move(draft, f"{root}/{name}")


def workbook_name(key: str | None, part: int, number: int) -> str:
    """A readable start and a digest of the exact key, as file names may ignore case; then part and number."""
    digest = hashlib.md5(repr(key).encode()).hexdigest()
    # readers skip files whose names start with an underscore
    return f"{re.sub('[^0-9A-Za-z]+', '-', key or 'none')[:40]}_{digest}_{part}_{number}.xlsx"


def _written(batches: Iterator[pa.RecordBatch], folder: str, header: list[str], lines: int) -> Iterator[pa.RecordBatch]:
    """Writes sorted rows; the first two columns are the key and the part of it."""
    book, current, number = None, None, 0
    for batch in batches:
        done = []
        for key, part, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if book and ((key, part) != current or book.lines == lines):
                number = number + 1 if (key, part) == current else 0
                book.save(folder, name)
                done.append((name, book.lines - 1))
                book = None
            if book is None:
                current = key, part
                book, name = _Workbook(header), workbook_name(key, part, number)
            book.add(row)
        yield pa.RecordBatch.from_pylist([{"file": f, "rows": n} for f, n in done], pa.schema([("file", pa.string()), ("rows", pa.int64())]))
    if book:
        book.save(folder, name)
        yield pa.RecordBatch.from_pylist([{"file": name, "rows": book.lines - 1}])


def write_workbooks(rows: DataFrame, folder: str, by: str, headers: Mapping[str, str], lines: int = SHEET_LINES) -> DataFrame:
    """Write workbooks of the columns of ``headers`` to ``folder/workbooks``, separate ones for each value of ``by``.

    The first line holds the headers.  Numbers become number cells, nulls empty cells and everything else
    text.  When a sheet has ``lines`` lines, a further workbook goes on.  Values of ``by`` with more rows
    than a sheet are written by several tasks.  Returns the names of the workbooks and their numbers of rows.
    """
    key = F.col(by).cast("string")
    # at most one value for each full sheet, so this table is small beside the rows
    large = rows.groupBy(key.alias("_large")).agg(F.count("*").alias("_n")).where(F.col("_n") >= lines)
    parts = F.coalesce(F.ceil(F.col("_n") / (lines - 1)), F.lit(1))
    dealt = rows.join(large, key.eqNullSafe(F.col("_large")), "left").select(
        key.alias("_key"), F.pmod(F.xxhash64(*headers), parts).alias("_part"), *headers)
    sorted_rows = dealt.repartition("_key", "_part").sortWithinPartitions("_key", "_part", *headers)
    names = list(headers.values())
    sorted_rows.mapInArrow(lambda batches: _written(batches, f"{folder}/workbooks", names, lines), "file string, rows long"
                           ).write.parquet(f"{folder}/files")
    return rows.sparkSession.read.parquet(f"{folder}/files")


ship_by_value(__name__)
