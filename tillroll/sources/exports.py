"""Export files received as binary payloads: CSV and workbook (xlsx).

Each payload is a whole file, so files are the unit of parallelism: the
parsers run inside ``mapInArrow`` with one file per input row and emit one
output row per record, while Spark spreads the files over the cluster.  The
per-record work is the standard library's C CSV reader and a streaming XML
walk of the first worksheet; everything after record extraction (field
count checks, typing, de-duplication, joins) is ordinary Spark SQL.

A file re-sent under a new ``file_id`` (same name and same payload) is the
same file and is identified by its smallest ``file_id``.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import PRICE_PATTERN, QUANTITY_PATTERN, parse_price, parse_quantity, parse_timestamp
from tillroll.session import ship_by_value
from tillroll.sources.staging import STAGING_COLUMNS

ship_by_value(__name__)

FIELD_COUNT = len(STAGING_COLUMNS)
FIELD_COLUMNS = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
RECORD_SCHEMA = f"file_id long, record_no int, field_count int, {FIELD_COLUMNS}"
WORKBOOK_SCHEMA = f"file_id long, record_no int, workbook_ok boolean, {FIELD_COLUMNS}"

# Quarantine reasons, in the order the checks apply.
REASON_FIELD_COUNT = "field_count"
REASON_QUANTITY = "quantity"
REASON_PRICE = "unit_price"
REASON_DATE = "invoice_date"
REASON_WORKBOOK = "workbook_columns"


def with_digest(files: DataFrame) -> DataFrame:
    return files.withColumn("digest", F.sha2(F.col("payload"), 256))


def distinct_export_files(files: DataFrame) -> DataFrame:
    """One row per distinct file (equal name and payload), under the
    smallest file_id.

    Only (id, name, digest) is aggregated.  The payload rows then meet just
    the ids of the later copies in an anti join: re-sent files are few, so
    adaptive execution broadcasts that small id table after measuring it
    and the payloads are not shuffled; if it is large, the join falls back
    to a shuffle."""
    digested = with_digest(files)
    ids = digested.select("file_id", "file_name", "digest")
    first = ids.groupBy("file_name", "digest").agg(F.min("file_id").alias("_first"))
    later_copies = ids.join(first, ["file_name", "digest"]).where(F.col("file_id") != F.col("_first"))
    return digested.join(later_copies.select("file_id"), "file_id", "left_anti")


# Parsed rows handed to Spark at a time.
CHUNK_ROWS = 20_000

# ---- CSV -------------------------------------------------------------------

def _csv_records(file_id: int, payload: bytes) -> Iterator[tuple]:
    text = bytes(payload).decode("utf-8")
    # Only CRLF and LF end a record; a lone carriage return is part of its field.
    lone = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    text = re.sub("\r(?!\n)", lone, text)
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False)
    for record_no, fields in enumerate(reader, 1):
        if not fields:
            fields = [""]
        values = [v.replace(lone, "\r") if v != "" else None for v in fields[:FIELD_COUNT]]
        values += [None] * (FIELD_COUNT - len(values))
        yield (file_id, record_no, len(fields), *values)


def _chunks(batches: Iterator[pa.RecordBatch], parse, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The parsed rows of each file, a bounded number at a time.  Only the payload
    being parsed is copied out of its batch."""
    for batch in batches:
        for file_id, payload in zip(batch.column("file_id"), batch.column("payload")):
            rows = iter(parse(file_id.as_py(), payload.as_py()) if payload.is_valid and len(payload.as_buffer()) else ())
            while chunk := list(islice(rows, CHUNK_ROWS)):
                columns = [pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _record_schema(judged: str, judged_type: pa.DataType) -> pa.Schema:
    texts = [(name, pa.string()) for name in STAGING_COLUMNS]
    return pa.schema([("file_id", pa.int64()), ("record_no", pa.int32()), (judged, judged_type), *texts])


def _parse_csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _chunks(batches, _csv_records, _record_schema("field_count", pa.int32()))


def _spread(files: DataFrame) -> DataFrame:
    """The files, dealt out for parsing.  Thousands of them may be stored in one
    row group, which a single task reads, and parsing takes far longer than moving."""
    return files.repartition("file_id")


def csv_records(files: DataFrame) -> DataFrame:
    """Every record of the CSV files, with its 1-based position and field
    count.  Quoted fields may hold commas, doubled quotes and line breaks;
    both CRLF and LF end a record; an empty field is NULL."""
    csv_files = files.where(F.col("file_format") == "csv").select("file_id", "payload")
    return _spread(csv_files).mapInArrow(_parse_csv_batches, RECORD_SCHEMA)


# ---- workbooks -------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_M = "{%s}" % _NS["m"]
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = _dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    index = 0
    for ch in letters.group(0):
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code or "")
    return bool(re.search(r"[ymdhs]", cleaned, re.IGNORECASE))


def _number_text(text: str) -> str:
    """The shortest plain decimal text of the stored double."""
    value = format(Decimal(repr(float(text))), "f")
    value = value.rstrip("0").rstrip(".") if "." in value else value
    return "0" if value == "-0" else value


def _date_text(text: str) -> str:
    seconds = round(float(text) * 86400)
    return (_EPOCH + _dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL + "id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}
    dated = set()
    for index, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(index)
    return dated


def _plain_text(node) -> str:
    """The node's text runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.iterfind(path, _NS))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_plain_text(si) for si in root.iterfind("m:si", _NS)]


def _cell_text(cell, shared: list[str], dated: set[int]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return None if node is None else _plain_text(node)
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind in ("str", "e"):
        return value.text
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    if int(cell.get("s", "0")) in dated:
        return _date_text(value.text)
    return _number_text(value.text)


def workbook_rows(file_id: int, payload: bytes) -> list[tuple]:
    """Rows of the first sheet after its header row, or one rejection row
    (record_no 0) when the sheet holds a cell beyond column H."""
    # Closing the stream lets go of the payload at once.
    with io.BytesIO(payload) as stream, zipfile.ZipFile(stream) as book:
        shared = _shared_strings(book)
        dated = _date_styles(book)
        rows: list[tuple] = []
        first = True
        row_no = 0
        with book.open(_first_sheet_path(book)) as sheet:
            for _event, element in ET.iterparse(sheet):
                if element.tag != _M + "row":
                    continue
                values: list[str | None] = [None] * FIELD_COUNT
                present = False
                for position, cell in enumerate(element.iterfind("m:c", _NS)):
                    index = _column_index(cell.get("r")) if cell.get("r") else position
                    if index >= FIELD_COUNT:
                        return [(file_id, 0, False, *([None] * FIELD_COUNT))]
                    text = _cell_text(cell, shared, dated)
                    if text is not None:
                        values[index] = text
                        present = True
                row_no = int(element.get("r") or row_no + 1)
                element.clear()
                if first:
                    first = False
                    continue
                if present:
                    rows.append((file_id, row_no, True, *values))
        return rows


def _parse_workbook_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _chunks(batches, workbook_rows, _record_schema("workbook_ok", pa.bool_()))


def workbook_records(files: DataFrame) -> DataFrame:
    """Every data row of the workbooks' first sheets (``record_no`` is the
    sheet row number), plus one ``workbook_ok = false`` row per workbook
    rejected for holding more than eight columns."""
    books = files.where(F.col("file_format") == "xlsx").select("file_id", "payload")
    return _spread(books).mapInArrow(_parse_workbook_batches, WORKBOOK_SCHEMA)


# ---- staging and quarantine ------------------------------------------------

def staged_csv(records: DataFrame) -> DataFrame:
    return records.where(F.col("field_count") == FIELD_COUNT).select("file_id", "record_no", *STAGING_COLUMNS)


def staged_workbook(records: DataFrame) -> DataFrame:
    return records.where(F.col("workbook_ok")).select("file_id", "record_no", *STAGING_COLUMNS)


def record_failure() -> F.Column:
    """The first failing check of a staged record, NULL when it has the right
    form.  Numbers too large to store have it: see ``loses_value``."""
    bad_date = F.col("invoice_date").isNotNull() & parse_timestamp("invoice_date").isNull()
    return (
        F.when(~F.col("quantity").rlike(QUANTITY_PATTERN), F.lit(REASON_QUANTITY))
        .when(~F.col("unit_price").rlike(PRICE_PATTERN), F.lit(REASON_PRICE))
        .when(bad_date, F.lit(REASON_DATE))
    )


def loses_value() -> F.Column:
    """Whether typing a staged record turns a value into NULL, because of its
    form or because it is too large."""
    parsed = {"quantity": parse_quantity, "unit_price": parse_price, "invoice_date": parse_timestamp}
    lost = [F.col(name).isNotNull() & parse(name).isNull() for name, parse in parsed.items()]
    return lost[0] | lost[1] | lost[2]


def judged_records(csv_recs: DataFrame, workbook_recs: DataFrame) -> DataFrame:
    """Every record with the first ``reason`` why it cannot be staged or typed,
    NULL if it can.  A workbook rejected whole is one record."""
    from_csv = F.when(F.col("field_count") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT)).otherwise(record_failure())
    from_books = F.when(~F.col("workbook_ok"), F.lit(REASON_WORKBOOK)).otherwise(record_failure())
    return csv_recs.select("file_id", "record_no", *STAGING_COLUMNS, from_csv.alias("reason")).unionByName(
        workbook_recs.select("file_id", "record_no", *STAGING_COLUMNS, from_books.alias("reason"))
    )


def quarantine(csv_recs: DataFrame, workbook_recs: DataFrame) -> DataFrame:
    """Every record that cannot be staged or typed, with its first reason."""
    judged = judged_records(csv_recs, workbook_recs).where(F.col("reason").isNotNull())
    return judged.select("file_id", "record_no", "reason")


def parse_staging_lenient(staged: DataFrame) -> DataFrame:
    """Type staged records leniently: a value that does not parse becomes
    NULL, and ``parse_ok`` tells whether any non-NULL value was lost."""
    typed = staged.withColumns(
        {
            "quantity": parse_quantity("quantity"),
            "invoice_date": parse_timestamp("invoice_date"),
            "unit_price": parse_price("unit_price"),
            "_ok": ~loses_value(),
        }
    )
    return typed.select(
        "file_id",
        "record_no",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        F.col("_ok").alias("parse_ok"),
    )


def load_workbooks(spark, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``path`` (one task per file) into staging
    rows: the first sheet's rows after its header, with the file path and
    sheet row number.  Workbooks with cells beyond column H give no rows."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            "path",
            F.xxhash64("path").alias("file_id"),
            F.lit("xlsx").alias("file_format"),
            F.col("content").alias("payload"),
        )
    )
    records = workbook_records(files)
    paths = files.select("file_id", "path")
    return staged_workbook(records).join(paths, "file_id").select("path", "record_no", *STAGING_COLUMNS)
