"""Export files: CSV and workbook payload parsing, de-duplication,
quarantine and lenient typing.  All payloads are made up for the tests."""

import datetime
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.sources import exports
from workbook_builder import HEADER, workbook

FILE_SCHEMA = "file_id long, file_name string, file_format string, exported_at timestamp, payload binary"
WHEN = datetime.datetime(2025, 1, 1, 10, 0)

CSV_TEXT = (
    '7800001,300001,"MUG, LARGE",6,2024-12-14 07:23:00,2.1,2100001,United Kingdom\r\n'
    '7800001,300002,"SAY ""HELLO"" SIGN",1,2024-12-14 07:23:00,0.85,,France\n'
    '7800002,300003,"TWO\nLINES",2,2024-12-14 08:00:00,0,2100002,\n'
    "7800003,300004,SHORT,1,2024-12-14 08:00:00,1.00,2100003\n"
    "7800004,300005,LONG,1,2024-12-14 08:00:00,1.00,2100004,UK,extra\n"
    "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country\n"
    "7800005,300006,BAD QTY,1.0,2024-12-14 09:00:00,£2.10,2100005,UK\n"
    "7800006,300007,BAD PRICE,3,31/12/2024 10:15,N/A,2100006,UK\n"
    "7800007,300008,BAD DATE,3,yesterday,1.5,2100007,UK\n"
)


@pytest.fixture(scope="module")
def files(spark):
    book = workbook([
        (1, HEADER),
        (2, {"A": ("inline", "7800010"), "B": ("shared", "300010"), "C": ("inline", "CRÈME JUG"),
             "D": ("number", "12"), "E": ("date", "45640.6541666667"), "F": ("number", "2.95"),
             "H": ("inline", "United Kingdom")}),
        (3, {}),
        (4, {"A": ("inline", "7800011"), "D": ("number", "2100071.0"), "E": ("customdate", "45641.5"),
             "F": ("number", "0.1")}),
    ])
    wide = workbook([(1, HEADER), (2, {"A": ("inline", "7800012"), "I": ("inline", "surplus")})])
    rows = [
        (1, "export_a.csv", "csv", WHEN, CSV_TEXT.encode("utf-8")),
        (2, "export_b.xlsx", "xlsx", WHEN, book),
        (3, "export_c.xlsx", "xlsx", WHEN, wide),
        (4, "export_empty.csv", "csv", WHEN, b""),
        (5, "export_a.csv", "csv", WHEN, CSV_TEXT.encode("utf-8")),
        (6, "export_a.csv", "csv", WHEN, b"7800099,1,X,1,2024-12-14 07:23:00,1,1,UK\n"),
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_resent_files_count_once_under_smallest_id(files):
    ids = sorted(r.file_id for r in exports.distinct_export_files(files).collect())
    assert ids == [1, 2, 3, 4, 6]


def test_csv_records(files):
    recs = exports.csv_records(exports.distinct_export_files(files)).where("file_id = 1").orderBy("record_no").collect()
    assert [r.record_no for r in recs] == list(range(1, 10))
    assert [r.field_count for r in recs] == [8, 8, 8, 7, 9, 8, 8, 8, 8]
    assert recs[0].description == "MUG, LARGE" and recs[0].country == "United Kingdom"
    assert recs[1].description == 'SAY "HELLO" SIGN' and recs[1].customer_id is None
    assert recs[2].description == "TWO\nLINES" and recs[2].country is None
    staged = exports.staged_csv(exports.csv_records(files)).where("file_id = 1")
    assert staged.count() == 7


def test_workbook_rows(files):
    recs = exports.workbook_records(files).orderBy("file_id", "record_no").collect()
    book = [r for r in recs if r.file_id == 2]
    assert [r.record_no for r in book] == [2, 4]
    first, second = book
    assert (first.invoice_no, first.stock_code, first.description) == ("7800010", "300010", "CRÈME JUG")
    assert (first.quantity, first.invoice_date, first.unit_price) == ("12", "2024-12-14 15:42:00", "2.95")
    assert first.customer_id is None and first.country == "United Kingdom"
    assert (second.quantity, second.invoice_date, second.unit_price) == ("2100071", "2024-12-15 12:00:00", "0.1")
    wide = [r for r in recs if r.file_id == 3]
    assert [(r.record_no, r.workbook_ok) for r in wide] == [(0, False)]


def test_quarantine_reasons(files):
    distinct = exports.distinct_export_files(files)
    got = {
        (r.file_id, r.record_no): r.reason
        for r in exports.quarantine(exports.csv_records(distinct), exports.workbook_records(distinct)).collect()
    }
    assert got == {
        (1, 4): "field_count",
        (1, 5): "field_count",
        (1, 6): "quantity",
        (1, 7): "quantity",
        (1, 8): "unit_price",
        (1, 9): "invoice_date",
        (3, 0): "workbook_columns",
    }


def test_lenient_typing(spark, files):
    distinct = exports.distinct_export_files(files)
    staged = exports.staged_csv(exports.csv_records(distinct))
    typed = {r.record_no: r for r in exports.parse_staging_lenient(staged).where("file_id = 1").collect()}
    assert typed[1].quantity == 6 and typed[1].unit_price == D("2.100000") and typed[1].parse_ok
    assert typed[7].quantity is None and typed[7].unit_price is None and not typed[7].parse_ok
    assert typed[9].invoice_date is None and typed[9].unit_price == D("1.500000") and not typed[9].parse_ok


def test_files_stored_together_are_parsed_by_several_tasks(spark):
    # Made-up files of random digits, which hardly compress, read by one task.
    rng = random.Random(4)
    rows = [(i, "csv", b"a,b\r\n1," + rng.randbytes(1_000_000).hex().encode()) for i in range(8)]
    files = spark.createDataFrame(rows, "file_id long, file_format string, payload binary").coalesce(1)
    tasks = exports.csv_records(files).groupBy(F.spark_partition_id()).agg(F.count_distinct("file_id").alias("files")).collect()
    assert len(tasks) > 1 and sum(task.files for task in tasks) == 8
