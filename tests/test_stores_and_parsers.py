"""Stores that several jobs share, refused publications, and unusual files.

All rows and files here are made up for the tests.
"""

import io
import zipfile

import pytest
from pyspark.errors import PySparkException

from fixture_rows import GOLDEN_ROWS, frame, golden
from tillroll.functions.ranking import approximate_tiles
from tillroll.plans import pipelines
from tillroll.plans.incremental import ModelState
from tillroll.sources import exports, ingest
from tillroll.sources.staging import conform_staging
from tillroll.sources.tables import read_or_empty

FILES = "file_id long, file_name string, file_format string, exported_at timestamp, payload binary"
LINE = "1,A,MUG,2,2024-01-01 10:00:00,1.5,7,UK\n"


def test_stream_keeps_what_a_batch_run_loaded(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([(1, "a.csv", "csv", None, LINE.encode())], FILES)
    ingest.ingest_exports(spark, first, store)
    second = spark.createDataFrame([(2, "b.csv", "csv", None, LINE.replace("MUG", "LAMP").encode())], FILES)
    second.write.parquet(str(tmp_path / "offered"))
    for checkpoint in ("one", "lost and begun anew"):
        ingest.stream_exports(spark, str(tmp_path / "offered"), store, str(tmp_path / checkpoint)).awaitTermination()
        names = [row.file_name for row in ingest.staging_history(spark, store).collect()]
        assert sorted(names) == ["a.csv", "b.csv"]


def test_refused_refresh_leaves_the_views(spark, tmp_path):
    root = str(tmp_path / "model")
    pipelines.full_refresh_run(spark, golden(spark), root)
    before = spark.table("non_cancelled_orders").count()
    long_code = ("100099", "X" * 30, "FEE", "1", "2011-04-01 09:00:00", "1.00", "11", "UK")
    report = pipelines.full_refresh_run(spark, frame(spark, [*GOLDEN_ROWS, long_code]), root)
    counts = {row.object_name: row.row_count for row in report.collect()}
    assert counts["non_cancelled_orders"] == before + 1
    assert spark.table("non_cancelled_orders").count() == before


def test_second_initialisation_replaces_the_lines(spark, tmp_path):
    state = ModelState(spark, str(tmp_path / "state"))
    state.initialize(golden(spark))
    lines = state.model().lines.count()
    state.initialize(golden(spark))
    assert state.model().lines.count() == lines > 0


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    with pytest.raises(PySparkException):
        read_or_empty(spark, str(tmp_path), "a nosuchtype")


def test_csv_records_end_at_line_feeds_only():
    long = "x" * 200_000
    payload = f'1,A,"a\rb",2\r\n2,c\rd,"e\r\nf"\n3,"{long}"\n'.encode()
    rows = list(exports._csv_records(9, payload))
    assert [row[2] for row in rows] == [4, 3, 2]
    assert rows[0][5] == "a\rb" and rows[1][4:6] == ("c\rd", "e\r\nf") and rows[2][4] == long


@pytest.mark.parametrize(
    ("stored", "text"),
    [("12", "12"), ("12.0", "12"), ("1234567890123456", "1234567890123456"), ("1E-7", "0.0000001"), ("1.5E-6", "0.0000015"), ("-0.0", "0"), ("2.10", "2.1")],
)
def test_workbook_numbers_are_plain_decimals(stored, text):
    assert exports._number_text(stored) == text


def test_workbook_rows_without_numbers_and_with_phonetic_text():
    space = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = '<c t="inlineStr"><is>{}</is></c>'
    text = "<r><t>A</t></r><r><t>B</t></r><rPh sb='0' eb='1'><t>no</t></rPh>"
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{space}" xmlns:r="{relations}"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{space}"><sheetData><row>{cell.format("<t>h</t>")}</row><row>{cell.format(text)}</row></sheetData></worksheet>',
    }
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    (row,) = exports.workbook_rows(3, book.getvalue())
    assert row[:4] == (3, 2, True, "AB")


def test_values_with_a_trailing_line_break_do_not_type(spark):
    from tillroll.functions.parsing import parse_price, parse_quantity

    row = spark.createDataFrame([("5\n", "5")], "a string, b string").select(parse_quantity("a"), parse_price("a"), parse_quantity("b")).first()
    assert tuple(row) == (None, None, 5)


def test_staging_names_columns_by_position(spark):
    source = spark.createDataFrame([tuple("abcdefgh")], "x string, x string, y string, y string, z string, z string, w string, w string")
    assert tuple(conform_staging(source).first()) == tuple("abcdefgh")


@pytest.mark.parametrize("size", [0, 1, 3, 5, 51, 84, 97])
def test_summary_tiles_are_exact_for_small_tables(spark, size):
    rows = [(f"{2000000 + i * 7919 % 100003}", i % 4, float(i * i % 31)) for i in range(size)]
    table = spark.createDataFrame(rows, "id string, few int, many double")
    found = {row.id: (row.a, row.b) for row in approximate_tiles(table, "id", [("a", "few"), ("b", "many")]).collect()}
    tiles = [t for t in range(1, 6) for _ in range(size // 5 + (t <= size % 5))]
    expected = {}
    for column in (1, 2):
        for tile, row in zip(tiles, sorted(rows, key=lambda r: (r[column], r[0])), strict=True):
            expected.setdefault(row[0], []).append(tile)
    assert found == {key: tuple(value) for key, value in expected.items()}
