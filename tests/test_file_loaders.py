"""Loading staging rows from CSV files and workbook files in a folder.
The rows are made up for the tests."""

import tracemalloc

import pyarrow as pa

from fixture_rows import GOLDEN_ROWS, frame
from tillroll.sources import exports
from tillroll.sources.exports import load_workbooks
from tillroll.sources.staging import load_csv
from workbook_builder import HEADER, workbook

TRICKY = [
    ("7800001", "300001", 'SAY "HI", AGAIN', "1", "2024-12-14 07:23:00", "1.50", None, "UK"),
    ("7800002", "300002", "TWO\nLINES", "2", "2024-12-14 07:24:00", "0.001", "2100002", "Unspecified"),
]


def test_csv_round_trip(spark, tmp_path):
    rows = GOLDEN_ROWS + TRICKY
    path = str(tmp_path / "csv")
    frame(spark, rows).write.option("quote", '"').option("escape", '"').csv(path)
    back = load_csv(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, frame(spark, rows).collect()))


def test_workbooks_from_a_folder(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "one.xlsx").write_bytes(workbook([
        (1, HEADER),
        (2, {"A": ("inline", "7800001"), "D": ("number", "3"), "F": ("number", "1.5")}),
        (3, {"A": ("inline", "7800002"), "H": ("inline", "UK")}),
    ]))
    (folder / "wide.xlsx").write_bytes(workbook([(1, HEADER), (2, {"J": ("inline", "x")})]))
    (folder / "notes.txt").write_text("not a workbook")
    rows = load_workbooks(spark, str(folder)).orderBy("record_no").collect()
    assert [(r.record_no, r.invoice_no, r.quantity, r.unit_price, r.country) for r in rows] == [
        (2, "7800001", "3", "1.5", None),
        (3, "7800002", None, None, "UK"),
    ]
    assert all(r.path.endswith("one.xlsx") for r in rows)


def test_stream_location_handles_files_and_folders(spark, tmp_path):
    from tillroll.sources.tables import stream_location

    single = tmp_path / "single"
    frame(spark, GOLDEN_ROWS).coalesce(1).write.parquet(str(tmp_path / "tmp_single"))
    single.mkdir()
    part = next((tmp_path / "tmp_single").glob("*.parquet"))
    (single / "raw_transactions.parquet").write_bytes(part.read_bytes())
    assert stream_location(spark, str(single), "raw_transactions") == (str(single), "raw_transactions.parquet")
    folder = tmp_path / "folder"
    frame(spark, GOLDEN_ROWS).repartition(3).write.parquet(str(folder / "raw_transactions.parquet"))
    assert stream_location(spark, str(folder), "raw_transactions") == (str(folder / "raw_transactions.parquet"), "*.parquet")


def _parsed_with_peak(parse, payloads):
    """How many records the payloads of one batch have, and the most bytes of
    Python objects held while parsing them."""
    batch = pa.RecordBatch.from_pydict({"file_id": list(range(len(payloads))), "payload": payloads})
    tracemalloc.start()
    try:
        return sum(out.num_rows for out in parse(iter([batch]))), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_csv_payloads_leave_their_batch_one_at_a_time():
    payload = b'7800001,300001,"' + b"x" * 1_000_000 + b'",1,2024-12-14 07:23:00,1.50,,UK\n'
    records, peak = _parsed_with_peak(exports._parse_csv_batches, [payload] * 60)
    assert records == 60 and peak < 30_000_000


def test_workbook_payloads_leave_their_batch_one_at_a_time():
    payload = workbook([(1, HEADER), (2, {"A": ("inline", "7800001"), "H": ("inline", "UK")})])
    # Bytes before the archive are allowed, and make the file large.
    records, peak = _parsed_with_peak(exports._parse_workbook_batches, [bytes(1_000_000) + payload] * 60)
    assert records == 60 and peak < 30_000_000
