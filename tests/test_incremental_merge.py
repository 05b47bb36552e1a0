"""Merging new export rows into the stored model equals a full rebuild."""

from pyspark.sql import functions as F

from fixture_rows import GOLDEN_ROWS, frame
from tillroll.operators import normalize, quality
from tillroll.plans.incremental import ModelState
from tillroll.sources.staging import STAGING_COLUMNS

# Made-up later export lines: they tie the two spellings of A (5 each), move an
# invoice header earlier, add a customer and a product, and repeat a line.
NEW_ROWS = [
    ("100001", "A", "mug", "1", "2010-12-01 07:59:00", "2.50", "9", "UK"),
    ("100030", "A", "mug", "2", "2011-06-01 10:00:00", "2.50", "20", "Spain"),
    ("100030", "A", "mug", "2", "2011-06-01 10:00:00", "2.50", "20", "Spain"),
    ("100030", "A", "mug", "2", "2011-06-01 10:00:00", "2.50", "20", "Spain"),
    ("100031", "Q", None, "5", "2011-06-02 10:00:00", "1.25", "12", "Italy"),
    ("100031", "Q", None, "5", "2011-06-02 10:00:00", "1.25", "12", "Italy"),
    ("C100032", "A", "MUG", "-1", "2011-06-03 10:00:00", "2.50", "20", "Spain"),
    (None, "B", "LAMP", "1", "2011-06-04 10:00:00", "10.00", "21", "UK"),
]


def staged(spark, rows, name):
    return frame(spark, rows).withColumns({"file_name": F.lit(name), "digest": F.lit(name + "-digest")})


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_merge_equals_rebuild_and_is_idempotent(spark, tmp_path):
    state = ModelState(spark, str(tmp_path / "state"))
    assert state.initialize(frame(spark, GOLDEN_ROWS))
    new = staged(spark, NEW_ROWS, "later.csv")
    assert state.merge(new)
    assert not state.merge(new)
    merged = state.model()
    full = normalize.build_model(frame(spark, GOLDEN_ROWS + NEW_ROWS))
    for table in ("products", "customers", "invoices", "lines"):
        assert same(getattr(merged, table), getattr(full, table)), table
    got = {r.table_name: r.row_count for r in state.row_counts().collect()}
    assert got == {"products": 6, "customers": 10, "invoices": 15, "invoice_lines": 19}
    assert {r.stock_code: r.description for r in merged.products.collect()}["A"] == "MUG"
    headers = {r.invoice_no: (str(r.invoice_date), r.customer_id) for r in merged.invoices.collect()}
    assert headers["100001"] == ("2010-12-01 07:59:00", "9")


def test_merge_rows_of_several_files(spark, tmp_path):
    state = ModelState(spark, str(tmp_path / "state"))
    state.initialize(frame(spark, GOLDEN_ROWS))
    state.merge(staged(spark, NEW_ROWS[:3], "one.csv"))
    state.merge(staged(spark, NEW_ROWS[3:], "two.csv").unionByName(staged(spark, NEW_ROWS[:3], "one.csv")))
    full = normalize.build_model(frame(spark, GOLDEN_ROWS + NEW_ROWS))
    merged = state.model()
    for table in ("products", "customers", "invoices", "lines"):
        assert same(getattr(merged, table), getattr(full, table)), table
    assert set(merged.lines.columns) == {"invoice_no", "stock_code", "quantity", "unit_price"}
    assert STAGING_COLUMNS[0] == "invoice_no"


def test_merge_rewrites_nothing_and_remembers_violations(spark, tmp_path):
    root = tmp_path / "state"
    state = ModelState(spark, str(root))
    # A made-up product code longer than the 20 characters allowed.
    long_code = ("100050", "X" * 21, "FEE", "1", "2011-07-01 10:00:00", "1.00", "11", "UK")
    assert not state.initialize(frame(spark, [*GOLDEN_ROWS, long_code]))
    stored = {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}
    assert not state.merge(staged(spark, NEW_ROWS, "later.csv"))
    assert stored == {path: path.stat().st_mtime_ns for path in stored}
    assert state.published.latest_version() is None
    assert state.initialize(frame(spark, GOLDEN_ROWS))
    assert same(state.published_model().lines, normalize.build_model(frame(spark, GOLDEN_ROWS)).lines)


def test_audit_of_touched_keys_equals_audit_of_everything(spark, tmp_path):
    """Merges that add, keep and mend violations, in made-up rows."""

    def line(invoice, code, customer, country, date="2011-07-01 10:00:00"):
        return (invoice, code, "FEE", "1", date, "1.00", customer, country)

    long_code, long_customer = "X" * 21, "9" * 11
    state = ModelState(spark, str(tmp_path / "state"))
    # A customer without a country, and a code too long on two lines.
    first = [*GOLDEN_ROWS, line("100050", "A", "30", None), line("100051", long_code, "11", "UK"), line("100051", long_code, "11", "UK")]
    merges = [
        [line("100052", "B", "30", "Spain"), line("100053", "B", "30", "Spain")],  # the customer gets a country
        [line("100054", "B", long_customer, "UK"), line("100050", "A", "31", "UK")],  # an id too long; an invoice changes hands
        [line("100055", long_code, "12", "UK"), line("100055", None, "12", "UK")],
        [line("100056", "A", "12", "UK")],
    ]
    rows, totals = first, []
    assert not state.initialize(frame(spark, first))
    for number, new in enumerate([None, *merges]):
        if new:
            assert not state.merge(staged(spark, new, f"{number}.csv"))
            rows = rows + new
        full = normalize.build_model(frame(spark, rows))
        audit = quality.constraint_violations(full.products, full.customers, full.invoices, full.lines, with_line_ids=False)
        totals.append(audit.agg(F.sum("violations")).first()[0])
        assert state.violations() == totals[-1]
    assert totals[1] == totals[0] - 1 and totals[1] < totals[2] < totals[3] == totals[4]


def test_a_merge_that_mends_the_last_violation_is_published(spark, tmp_path):
    state = ModelState(spark, str(tmp_path / "state"))
    # Made-up customer without a country, who gets one later.
    nowhere = ("100050", "A", "MUG", "1", "2011-07-01 10:00:00", "1.00", "30", None)
    assert not state.initialize(frame(spark, [*GOLDEN_ROWS, nowhere]))
    assert state.merge(staged(spark, [("100051", *nowhere[1:7], "Spain")] * 2, "later.csv"))
    assert state.published.latest_version() == 1
