"""Reports stay exact on skewed input: one customer, one product and one
group of identical rows each hold about a third of all rows.  The export is
generated here (made up for the test) and checked against reference SQL,
plain restatements of the reports' rules and the built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixture_rows import GOLDEN_ROWS, frame, golden
from oracle_compare import assert_same, duck
from plain_reports import Export
from tillroll.operators import oracles
from tillroll.plans import jobs

REPORTS = sorted(name for name in vars(Export) if name[0] != "_" and hasattr(jobs, name))


def skewed_rows(n=6000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 3
        day = 1 + rng.randrange(28)
        month = 1 + rng.randrange(12)
        if kind == 0:
            # The same line exported again and again.
            rows.append(("600001", "270001", "HOT ITEM", "2", "2023-03-05 10:00:00", "2.95", "2000417", "United Kingdom"))
            continue
        invoice = f"6{rng.randrange(5000):05d}"
        customer = "2000417" if kind == 1 else f"21{rng.randrange(400):05d}"
        code = "270001" if rng.random() < 0.5 else f"30{rng.randrange(300):04d}"
        rows.append((invoice, code, f"ITEM {code}", str(rng.randint(-2, 24)), f"2023-{month:02d}-{day:02d} 1{rng.randrange(10)}:00:00",
                     rng.choice(["1.25", "2.5", "0.001", "0", "3.75"]), customer, rng.choice(["United Kingdom", "France", "Unspecified"])))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("skewed")
    frame(spark, skewed_rows()).repartition(6).write.parquet(str(root / "raw_transactions.parquet"))
    return str(root)


@pytest.mark.parametrize("name", ["country_breakdown", "quality_profile_report", "duplicate_line_invoices"])
def test_profiles_on_skewed_input(spark, folder, name):
    con = duck(folder)
    assert_same(getattr(jobs, name)(spark, folder), con, getattr(oracles, name.upper() + "_SQL"))


def rounded(rows):
    """Rows as tuples, floating-point values to twelve places."""
    return [tuple(round(value, 12) if isinstance(value, float) else value for value in row) for row in rows]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_skewed_input(spark, folder, name):
    assert sorted(rounded(getattr(jobs, name)(spark, folder).collect())) == rounded(getattr(Export(skewed_rows()), name)())


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_small_export(spark, tmp_path, name):
    golden(spark).write.parquet(str(tmp_path / "raw_transactions.parquet"))
    assert sorted(rounded(getattr(jobs, name)(spark, str(tmp_path)).collect())) == rounded(getattr(Export(GOLDEN_ROWS), name)())


def test_line_ids_on_skewed_input(spark, folder):
    ids = jobs.assign_line_ids(spark, folder)
    lines = jobs.build_invoice_lines(spark, folder)
    order = [F.col(c) for c in ("invoice_no", "stock_code", "quantity", "unit_price")]
    want = lines.select((F.row_number().over(Window.orderBy(*order))).cast("long").alias("line_id"), *lines.columns)
    assert sorted(map(tuple, ids.collect())) == sorted(map(tuple, want.collect()))
