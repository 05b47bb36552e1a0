"""Strict and lenient typing of export text, and exact money rounding."""

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fixture_rows import frame
from tillroll.functions.money import ratio2, round2, truncated_percent
from tillroll.functions.parsing import parse_price, parse_quantity, parse_timestamp
from tillroll.operators import profile
from tillroll.operators.cleaning import non_cancelled_orders


def test_lenient_parsers(spark):
    df = spark.createDataFrame(
        [("12", "2.10", "2024-01-31 10:15:00"), ("-3", "-1062.06", "2024-02-30 10:00:00"),
         ("1.0", "£2.10", "31/12/2024 10:15"), (" 5", "N/A", "yesterday"), ("+5", "1e3", "2024-2-8 10:00:00"),
         ("1,200", "0.0000005", None), ("99999999999", ".5", "2024-01-31 10:15")],
        "q string, p string, d string",
    )
    rows = df.select(parse_quantity("q").alias("q"), parse_price("p").alias("p"), parse_timestamp("d").alias("d")).collect()
    assert [r.q for r in rows] == [12, -3, None, None, None, None, None]
    assert [r.p for r in rows] == [D("2.1"), D("-1062.06"), None, None, None, D("0.000001"), None]
    assert [str(r.d) if r.d else None for r in rows] == ["2024-01-31 10:15:00", None, None, None, None, None, None]


@pytest.mark.parametrize("bad", [("1.0", "2.00"), ("abc", "2.00"), ("3", "£2.10")])
def test_strict_reports_fail_on_malformed_numbers(spark, bad):
    # Made-up malformed export line for the test.
    rows = [("500001", "A", "MUG", bad[0], "2011-01-01 10:00:00", bad[1], "1", "UK")]
    kept = non_cancelled_orders(frame(spark, rows))
    with pytest.raises(PySparkException):
        profile.negative_quantity_count(kept).collect()


def test_ratio2_rounds_once_from_the_exact_value(spark):
    # 10,000 prices of 0.01 and 10,001 of 0.00: the true mean 0.00499975 rounds to 0.00.
    df = spark.createDataFrame([(D("100.000000"), 20001)], "s decimal(38,6), n long")
    assert df.select(ratio2("s", "n", scale=6)).first()[0] == D("0.00")
    signs = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 0)], "a long, b long")
    got = [r[0] for r in signs.select(ratio2(F.col("a") * 100, "b")).collect()]
    assert got == [D("12.50"), D("-12.50"), D("0.50"), D("-0.50"), None]


def test_round2_and_truncated_percent(spark):
    df = spark.createDataFrame([(D("2.345"), D("-2.345"), 2, 3)], "a decimal(18,6), b decimal(18,6), p long, w long")
    row = df.select(round2("a"), round2("b"), truncated_percent("p", "w")).first()
    assert tuple(row) == (D("2.35"), D("-2.35"), D("66.00"))


def test_empty_input_profiles(spark):
    raw = frame(spark, [])
    assert tuple(profile.customer_completeness(raw).first()) == (0, None, None, 0, 0)
    assert profile.cancellation_count(raw).first()[0] == 0
    assert profile.country_breakdown(non_cancelled_orders(raw)).count() == 0
