"""Versioned storage, refresh and migration, published views and upserts."""

import datetime

from pyspark.sql import functions as F

from fixture_rows import GOLDEN_ROWS, frame, golden
from tillroll.operators.upsert import upsert_customers
from tillroll.plans import pipelines
from tillroll.sources.staging import StagingShapeError, conform_staging
from tillroll.sources.storage import TableStore

import pytest


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_refresh_is_idempotent_and_replaces_content(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = counts(pipelines.refresh_tables(spark, golden(spark), root))
    second = counts(pipelines.refresh_tables(spark, golden(spark), root))
    assert first == second == {"staging": 20, "products": 5, "customers": 8, "invoices": 13, "invoice_lines": 13}
    smaller = counts(pipelines.refresh_tables(spark, frame(spark, GOLDEN_ROWS[:3]), root))
    assert smaller["staging"] == 3
    store = TableStore(spark, root)
    assert store.read("staging").count() == 3
    ids = [r.line_id for r in store.read("invoice_lines").orderBy("line_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_migration_publishes_only_valid_models(spark, tmp_path):
    root = str(tmp_path / "wh")
    good, published = pipelines.migrate_clean_model(spark, golden(spark), root)
    assert published and counts(good)["invoice_lines"] == 13
    # A made-up stock code longer than the declared 20 characters.
    bad_rows = GOLDEN_ROWS + [("100099", "X" * 21, "TOO LONG", "1", "2011-05-01 10:00:00", "1.00", "11", "UK")]
    bad, published = pipelines.migrate_clean_model(spark, frame(spark, bad_rows), root)
    assert not published and counts(bad)["products"] == 6
    store = TableStore(spark, root)
    assert store.read("products").count() == 5


def test_published_views_are_queryable_and_replaceable(spark):
    first = counts(pipelines.publish_views(spark, golden(spark)))
    again = counts(pipelines.publish_views(spark, golden(spark)))
    assert first == again == {"non_cancelled_orders": 17, "rfm_segmented": 7, "cohort_retention": 6}
    assert spark.sql("SELECT count(*) FROM rfm_segmented WHERE category = 'Top Customers'").first()[0] == 1


def test_full_refresh_reports_every_object(spark, tmp_path):
    got = counts(pipelines.full_refresh_run(spark, golden(spark), str(tmp_path / "wh")))
    assert got == {
        "raw_transactions": 20, "products": 5, "customers": 8, "invoices": 13, "invoice_lines": 13,
        "non_cancelled_orders": 17, "rfm_segmented": 7, "cohort_retention": 6,
    }


def test_upsert_classifies_and_is_stable(spark):
    run = datetime.datetime(2025, 1, 11)
    published = spark.createDataFrame(
        [("11", "UK", datetime.datetime(2024, 1, 1)), ("12", "Spain", datetime.datetime(2024, 1, 1)),
         ("99", "Closed", datetime.datetime(2024, 1, 1)), ("13", None, datetime.datetime(2024, 1, 1))],
        "customer_id string, country string, published_at timestamp_ntz",
    )
    fresh = spark.createDataFrame([("11", "UK"), ("12", "France"), ("14", "Italy"), ("13", None)],
                                  "customer_id string, country string")
    merged = upsert_customers(published, fresh, run)
    got = {r.customer_id: (r.country, r.change, str(r.published_at)) for r in merged.collect()}
    assert got == {
        "11": ("UK", "unchanged", "2024-01-01 00:00:00"),
        "12": ("France", "update", "2025-01-11 00:00:00"),
        "14": ("Italy", "insert", "2025-01-11 00:00:00"),
        "13": (None, "unchanged", "2024-01-01 00:00:00"),
        "99": ("Closed", "kept", "2024-01-01 00:00:00"),
    }
    again = upsert_customers(merged.drop("change"), fresh, run)
    assert {r.change for r in again.collect()} == {"unchanged", "kept"}


def test_conform_staging_refuses_other_column_counts(spark):
    seven = spark.createDataFrame([tuple("abcdefg")], ",".join(f"c{i} string" for i in range(7)))
    with pytest.raises(StagingShapeError):
        conform_staging(seven)
    nine = spark.createDataFrame([tuple("abcdefghi")], ",".join(f"c{i} string" for i in range(9)))
    with pytest.raises(StagingShapeError):
        conform_staging(nine)
    eight = spark.createDataFrame([tuple("abcdefgh")], ",".join(f"c{i} string" for i in range(8)))
    assert conform_staging(eight).columns[0] == "invoice_no"
    assert conform_staging(eight).select(F.col("country")).first()[0] == "h"
