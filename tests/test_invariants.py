"""Cross-report invariants on the small scale, and determinism under other
partitionings, input orders and session time zones."""

import pytest
from pyspark.sql import functions as F

from oracle_compare import data_dir
from tillroll.operators import cohorts, normalize, profile, rfm, trends
from tillroll.sources.tables import raw_transactions


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_transactions(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def model(raw):
    return normalize.build_model(raw)


def test_revenue_totals_agree(model):
    segmented = rfm.rfm_segmented(model)
    summary_total = rfm.rfm_summary(segmented).agg(F.sum("total_revenue")).first()[0]
    monthly = trends.monthly_revenue(model)
    monthly_total = monthly.agg(F.sum("revenue")).first()[0]
    running = trends.revenue_trend(monthly).collect()[-1].running_total
    assert summary_total == monthly_total == running


def test_cohort_invariants(model):
    activity = cohorts.cohort_activity(model.invoices)
    sizes = cohorts.cohort_sizes(activity).agg(F.sum("customer_count")).first()[0]
    assert sizes == model.invoices.select("customer_id").distinct().count()
    retention = cohorts.cohort_retention(activity)
    assert retention.where("month_number = 0 AND retention_rate_percentage != 100").count() == 0


def test_tile_sizes_differ_by_at_most_one(model):
    scores = rfm.rfm_scores(rfm.rfm_metrics(model))
    for column in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in scores.groupBy(column).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_profile_counts_are_consistent(raw):
    completeness = profile.customer_completeness(raw).first()
    cancel_only = profile.cancel_only_customers(raw).first()[0]
    assert completeness.number_of_unique_customers - completeness.number_of_unique_customers_successful_sales == cancel_only


def test_results_do_not_depend_on_partitioning_order_or_time_zone(spark, raw):
    def snapshot():
        model = normalize.build_model(raw_transactions(spark, data_dir("sf0.01")))
        return (
            [tuple(r) for r in rfm.rfm_summary(rfm.rfm_segmented(model)).collect()],
            [tuple(r) for r in cohorts.cohort_retention(cohorts.cohort_activity(model.invoices)).collect()],
            sorted(tuple(r) for r in normalize.assign_line_ids(model.lines).collect())[:50],
        )

    base = snapshot()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    shuffled = normalize.build_model(raw.orderBy(F.rand(5)))
    assert [tuple(r) for r in rfm.rfm_summary(rfm.rfm_segmented(shuffled)).collect()] == base[0]
