"""Edge cases of the cleaning and analytics rules, on rows built here (made
up for the tests)."""

from decimal import Decimal as D

from fixture_rows import frame
from tillroll.operators import cohorts, normalize, profile, rfm
from tillroll.operators.cleaning import non_cancelled_orders


def line(invoice, customer, when, qty="1", price="1.00", code="A"):
    return (invoice, code, "ITEM", qty, when, price, customer, "UK")


def test_header_customer_is_the_largest_as_text(spark):
    rows = [line("500001", "10", "2011-01-01 10:00:00"), line("500001", "9", "2011-01-01 10:05:00")]
    headers = normalize.build_model(frame(spark, rows)).invoices.collect()
    assert [(h.customer_id, str(h.invoice_date)) for h in headers] == [("9", "2011-01-01 10:00:00")]


def test_retention_horizon_includes_offset_twelve_only(spark):
    rows = [
        line("500001", "1", "2011-01-05 10:00:00"),
        line("500002", "1", "2012-01-05 10:00:00"),
        line("500003", "1", "2012-02-05 10:00:00"),
    ]
    activity = cohorts.cohort_activity(normalize.build_model(frame(spark, rows)).invoices)
    got = [(r.month_number, r.retention_rate_percentage) for r in cohorts.cohort_retention(activity).collect()]
    assert got == [(0, D("100.00")), (12, D("100.00"))]


def test_negative_price_is_counted_and_dropped(spark):
    rows = [line("500001", "1", "2011-01-05 10:00:00", price="-1062.06", code="ADJ"),
            line("500002", "1", "2011-01-05 10:00:00", price="0.001")]
    kept = non_cancelled_orders(frame(spark, rows))
    assert profile.non_positive_price_count(kept).first()[0] == 1
    lines = normalize.build_model(frame(spark, rows)).lines.collect()
    assert [(r.stock_code, r.unit_price) for r in lines] == [("A", D("0.00"))]


def test_three_customers_get_tiles_one_two_three(spark):
    rows = [line(f"50000{i}", str(i), f"2011-01-0{i} 10:00:00", qty=str(i)) for i in (1, 2, 3)]
    scores = rfm.rfm_scores(rfm.rfm_metrics(normalize.build_model(frame(spark, rows)))).collect()
    assert sorted((r.customer_id, r.m_score) for r in scores) == [("1", 1), ("2", 2), ("3", 3)]
    assert sorted((r.customer_id, r.r_score) for r in scores) == [("1", 3), ("2", 2), ("3", 1)]


def test_lower_case_c_does_not_cancel(spark):
    rows = [line("c500001", "1", "2011-01-05 10:00:00"), line("C500002", "1", "2011-01-05 10:00:00")]
    raw = frame(spark, rows)
    assert profile.cancellation_count(raw).first()[0] == 1
    assert [r.invoice_no for r in non_cancelled_orders(raw).collect()] == ["c500001"]


def test_reports_on_an_empty_export(spark):
    model = normalize.build_model(frame(spark, []))
    assert rfm.rfm_summary(rfm.rfm_segmented(model)).count() == 0
    assert normalize.assign_line_ids(model.lines).count() == 0
    assert cohorts.cohort_retention(cohorts.cohort_activity(model.invoices)).count() == 0
    assert rfm.approx_rfm_scores(rfm.rfm_metrics(model)).count() == 0


def test_model_build_fails_on_malformed_kept_values(spark):
    import pytest
    from pyspark.errors import PySparkException

    # Made-up malformed lines for the test: a decimal quantity and a day-first date.
    for bad in (line("500001", "1", "2011-01-05 10:00:00", qty="1.0"), line("500001", "1", "31/12/2024 10:15")):
        model = normalize.build_model(frame(spark, [bad]))
        with pytest.raises(PySparkException):
            model.lines.collect()
    cancelled = frame(spark, [line("C500001", "1", "2011-01-05 10:00:00", qty="abc")])
    assert normalize.build_model(cancelled).lines.count() == 0
