"""Monthly acquisition cohorts and their retention, from invoice headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, months_between_starts, year_month_text
from tillroll.functions.money import MONEY_TYPE, ratio2, truncated_percent

RETENTION_HORIZON = 12


def cohort_activity(invoices: DataFrame) -> DataFrame:
    """One row per customer and calendar month with an invoice, with the
    customer's first month and the offset in months from it.

    Distinct (customer, month) pairs are formed first, so even a customer
    with a large share of all invoices contributes at most one row per
    month to the per-customer window.
    """
    active = invoices.select("customer_id", month_start("invoice_date").alias("active_month")).distinct()
    per_customer = Window.partitionBy("customer_id")
    with_first = active.withColumn("first_month", F.min("active_month").over(per_customer))
    return with_first.select(
        "customer_id",
        "first_month",
        "active_month",
        months_between_starts("active_month", "first_month").alias("months_since_first_purchase"),
    )


def customer_months(invoice_totals: DataFrame) -> DataFrame:
    """One row per customer and calendar month with an invoice: revenue and
    invoices with valid lines that month, the customer's first month (over
    all its invoices) and the month offset from it.

    Built from the per-invoice totals, so reports that need both cohort
    activity and revenue read the kept rows through a single aggregation
    by invoice number.  Its rows (customer, month) are the rows of
    ``cohort_activity``.
    """
    with_lines = F.col("line_count") > 0
    per_month = invoice_totals.groupBy("customer_id", month_start("invoice_date").alias("month")).agg(
        F.sum(F.when(with_lines, F.col("revenue"))).alias("revenue"),
        F.count(F.when(with_lines, 1)).alias("invoices_with_lines"),
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return per_month.withColumn("first_month", first).withColumn(
        "months_since_first_purchase", months_between_starts("month", "first_month")
    )


def cohort_sizes(activity: DataFrame) -> DataFrame:
    """New customers per acquisition month."""
    firsts = activity.where(F.col("months_since_first_purchase") == 0)
    return firsts.groupBy("first_month").agg(F.count(F.lit(1)).alias("customer_count"))


def _retention_counts(activity: DataFrame, horizon: int, extra_keys=()) -> DataFrame:
    within = activity.where(F.col("months_since_first_purchase").between(0, horizon))
    counts = within.groupBy(*extra_keys, "first_month", "months_since_first_purchase").agg(
        F.count(F.lit(1)).alias("returning_customers")
    )
    cohort = Window.partitionBy(*extra_keys, "first_month")
    size = F.max(F.when(F.col("months_since_first_purchase") == 0, F.col("returning_customers"))).over(cohort)
    return counts.withColumn("customer_count", size)


def cohort_retention(activity: DataFrame, horizon: int = RETENTION_HORIZON, exact: bool = False) -> DataFrame:
    """Share of each cohort active at offsets 0..horizon; only offsets with
    returning customers appear.  The rate is truncated to whole percent
    unless ``exact``, which rounds to two places.

    Cohort sizes come from the offset-0 count through a window over the
    small (cohort × offset) table, not from a second pass.
    """
    counts = _retention_counts(activity, horizon)
    rate = (
        ratio2(F.col("returning_customers") * 100, "customer_count")
        if exact
        else truncated_percent("returning_customers", "customer_count")
    )
    return counts.select(
        year_month_text("first_month").alias("cohort"),
        "customer_count",
        F.col("months_since_first_purchase").alias("month_number"),
        "returning_customers",
        rate.alias("retention_rate_percentage"),
        "first_month",
    ).orderBy(F.asc_nulls_last("first_month"), "month_number").drop("first_month")


def segment_cohort_retention(activity: DataFrame, segmented: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Cohort retention split by RFM segment (segmented customers only)."""
    labelled = activity.join(segmented.select("customer_id", "category"), "customer_id")
    counts = _retention_counts(labelled, horizon, extra_keys=("category",))
    return counts.select(
        "category",
        year_month_text("first_month").alias("cohort"),
        "customer_count",
        F.col("months_since_first_purchase").alias("month_number"),
        "returning_customers",
        truncated_percent("returning_customers", "customer_count").alias("retention_rate_percentage"),
        "first_month",
    ).orderBy("category", F.asc_nulls_last("first_month"), "month_number").drop("first_month")


def cohort_revenue_retention(months: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Revenue of each monthly acquisition cohort at offsets 0..horizon, the
    customers buying at that offset, and the revenue as a share of the
    cohort's first-month revenue (NULL when that is zero or absent).
    ``months`` is ``customer_months``."""
    counts = (
        months.where((F.col("invoices_with_lines") > 0) & F.col("months_since_first_purchase").between(0, horizon))
        .groupBy("first_month", F.col("months_since_first_purchase").alias("month_number"))
        .agg(F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("customers"))
    )
    first_revenue = F.max(F.when(F.col("month_number") == 0, F.col("_revenue"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("_base", first_revenue).select(
        year_month_text("first_month").alias("cohort"),
        "month_number",
        "customers",
        F.col("_revenue").cast(MONEY_TYPE).alias("revenue"),
        ratio2(F.col("_revenue") * 100, "_base", scale=2).alias("revenue_share_percentage"),
        "first_month",
    ).orderBy(F.asc_nulls_last("first_month"), "month_number").drop("first_month")
