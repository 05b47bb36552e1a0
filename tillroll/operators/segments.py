"""Reports that combine RFM segments with customers, cohorts, months and
products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, round2
from tillroll.operators import cohorts, rfm
from tillroll.operators.normalize import CleanModel
from tillroll.session import checkpointed

NO_SEGMENT = "None"


def customer_profile(model: CleanModel) -> DataFrame:
    """One row per customer: country, acquisition month, RFM metrics and
    segment (NULL where the customer has no invoice or no valid line).

    The metrics are computed once and checkpointed; scores and segment are
    derived from that same snapshot and joined back by customer.
    """
    metrics = checkpointed(rfm.rfm_metrics(model))
    segmented = rfm.segment_scores(rfm.rfm_scores(metrics)).select("customer_id", "category")
    firsts = (
        cohorts.customer_months(model.invoice_totals())
        .where(F.col("months_since_first_purchase") == 0)
        .select("customer_id", "first_month")
    )
    joined = (
        model.customers.join(firsts, "customer_id", "left")
        .join(metrics, "customer_id", "left")
        .join(segmented, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "country",
        "first_month",
        "last_purchase_date",
        "invoice_count",
        "amount_spent",
        "recency",
        "category",
    )


def segment_country_mix(model: CleanModel, segmented: DataFrame) -> DataFrame:
    """Customers and revenue per (customer country, segment)."""
    joined = segmented.join(model.customers, "customer_id")
    return joined.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("amount_spent").cast(MONEY_TYPE).alias("total_revenue"),
    )


def monthly_revenue_by_segment(model: CleanModel, segmented: DataFrame) -> DataFrame:
    """Monthly revenue and active customers per segment.  Revenue is first
    summed per (customer, month), so the segment join sees at most one row
    per customer and month."""
    totals = model.invoice_totals().where(F.col("line_count") > 0)
    per_customer_month = totals.groupBy(
        "customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month")
    ).agg(F.sum("revenue").alias("_revenue"))
    labelled = per_customer_month.join(segmented.select("customer_id", "category"), "customer_id")
    grouped = labelled.groupBy("month", "category").agg(
        F.sum("_revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
    return grouped.select("month", "category", round2("_revenue").alias("revenue"), "customers")


def top_products_by_segment(model: CleanModel, segmented: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products of each segment, ranked 1..n with
    ties by stock code.

    Lines are summed per (customer, product) before the segment join, and
    the per-segment top-n is a row_number filter that Spark turns into a
    partial top-n before its shuffle.
    """
    per_customer_product = model.line_facts().groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("_units"),
        F.sum("revenue").alias("_revenue"),
    )
    labelled = per_customer_product.join(segmented.select("customer_id", "category"), "customer_id")
    per_segment = labelled.groupBy("category", "stock_code").agg(
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    ranking = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("stock_code"))
    best = per_segment.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= n)
    described = best.join(model.products, "stock_code", "left")
    return described.select(
        "category", F.col("rank").cast("int").alias("rank"), "stock_code", "description", "units", "revenue"
    ).orderBy("category", "rank")


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (segment before, segment after); a customer missing on
    one side counts under 'None' there."""
    joined = before.select("customer_id", F.col("category").alias("from_category")).join(
        after.select("customer_id", F.col("category").alias("to_category")), "customer_id", "full_outer"
    )
    labelled = joined.select(
        F.coalesce("from_category", F.lit(NO_SEGMENT)).alias("from_category"),
        F.coalesce("to_category", F.lit(NO_SEGMENT)).alias("to_category"),
    )
    return labelled.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("customers"))


def invoice_date_before(raw: DataFrame, cutoff_text: str) -> DataFrame:
    """Raw rows whose invoice_date text sorts before ``cutoff_text`` (ISO
    text compares in time order)."""
    return raw.where(F.col("invoice_date") < F.lit(cutoff_text))


__all__ = [
    "customer_profile",
    "invoice_date_before",
    "monthly_revenue_by_segment",
    "segment_country_mix",
    "segment_migration",
    "top_products_by_segment",
]
