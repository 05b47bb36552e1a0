"""RFM (recency, frequency, monetary) metrics, scores and segments.

Scores are equal-count tiles over all customers.  The exact tiles use the
distributed global ranking (range partitioning plus per-partition offsets),
never a window over one partition; the approximate tiles use sampled cut
points and no global sort at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import ratio2, round2
from tillroll.functions.ranking import approximate_tiles, stacked_tiles
from tillroll.operators.normalize import CleanModel
from tillroll.session import checkpointed

# Segment labels by the sum of the three scores (the mean against 4.5, 3.5,
# 2.5 and 1.5), best first.
SEGMENTS = (
    (14, "Top Customers"),
    (11, "High Value Customers"),
    (8, "Medium Value Customers"),
    (5, "Low Value Customers"),
)
LOWEST_SEGMENT = "Lost Customers"


def rfm_metrics(model: CleanModel) -> DataFrame:
    """Per customer with valid lines: last purchase, invoices with lines,
    spend, and recency in days to the day after the latest invoice.

    Lines are first summed per invoice, so the per-customer aggregation sees
    one row per invoice; the anchor is a scalar subquery (the latest
    header time) evaluated once for the whole query.
    """
    totals = model.invoice_totals()
    latest = totals.agg(F.max("invoice_date")).scalar()
    with_lines = totals.where(F.col("line_count") > 0)
    metrics = with_lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("revenue").alias("_spent"),
    )
    anchor_day = F.date_add(F.to_date(latest), 1)
    return metrics.select(
        "customer_id",
        "last_purchase_date",
        "invoice_count",
        round2("_spent").alias("amount_spent"),
        F.datediff(anchor_day, F.to_date("last_purchase_date")).cast("int").alias("recency"),
    )


def _score_specs(recent_is_best: bool) -> list[tuple[str, Column, bool]]:
    return [
        ("r_score", F.col("recency"), recent_is_best),
        ("f_score", F.col("invoice_count"), False),
        ("m_score", F.col("amount_spent"), False),
    ]


def rfm_scores(metrics: DataFrame, tiles: int = 5, recent_is_best: bool = False) -> DataFrame:
    """Equal-count tiles of recency, invoice count and spend, ties by
    customer id.  By default every metric is tiled ascending, so the most
    recent buyers get r_score 1; ``recent_is_best`` reverses recency.

    The metrics are checkpointed once (cutting lineage back to the raw
    export); the three scores then come from one distributed sort of the
    metrics stacked three times, and are joined back to the spend by
    customer.
    """
    base = checkpointed(metrics.select("customer_id", "recency", "invoice_count", "amount_spent"))
    scores = stacked_tiles(base, "customer_id", _score_specs(recent_is_best), tiles)
    return base.select("customer_id", "amount_spent").join(scores, "customer_id").select(
        "customer_id", "amount_spent", "r_score", "f_score", "m_score"
    )


def segment_label(r: Column, f: Column, m: Column) -> Column:
    total = r + f + m
    label = F.lit(LOWEST_SEGMENT)
    for threshold, name in reversed(SEGMENTS):
        label = F.when(total >= threshold, F.lit(name)).otherwise(label)
    return label


def segment_scores(scores: DataFrame) -> DataFrame:
    """Add the segment ``category`` to scored customers."""
    return scores.withColumn("category", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_segmented(model: CleanModel, recent_is_best: bool = False, with_scores: bool = False) -> DataFrame:
    """Label each customer with its segment from the mean of its scores."""
    scores = rfm_scores(rfm_metrics(model), recent_is_best=recent_is_best)
    labelled = scores.withColumn("category", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    if with_scores:
        return labelled.select("customer_id", "amount_spent", "r_score", "f_score", "m_score", "category")
    return labelled.select("customer_id", "amount_spent", "category")


def rfm_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: customers, revenue, revenue per customer and shares of
    all customers and revenue, highest revenue first.  The shares use a
    window over the (at most five) segment rows."""
    per_segment = segmented.groupBy("category").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("amount_spent").alias("_revenue"),
    )
    everything = Window.partitionBy()
    with_totals = per_segment.withColumns(
        {
            "_all_customers": F.sum("customer_count").over(everything),
            "_all_revenue": F.sum("_revenue").over(everything),
        }
    )
    return with_totals.select(
        "category",
        "customer_count",
        round2("_revenue").alias("total_revenue"),
        ratio2("_revenue", "customer_count", scale=2).alias("average_revenue_per_customer"),
        ratio2(F.col("customer_count") * 100, "_all_customers").alias("percentage_of_total_customers"),
        ratio2(F.col("_revenue") * 100, "_all_revenue", scale=2).alias("percentage_of_total_revenue"),
    ).orderBy(F.desc("total_revenue"), F.asc("category"))


def approx_rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """RFM tiles from quantile summaries instead of an exact global rank.

    A score can differ from the exact one by at most one, and only for
    customers ranked near a tile boundary.
    """
    base = checkpointed(metrics.select("customer_id", "recency", "invoice_count", "amount_spent"))
    specs = [("r_score", "recency"), ("f_score", "invoice_count"), ("m_score", "amount_spent")]
    return approximate_tiles(base, "customer_id", specs, tiles).select("customer_id", "r_score", "f_score", "m_score")
