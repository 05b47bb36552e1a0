"""Approximate reports for dashboards over very large exports.

Distinct counts use HyperLogLog++ sketches merged across partitions;
quantiles use Spark's Greenwald-Khanna summaries; heavy hitters come from
partially aggregated counts.  None of them sorts or shuffles the full data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start

DISTINCT_RSD = 0.01
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(kept: DataFrame) -> DataFrame:
    """Estimated distinct known customers per line country (NULL one group)."""
    rows = kept.where(F.col("customer_id").isNotNull())
    return rows.groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_monthly_active_customers(invoices: DataFrame) -> DataFrame:
    """Estimated distinct customers with an invoice per calendar month."""
    return invoices.groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_unit_price_quantiles(lines: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of stored unit prices; each answer is a price
    present among the lines, within 1/accuracy of the target rank."""
    summary = lines.agg(F.percentile_approx("unit_price", list(quantiles), accuracy).alias("_p"))
    return summary.select(
        F.posexplode("_p").alias("_i", "_price")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("_price").cast("double").alias("price"),
    )


def approx_top_products(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``share`` of the kept lines that have a
    stock code, with their line counts.  The counts are partially aggregated
    before the only shuffle, which makes them exact at no extra cost."""
    counts = kept.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("double").alias("approx_lines")
    )
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= total * share)
