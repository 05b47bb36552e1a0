"""Profiling of the raw export: cancellations, completeness of the customer
column, bad quantities and prices, the placeholder country, sales by country
and month, and repeated invoice/stock keys.

Each report applies its own row filter; they are deliberately not shared.
Counts of distinct customers go through one pre-aggregation by customer
(per-customer flags) instead of several DISTINCT aggregates, so the raw rows
are shuffled once, as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, padded_month_name, year_text
from tillroll.functions.money import ratio2, round2
from tillroll.operators.cleaning import (
    has_positive_price,
    is_cancellation,
    is_kept,
    non_cancelled_orders,
    require_parsable,
    typed,
)

PLACEHOLDER_COUNTRY = "Unspecified"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def cancellation_count(raw: DataFrame) -> DataFrame:
    """Cancelled lines (not invoices): invoice numbers starting with 'C'."""
    return raw.agg(_count_if(is_cancellation()).alias("number_of_cancelled_orders"))


def top_stock_codes(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stock codes on most kept lines, ties by code (NULL last)."""
    counts = kept.groupBy("stock_code").agg(F.count(F.lit(1)).alias("number_of_successful_sales"))
    return counts.orderBy(F.desc("number_of_successful_sales"), F.asc_nulls_last("stock_code")).limit(n)


def customer_flags(raw: DataFrame) -> DataFrame:
    """Per customer_id (NULL included as one group): raw rows, kept rows and
    kept rows in the placeholder country."""
    kept = is_kept()
    return raw.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(kept).alias("kept_rows"),
        _count_if(kept & (F.col("country") == PLACEHOLDER_COUNTRY)).alias("kept_placeholder_rows"),
    )


def customer_completeness(raw: DataFrame) -> DataFrame:
    """One-row profile of how complete and how varied customer_id is."""
    flags = customer_flags(raw)
    known = F.col("customer_id").isNotNull()
    return flags.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_number_of_rows"),
        F.sum(F.when(~known, F.col("rows")).otherwise(0)).cast("long").alias("number_of_missing_customer_id"),
        F.sum(F.when(known, F.col("rows")).otherwise(0)).cast("long").alias("number_of_filled_customer_id"),
        _count_if(known).alias("number_of_unique_customers"),
        _count_if(known & (F.col("kept_rows") > 0)).alias("number_of_unique_customers_successful_sales"),
    )


def cancel_only_customers(raw: DataFrame) -> DataFrame:
    """Known customers of the export with no kept line."""
    flags = customer_flags(raw)
    return flags.agg(
        _count_if(F.col("customer_id").isNotNull() & (F.col("kept_rows") == 0)).alias(
            "number_of_unique_customers_not_successful_sales"
        )
    )


def negative_quantity_count(kept: DataFrame) -> DataFrame:
    """Kept lines with quantity below zero."""
    rows = typed(require_parsable(kept))
    return rows.agg(_count_if(F.col("qty") < 0).alias("negative_quantity_stock_count"))


def non_positive_price_count(kept: DataFrame) -> DataFrame:
    """Kept lines whose unrounded unit price is zero or negative."""
    rows = typed(require_parsable(kept))
    return rows.agg(_count_if(~has_positive_price()).alias("non_positive_unit_price_count"))


def unit_price_stats(kept: DataFrame) -> DataFrame:
    """Unweighted mean (2 places), highest and lowest unit price over kept,
    priced, known-customer lines outside the placeholder country."""
    rows = typed(require_parsable(kept)).where(
        F.col("customer_id").isNotNull()
        & has_positive_price()
        & (F.col("country") != PLACEHOLDER_COUNTRY)
    )
    stats = rows.agg(
        F.sum("price").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max("price").alias("maximum_unit_price"),
        F.min("price").alias("minimum_unit_price"),
    )
    return stats.select(
        ratio2("_sum", "_n", scale=6).alias("average_unit_price"),
        "maximum_unit_price",
        "minimum_unit_price",
    )


def unspecified_country_customers(kept: DataFrame) -> DataFrame:
    """Distinct known customers with a kept line in the placeholder country."""
    rows = kept.where(F.col("customer_id").isNotNull() & (F.col("country") == PLACEHOLDER_COUNTRY))
    return rows.agg(F.count_distinct("customer_id").alias("unique_customers_unspecified_country"))


def _sales_rows(kept: DataFrame) -> DataFrame:
    return typed(require_parsable(kept)).where(
        F.col("customer_id").isNotNull() & has_positive_price() & (F.col("qty") > 0)
    )


def country_breakdown(kept: DataFrame, exclude_unspecified: bool = False) -> DataFrame:
    """Sales per line country: lines, units, revenue and price statistics,
    highest revenue first.  ``exclude_unspecified`` drops the placeholder
    (and NULL) country for geographic reporting."""
    rows = _sales_rows(kept)
    if exclude_unspecified:
        rows = rows.where(F.col("country") != PLACEHOLDER_COUNTRY)
    grouped = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("qty").cast("long").alias("quantity"),
        F.sum(F.col("qty") * F.col("price")).alias("_revenue"),
        F.sum("price").alias("_price_sum"),
        F.max("price").alias("maximum_unit_price"),
        F.min("price").alias("minimum_unit_price"),
    )
    out = grouped.select(
        "number_of_orders",
        "quantity",
        round2("_revenue").alias("total_revenue"),
        ratio2("_price_sum", "number_of_orders", scale=6).alias("average_unit_price"),
        "maximum_unit_price",
        "minimum_unit_price",
        "country",
    )
    return out.orderBy(F.desc("total_revenue"), F.asc_nulls_last("country"))


def monthly_profile(kept: DataFrame) -> DataFrame:
    """Sales per calendar month of each line's own date, in time order, over
    known-customer priced lines outside the placeholder country."""
    rows = typed(require_parsable(kept, timestamp=True)).where(
        F.col("customer_id").isNotNull()
        & has_positive_price()
        & (F.col("qty") > 0)
        & (F.col("country") != PLACEHOLDER_COUNTRY)
    )
    grouped = rows.groupBy(month_start("ts").alias("_month")).agg(
        F.sum(F.col("qty") * F.col("price")).alias("_revenue"),
        F.sum("price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("qty").cast("long").alias("quantity"),
    )
    out = grouped.select(
        "_month",
        year_text("_month").alias("year"),
        padded_month_name("_month").alias("month"),
        round2("_revenue").alias("monthly_revenue"),
        ratio2("_price_sum", "_n", scale=6).alias("average_unit_price"),
        "quantity",
    )
    return out.orderBy(F.asc_nulls_last("_month")).drop("_month")


def key_counts(kept: DataFrame, keys=("invoice_no", "stock_code")) -> DataFrame:
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def duplicate_keys(kept: DataFrame, keys=("invoice_no", "stock_code"), n: int = 10) -> DataFrame:
    """Candidate-key test: the first ``n`` key values on more than one kept
    line, in key order (NULL last)."""
    repeated = key_counts(kept, keys).where(F.col("count") > 1)
    return repeated.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)


def duplicate_line_invoices(kept: DataFrame) -> DataFrame:
    """Invoices repeating a stock code: repeated pairs, invoices holding
    them and surplus lines beyond the first of each pair."""
    repeated = key_counts(kept).where(F.col("count") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("repeated_pairs"),
        F.count_distinct("invoice_no").alias("invoices_with_repeats"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus_lines"),
    )


def quality_profile_report(raw: DataFrame) -> DataFrame:
    """One-row data-quality profile combining the profiling counts.

    Two passes over the export: one pre-aggregation per customer carries
    every row count and distinct-customer count, one per invoice/stock key
    carries the repeated keys.
    """
    kept = is_kept()
    checked = typed(require_parsable(raw, quantity=True, price=True, only_where=kept))
    per_customer = checked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(is_cancellation()).alias("cancelled"),
        _count_if(kept).alias("kept_rows"),
        _count_if(kept & (F.col("qty") < 0)).alias("negative_qty"),
        _count_if(kept & (~has_positive_price())).alias("non_positive_price"),
        _count_if(kept & (F.col("country") == PLACEHOLDER_COUNTRY)).alias("kept_placeholder_rows"),
    )
    known = F.col("customer_id").isNotNull()
    totals = per_customer.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("long").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).cast("long").alias("missing_customer_rows"),
        F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).cast("long").alias("filled_customer_rows"),
        _count_if(known).alias("unique_customers"),
        _count_if(known & (F.col("kept_rows") > 0)).alias("unique_customers_kept"),
        _count_if(known & (F.col("kept_rows") == 0)).alias("cancel_only_customers"),
        F.coalesce(F.sum("negative_qty"), F.lit(0)).cast("long").alias("negative_quantity_lines"),
        F.coalesce(F.sum("non_positive_price"), F.lit(0)).cast("long").alias("non_positive_price_lines"),
        _count_if(known & (F.col("kept_placeholder_rows") > 0)).alias("unspecified_country_customers"),
    )
    repeated = key_counts(non_cancelled_orders(raw)).agg(_count_if(F.col("count") > 1)).scalar()
    return totals.withColumn("repeated_invoice_stock_keys", repeated)


def description_variant_groups(kept: DataFrame) -> DataFrame:
    """Per stock code: distinct description spellings, the spellings left
    after trimming, collapsing white space and upper-casing, and lines."""
    rows = kept.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    spellings = rows.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("_n"))
    normalised = F.upper(F.trim(F.regexp_replace("description", r"(?U)\s+", " ")))
    return spellings.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.count_distinct(normalised).alias("normalised_variants"),
        F.sum("_n").cast("long").alias("lines"),
    )


def cancellation_rate_by_month(raw: DataFrame) -> DataFrame:
    """Per calendar month of the row's own date: lines, cancelled lines and
    the cancelled share in percent."""
    rows = require_parsable(raw.where(F.col("invoice_no").isNotNull()), quantity=False, price=False, timestamp=True)
    rows = typed(rows)
    grouped = rows.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(is_cancellation()).alias("cancelled_lines"),
    )
    return grouped.select(
        "month",
        "lines",
        "cancelled_lines",
        ratio2(F.col("cancelled_lines") * 100, "lines").alias("cancelled_share"),
    ).orderBy(F.asc_nulls_last("month"))


__all__ = [
    "cancel_only_customers",
    "customer_country_changes",
    "cancellation_count",
    "cancellation_rate_by_month",
    "country_breakdown",
    "customer_completeness",
    "customer_flags",
    "description_variant_groups",
    "duplicate_keys",
    "duplicate_line_invoices",
    "monthly_profile",
    "negative_quantity_count",
    "non_positive_price_count",
    "quality_profile_report",
    "top_stock_codes",
    "unit_price_stats",
    "unspecified_country_customers",
]


def customer_country_changes(kept: DataFrame) -> DataFrame:
    """Customers whose usual country changes from one active year to the
    next: one row per (customer, year) whose most frequent country (by
    kept lines; NULL a value of its own, ties to the smallest, NULL last)
    differs from that of the customer's previous active year.

    Lines are counted per (customer, year, country) first, so the
    per-customer window sees one row per active year.
    """
    rows = typed(require_parsable(kept, quantity=False, price=False, timestamp=True)).where(
        F.col("customer_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = rows.groupBy("customer_id", F.year("ts").alias("year"), "country").agg(F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy("customer_id", "year").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("country").isNull().alias("is_null"), F.col("country").alias("c"))).alias("_b")
    ).select("customer_id", F.col("year").cast("int").alias("year"), F.col("_b.c").alias("country"))
    previous = Window.partitionBy("customer_id").orderBy("year")
    with_previous = usual.withColumns(
        {"previous_year": F.lag("year").over(previous).cast("int"), "previous_country": F.lag("country").over(previous)}
    )
    return with_previous.where(
        F.col("previous_year").isNotNull() & ~F.col("country").eqNullSafe(F.col("previous_country"))
    ).select("customer_id", "previous_year", "previous_country", "year", "country")
