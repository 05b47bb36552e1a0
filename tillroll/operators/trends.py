"""Revenue series and basket, product and return reports over valid lines.

Month is always the first day of the invoice header's calendar month.
Per-invoice totals are formed first wherever the report does not need
line detail, so later groupings see one row per invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, year_month_text
from tillroll.functions.money import ratio2, round2
from tillroll.operators.cleaning import require_parsable, typed
from tillroll.operators.normalize import CleanModel


def _invoices_with_lines(model: CleanModel) -> DataFrame:
    totals = model.invoice_totals().where(F.col("line_count") > 0)
    return totals.withColumn("month", month_start("invoice_date"))


def monthly_revenue(model: CleanModel) -> DataFrame:
    """Revenue per calendar month of the invoice header, all countries."""
    grouped = _invoices_with_lines(model).groupBy("month").agg(F.sum("revenue").alias("_revenue"))
    return grouped.select("month", round2("_revenue").alias("revenue")).orderBy(F.asc_nulls_last("month"))


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """'YYYY-MM' series with running total and growth over the previous
    listed month (gaps skipped; NULL first and after a zero month).  The
    window runs over one row per month."""
    ordered = Window.orderBy(F.asc_nulls_last("month"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("revenue").over(ordered)
    out = monthly.select(
        "month",
        "revenue",
        F.sum("revenue").over(running).alias("_running"),
        previous.alias("_previous"),
    )
    return out.select(
        year_month_text("month").alias("month"),
        F.col("revenue").alias("monthly_revenue"),
        round2("_running").alias("running_total"),
        ratio2((F.col("revenue") - F.col("_previous")) * 100, "_previous", scale=2).alias("monthly_growth_percentage"),
    ).orderBy(F.asc_nulls_last("month"))


def country_revenue_trend(model: CleanModel) -> DataFrame:
    """Monthly revenue per customer country with a per-country running total."""
    per_customer_month = _invoices_with_lines(model).groupBy("customer_id", "month").agg(
        F.sum("revenue").alias("_revenue")
    )
    with_country = per_customer_month.join(model.customers, "customer_id")
    grouped = with_country.groupBy("country", "month").agg(F.sum("_revenue").alias("_revenue"))
    running = Window.partitionBy("country").orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grouped.select(
        "country",
        "month",
        round2("_revenue").alias("revenue"),
        round2(F.sum("_revenue").over(running)).alias("running_total"),
    ).orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("month"))


def new_vs_returning_revenue(months: DataFrame) -> DataFrame:
    """Monthly revenue split between customers in their first month and
    customers who started earlier.  ``months`` is
    ``cohorts.customer_months`` (first month over all invoices)."""
    buying = months.where(F.col("invoices_with_lines") > 0)
    is_new = F.col("first_month") == F.col("month")
    grouped = buying.groupBy("month").agg(
        F.sum(F.when(is_new, F.col("revenue")).otherwise(0)).alias("_new"),
        F.sum(F.when(~is_new, F.col("revenue")).otherwise(0)).alias("_returning"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
    )
    return grouped.select(
        "month",
        round2("_new").alias("new_revenue"),
        round2("_returning").alias("returning_revenue"),
        "new_customers",
        "returning_customers",
    ).orderBy(F.asc_nulls_last("month"))


def product_monthly_units(model: CleanModel) -> DataFrame:
    """Units, revenue and lines per product and header month."""
    grouped = model.line_facts().groupBy("stock_code", "month").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.select("stock_code", "month", "units", round2("_revenue").alias("revenue"), "lines")


def invoice_size_distribution(model: CleanModel) -> DataFrame:
    """Basket size of every invoice with valid lines: lines, distinct
    products, units and revenue, with the header's customer."""
    per_pair = model.lines.groupBy("invoice_no", "stock_code").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
    )
    grouped = per_pair.groupBy("invoice_no").agg(
        F.sum("_lines").cast("long").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_products"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").alias("_revenue"),
    )
    return grouped.join(model.invoices, "invoice_no").select(
        "invoice_no", "customer_id", "line_count", "distinct_products", "units", round2("_revenue").alias("revenue")
    )


def returns_by_product(raw: DataFrame, model: CleanModel) -> DataFrame:
    """Returned units (negative quantities on any invoiced row) per stock
    code against units sold on valid lines, with the return ratio."""
    rows = typed(require_parsable(raw.where(F.col("invoice_no").isNotNull()), quantity=True, price=False))
    returns = rows.where(F.col("qty") < 0).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("qty")).cast("long").alias("returned_units"),
    )
    sold = model.lines.groupBy("stock_code").agg(F.sum("quantity").cast("long").alias("_sold"))
    joined = returns.join(sold, "stock_code", "left")
    return joined.select(
        "stock_code",
        "return_lines",
        "returned_units",
        F.coalesce("_sold", F.lit(0)).cast("long").alias("sold_units"),
        ratio2(F.col("returned_units") * 100, F.col("_sold")).alias("return_ratio"),
    )


def product_price_history(model: CleanModel) -> DataFrame:
    """Per product and header month: lines, distinct stored prices, lowest,
    highest and usual price (the price on most lines, ties to the lowest).
    Shows price changes and price-entry errors over time."""
    per_price = model.line_facts().groupBy("stock_code", "month", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_price.groupBy("stock_code", "month").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("unit_price").alias("price"))).alias("_usual"),
    )
    return grouped.select(
        "stock_code", "month", "lines", "distinct_prices", "lowest_price", "highest_price",
        F.col("_usual.price").alias("usual_price"),
    )
