"""Cancellations set against the sales that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.cleaning import CANCELLATION_PREFIX, require_parsable, typed
from tillroll.operators.normalize import CleanModel
from tillroll.session import stored

_PAIR = ("customer_id", "stock_code")


def cancelled_units(raw: DataFrame) -> DataFrame:
    """Units cancelled per customer, product and time, from cancellation rows
    with all three; a quantity or time that does not parse fails the job."""
    rows = require_parsable(raw.where(F.col("invoice_no").startswith(CANCELLATION_PREFIX)), price=False, timestamp=True)
    known = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("ts").isNotNull()
    cancelled = typed(rows).where(known & (F.col("qty") < 0))
    return cancelled.groupBy(*_PAIR, F.col("ts").alias("at")).agg(F.sum(-F.col("qty").cast("long")).alias("units"))


def reversed_sales(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """``sales`` (customer_id, stock_code, at, invoice_no, unit_price, units) with
    the units that cancellations take back from each (``reversed_units``).

    A cancelled unit takes back the unit sold last that is still there.  The units
    of a customer and product form a stack: sales raise it, cancellations lower it,
    never below zero.  Of a sale those units stay that lie below the lowest height
    reached afterwards, so running sums and minima say what becomes of each sale,
    and Spark can spill even a very large stack to disk.
    """
    events = sales.select(*_PAIR, "at", F.lit(0).alias("kind"), "invoice_no", "unit_price", "units").unionByName(
        cancelled.select(*_PAIR, "at", F.lit(1).alias("kind"), (-F.col("units")).alias("units")), allowMissingColumns=True
    )
    order = ("at", "kind", "invoice_no", "unit_price")
    so_far = Window.partitionBy(*_PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy(*_PAIR).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = events.withColumn("_sum", F.sum("units").over(so_far)).withColumn(
        "_height", F.col("_sum") - F.least(F.min("_sum").over(so_far), F.lit(0))
    )
    lowest = heights.withColumn("_lowest", F.min("_height").over(from_here)).where("kind = 0")
    below = F.col("_height") - F.col("units")
    return lowest.select(
        *_PAIR, "at", "invoice_no", "unit_price", "units", (F.col("_height") - F.greatest(below, F.col("_lowest"))).alias("reversed_units")
    )


def net_invoice_revenue(raw: DataFrame, model: CleanModel) -> DataFrame:
    """Gross, reversed and net revenue of each invoice with valid lines.

    Equal lines of an invoice count as one sale.  Of sales at one time the greatest
    invoice number is taken back first, then the highest price.  Cancelled units
    without an earlier sale are ignored, and sales without a time stay whole.
    Most products are never returned by their buyer: only the sales of the others are
    grouped and put in order.
    """
    cancelled = stored(cancelled_units(raw), "cancelled-units")
    pairs = cancelled.select(*[F.col(c).alias(f"_{c}") for c in _PAIR]).distinct()
    returned = F.expr("at is not null and customer_id = _customer_id and stock_code = _stock_code")
    facts = model.lines.join(model.invoices, "invoice_no").withColumnRenamed("invoice_date", "at")
    facts = facts.withColumn("units", F.col("quantity").cast("long"))
    sales = facts.join(pairs, returned, "left_semi").groupBy(*_PAIR, "at", "invoice_no", "unit_price").agg(F.sum("units").alias("units"))
    columns = ("invoice_no", "unit_price", "units", "reversed_units")
    touched = reversed_sales(sales, cancelled).select(*columns)
    whole = facts.join(pairs, returned, "left_anti").withColumn("reversed_units", F.lit(0).cast("long")).select(*columns)
    totals = touched.unionByName(whole).groupBy("invoice_no").agg(
        F.sum(F.col("units") * F.col("unit_price")).cast(MONEY_TYPE).alias("gross_revenue"),
        F.sum("reversed_units").alias("reversed_units"),
        F.sum(F.col("reversed_units") * F.col("unit_price")).cast(MONEY_TYPE).alias("reversed_revenue"),
    )
    return totals.withColumn("net_revenue", (F.col("gross_revenue") - F.col("reversed_revenue")).cast(MONEY_TYPE))
