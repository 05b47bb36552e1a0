"""When customers come back, what they reorder, and what products will sell."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.normalize import CleanModel
from tillroll.operators.products import merchandise_lines


def customer_return_curve(invoices: DataFrame) -> DataFrame:
    """Share of new customers who bought again within so many days.

    One row for each number of days after which a customer came back.  Customers
    without a second purchase day count as observed until the latest invoice, so
    those who joined lately do not look like lost ones.
    """
    days = invoices.select("customer_id", F.to_date("invoice_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    latest = days.agg(F.max("day")).scalar()
    # A customer has at most one row for each calendar day.
    first_two = days.groupBy("customer_id").agg(F.slice(F.sort_array(F.collect_list("day")), 1, 2).alias("days"))
    returned = F.size("days") == 2
    observed = first_two.select(
        F.when(returned, F.datediff(F.col("days")[1], F.col("days")[0])).otherwise(F.datediff(latest, F.col("days")[0])).alias("days"), returned.alias("returned")
    )
    counts = observed.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned"))
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(later)).where("returned > 0")
    return at_risk.select(
        "days", "at_risk", "returned", (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)).alias("share_returned")
    )


def customer_reorder_cycles(model: CleanModel, least_days: int = 3) -> DataFrame:
    """Products that a customer bought on at least ``least_days`` days, with the
    median gap between those days and how far the next order is overdue on the day
    after the latest invoice."""
    facts = merchandise_lines(model).join(model.invoices, "invoice_no").where(F.col("invoice_date").isNotNull())
    days = facts.select("customer_id", "stock_code", F.to_date("invoice_date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("customer_id", "stock_code").orderBy("day"))
    cycles = days.withColumn("gap", F.datediff("day", before)).groupBy("customer_id", "stock_code").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.median("gap").alias("usual_gap"), F.max("day").alias("last_purchase")
    )
    today = F.date_add(F.to_date(model.invoices.agg(F.max("invoice_date")).scalar()), 1)
    return cycles.where(F.col("purchase_days") >= least_days).withColumn(
        "days_overdue", F.datediff(today, "last_purchase") - F.col("usual_gap")
    )


# Days in a quarter, and the blends of past quarters that a forecast may use: the
# weight of each of the four latest, newest first.
QUARTER_DAYS = 91
_BLENDS = tuple(
    tuple(scale * weight for weight in weights)
    for weights in ((1, 0, 0, 0), (0.7, 0.3, 0, 0), (0.5, 0.5, 0, 0), (0.4, 0.3, 0.2, 0.1), (0.25, 0.25, 0.25, 0.25))
    for scale in (1.0, 0.9, 0.8, 0.7)
)


def product_demand_forecast(model: CleanModel, cutoff: _dt.datetime) -> DataFrame:
    """Units that each product sold before ``cutoff`` will sell in the 91 days after
    it, with the units it did sell.

    A forecast is a blend of the product's past quarters.  Which one is decided by
    the past: each is tried on the latest quarter before the cutoff, from earlier
    ones alone, and the one with the smallest total error is taken.
    """
    facts = model.lines.join(model.invoices, "invoice_no").where(F.col("invoice_date").isNotNull())
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def sold(quarter: int) -> F.Column:
        """Units sold in a quarter: 0 starts at the cutoff, 1 is the one before."""
        starts, ends = (at - F.expr(f"interval {QUARTER_DAYS * n} days") for n in (quarter, quarter - 1))
        inside = (F.col("invoice_date") >= starts) & (F.col("invoice_date") < ends)
        return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0)).cast("long").alias(f"q{quarter}")

    history = facts.groupBy("stock_code").agg(F.min("invoice_date").alias("first"), *[sold(n) for n in range(6)]).where(F.col("first") < at)

    def blend(weights: tuple[float, ...], newest: int) -> F.Column:
        return sum((F.lit(float(w)) * F.col(f"q{newest + i}") for i, w in enumerate(weights)), F.lit(0.0))

    errors = history.agg(*[F.sum(F.abs(blend(weights, 2) - F.col("q1"))).alias(f"e{i}") for i, weights in enumerate(_BLENDS)]).first()
    best = min(range(len(_BLENDS)), key=lambda i: (errors[i] or 0.0, i))
    return history.select("stock_code", blend(_BLENDS[best], 1).alias("forecast_units"), F.col("q0").alias("actual_units"))
