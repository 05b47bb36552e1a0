"""Normalisation of the staging export into the four clean tables.

products (stock_code → most frequent description), customers (customer_id →
most frequent country), invoices (one header per invoice with a known
customer) and invoice_lines (valid lines with prices stored to two places).

All four derive from the same kept rows, which lets the line table skip the
two parent-existence joins: a kept line with a known customer always has its
invoice header, and a non-NULL stock code always has its product row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.parsing import STORED_PRICE_TYPE, strict_timestamp
from tillroll.functions.ranking import global_positions, most_frequent
from tillroll.operators.cleaning import has_positive_price, non_cancelled_orders, require_parsable, typed

LINE_ORDER = ("invoice_no", "stock_code", "quantity", "unit_price")


def build_products(kept: DataFrame) -> DataFrame:
    """One row per non-NULL stock code with its most frequent description
    over all kept lines (NULL is a candidate and loses ties)."""
    return most_frequent(kept, "stock_code", "description")


def build_customers(kept: DataFrame) -> DataFrame:
    """One row per known customer with its most frequent country."""
    return most_frequent(kept.where(F.col("customer_id").isNotNull()), "customer_id", "country")


def build_invoices(kept: DataFrame) -> DataFrame:
    """One header per invoice with a known customer: the earliest time and
    the largest customer id, both compared as text, then the time typed."""
    headers = (
        kept.where(F.col("customer_id").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("invoice_date").alias("_first"), F.max("customer_id").alias("customer_id"))
    )
    return headers.select("invoice_no", strict_timestamp("_first").alias("invoice_date"), "customer_id")


def _valid_line_rows(kept: DataFrame) -> DataFrame:
    checked = require_parsable(kept, quantity=True, price=True, timestamp=True)
    return typed(checked).where(
        F.col("customer_id").isNotNull()
        & F.col("stock_code").isNotNull()
        & (F.col("qty") > 0)
        & has_positive_price()
    )


def build_invoice_lines(kept: DataFrame) -> DataFrame:
    """Valid lines: known customer, quantity > 0 and unit_price > 0 (tested
    unrounded), price then stored to two places.  Repeats stay separate."""
    return _valid_line_rows(kept).select(
        "invoice_no",
        "stock_code",
        F.col("qty").alias("quantity"),
        F.round("price", 2).cast(STORED_PRICE_TYPE).alias("unit_price"),
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Dense ids 1..N in order of invoice_no, stock_code, quantity,
    unit_price, computed by the distributed global ranking.

    Identical lines may take their ids in any order, so the scan position
    of each line is added as the last sort key: it spreads a large group of
    identical lines over several range partitions instead of one.
    """
    tagged = lines.withColumn("_scan_order", F.monotonically_increasing_id())
    order = [F.col(c).asc() for c in LINE_ORDER] + [F.col("_scan_order").asc()]
    ranked = global_positions(tagged, order, position_col="_pos")
    return ranked.select((F.col("_pos") + 1).alias("line_id"), *LINE_ORDER)


@dataclass
class CleanModel:
    """The four clean tables, plus the kept staging rows when the model was
    built from staging (which lets analytics fuse header and line work)."""

    products: DataFrame
    customers: DataFrame
    invoices: DataFrame
    lines: DataFrame
    kept: DataFrame | None = None

    def invoice_totals(self) -> DataFrame:
        """Every invoice header with the count, units and revenue of its
        valid lines (zero when it has none).

        From staging this is a single aggregation by invoice number, in
        which the header and the line totals share one shuffle.
        """
        if self.kept is not None:
            rows = require_parsable(self.kept, quantity=True, price=True, timestamp=True)
            rows = typed(rows).where(F.col("customer_id").isNotNull())
            valid = F.col("stock_code").isNotNull() & (F.col("qty") > 0) & has_positive_price()
            revenue = F.col("qty") * F.round("price", 2).cast(STORED_PRICE_TYPE)
            agg = rows.groupBy("invoice_no").agg(
                F.min("invoice_date").alias("_first"),
                F.max("customer_id").alias("customer_id"),
                F.count(F.when(valid, 1)).alias("line_count"),
                F.sum(F.when(valid, F.col("qty"))).alias("units"),
                F.sum(F.when(valid, revenue)).alias("revenue"),
            )
            return agg.select(
                "invoice_no",
                strict_timestamp("_first").alias("invoice_date"),
                "customer_id",
                "line_count",
                F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                F.coalesce("revenue", F.lit(0)).alias("revenue"),
            )
        per_invoice = self.lines.groupBy("invoice_no").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        )
        joined = self.invoices.join(per_invoice, "invoice_no", "left")
        return joined.select(
            "invoice_no",
            "invoice_date",
            "customer_id",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"),
        )

    def line_facts(self) -> DataFrame:
        """Valid lines with their revenue and their invoice header's time,
        month and customer.

        Lines join their headers on invoice number.  A join (rather than a
        window over each invoice's rows) lets adaptive execution split an
        invoice holding a large share of the lines across tasks.
        """
        facts = self.lines.join(self.invoices, "invoice_no")
        return facts.withColumns(
            {
                "revenue": F.col("quantity") * F.col("unit_price"),
                "month": month_start("invoice_date"),
            }
        )


def build_model(raw: DataFrame) -> CleanModel:
    """Normalise a staging DataFrame into the clean model (lazily)."""
    kept = non_cancelled_orders(raw)
    return CleanModel(
        products=build_products(kept),
        customers=build_customers(kept),
        invoices=build_invoices(kept),
        lines=build_invoice_lines(kept),
        kept=kept,
    )


def table_row_counts(model: CleanModel) -> DataFrame:
    """Four-row load reconciliation: rows held by each clean table."""
    parts = [
        model.products.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("products").alias("table_name"), "row_count"),
        model.customers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("customers").alias("table_name"), "row_count"),
        model.invoices.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("invoices").alias("table_name"), "row_count"),
        model.lines.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("invoice_lines").alias("table_name"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
