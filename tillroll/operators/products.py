"""Product rankings over valid invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import ratio2, round2
from tillroll.functions.ranking import running_totals
from tillroll.operators.normalize import CleanModel
from tillroll.session import checkpointed

# Administrative items that are not merchandise: postage, manual entries and
# dotcom postage, matched exactly against the stock code or the description.
ADMINISTRATIVE_ITEMS = ("POSTAGE", "Manual", "DOTCOM POSTAGE")


# Products of one basket that one task pairs with the rest of it.
PRODUCTS_PER_PART = 500


def product_totals(lines: DataFrame) -> DataFrame:
    """Units and revenue per stock code (revenue from the stored price)."""
    return lines.groupBy("stock_code").agg(
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
    )


def top_products(model: CleanModel, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue products, administrative items included.

    The top-k runs on the per-product totals before the description join,
    so only ``n`` rows meet the products table.
    """
    totals = product_totals(model.lines).select(
        "stock_code", "total_units_sold", round2("_revenue").alias("total_revenue")
    )
    best = totals.orderBy(F.desc("total_revenue"), F.asc("stock_code")).limit(n)
    described = model.products.join(F.broadcast(best), "stock_code")
    return described.select("stock_code", "description", "total_units_sold", "total_revenue").orderBy(
        F.desc("total_revenue"), F.asc("stock_code")
    )


def merchandise(products: DataFrame, exclude=ADMINISTRATIVE_ITEMS) -> DataFrame:
    """The products without administrative items (a code or description equal
    to one of ``exclude``; a NULL description does not exclude)."""
    return products.where(
        ~F.col("stock_code").isin(*exclude) & ~F.coalesce(F.col("description").isin(*exclude), F.lit(False))
    )


def merchandise_lines(model: CleanModel) -> DataFrame:
    """The valid lines without administrative items."""
    return model.lines.join(merchandise(model.products).select("stock_code"), "stock_code", "left_semi")


def product_abc_classes(model: CleanModel) -> DataFrame:
    """Every product by its share of revenue: A while the products before it
    have less than 80% of all revenue, B below 95%, else C.

    Ranks and running totals are exact over the whole range and come from a
    distributed sort.
    """
    totals = product_totals(merchandise_lines(model)).select("stock_code", round2("_revenue").alias("total_revenue"))
    ranked = running_totals(totals, [F.desc("total_revenue"), F.asc("stock_code")], "total_revenue", "_place", "_running", "_all")
    earlier = (F.col("_running") - F.col("total_revenue")) * 100
    return ranked.select(
        "stock_code",
        "total_revenue",
        (F.col("_place") + 1).alias("revenue_rank"),
        ratio2(F.col("_running") * 100, "_all", scale=2).alias("cumulative_percentage"),
        F.when(earlier < F.col("_all") * 80, "A").when(earlier < F.col("_all") * 95, "B").otherwise("C").alias("abc_class"),
    )


def products_bought_together(model: CleanModel, least_share: int = 1000) -> DataFrame:
    """Pairs of products on one invoice, for pairs on at least one in
    ``least_share`` of all invoices.

    Only products that are frequent enough themselves can be in such a pair, so
    the others go first; at most ``least_share`` times the mean number of products
    on an invoice are left.  A large basket is cut into parts of its products that
    are paired with all of them in different tasks.
    """
    items = checkpointed(merchandise_lines(model).select("invoice_no", "stock_code").distinct())
    baskets = items.agg(F.count_distinct("invoice_no")).first()[0]
    counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * least_share >= baskets)
    frequent = items.join(counts.select("stock_code"), "stock_code", "left_semi")
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("invoice_no")) / F.lit(PRODUCTS_PER_PART)).cast("int")
    frequent = checkpointed(frequent.withColumn("parts", parts))
    first = frequent.select("invoice_no", F.pmod(F.xxhash64("stock_code"), "parts").cast("int").alias("part"), F.col("stock_code").alias("product_a"))
    second = frequent.select("invoice_no", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("stock_code").alias("product_b"))
    pairs = first.join(second, ["invoice_no", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("invoices_together")
    ).where(F.col("invoices_together") * least_share >= baskets)
    together = F.col("invoices_together").cast("double")
    return (
        pairs.join(counts.select(F.col("stock_code").alias("product_a"), F.col("n").alias("with_a")), "product_a")
        .join(counts.select(F.col("stock_code").alias("product_b"), F.col("n").alias("with_b")), "product_b")
        .select(
            "product_a", "product_b", "invoices_together", (together / F.col("with_a")).alias("confidence_a_to_b"),
            (together / F.col("with_b")).alias("confidence_b_to_a"), (together * baskets / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
        )
    )


def merchandise_performance(model: CleanModel, exclude=ADMINISTRATIVE_ITEMS, n: int = 10) -> DataFrame:
    """``top_products`` without administrative items."""
    totals = product_totals(model.lines).join(merchandise(model.products, exclude), "stock_code")
    out = totals.select(
        "stock_code", "description", "total_units_sold", round2("_revenue").alias("total_revenue")
    )
    return out.orderBy(F.desc("total_revenue"), F.asc("stock_code")).limit(n)
