"""Products that customers have not bought yet and are likely to buy."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_positions
from tillroll.operators.normalize import CleanModel
from tillroll.operators.products import merchandise_lines
from tillroll.session import checkpointed

# Places by popularity from which a customer's products are chosen, beyond as
# many places as the customer has products.
PLACES_CONSIDERED = 50


def product_recommendations(
    model: CleanModel, cutoff: _dt.datetime, per_customer: int = 10, considered: int = PLACES_CONSIDERED
) -> DataFrame:
    """The ``per_customer`` products that suit each customer best and that the
    customer had not bought before ``cutoff``; fewer only if fewer exist.

    A factor model of who bought what gives each customer's leaning towards a
    product; it decides among the most popular products that the customer lacks.
    A customer with n products lacks at least ``considered`` of the n +
    ``considered`` most popular ones (or all that exist), so the rows scored grow
    with the purchases and not with customers times products.
    """
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    earlier = model.invoices.where(F.col("invoice_date") < at).select("invoice_no", "customer_id")
    bought = checkpointed(
        merchandise_lines(model).join(earlier, "invoice_no").groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("lines"))
    )
    buyers = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    products = global_positions(buyers, [F.desc("buyers"), F.asc("stock_code")], position_col="place")
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    customers = checkpointed(global_positions(owned, [F.asc("customer_id")], position_col="customer"))
    products = checkpointed(products)
    pairs = checkpointed(
        bought.join(products, "stock_code").join(customers, "customer_id").select(
            F.col("customer").cast("int").alias("customer"), F.col("place").cast("int").alias("place"), F.log1p("lines").cast("float").alias("weight")
        )
    )
    if pairs.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "stock_code")
    factors = ALS(
        userCol="customer", itemCol="place", ratingCol="weight", implicitPrefs=True, rank=8, regParam=0.1, maxIter=6, seed=31
    ).fit(pairs)
    last = products.count() - 1
    places = F.sequence(F.lit(0), F.least(F.col("owned") + considered - 1, F.lit(last)).cast("int"))
    lacking = customers.select(F.col("customer").cast("int").alias("customer"), F.explode(places).alias("place")).join(
        pairs.select("customer", "place"), ["customer", "place"], "left_anti"
    )
    tastes = factors.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste"))
    traits = factors.itemFactors.select(F.col("id").alias("place"), F.col("features").alias("traits"))
    leaning = F.aggregate(F.zip_with("taste", "traits", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = lacking.join(tastes, "customer").join(traits, "place").select("customer", "place", leaning.alias("leaning"))
    best_first = Window.partitionBy("customer").orderBy(F.desc("leaning"), "place")
    best = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= per_customer)
    return best.join(customers, "customer").join(products, "place").select("customer_id", "rank", "stock_code")
