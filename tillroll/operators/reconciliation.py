"""What became of every exported record on its way to the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round2
from tillroll.operators.cleaning import has_positive_price, is_cancellation, require_parsable, typed

# Twelve decimal places of a price count towards a value.
EXACT_PRICE_TYPE = "decimal(27,12)"


def load_reconciliation(raw: DataFrame, judged: DataFrame) -> DataFrame:
    """Records and their value by source and outcome.

    ``raw`` is the bulk export; ``judged`` holds the records of the received files
    with the ``reason`` why they were refused, if any.  A record has the first
    outcome that applies: it was rejected, has no invoice number, is a cancellation,
    lacks its customer or product, has no positive quantity or price, or was loaded
    as an invoice line.  A number too large to store counts as missing, as it does
    when records are merged.  A malformed number in the bulk export stops the job.
    """
    bulk = require_parsable(raw).withColumns({"source": F.lit("raw_transactions"), "reason": F.lit(None).cast("string")})
    received = judged.withColumn("source", F.col("file_id").cast("string"))
    records = typed(bulk.unionByName(received.select(*bulk.columns)))
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("invoice_no").isNull(), "no_invoice")
        .when(is_cancellation(), "cancelled")
        .when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("stock_code").isNull(), "no_product")
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), "quantity")
        .when(F.col("price").isNull() | ~has_positive_price(), "price")
        .otherwise("loaded")
    )
    value = F.when(F.col("reason").isNull(), F.col("qty") * F.col("unit_price").try_cast(EXACT_PRICE_TYPE))
    totals = records.select("source", outcome.alias("outcome"), value.alias("value")).groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("records"), F.sum("value").alias("value")
    )
    return totals.select(
        "source", "outcome", "records",
        F.when(F.col("outcome") != "rejected", F.coalesce(round2("value"), F.lit(0))).cast("decimal(38,2)").alias("value"),
    )
