"""Merging freshly built dimension rows into a published table.

A full outer join on the key classifies every row: 'insert' (new only),
'update' (value changed, NULL-safe), 'unchanged' (equal, two NULLs equal)
and 'kept' (published only).  Inserted and updated rows take the run time
as ``published_at``; the others keep their published row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_dimension(published: DataFrame, fresh: DataFrame, key: str, value: str, run_time: _dt.datetime) -> DataFrame:
    old = published.select(
        key, F.col(value).alias("_old"), F.col("published_at").cast("timestamp_ntz").alias("_old_at"), F.lit(True).alias("_in_old")
    )
    new = fresh.select(key, F.col(value).alias("_new"), F.lit(True).alias("_in_new"))
    joined = old.join(new, key, "full_outer")
    in_old = F.coalesce("_in_old", F.lit(False))
    in_new = F.coalesce("_in_new", F.lit(False))
    change = (
        F.when(in_new & ~in_old, F.lit("insert"))
        .when(in_new & in_old & ~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
        .when(in_new & in_old, F.lit("unchanged"))
        .otherwise(F.lit("kept"))
    )
    stamp = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    labelled = joined.withColumn("change", change)
    refreshed = F.col("change").isin("insert", "update")
    return labelled.select(
        key,
        F.when(refreshed, F.col("_new")).otherwise(F.col("_old")).alias(value),
        F.when(refreshed, stamp).otherwise(F.col("_old_at")).alias("published_at"),
        "change",
    )


def upsert_customers(published: DataFrame, customers: DataFrame, run_time: _dt.datetime) -> DataFrame:
    return merge_dimension(published, customers, "customer_id", "country", run_time)


def upsert_products(published: DataFrame, products: DataFrame, run_time: _dt.datetime) -> DataFrame:
    return merge_dimension(published, products, "stock_code", "description", run_time)
