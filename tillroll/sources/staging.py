"""The staging table: eight nullable text columns, named by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])


class StagingShapeError(ValueError):
    """A source does not have exactly the eight staging columns."""


def conform_staging(source: DataFrame) -> DataFrame:
    """Present an eight-column source as the staging table.

    Columns are renamed by position and held as nullable text; values are
    not trimmed, re-cased or de-duplicated.  A source with another column
    count is refused before any row is read.
    """
    if len(source.columns) != len(STAGING_COLUMNS):
        raise StagingShapeError(
            f"staging needs {len(STAGING_COLUMNS)} columns, source has {len(source.columns)}"
        )
    return source.toDF(*STAGING_COLUMNS).select(*[F.col(name).cast("string") for name in STAGING_COLUMNS])


def load_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Bulk-load headerless eight-field CSV files as staging rows.

    Double quotes quote fields and are doubled inside them; an empty field
    is NULL.  ``multiline`` lets quoted fields hold line breaks, which stops
    Spark from splitting a file across tasks; turn it off for very large
    files known to hold none.  A malformed record fails the load.
    """
    reader = (
        spark.read.schema(STAGING_SCHEMA)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
    )
    return conform_staging(reader.csv(path))
