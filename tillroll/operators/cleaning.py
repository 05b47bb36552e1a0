"""The cleaning rule shared by profiling and normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_price, parse_quantity, parse_timestamp

CANCELLATION_PREFIX = "C"


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Invoice numbers starting with the (case-sensitive) cancellation prefix."""
    return F.col("invoice_no").startswith(prefix)


def is_kept(prefix: str = CANCELLATION_PREFIX) -> Column:
    """A line is kept when it has an invoice number that is not a cancellation."""
    return F.col("invoice_no").isNotNull() & ~F.col("invoice_no").startswith(prefix)


def non_cancelled_orders(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Drop cancellation lines and lines without an invoice number.

    Only the capital prefix cancels; every other row, including repeats and
    rows without a customer or with odd values, is kept unchanged.
    """
    return raw.where(is_kept(prefix))


def require_parsable(
    df: DataFrame,
    quantity: bool = True,
    price: bool = True,
    timestamp: bool = False,
    only_where: Column | None = None,
) -> DataFrame:
    """Fail the job on a non-NULL quantity, unit_price or invoice_date that
    does not parse (only on rows matching ``only_where`` when given).

    The check is a filter that is always true for well-formed rows, so it
    survives column pruning even when the typed value is not used later.
    """
    problems = []
    if quantity:
        problems.append((F.col("quantity").isNotNull() & parse_quantity("quantity").isNull(), "quantity", "quantity"))
    if price:
        problems.append((F.col("unit_price").isNotNull() & parse_price("unit_price").isNull(), "unit_price", "unit_price"))
    if timestamp:
        problems.append(
            (F.col("invoice_date").isNotNull() & parse_timestamp("invoice_date").isNull(), "invoice_date", "invoice_date")
        )
    if not problems:
        return df
    check = F.lit(True)
    for bad, name, column in reversed(problems):
        if only_where is not None:
            bad = only_where & bad
        check = F.when(bad, F.raise_error(F.concat(F.lit(f"malformed {name}: "), F.col(column)))).otherwise(check)
    return df.where(check)


def has_positive_price() -> Column:
    """Whether the price of a ``typed`` row is above zero before rounding:
    0.0000001 is, though its typed value is zero."""
    price = F.col("price")
    return (price > 0) | ((price == 0) & F.col("unit_price").rlike("^[0-9.]*[1-9]"))


def typed(df: DataFrame) -> DataFrame:
    """Add parsed ``qty``, ``price`` and ``ts`` columns (NULL when malformed;
    combine with ``require_parsable`` for strict jobs)."""
    return df.withColumns(
        {
            "qty": parse_quantity("quantity"),
            "price": parse_price("unit_price"),
            "ts": parse_timestamp("invoice_date"),
        }
    )
