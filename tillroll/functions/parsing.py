"""Typing of the text columns of an export.

Each parser returns NULL for a value that does not have the exact expected
form.  ``strict`` wrappers turn such a value into a job failure instead, which
is how the clean model treats malformed input: a non-NULL value that does not
parse stops the job rather than silently vanishing.

Spark's own casts are more lenient than the export format (they trim spaces,
accept ``+5``, ``1e3`` or ``2024-2-8``), so every parser first checks the text
against the format and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of the three typed export columns.
QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

PRICE_TYPE = "decimal(18,6)"
STORED_PRICE_TYPE = "decimal(10,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c) -> Column:
    """Optional minus sign and digits, as int; anything else (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike(QUANTITY_PATTERN), c.try_cast("int"))


def parse_price(c) -> Column:
    """Plain decimal text as decimal(18,6), rounded half away from zero at
    the sixth place; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(PRICE_PATTERN), c.try_cast(PRICE_TYPE))


def parse_timestamp(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' naming a real date and time, as timestamp_ntz."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), raw)),
    ).otherwise(parsed)


def strict_quantity(c) -> Column:
    c = _col(c)
    return _strict(c, parse_quantity(c), "quantity")


def strict_price(c) -> Column:
    c = _col(c)
    return _strict(c, parse_price(c), "unit_price")


def strict_timestamp(c) -> Column:
    c = _col(c)
    return _strict(c, parse_timestamp(c), "invoice_date")
