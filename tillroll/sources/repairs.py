"""Repairing export records whose quantity, price or date is plain to a reader
but has another form than the export's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import PRICE_PATTERN, QUANTITY_PATTERN, parse_timestamp
from tillroll.sources.exports import record_failure

# Digits, or groups of three behind thousands commas.
_WHOLE = r"([0-9]+|[0-9]{1,3}(,[0-9]{3})+)"
WRITTEN_QUANTITY = rf"^-?{_WHOLE}(\.0+)?\z"
WRITTEN_PRICE = rf"^-?£?{_WHOLE}(\.[0-9]+)?\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})(:[0-9]{2})?\z"


def _trimmed(name: str) -> Column:
    return F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def repaired_quantity() -> Column:
    """'1,200' and '1.0' as '1200' and '1'; NULL if the meaning is not plain."""
    text = _trimmed("quantity")
    return F.when(text.rlike(WRITTEN_QUANTITY), F.regexp_replace(text, r",|\.0+\z", ""))


def repaired_price() -> Column:
    """'-£1,200.50' as '-1200.50'; NULL if the meaning is not plain."""
    text = _trimmed("unit_price")
    return F.when(text.rlike(WRITTEN_PRICE), F.regexp_replace(text, "[,£]", ""))


def repaired_date() -> Column:
    """'31/12/2024 10:15' as '2024-12-31 10:15:00'; NULL if there is no such time."""
    text = _trimmed("invoice_date")
    part = [F.regexp_extract(text, DAY_FIRST, group) for group in range(6)]
    seconds = F.when(part[5] == "", ":00").otherwise(part[5])
    day_first = F.concat(part[3], F.lit("-"), part[2], F.lit("-"), part[1], F.lit(" "), part[4], seconds)
    written = F.when(text.rlike(DAY_FIRST), day_first).otherwise(text)
    return F.when(parse_timestamp(written).isNotNull(), written)


def repaired(staged: DataFrame) -> DataFrame:
    """The staged records that fail a check and can be repaired in every value that
    fails, with those values in the export's own form and all others unchanged."""
    well_formed = {
        "quantity": F.col("quantity").rlike(QUANTITY_PATTERN),
        "unit_price": F.col("unit_price").rlike(PRICE_PATTERN),
        "invoice_date": parse_timestamp("invoice_date").isNotNull(),
    }
    repairs = {"quantity": repaired_quantity(), "unit_price": repaired_price(), "invoice_date": repaired_date()}
    # NULL for a value that fails and stays so.
    fixed = {f"_{name}": F.when(well_formed[name], F.col(name)).otherwise(repair) for name, repair in repairs.items()}
    rows = staged.where(record_failure().isNotNull()).withColumns(fixed)
    for name in repairs:
        rows = rows.where(F.col(name).isNull() | F.col(f"_{name}").isNotNull())
    return rows.withColumns({name: F.col(f"_{name}") for name in repairs}).drop(*fixed)
