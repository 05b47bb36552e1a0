"""Exact money arithmetic.

Amounts are decimals end to end.  Results are rounded once, half away from
zero, from the exact value: Spark's ``avg`` and decimal ``/`` round to six
places first, which can move the second decimal (a true mean of 0.00499975
would come out as 0.01), so ratios go through integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c) -> Column:
    """Round a decimal half away from zero to 2 places as decimal(38,2)."""
    return F.round(_col(c), 2).cast(MONEY_TYPE)


def ratio2(numerator, denominator, scale: int = 0) -> Column:
    """numerator / denominator, rounded half away from zero to 2 places.

    Both operands must be exact with at most ``scale`` decimal places.  They
    are scaled to integers N and D, and the result in hundredths is
    sign(N·D) × ((200·|N| + |D|) div (2·|D|)).  NULL when the denominator is
    0 or NULL.
    """
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    n = (_col(numerator).cast("decimal(38,%d)" % scale) * factor).cast("decimal(38,0)")
    d = (_col(denominator).cast("decimal(38,%d)" % scale) * factor).cast("decimal(38,0)")
    hundredths = F.call_function(
        "div",
        (F.abs(n) * F.lit(200).cast("decimal(38,0)") + F.abs(d)).cast("decimal(38,0)"),
        (F.abs(d) * F.lit(2).cast("decimal(38,0)")).cast("decimal(38,0)"),
    )
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast(MONEY_TYPE))


def truncated_percent(part, whole) -> Column:
    """(100 × part) div whole for integer counts, shown with two decimals."""
    whole = _col(whole)
    return F.when(
        whole != 0,
        F.call_function("div", _col(part) * F.lit(100), whole).cast(MONEY_TYPE),
    )
