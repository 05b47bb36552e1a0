"""Calendar helpers for zoneless timestamps.

Months are exposed as the DateType of their first day.  ``trunc`` on a date
is used rather than ``date_trunc``, which would turn a zoneless timestamp
into a session-zoned one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_of(c) -> Column:
    return F.to_date(_col(c))


def year_month_text(c) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def year_text(c) -> Column:
    return F.date_format(_col(c), "yyyy")


def padded_month_name(c) -> Column:
    """English month name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_col(c), "MMMM"), 9, " ")


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (12 × years + months)."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
