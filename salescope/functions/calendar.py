"""Calendar attributes of a date, as used by the date dimension and sales table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(d), "month")


def quarter_start(d) -> Column:
    """First day of the quarter, as a date."""
    return F.trunc(_col(d), "quarter")


def month_name(d) -> Column:
    """Three-letter English month name, such as ``Jan``."""
    return F.date_format(_col(d), "MMM")


def quarter_label(d) -> Column:
    """``Q`` followed by the quarter number."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def whole_days_since(start_date, ts) -> Column:
    """Whole days from the start of ``start_date`` to timestamp ``ts``, rounded down.

    For a time-zone-free timestamp this is the day difference of its calendar
    date, which needs no time zone and no floating point.
    """
    return F.datediff(_col(ts).cast("date"), _col(start_date)).cast("bigint")
