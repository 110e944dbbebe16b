"""Exact decimal arithmetic for money and rates.

Spark's decimal division rounds its quotient to a fixed number of places
before any later ``round`` runs, so ``round(a / b, 2)`` can round twice. The
helpers here round a ratio of two decimals to ``scale`` places in one step,
halves away from zero, using only exact decimal operations (multiply,
remainder, and the division of an exact multiple).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_integer(c: Column, places: int) -> Column:
    """``c`` times ``10**places`` as an integer decimal (exact for c's scale <= places)."""
    return (c.cast(T.DecimalType(38, places)) * F.lit(10 ** places)).cast(T.DecimalType(38, 0))


def round_ratio(numerator, denominator, scale: int = 2, input_scale: int = 2) -> Column:
    """``round(numerator / denominator, scale)``, exact, halves away from zero.

    Both inputs are decimals or integers with at most ``input_scale`` places.
    The result is null when the denominator is null or zero, or the numerator
    is null. Returns ``decimal(38, scale)``.
    """
    n = _as_integer(_col(numerator), input_scale)
    d = _as_integer(_col(denominator), input_scale)
    an, ad = F.abs(n), F.abs(d)
    # floor(|n|/|d| * 10^scale + 1/2) == floor((2*|n|*10^scale + |d|) / (2*|d|))
    x = (an * F.lit(2 * 10 ** scale) + ad).cast(T.DecimalType(38, 0))
    y = (ad * F.lit(2)).cast(T.DecimalType(38, 0))
    q = ((x - x % y) / y).cast(T.DecimalType(38, 0))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(T.DecimalType(38, scale))) \
        .otherwise(value)


def round_pct(numerator, denominator, scale: int = 2) -> Column:
    """``round(numerator / denominator * 100, scale)``, exact."""
    return round_ratio(_col(numerator).cast(T.DecimalType(38, 2)) * F.lit(100), denominator, scale)


def round_mean(total, count, scale: int = 2, times: int = 1) -> Column:
    """``round(total / count * times, scale)`` for a mean built from a sum and a count."""
    num = _col(total).cast(T.DecimalType(38, 2))
    if times != 1:
        num = num * F.lit(times)
    return round_ratio(num, _col(count).cast(T.DecimalType(38, 0)), scale)


def exact_mean(c, scale: int = 2, times: int = 1) -> Column:
    """Aggregate: mean of the non-null values of ``c`` times ``times``, rounded exactly."""
    col = _col(c)
    return round_mean(F.sum(col), F.count(col), scale, times)
