"""Line pricing: net revenue, discount amount and promotion tier.

Money is rounded per line, to cents, halves away from zero, and net and
discount are rounded separately (so together they may differ from the gross
price by a cent). Both are computed in exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_MONEY = T.DecimalType(18, 2)

# Promotion tier labels and the discount boundaries between them: a rate of
# exactly 0 is unpromoted, below 0.05 low, below 0.08 medium, anything else
# (0.08 and above, and a missing rate) high.
NO_PROMOTION = "No Promotion"
LOW_DISCOUNT = "Low Discount"
MEDIUM_DISCOUNT = "Medium Discount"
HIGH_DISCOUNT = "High Discount"
LOW_BOUND = Decimal("0.05")
MEDIUM_BOUND = Decimal("0.08")

TIERS = (NO_PROMOTION, LOW_DISCOUNT, MEDIUM_DISCOUNT, HIGH_DISCOUNT)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(price, discount) -> Column:
    """``round(price * (1 - discount), 2)`` as ``decimal(18,2)``; null on null input."""
    return F.round(_col(price) * (F.lit(1) - _col(discount)), 2).cast(LINE_MONEY)


def discount_amount(price, discount) -> Column:
    """``round(price * discount, 2)`` as ``decimal(18,2)``; null on null input."""
    return F.round(_col(price) * _col(discount), 2).cast(LINE_MONEY)


def promotion_tier(discount, low: Decimal = LOW_BOUND, medium: Decimal = MEDIUM_BOUND) -> Column:
    """Tier of a discount rate; the first matching rule wins."""
    d = _col(discount)
    return (F.when(d == F.lit(Decimal("0")), F.lit(NO_PROMOTION))
            .when(d < F.lit(low), F.lit(LOW_DISCOUNT))
            .when(d < F.lit(medium), F.lit(MEDIUM_DISCOUNT))
            .otherwise(F.lit(HIGH_DISCOUNT)))
