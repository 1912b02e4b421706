"""Money arithmetic, exact in decimals.

No amount ever passes through a double: a double cannot hold 0.1 exactly and
rounds differently from the decimal rule (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """quantity * unit_price * (1 - discount), computed exactly and rounded once,
    half away from zero, to 2 places; NULL if any input is NULL."""
    q = _col(quantity).cast(DecimalType(10, 0))
    exact = q * _col(unit_price) * (F.lit(1).cast(DecimalType(1, 0)) - _col(discount))
    return exact.cast(MONEY)


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity * unit_price, exact (scale 2)."""
    return _col(quantity).cast(DecimalType(10, 0)) * _col(unit_price)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
