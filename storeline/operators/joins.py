"""Size-checked broadcast.

A join side is broadcast only after its size has been measured: the side is
counted (the count stops one row past the limit) and the row count times
the schema's row width must fit the budget. Beyond the budget the join
stays a shuffle join, which adaptive execution can still turn into a
broadcast from its own runtime measurement, or split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUDGET_BYTES = 64 * 1024 * 1024


# Bytes assumed per value: fixed-width types take 8, text and anything nested 64.
_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
          T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the schema, plus a row header."""
    return 16 + sum(8 if isinstance(f.dataType, _FIXED) else 64 for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, budget_bytes: int = DEFAULT_BUDGET_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its measured size fits ``budget_bytes``, else ``df``.

    Meant for narrow sides that are cheap to compute twice (the check and
    the join), such as a small aggregate over a large table.
    """
    max_rows = max(budget_bytes // row_width(df), 1)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
