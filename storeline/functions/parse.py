"""Typing rules for landed text.

Each parser returns NULL for text that does not follow its rule, so a bad
value reaches the quality rules as NULL instead of failing the job. The rule
is checked with a pattern first and the conversion is a ``try_`` function,
which keeps the behaviour independent of the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# Exactly four, two and two digits; try_to_date then rejects impossible dates.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Optional sign, digits, optionally a dot followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_ascii_space(c: Column) -> Column:
    return F.trim(c, F.lit(ASCII_SPACE))


def parse_iso_date(c: Column | str) -> Column:
    """DATE when the text is exactly ``yyyy-MM-dd`` naming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """DECIMAL(precision, scale), rounded half away from zero, or NULL.

    Accepts an optional sign, digits and an optional fraction, ignoring
    surrounding ASCII white space; ``'12,50'`` and ``'N/A'`` give NULL.
    """
    s = _strip_ascii_space(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(DecimalType(precision, scale)))


def parse_int(c: Column | str) -> Column:
    """INT for an optional sign and digits within INT range, else NULL (``'12.0'`` gives NULL)."""
    s = _strip_ascii_space(_col(c).cast("string"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(IntegerType()))
