"""Text cleaning.

Trimming removes leading and trailing U+0020 spaces only; tabs and no-break
spaces are data and stay. Title case lower-cases the text, then upper-cases
the first character and every character that follows a space, so
``"o'neil ana-sol"`` becomes ``"O'neil Ana-sol"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces (only U+0020)."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Title case of the trimmed text; words are separated by spaces only."""
    return F.initcap(F.trim(_col(c)))


def lower_clean(c: Column | str) -> Column:
    """Lower case of the trimmed text."""
    return F.lower(F.trim(_col(c)))
