"""Calendar attributes of a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def date_key(c: Column | str) -> Column:
    """Integer key ``yyyyMMdd``, e.g. 20240128."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_day_of_week(c: Column | str) -> Column:
    """Monday = 1 to Sunday = 7."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")


def week_start(c: Column | str) -> Column:
    """The Monday of the ISO week holding the date."""
    c = _col(c)
    return F.date_sub(c, iso_day_of_week(c) - 1)


def iso_year(c: Column | str) -> Column:
    """The ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(c), 3)).cast("int")


def iso_week(c: Column | str) -> Column:
    """The ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c)).cast("int")


def month_start(c: Column | str) -> Column:
    """The first day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")
