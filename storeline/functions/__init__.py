"""Column expressions used by the sales model. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from storeline.functions.text import clean_text, title_case, lower_clean
from storeline.functions.parse import parse_iso_date, parse_decimal, parse_int
from storeline.functions.calendar import (
    date_key, iso_day_of_week, iso_year, iso_week, week_start, month_start, utc_date,
)
from storeline.functions.money import net_amount, gross_amount, ratio

__all__ = [
    "clean_text", "title_case", "lower_clean",
    "parse_iso_date", "parse_decimal", "parse_int",
    "date_key", "iso_day_of_week", "iso_year", "iso_week", "week_start", "month_start", "utc_date",
    "net_amount", "gross_amount", "ratio",
]
