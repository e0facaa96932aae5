"""Helpers for dates and the yyyy-MM-dd strings used to store them in the planning tables.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    substring_index,
    to_date,
    weekday,
)

UNKNOWN_DATE = date(1970, 1, 1)


def to_date_or_default(col_name: str) -> Column:
    """Convert a timestamp to a date, defaulting to 1970-01-01 for null."""
    return coalesce(to_date(col_name), lit(UNKNOWN_DATE))


def format_iso_date(col_name: str) -> Column:
    """Format a timestamp as yyyy-MM-dd, defaulting to 1970-01-01 for null."""
    return to_date_or_default(col_name).cast("string")


def parse_date(col_name: str) -> Column:
    """Parse the first ten characters of a string as a yyyy-MM-dd date, returning null if invalid."""
    return regexp_extract(col_name, "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def format_year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date_col.cast("string"), "-", 2)


def month_offset(date_col: Column | str, origin: date) -> Column:
    """Return the number of calendar months from `origin` to a date or timestamp."""
    return (F.year(date_col) - origin.year) * 12 + F.month(date_col) - origin.month


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift times in a DST gap of the session time zone."""
    return to_date(col_name).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(col_name)
    )


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def calendar_months_between(start: date, end: date) -> int:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (end.year - start.year) * 12 + end.month - start.month
