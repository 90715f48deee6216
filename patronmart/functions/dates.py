"""Date arithmetic helpers."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Count calendar days from a date to `as_of`; negative for later dates."""
    return F.datediff(F.lit(as_of), date_col)


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Count calendar months between two dates, ignoring the day of the month."""
    return F.months_between(month_of(end), month_of(start)).cast("int")


def whole_days(end: Column, start: Column) -> Column:
    """Count complete 24-hour periods between two timestamps, truncating toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is `month_offset` months after `day`."""
    return month_start(day, month_offset + 1) - timedelta(days=1)


def last_month_ends(as_of: date, count: int) -> list[date]:
    """Return the latest `count` month-end dates on or before `as_of`, oldest first."""
    next_day = as_of + timedelta(days=1)
    return [month_end(next_day, offset) for offset in range(-count, 0)]
