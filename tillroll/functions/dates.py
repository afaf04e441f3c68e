"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year with a 1-2 digit day and month and a 4-digit year.
DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def parse_day_month_year(col: Column | str) -> Column:
    """Parse 'd-M-yyyy' text into a date; anything else, or an impossible date, is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.call_function("try_to_date", c, F.lit("d-M-yyyy"))
    return F.when(c.rlike(DAY_MONTH_YEAR), parsed)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)
