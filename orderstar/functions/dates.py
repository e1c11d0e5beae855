"""Date parsing and calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms the order feed uses for a valid order date.
ORDER_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
# Text form of a valid signup date.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_order_timestamp(s: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ.

    Any other text, an impossible date such as 2023-02-30, or NULL gives NULL.
    """
    return F.when(s.rlike(ORDER_DATE_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date(s: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; other text, impossible dates and NULL give NULL."""
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def day_name(d: Column) -> Column:
    """Full English day name, such as Sunday."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, such as January."""
    return F.date_format(d, "MMMM")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False))


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp; NULL for NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 of the calendar date of a date or TIMESTAMP_NTZ."""
    return F.unix_date(F.to_date(d))
