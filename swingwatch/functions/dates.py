"""Date and time expressions, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName, as_column
from swingwatch.run_dates import WINDOW_DAYS, window_start

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def month_id(day: ColumnOrName) -> Column:
    """Return the month of a date as a ``yyyymm`` integer."""
    return F.year(day) * 100 + F.month(day)


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in a date's month."""
    return F.dayofmonth(F.last_day(day))


def run_rate_factor(day: ColumnOrName) -> Column:
    """Return the month-to-date to full-month multiplier, counting ``day`` as fully elapsed."""
    return days_in_month(day) / F.dayofmonth(day)


def in_trailing_window(
    day: ColumnOrName, run_date: date, window_days: int = WINDOW_DAYS
) -> Column:
    """Check whether a date is the run date or one of the ``window_days`` days before it."""
    return as_column(day).between(window_start(run_date, window_days), run_date)


def midnight_micros(day: date) -> int:
    """Return the start of a UTC day in microseconds since the Unix epoch."""
    return int(datetime.combine(day, time(), UTC).timestamp()) * 1_000_000


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp."""
    return F.timestamp_micros(F.lit(midnight_micros(day)))


def time_bucket_start(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width bucket, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as a ``yyyymm`` integer."""
    return month_id(utc_date(timestamp))
