"""Date range helpers. All ranges derive from the run date, never from the system clock."""

from datetime import date, timedelta

# A fixed default keeps results reproducible for library calls that omit the run date.
# The CLI passes today's date instead.
DEFAULT_RUN_DATE = date(2024, 6, 20)

# The trailing window covers the run date and this many preceding days.
WINDOW_DAYS = 120


def window_start(run_date: date, window_days: int = WINDOW_DAYS) -> date:
    """Return the first day of the trailing window."""
    return run_date - timedelta(window_days)


def month_number(day: date) -> int:
    """Return the month of ``day`` as a ``yyyymm`` integer."""
    return day.year * 100 + day.month


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month ``offset`` months after ``day``."""
    return month_start(day, offset + 1) - timedelta(1)


def add_months(day: date, offset: int) -> date:
    """Add ``offset`` months to ``day``, clamping to the last day of the target month."""
    last_day = month_end(day, offset)
    return last_day.replace(day=min(day.day, last_day.day))


def history_start(run_date: date) -> date:
    """Return the start date for long-term analyses: January 1 of the year before the run."""
    return date(run_date.year - 1, 1, 1)


def last_week_end(run_date: date) -> date:
    """Return the Sunday that ends the last complete week before the run date."""
    return run_date - timedelta(run_date.isoweekday())


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
