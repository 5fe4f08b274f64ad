"""Business calendar: default reporting periods and date helpers."""

from datetime import date, datetime, time, timedelta, timezone

# An extract is due in the warehouse this many days after its extract date.
LAG_DAYS = 2

REPORT_DAY = date(2018, 1, 2)
FIRST_REPORT_MONTH = date(2014, 1, 1)
LAST_REPORT_MONTH = date(2017, 12, 1)
PREVIOUS_QUARTER_END = date(2017, 9, 30)

# Forecasts are made as of this date, leaving the following six months for backtesting.
FORECAST_CUTOFF = date(2017, 6, 30)

# Customers whose policies all ended before this date are due for erasure.
ERASURE_CUTOFF = date(2016, 1, 1)

# Sentinel end date that the source uses for lifetime coverage.
OPEN_END_DATE = date(9999, 12, 31)


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def days_through(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def get_extract_cutoff(run_date: date, lag_days: int = LAG_DAYS) -> date:
    """Return the latest extract date that a run may read."""
    return run_date - timedelta(days=lag_days)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def shift_months(day: date, months: int) -> date:
    """Shift ``day`` by whole months, keeping month-end dates at month end."""
    month_end = month_start(day, months + 1) - timedelta(days=1)
    if (day + timedelta(days=1)).day == 1:
        return month_end
    return month_end.replace(day=min(day.day, month_end.day))
