"""Date arithmetic relative to an explicit as-of date."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel recency, in days, for an event that never occurred.
NEVER_SENTINEL_DAYS = 9999

_SECONDS_PER_DAY = 86_400


def utc_today() -> date:
    """Return the current UTC date. Call once per job so that the whole run uses the same date."""
    return datetime.now(timezone.utc).date()


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the days from ``start`` to ``end`` as a bigint; negative if ``start`` is later."""
    return F.datediff(end, start).cast("bigint")


def days_since(date_col: Column | str, as_of: Column) -> Column:
    """Return the days from ``date_col`` to ``as_of``, or :data:`NEVER_SENTINEL_DAYS` if null."""
    return F.coalesce(days_between(date_col, as_of), F.lit(NEVER_SENTINEL_DAYS))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, so that consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_ends(end_date: date, n_months: int) -> list[date]:
    """Return the last ``n_months`` month ends on or before ``end_date``, oldest first."""
    dates = []
    day = end_date + timedelta(days=1)
    for _ in range(n_months):
        day = day.replace(day=1) - timedelta(days=1)
        dates.append(day)
    return dates[::-1]
