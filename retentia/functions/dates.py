"""Date helpers used by the feature and label operators.

Two kinds of day difference are used on purpose: features count calendar days
between dates (``calendar_days``), while the churn rule counts whole 24-hour
periods between timestamps (``elapsed_days``).  From 2024-05-15 12:00 to
2024-06-29 these give 45 and 44.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    """A DATE literal."""
    return F.lit(as_date(value))


def midnight_lit(value: DateLike) -> Column:
    """Midnight of a date as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return date_lit(value).cast("timestamp_ntz")


def day(ts: Column) -> Column:
    """Calendar date of a timestamp (``to_date`` keeps TIMESTAMP_NTZ zone-free)."""
    return F.to_date(ts)


def shift_days(d: DateLike, n: int) -> dt.date:
    return as_date(d) + dt.timedelta(days=n)


def in_trailing_window(day_col: Column, as_of: DateLike, days: int, bounded: bool = True) -> Column:
    """``as_of - days <= day`` and, when ``bounded``, ``day < as_of``."""
    cond = day_col >= date_lit(shift_days(as_of, -days))
    if bounded:
        cond = cond & (day_col < date_lit(as_of))
    return cond


def calendar_days(start: Column, as_of: DateLike) -> Column:
    """Calendar days from ``start`` (a date) to ``as_of``, as BIGINT; NULL stays NULL."""
    return F.datediff(date_lit(as_of), start).cast("bigint")


def elapsed_days(ts: Column, as_of: DateLike) -> Column:
    """Whole 24-hour periods from ``ts`` to midnight of ``as_of``, as BIGINT."""
    return F.timestamp_diff("DAY", ts, midnight_lit(as_of)).cast("bigint")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds between two timestamps without time zone, whatever the session's zone."""
    of_day = lambda ts: (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.datediff(end, start).cast("bigint") * 86_400_000_000 + of_day(end) - of_day(start)
