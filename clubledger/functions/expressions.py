"""Column expressions shared by the reports and jobs.

All of these are built-in Spark expressions, so they compile into the
surrounding whole-stage generated code; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)


def parse_as_of(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise the reporting instant. Reports never read the wall clock."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def parse_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def date_lit(value: dt.date) -> Column:
    return F.lit(value)


def member_name(last: Column | str, first: Column | str, sep: str = " ") -> Column:
    """``last + sep + first`` as stored; null if either part is null."""
    return F.concat(_c(last), F.lit(sep), _c(first))


def norm_key(c: Column | str) -> Column:
    """Comparison key for national ids, emails and names.

    Letter case and trailing spaces are ignored; leading spaces count, and no
    Unicode normalisation is applied.
    """
    return F.lower(F.rtrim(_c(c)))


def status_is(c: Column | str, value: str) -> Column:
    """Enrolment status test that ignores case and trailing spaces; null is never equal."""
    return norm_key(c) == F.lit(value.lower())


def remaining_uses(max_uses: Column | str = "max_uses", used_count: Column | str = "used_count") -> Column:
    """Uses left on a pass: null when unlimited, negative when overused."""
    return (_c(max_uses) - _c(used_count)).cast("int")


def age_years(birth_date: Column | str, today: dt.date | Column) -> Column:
    """Age in completed years on ``today``.

    The year difference, minus one if this year's birthday is still to come. A
    29 February birthday falls on 28 February in other years (``add_months``
    clamps to the month's end). Null for a null birth date, negative for a
    date in the future.
    """
    b = _c(birth_date)
    t = today if isinstance(today, Column) else date_lit(today)
    years = F.year(t) - F.year(b)
    anniversary = F.add_months(b, years * 12)
    return (years - F.when(anniversary > t, 1).otherwise(0)).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (pure date arithmetic, no time zone)."""
    c = _c(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def day_of(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def starts_at(session_date: Column | str = "session_date", start_time: Column | str = "start_time") -> Column:
    """A session's start as a ``timestamp_ntz``: its date at its ``HH:mm:ss`` time."""
    return F.to_timestamp_ntz(F.concat(_c(session_date).cast("string"), F.lit(" "), _c(start_time)))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
