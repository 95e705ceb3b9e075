"""Building blocks shared by reports and jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import member_name, status_is, ts_lit
from ..sources.tables import distinct_rows

#: Parts that the rows of one key are divided into for a join.
JOIN_PARTS = 16


def named_members(members: DataFrame, persons: DataFrame, sep: str = " ") -> DataFrame:
    """Members whose person exists, with ``member_name`` built from the person.

    ``members.person_id`` is not unique (one person may hold two memberships),
    so everything downstream groups by ``member_id``, never by name.
    """
    p = persons.select("person_id", "national_id", "last_name", "first_name")
    return members.join(p, "person_id", "inner").withColumn(
        "member_name", member_name("last_name", "first_name", sep)
    )


def check_ins_between(check_ins: DataFrame, lo: dt.datetime | None = None, hi: dt.datetime | None = None,
                      columns: tuple[str, ...] = ("check_in_id", "member_id", "checked_in_at")) -> DataFrame:
    """Distinct check-ins with ``lo <= checked_in_at < hi``.

    The range is applied before deduplication so that it reaches the Parquet
    scan as a pushed filter.
    """
    df = check_ins.select(*columns)
    if lo is not None:
        df = df.where(F.col("checked_in_at") >= ts_lit(lo))
    if hi is not None:
        df = df.where(F.col("checked_in_at") < ts_lit(hi))
    return distinct_rows(df, "check_in_id")


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``per_key`` (one row per key), with each key's rows spread over several tasks.

    One key may own a large share of ``rows``. They are divided into parts by a
    hash of ``by``, and every part meets its own copy of the key's row.
    """
    part = F.pmod(F.xxhash64(by), F.lit(JOIN_PARTS)).cast("int")
    copies = per_key.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    return rows.withColumn("__part", part).join(copies, [key, "__part"], how).drop("__part")


def visit_stats(check_ins: DataFrame, by: str = "member_id") -> DataFrame:
    """``visits``, ``first_visit`` and ``last_visit`` per key over distinct check-ins.

    Plain count/min/max aggregate partially on the map side, so a very busy
    key reaches the shuffle as one row per input partition.
    """
    return check_ins.groupBy(by).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("checked_in_at").alias("first_visit"),
        F.max("checked_in_at").alias("last_visit"),
    )


def active_enrollment_counts(enrollments: DataFrame, status: str | None = "Activa") -> DataFrame:
    """Distinct enrolments per session, optionally only those with a given status.

    ``status`` compares ignoring case and trailing spaces; ``None`` counts every
    enrolment whatever its status, null included.
    """
    e = enrollments.select("enrollment_id", "session_id", "status")
    if status is not None:
        e = e.where(status_is("status", status))
    return distinct_rows(e.select("enrollment_id", "session_id"), "enrollment_id").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("enrolled")
    )


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    lo = dt.datetime(year, month, 1)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return lo, hi


def check_month_arguments(year, month, as_of: dt.datetime, current_year_only: bool = True) -> None:
    """Guard of the monthly reports: only the current year and months 1 to 12.

    Raised before any table is read, so a bad call costs nothing.
    """
    if year is None or month is None:
        raise ValueError("year and month are required")
    if not isinstance(year, int) or not isinstance(month, int) or isinstance(year, bool) or isinstance(month, bool):
        raise ValueError("year and month must be integers")
    if not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")
    if current_year_only and year != as_of.year:
        raise ValueError(f"year must be the current year {as_of.year}, got {year}")
