"""Attendance reports over the check-in table.

Check-ins are the largest table and the walk-in guest account holds about a
tenth of them, so every report here deduplicates on ``check_in_id`` (an even
shuffle) and then aggregates with map-side combining before it joins the
member side; no raw check-in rows of one member are funnelled into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    age_years,
    date_lit,
    day_of,
    month_start,
    parse_as_of,
    ts_lit,
)
from ..sources.tables import distinct_rows
from .common import (
    check_ins_between,
    check_month_arguments,
    join_spread,
    month_bounds,
    named_members,
    visit_stats,
)


def monthly_attendance(check_ins: DataFrame, members: DataFrame, persons: DataFrame, year: int = 2024,
                       month: int = 6, as_of=None, current_year_only: bool = True) -> DataFrame:
    """Every member's visits, first and last visit in one calendar month.

    Members whose person exists are all listed, active or not, with 0 / null /
    null when they did not come. Ordered by visits descending, then member id.
    The month range is half-open and reaches the scan as a pushed filter.
    """
    as_of = parse_as_of(as_of)
    check_month_arguments(year, month, as_of, current_year_only)
    lo, hi = month_bounds(year, month)
    stats = visit_stats(check_ins_between(check_ins, lo, hi))
    named = named_members(members, persons).select("member_id", "member_name")
    return (
        named.join(stats, "member_id", "left")
        .select(
            "member_id",
            "member_name",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            "first_visit",
            "last_visit",
        )
        .orderBy(F.col("visits").desc(), F.col("member_id"))
    )


MONTHLY_ATTENDANCE_SQL = """
WITH c AS (
  SELECT DISTINCT check_in_id, member_id, checked_in_at FROM check_ins
  WHERE checked_in_at >= TIMESTAMP '2024-06-01 00:00:00' AND checked_in_at < TIMESTAMP '2024-07-01 00:00:00'),
a AS (SELECT member_id, count(*) AS visits, min(checked_in_at) AS first_visit, max(checked_in_at) AS last_visit
      FROM c GROUP BY member_id)
SELECT m.member_id, p.last_name || ' ' || p.first_name AS member_name,
       CAST(coalesce(a.visits, 0) AS BIGINT) AS visits, a.first_visit, a.last_visit
FROM members m JOIN persons p ON p.person_id = m.person_id
LEFT JOIN a ON a.member_id = m.member_id
ORDER BY visits DESC, m.member_id
"""


def monthly_attendance_by_pass(check_ins: DataFrame, passes: DataFrame, members: DataFrame, persons: DataFrame,
                               year: int = 2024, month: int = 6, as_of=None,
                               current_year_only: bool = True) -> DataFrame:
    """Visits of one month credited to the owner of the pass used, whoever entered.

    Check-ins without a pass, or with a pass id matching no pass, do not count.
    """
    as_of = parse_as_of(as_of)
    check_month_arguments(year, month, as_of, current_year_only)
    lo, hi = month_bounds(year, month)
    ci = check_ins_between(check_ins, lo, hi, ("check_in_id", "pass_id", "checked_in_at")).where(
        F.col("pass_id").isNotNull()
    )
    owners = passes.select("pass_id", F.col("member_id").alias("owner_id"))
    credited = ci.join(owners, "pass_id", "inner")
    stats = visit_stats(credited, by="owner_id").withColumnRenamed("owner_id", "member_id")
    named = named_members(members, persons).select("member_id", "member_name")
    return (
        named.join(stats, "member_id", "left")
        .select(
            "member_id",
            "member_name",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            "first_visit",
            "last_visit",
        )
        .orderBy(F.col("visits").desc(), F.col("member_id"))
    )


MONTHLY_ATTENDANCE_BY_PASS_SQL = """
WITH c AS (
  SELECT DISTINCT check_in_id, pass_id, checked_in_at FROM check_ins
  WHERE pass_id IS NOT NULL
    AND checked_in_at >= TIMESTAMP '2024-06-01 00:00:00' AND checked_in_at < TIMESTAMP '2024-07-01 00:00:00'),
a AS (SELECT ps.member_id, count(*) AS visits, min(c.checked_in_at) AS first_visit, max(c.checked_in_at) AS last_visit
      FROM c JOIN passes ps ON ps.pass_id = c.pass_id GROUP BY ps.member_id)
SELECT m.member_id, p.last_name || ' ' || p.first_name AS member_name,
       CAST(coalesce(a.visits, 0) AS BIGINT) AS visits, a.first_visit, a.last_visit
FROM members m JOIN persons p ON p.person_id = m.person_id
LEFT JOIN a ON a.member_id = m.member_id
ORDER BY visits DESC, m.member_id
"""


def monthly_attendance_history(check_ins: DataFrame, members: DataFrame, persons: DataFrame,
                               first_month: dt.date = dt.date(2024, 1, 1),
                               last_month: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """The monthly report for a run of months at once, past years allowed.

    One row per (member, month). The member-month grid is generated per member
    with ``explode(sequence(...))``, not by a join against a month table.
    """
    lo = dt.datetime(first_month.year, first_month.month, 1)
    _, hi = month_bounds(last_month.year, last_month.month)
    ci = check_ins_between(check_ins, lo, hi).withColumn("month", month_start("checked_in_at"))
    stats = ci.groupBy("member_id", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("checked_in_at").alias("first_visit"),
        F.max("checked_in_at").alias("last_visit"),
    )
    grid = named_members(members, persons).select(
        "member_id",
        "member_name",
        F.explode(F.sequence(date_lit(lo.date()), date_lit(first_day(last_month)), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        ),
    )
    return grid.join(stats, ["member_id", "month"], "left").select(
        "member_id",
        "month",
        "member_name",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        "first_visit",
        "last_visit",
    )


def first_day(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


MONTHLY_ATTENDANCE_HISTORY_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
c AS (SELECT DISTINCT check_in_id, member_id, checked_in_at FROM check_ins
      WHERE checked_in_at >= TIMESTAMP '2024-01-01 00:00:00' AND checked_in_at < TIMESTAMP '2024-07-01 00:00:00'),
a AS (SELECT member_id, CAST(date_trunc('month', checked_in_at) AS DATE) AS month, count(*) AS visits,
             min(checked_in_at) AS first_visit, max(checked_in_at) AS last_visit FROM c GROUP BY ALL)
SELECT m.member_id, months.month, p.last_name || ' ' || p.first_name AS member_name,
       CAST(coalesce(a.visits, 0) AS BIGINT) AS visits, a.first_visit, a.last_visit
FROM members m JOIN persons p ON p.person_id = m.person_id CROSS JOIN months
LEFT JOIN a ON a.member_id = m.member_id AND a.month = months.month
"""


# Spanish month names, January to December, for ``locale='es'``.
SPANISH_MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre",
                  "octubre", "noviembre", "diciembre")


def month_period(year: int, month: int, locale: str = "en") -> str:
    """Month name and year, such as ``June 2024`` (``locale='es'``: ``junio 2024``)."""
    if locale == "en":
        return dt.date(year, month, 1).strftime("%B %Y")
    if locale == "es":
        return f"{SPANISH_MONTHS[month - 1]} {year}"
    raise ValueError(f"locale must be 'en' or 'es', got {locale!r}")


def attendance_current_month(check_ins: DataFrame, members: DataFrame, persons: DataFrame, as_of=None,
                             locale: str = "en") -> DataFrame:
    """Visits per member over the whole calendar month of ``as_of``, zeros included.

    ``period`` is the month name and year, such as ``June 2024``. The
    month is applied as a range so it is pushed to the scan (``month()`` and
    ``year()`` on the column would not be).
    """
    as_of = parse_as_of(as_of)
    lo, hi = month_bounds(as_of.year, as_of.month)
    counts = check_ins_between(check_ins, lo, hi).groupBy("member_id").agg(F.count(F.lit(1)).alias("visits"))
    named = named_members(members, persons).select("member_id", "member_name")
    return named.join(counts, "member_id", "left").select(
        "member_id",
        "member_name",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.lit(month_period(lo.year, lo.month, locale)).alias("period"),
    )


ATTENDANCE_CURRENT_MONTH_SQL = """
WITH c AS (SELECT DISTINCT check_in_id, member_id FROM check_ins
           WHERE year(checked_in_at) = 2024 AND month(checked_in_at) = 6),
a AS (SELECT member_id, count(*) AS visits FROM c GROUP BY member_id)
SELECT m.member_id, p.last_name || ' ' || p.first_name AS member_name,
       CAST(coalesce(a.visits, 0) AS BIGINT) AS visits, 'June 2024' AS period
FROM members m JOIN persons p ON p.person_id = m.person_id LEFT JOIN a ON a.member_id = m.member_id
"""


def attendance_today(check_ins: DataFrame, members: DataFrame, persons: DataFrame, as_of=None) -> DataFrame:
    """Every check-in dated today, one row per check-in, with the member's name."""
    as_of = parse_as_of(as_of)
    today = dt.datetime(as_of.year, as_of.month, as_of.day)
    ci = check_ins_between(check_ins, today, today + dt.timedelta(days=1))
    named = named_members(members, persons).select("member_id", "member_name")
    return ci.join(named, "member_id", "inner").select("check_in_id", "member_id", "checked_in_at", "member_name")


ATTENDANCE_TODAY_SQL = """
SELECT DISTINCT c.check_in_id, c.member_id, c.checked_in_at, p.last_name || ' ' || p.first_name AS member_name
FROM check_ins c JOIN members m ON m.member_id = c.member_id JOIN persons p ON p.person_id = m.person_id
WHERE CAST(c.checked_in_at AS DATE) = DATE '2024-06-15'
"""


def daily_attendance(check_ins: DataFrame) -> DataFrame:
    """Check-ins and distinct visiting members per day.

    Counted in two explicit aggregation steps, (day, member) then day, so the
    distinct-member count never gathers one member's raw rows in one task.
    """
    ci = distinct_rows(check_ins.select("check_in_id", "member_id", "checked_in_at"), "check_in_id")
    per_member = ci.groupBy(day_of("checked_in_at").alias("day"), "member_id").agg(F.count(F.lit(1)).alias("n"))
    return per_member.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("check_ins"),
        F.count(F.lit(1)).alias("members"),
    )


DAILY_ATTENDANCE_SQL = """
SELECT CAST(checked_in_at AS DATE) AS day, count(DISTINCT check_in_id) AS check_ins,
       count(DISTINCT member_id) AS members
FROM check_ins GROUP BY 1
"""


def attendance_by_weekday_hour(check_ins: DataFrame) -> DataFrame:
    """Traffic profile: distinct check-ins by weekday (1 = Monday) and hour of entry."""
    ci = distinct_rows(check_ins.select("check_in_id", "checked_in_at"), "check_in_id")
    return ci.groupBy(
        (F.weekday("checked_in_at") + 1).cast("int").alias("weekday"),
        F.hour("checked_in_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("check_ins"))


ATTENDANCE_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(checked_in_at) AS INTEGER) AS weekday, CAST(hour(checked_in_at) AS INTEGER) AS hour,
       count(DISTINCT check_in_id) AS check_ins
FROM check_ins GROUP BY 1, 2
"""


def check_ins_by_inactive_members(check_ins: DataFrame, members: DataFrame) -> DataFrame:
    """Members flagged inactive who still have check-ins, with count and last visit."""
    ci = distinct_rows(check_ins.select("check_in_id", "member_id", "checked_in_at"), "check_in_id")
    stats = ci.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("checked_in_at").alias("last_visit")
    )
    inactive = members.where(~F.col("active")).select("member_id")
    return stats.join(inactive, "member_id", "inner").select("member_id", "visits", "last_visit")


CHECK_INS_BY_INACTIVE_MEMBERS_SQL = """
SELECT c.member_id, count(DISTINCT c.check_in_id) AS visits, max(c.checked_in_at) AS last_visit
FROM check_ins c JOIN members m ON m.member_id = c.member_id
WHERE NOT m.active GROUP BY c.member_id
"""


def check_ins_on_others_passes(check_ins: DataFrame, passes: DataFrame) -> DataFrame:
    """Check-ins made on a pass owned by a different member."""
    ci = distinct_rows(
        check_ins.select("check_in_id", "member_id", "pass_id", "checked_in_at").where(F.col("pass_id").isNotNull()),
        "check_in_id",
    )
    owners = passes.select("pass_id", F.col("member_id").alias("owner_id"))
    return (
        ci.join(owners, "pass_id", "inner")
        .where(F.col("owner_id") != F.col("member_id"))
        .select("check_in_id", "member_id", "pass_id", "owner_id", "checked_in_at")
    )


CHECK_INS_ON_OTHERS_PASSES_SQL = """
SELECT DISTINCT c.check_in_id, c.member_id, c.pass_id, p.member_id AS owner_id, c.checked_in_at
FROM check_ins c JOIN passes p ON p.pass_id = c.pass_id WHERE p.member_id <> c.member_id
"""


def check_ins_outside_pass_dates(check_ins: DataFrame, passes: DataFrame) -> DataFrame:
    """Check-ins recorded on a pass on a day the pass did not cover."""
    ci = distinct_rows(
        check_ins.select("check_in_id", "pass_id", "checked_in_at").where(F.col("pass_id").isNotNull()),
        "check_in_id",
    )
    p = passes.select("pass_id", "start_date", "end_date")
    d = day_of("checked_in_at")
    return (
        ci.join(p, "pass_id", "inner")
        .where((d < F.col("start_date")) | (d > F.col("end_date")))
        .select("check_in_id", "pass_id", "checked_in_at", "start_date", "end_date")
    )


CHECK_INS_OUTSIDE_PASS_DATES_SQL = """
SELECT DISTINCT c.check_in_id, c.pass_id, c.checked_in_at, p.start_date, p.end_date
FROM check_ins c JOIN passes p ON p.pass_id = c.pass_id
WHERE CAST(c.checked_in_at AS DATE) < p.start_date OR CAST(c.checked_in_at AS DATE) > p.end_date
"""


def repeated_daily_check_ins(check_ins: DataFrame) -> DataFrame:
    """Stored check-ins sharing a pass and a day with another check-in.

    Group sizes come from an aggregate per (pass, day), which combines
    map-side however large a group is, and are joined back to the rows of the
    crowded groups only; no check-ins are paired.
    """
    ci = distinct_rows(
        check_ins.select("check_in_id", "pass_id", "checked_in_at").where(F.col("pass_id").isNotNull()),
        "check_in_id",
    ).select("check_in_id", "pass_id", day_of("checked_in_at").alias("day"))
    crowded = ci.groupBy("pass_id", "day").agg(F.count(F.lit(1)).alias("same_day")).where(F.col("same_day") >= 2)
    return ci.join(crowded, ["pass_id", "day"], "inner").select("check_in_id", "pass_id", "day", "same_day")


REPEATED_DAILY_CHECK_INS_SQL = """
WITH c AS (SELECT DISTINCT check_in_id, pass_id, CAST(checked_in_at AS DATE) AS day FROM check_ins
           WHERE pass_id IS NOT NULL),
g AS (SELECT pass_id, day, count(*) AS same_day FROM c GROUP BY pass_id, day HAVING count(*) >= 2)
SELECT c.check_in_id, c.pass_id, c.day, g.same_day FROM c JOIN g USING (pass_id, day)
"""


def lapsed_members(members: DataFrame, persons: DataFrame, check_ins: DataFrame, as_of=None,
                   days: int = 30) -> DataFrame:
    """Active members with no visit in the last ``days`` days, for retention calls."""
    as_of = parse_as_of(as_of)
    today = as_of.date()
    cutoff = dt.datetime(today.year, today.month, today.day) - dt.timedelta(days=days)
    last = check_ins.groupBy("member_id").agg(F.max("checked_in_at").alias("last_visit"))
    active = named_members(members.where(F.col("active")), persons).select("member_id", "member_name", "email")
    return (
        active.join(last, "member_id", "left")
        .where(F.col("last_visit").isNull() | (F.col("last_visit") < ts_lit(cutoff)))
        .select(
            "member_id",
            "member_name",
            "email",
            "last_visit",
            F.datediff(date_lit(today), F.to_date("last_visit")).cast("int").alias("days_since"),
        )
    )


LAPSED_MEMBERS_SQL = """
WITH l AS (SELECT member_id, max(checked_in_at) AS last_visit FROM check_ins GROUP BY member_id)
SELECT m.member_id, p.last_name || ' ' || p.first_name AS member_name, m.email, l.last_visit,
       CAST(datediff('day', CAST(l.last_visit AS DATE), DATE '2024-06-15') AS INTEGER) AS days_since
FROM members m JOIN persons p ON p.person_id = m.person_id LEFT JOIN l ON l.member_id = m.member_id
WHERE m.active AND (l.last_visit IS NULL OR l.last_visit < TIMESTAMP '2024-05-16 00:00:00')
"""


def new_member_first_visit(members: DataFrame, check_ins: DataFrame,
                           joined_since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """For members who joined since a date: their first visit after joining and the days it took."""
    since = dt.datetime(joined_since.year, joined_since.month, joined_since.day)
    new = members.where(F.col("joined_at") >= ts_lit(since)).select("member_id", "joined_at")
    visits = check_ins.select("member_id", "checked_in_at").where(F.col("checked_in_at") >= ts_lit(since))
    first = (
        join_spread(visits, new, "member_id", "checked_in_at")
        .where(F.col("checked_in_at") >= F.col("joined_at"))
        .groupBy("member_id")
        .agg(F.min("checked_in_at").alias("first_visit"))
    )
    return new.join(first, "member_id", "left").select(
        "member_id",
        "joined_at",
        "first_visit",
        F.datediff(F.to_date("first_visit"), F.to_date("joined_at")).cast("int").alias("days_to_first_visit"),
    )


NEW_MEMBER_FIRST_VISIT_SQL = """
WITH f AS (SELECT m.member_id, min(c.checked_in_at) AS first_visit
           FROM members m JOIN check_ins c ON c.member_id = m.member_id AND c.checked_in_at >= m.joined_at
           WHERE m.joined_at >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY m.member_id)
SELECT m.member_id, m.joined_at, f.first_visit,
       CAST(datediff('day', CAST(m.joined_at AS DATE), CAST(f.first_visit AS DATE)) AS INTEGER) AS days_to_first_visit
FROM members m LEFT JOIN f ON f.member_id = m.member_id
WHERE m.joined_at >= TIMESTAMP '2024-01-01 00:00:00'
"""


def top_visitors_monthly(check_ins: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` members with the most visits (ties by member id).

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so each month's final ranking sees at most ``k`` rows per input partition,
    however many members visited.
    """
    ci = distinct_rows(check_ins.select("check_in_id", "member_id", "checked_in_at"), "check_in_id")
    per = ci.groupBy(month_start("checked_in_at").alias("month"), "member_id").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("month").orderBy(F.col("visits").desc(), F.col("member_id"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "member_id", "visits")
    )


TOP_VISITORS_MONTHLY_SQL = """
WITH v AS (SELECT CAST(date_trunc('month', checked_in_at) AS DATE) AS month, member_id,
                  count(DISTINCT check_in_id) AS visits FROM check_ins GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY visits DESC, member_id) AS INTEGER) AS rank FROM v)
SELECT month, rank, member_id, visits FROM r WHERE rank <= 10
"""


def member_activity_profile(members: DataFrame, persons: DataFrame, passes: DataFrame, check_ins: DataFrame,
                            as_of=None) -> DataFrame:
    """One row per member: visits, current pass, its remaining uses, and age.

    The current pass is the earliest-ending valid active pass (lowest id on a
    tie), found with ``min`` over a struct: an ordinary aggregate that combines
    map-side, unlike a per-member window.
    """
    as_of = parse_as_of(as_of)
    today = as_of.date()
    stats = visit_stats(distinct_rows(check_ins.select("check_in_id", "member_id", "checked_in_at"), "check_in_id"))
    current = current_pass_per_member(passes, today)
    base = named_members(members, persons).select("member_id", "active", "birth_date")
    return (
        base.join(stats, "member_id", "left")
        .join(current, "member_id", "left")
        .select(
            "member_id",
            "active",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            "first_visit",
            "last_visit",
            "current_pass_id",
            "remaining_uses",
            age_years("birth_date", today).alias("age"),
        )
    )


def current_pass_per_member(passes: DataFrame, today: dt.date) -> DataFrame:
    """Per member, the active pass covering ``today`` that ends first (lowest id on a tie)."""
    t = date_lit(today)
    valid = passes.where(F.col("active") & (F.col("start_date") <= t) & (F.col("end_date") >= t))
    best = valid.groupBy("member_id").agg(
        F.min(F.struct("end_date", "pass_id", "max_uses", "used_count")).alias("p")
    )
    return best.select(
        "member_id",
        F.col("p.pass_id").alias("current_pass_id"),
        (F.col("p.max_uses") - F.col("p.used_count")).cast("int").alias("remaining_uses"),
    )


MEMBER_ACTIVITY_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT check_in_id, member_id, checked_in_at FROM check_ins),
s AS (SELECT member_id, count(*) AS visits, min(checked_in_at) AS first_visit, max(checked_in_at) AS last_visit
      FROM c GROUP BY member_id),
v AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY end_date, pass_id) AS rn FROM passes
      WHERE active AND start_date <= DATE '2024-06-15' AND end_date >= DATE '2024-06-15'),
cur AS (SELECT member_id, pass_id AS current_pass_id, CAST(max_uses - used_count AS INTEGER) AS remaining_uses
        FROM v WHERE rn = 1)
SELECT m.member_id, m.active, CAST(coalesce(s.visits, 0) AS BIGINT) AS visits, s.first_visit, s.last_visit,
       cur.current_pass_id, cur.remaining_uses,
       CAST(CASE WHEN m.birth_date IS NULL THEN NULL
            ELSE 2024 - year(m.birth_date)
               - CASE WHEN month(m.birth_date) > 6 OR (month(m.birth_date) = 6 AND day(m.birth_date) > 15)
                      THEN 1 ELSE 0 END END AS INTEGER) AS age
FROM members m JOIN persons p ON p.person_id = m.person_id
LEFT JOIN s ON s.member_id = m.member_id LEFT JOIN cur ON cur.member_id = m.member_id
"""


def visit_retention_cohorts(check_ins: DataFrame) -> DataFrame:
    """Of the members who first came in a given month, how many came in each month since.

    One pass over the check-ins: each member becomes the set of months they
    came in, combined before the shuffle. Months without visitors are listed too.
    """
    members = check_ins.groupBy("member_id").agg(F.collect_set(month_start("checked_in_at")).alias("months"))
    came = members.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count("*").alias("visitors"))
    cohorts = came.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "visitors"))).alias("visitors"), F.max("month").alias("last"))
    # One row per calendar month is left here, so the overall last month needs no partitioning.
    last = F.max("last").over(Window.partitionBy())
    months = cohorts.withColumn("last", last).select(
        "cohort", "visitors", F.posexplode(F.expr("sequence(cohort, last, interval 1 month)")).alias("months_after", "month"))
    size, visitors = F.col("visitors")[F.col("cohort")], F.coalesce(F.col("visitors")[F.col("month")], F.lit(0))
    return months.select("cohort", "months_after", size.alias("members"), visitors.alias("visitors"), (visitors / size).alias("share"))


VISIT_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT DISTINCT member_id, CAST(date_trunc('month', checked_in_at) AS DATE) AS month FROM check_ins),
c AS (SELECT member_id, min(month) AS cohort FROM v GROUP BY 1),
n AS (SELECT cohort, count(*) AS members FROM c GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM v), (SELECT max(month) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT c.cohort, v.month, count(*) AS visitors FROM c JOIN v ON v.member_id = c.member_id GROUP BY 1, 2)
SELECT n.cohort, CAST(date_diff('month', n.cohort, m.month) AS INTEGER) AS months_after, n.members,
       coalesce(a.visitors, 0) AS visitors, coalesce(a.visitors, 0) / n.members AS share
FROM n JOIN m ON m.month >= n.cohort LEFT JOIN a ON a.cohort = n.cohort AND a.month = m.month
"""
