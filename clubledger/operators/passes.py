"""Reports over passes: what is valid, what is expiring, what disagrees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import date_lit, parse_as_of, remaining_uses
from ..sources.tables import distinct_rows
from .common import named_members


def _valid_on(today: dt.date):
    t = date_lit(today)
    return F.col("active") & (F.col("start_date") <= t) & (F.col("end_date") >= t)


def _with_owner_and_type(passes: DataFrame, members: DataFrame, persons: DataFrame, pass_types: DataFrame,
                         sep: str = " ") -> DataFrame:
    """Passes whose member, person and type all exist, with member name and type name.

    The type catalogue is a handful of rows; Spark's size-checked automatic
    broadcast keeps that join shuffle-free.
    """
    named = named_members(members, persons, sep).select("member_id", "member_name")
    types = pass_types.select("type_id", F.col("name").alias("pass_type"))
    return passes.join(named, "member_id", "inner").join(types, "type_id", "inner")


def passes_expiring_soon(passes: DataFrame, members: DataFrame, persons: DataFrame, pass_types: DataFrame,
                         as_of=None, days: int = 7) -> DataFrame:
    """Active passes whose last day is between today and ``days`` days ahead.

    The start date is not checked. The name separator here is a comma and space.
    """
    today = parse_as_of(as_of).date()
    t = date_lit(today)
    soon = passes.where(
        F.col("active") & (F.col("end_date") >= t) & (F.col("end_date") <= date_lit(today + dt.timedelta(days=days)))
    )
    return _with_owner_and_type(soon, members, persons, pass_types, sep=", ").select(
        "pass_id",
        "member_id",
        "member_name",
        "pass_type",
        "end_date",
        F.datediff("end_date", t).cast("int").alias("days_left"),
    )


PASSES_EXPIRING_SOON_SQL = """
SELECT ps.pass_id, ps.member_id, p.last_name || ', ' || p.first_name AS member_name, t.name AS pass_type,
       ps.end_date, CAST(datediff('day', DATE '2024-06-15', ps.end_date) AS INTEGER) AS days_left
FROM passes ps JOIN members m ON m.member_id = ps.member_id JOIN persons p ON p.person_id = m.person_id
JOIN pass_types t ON t.type_id = ps.type_id
WHERE ps.active AND ps.end_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-22'
"""


def expiring_without_renewal(passes: DataFrame, members: DataFrame, persons: DataFrame, pass_types: DataFrame,
                             as_of=None, days: int = 7) -> DataFrame:
    """Expiring passes whose member holds no active pass ending later: the renewal call list.

    "No later active pass" is tested against each member's latest active end
    date (one aggregated row per member), not by pairing passes, so a member
    with thousands of passes costs no more than one with two.
    """
    soon = passes_expiring_soon(passes, members, persons, pass_types, as_of, days)
    latest = passes.where(F.col("active")).groupBy("member_id").agg(F.max("end_date").alias("latest_end"))
    return (
        soon.join(latest, "member_id", "left")
        .where(F.col("latest_end").isNull() | (F.col("latest_end") <= F.col("end_date")))
        .select("pass_id", "member_id", "member_name", "pass_type", "end_date", "days_left")
    )


EXPIRING_WITHOUT_RENEWAL_SQL = """
SELECT ps.pass_id, ps.member_id, p.last_name || ', ' || p.first_name AS member_name, t.name AS pass_type,
       ps.end_date, CAST(datediff('day', DATE '2024-06-15', ps.end_date) AS INTEGER) AS days_left
FROM passes ps JOIN members m ON m.member_id = ps.member_id JOIN persons p ON p.person_id = m.person_id
JOIN pass_types t ON t.type_id = ps.type_id
WHERE ps.active AND ps.end_date BETWEEN DATE '2024-06-15' AND DATE '2024-06-22'
  AND NOT EXISTS (SELECT 1 FROM passes o WHERE o.member_id = ps.member_id AND o.active
                  AND o.end_date > ps.end_date AND o.pass_id <> ps.pass_id)
"""


def current_passes(passes: DataFrame, members: DataFrame, persons: DataFrame, pass_types: DataFrame,
                   as_of=None) -> DataFrame:
    """Active passes whose period contains today, with remaining uses.

    Neither the member's own flag nor the uses left are checked here.
    """
    today = parse_as_of(as_of).date()
    return _with_owner_and_type(passes.where(_valid_on(today)), members, persons, pass_types).select(
        "pass_id",
        "member_id",
        "member_name",
        "pass_type",
        "start_date",
        "end_date",
        "max_uses",
        "used_count",
        remaining_uses().alias("remaining_uses"),
    )


CURRENT_PASSES_SQL = """
SELECT ps.pass_id, ps.member_id, p.last_name || ' ' || p.first_name AS member_name, t.name AS pass_type,
       ps.start_date, ps.end_date, ps.max_uses, ps.used_count,
       CAST(ps.max_uses - ps.used_count AS INTEGER) AS remaining_uses
FROM passes ps JOIN members m ON m.member_id = ps.member_id JOIN persons p ON p.person_id = m.person_id
JOIN pass_types t ON t.type_id = ps.type_id
WHERE ps.active AND DATE '2024-06-15' BETWEEN ps.start_date AND ps.end_date
"""


def passes_with_remaining_uses(passes: DataFrame, members: DataFrame, persons: DataFrame,
                               pass_types: DataFrame) -> DataFrame:
    """Every pass, active or not, with its remaining uses."""
    return _with_owner_and_type(passes, members, persons, pass_types).select(
        "pass_id",
        "member_id",
        "member_name",
        "pass_type",
        "start_date",
        "end_date",
        "max_uses",
        "used_count",
        remaining_uses().alias("remaining_uses"),
        "active",
    )


PASSES_WITH_REMAINING_USES_SQL = """
SELECT ps.pass_id, ps.member_id, p.last_name || ' ' || p.first_name AS member_name, t.name AS pass_type,
       ps.start_date, ps.end_date, ps.max_uses, ps.used_count,
       CAST(ps.max_uses - ps.used_count AS INTEGER) AS remaining_uses, ps.active
FROM passes ps JOIN members m ON m.member_id = ps.member_id JOIN persons p ON p.person_id = m.person_id
JOIN pass_types t ON t.type_id = ps.type_id
"""


def pass_type_mix(passes: DataFrame, pass_types: DataFrame, as_of=None) -> DataFrame:
    """Currently valid passes and distinct holders per pass type.

    Distinct holders are counted in two steps, (type, member) then type, so a
    member with many passes is combined map-side.
    """
    today = parse_as_of(as_of).date()
    valid = passes.where(_valid_on(today)).select("type_id", "member_id")
    per_holder = valid.groupBy("type_id", "member_id").agg(F.count(F.lit(1)).alias("n"))
    per_type = per_holder.groupBy("type_id").agg(
        F.sum("n").cast("bigint").alias("passes"), F.count(F.lit(1)).alias("members")
    )
    types = pass_types.select("type_id", F.col("name").alias("pass_type"))
    return per_type.join(types, "type_id", "inner").select("type_id", "pass_type", "passes", "members")


PASS_TYPE_MIX_SQL = """
SELECT ps.type_id, t.name AS pass_type, count(*) AS passes, count(DISTINCT ps.member_id) AS members
FROM passes ps JOIN pass_types t ON t.type_id = ps.type_id
WHERE ps.active AND DATE '2024-06-15' BETWEEN ps.start_date AND ps.end_date
GROUP BY ps.type_id, t.name
"""


def multiple_active_passes(passes: DataFrame, as_of=None) -> DataFrame:
    """Members holding two or more active passes valid today, with their pass ids ascending."""
    today = parse_as_of(as_of).date()
    valid = passes.where(_valid_on(today)).select("member_id", "pass_id")
    return (
        valid.groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("active_passes"), F.sort_array(F.collect_list("pass_id")).alias("pass_ids"))
        .where(F.col("active_passes") >= 2)
    )


MULTIPLE_ACTIVE_PASSES_SQL = """
SELECT member_id, count(*) AS active_passes, list(pass_id ORDER BY pass_id) AS pass_ids
FROM passes WHERE active AND DATE '2024-06-15' BETWEEN start_date AND end_date
GROUP BY member_id HAVING count(*) >= 2
"""


def members_without_current_pass(members: DataFrame, persons: DataFrame, passes: DataFrame,
                                 as_of=None) -> DataFrame:
    """Active members holding no pass valid today, with the end of their latest pass (any state)."""
    today = parse_as_of(as_of).date()
    held = passes.groupBy("member_id").agg(
        F.max("end_date").alias("last_end_date"), F.max(_valid_on(today)).alias("has_current")
    )
    active = named_members(members.where(F.col("active")), persons).select("member_id", "member_name", "email")
    return (
        active.join(held, "member_id", "left")
        .where(~F.coalesce("has_current", F.lit(False)))
        .select("member_id", "member_name", "email", "last_end_date")
    )


MEMBERS_WITHOUT_CURRENT_PASS_SQL = """
SELECT m.member_id, p.last_name || ' ' || p.first_name AS member_name, m.email,
       (SELECT max(end_date) FROM passes a WHERE a.member_id = m.member_id) AS last_end_date
FROM members m JOIN persons p ON p.person_id = m.person_id
WHERE m.active AND NOT EXISTS (SELECT 1 FROM passes v WHERE v.member_id = m.member_id AND v.active
                               AND DATE '2024-06-15' BETWEEN v.start_date AND v.end_date)
"""


def pass_usage_reconciliation(passes: DataFrame, check_ins: DataFrame,
                              history_start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Limited passes whose stored use counter disagrees with the check-ins recorded on them.

    Only passes starting on or after the first day of stored check-ins are
    considered, since older uses cannot be seen.
    """
    limited = passes.where(F.col("max_uses").isNotNull() & (F.col("start_date") >= date_lit(history_start)))
    counts = (
        distinct_rows(check_ins.select("check_in_id", "pass_id").where(F.col("pass_id").isNotNull()), "check_in_id")
        .groupBy("pass_id")
        .agg(F.count(F.lit(1)).alias("check_ins"))
    )
    return (
        limited.join(counts, "pass_id", "left")
        .withColumn("check_ins", F.coalesce("check_ins", F.lit(0)).cast("bigint"))
        .where(F.col("used_count") != F.col("check_ins"))
        .select(
            "pass_id",
            "member_id",
            "max_uses",
            "used_count",
            "check_ins",
            (F.col("used_count") - F.col("check_ins")).cast("bigint").alias("difference"),
        )
    )


PASS_USAGE_RECONCILIATION_SQL = """
WITH c AS (SELECT pass_id, count(DISTINCT check_in_id) AS n FROM check_ins WHERE pass_id IS NOT NULL GROUP BY pass_id)
SELECT ps.pass_id, ps.member_id, ps.max_uses, ps.used_count, CAST(coalesce(c.n, 0) AS BIGINT) AS check_ins,
       CAST(ps.used_count - coalesce(c.n, 0) AS BIGINT) AS difference
FROM passes ps LEFT JOIN c ON c.pass_id = ps.pass_id
WHERE ps.max_uses IS NOT NULL AND ps.start_date >= DATE '2024-01-01' AND ps.used_count <> coalesce(c.n, 0)
"""


def invalid_pass_periods(passes: DataFrame, allow_same_day: bool = False) -> DataFrame:
    """Stored passes whose period is reversed, or empty unless ``allow_same_day``."""
    reversed_ = F.col("end_date") < F.col("start_date")
    empty = F.col("end_date") == F.col("start_date")
    bad = reversed_ if allow_same_day else (reversed_ | empty)
    return passes.where(bad).select(
        "pass_id",
        "member_id",
        "start_date",
        "end_date",
        F.when(reversed_, F.lit("REVERSED")).otherwise(F.lit("EMPTY_PERIOD")).alias("reason"),
    )


INVALID_PASS_PERIODS_SQL = """
SELECT pass_id, member_id, start_date, end_date,
       CASE WHEN end_date < start_date THEN 'REVERSED' ELSE 'EMPTY_PERIOD' END AS reason
FROM passes WHERE end_date <= start_date
"""


def revenue_by_pass_type(passes: DataFrame, pass_types: DataFrame) -> DataFrame:
    """Passes sold and their revenue at catalogue price, per type and month of the start date."""
    sold = passes.groupBy("type_id", F.trunc("start_date", "month").alias("month")).agg(F.count("*").alias("passes_sold"))
    types = pass_types.select("type_id", F.col("name").alias("pass_type"), "price")
    return sold.join(types, "type_id", "left").select(
        "type_id", "month", "pass_type", "price", "passes_sold",
        (F.col("price") * F.col("passes_sold").cast("decimal(18,0)")).cast("decimal(20,2)").alias("revenue"))


REVENUE_BY_PASS_TYPE_SQL = """
SELECT s.type_id, s.month, t.name AS pass_type, t.price, s.passes_sold, CAST(t.price * s.passes_sold AS DECIMAL(20,2)) AS revenue
FROM (SELECT type_id, CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS passes_sold FROM passes GROUP BY 1, 2) s
LEFT JOIN pass_types t ON t.type_id = s.type_id
"""
