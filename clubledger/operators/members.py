"""Reports and lookups over members and the people behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import age_years, norm_key, parse_as_of

MEMBER_COLUMNS = ("member_id", "person_id", "email", "active", "birth_date", "joined_at", "notes")


def active_members(members: DataFrame, persons: DataFrame) -> DataFrame:
    """Members whose flag is active, with identity and contact exactly as stored."""
    p = persons.select("person_id", "national_id", "last_name", "first_name")
    return (
        members.where(F.col("active"))
        .join(p, "person_id", "inner")
        .select("member_id", "national_id", "last_name", "first_name", "email")
    )


ACTIVE_MEMBERS_SQL = """
SELECT m.member_id, p.national_id, p.last_name, p.first_name, m.email
FROM members m JOIN persons p ON p.person_id = m.person_id WHERE m.active
"""


def members_with_age(members: DataFrame, persons: DataFrame, as_of=None) -> DataFrame:
    """Active members with their age in completed years on ``as_of``'s date."""
    today = parse_as_of(as_of).date()
    p = persons.select("person_id", "national_id", "last_name", "first_name")
    return (
        members.where(F.col("active"))
        .join(p, "person_id", "inner")
        .select(
            "member_id", "national_id", "last_name", "first_name", "email",
            age_years("birth_date", today).alias("age"),
        )
    )


# Age by comparing (month, day) with today's; a 29 February birthday counts as
# 28 February in years that have no 29 February.
_AGE_SQL = """CAST(year(DATE '2024-06-15') - year(m.birth_date)
  - CASE WHEN month(m.birth_date) > 6
           OR (month(m.birth_date) = 6 AND
               (CASE WHEN month(m.birth_date) = 2 AND day(m.birth_date) = 29 THEN 28 ELSE day(m.birth_date) END) > 15)
         THEN 1 ELSE 0 END AS INTEGER)"""

MEMBERS_WITH_AGE_SQL = f"""
SELECT m.member_id, p.national_id, p.last_name, p.first_name, m.email, {_AGE_SQL} AS age
FROM members m JOIN persons p ON p.person_id = m.person_id WHERE m.active
"""


def age_bands(members: DataFrame, persons: DataFrame, as_of=None) -> DataFrame:
    """Active members counted by age band; null or negative ages are 'unknown'."""
    age = F.col("age")
    band = (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age <= 17, "0-17")
        .when(age <= 29, "18-29")
        .when(age <= 44, "30-44")
        .when(age <= 59, "45-59")
        .otherwise("60+")
    )
    return (
        members_with_age(members, persons, as_of)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("members"))
    )


AGE_BANDS_SQL = f"""
WITH a AS (SELECT {_AGE_SQL} AS age FROM members m JOIN persons p ON p.person_id = m.person_id WHERE m.active)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29'
            WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS band,
       count(*) AS members
FROM a GROUP BY 1
"""


def _request_keys(keys: DataFrame) -> DataFrame:
    """Distinct looked-up national ids, trailing spaces removed."""
    return keys.where(F.col("national_id").isNotNull()).select(F.rtrim("national_id").alias("national_id")).distinct()


def _members_by_national_id(members: DataFrame, persons: DataFrame) -> DataFrame:
    p = persons.select(
        "person_id", norm_key("national_id").alias("nid_key"), "national_id", "last_name", "first_name"
    )
    return members.join(p, "person_id", "inner")


def lookup_members(keys: DataFrame, members: DataFrame, persons: DataFrame) -> DataFrame:
    """Look up national ids among members; a key without a match yields a ``found = false`` row.

    ``keys`` needs a ``national_id`` column (such as the week's sign-up
    requests). Ids compare with trailing spaces removed, ignoring case.
    """
    k = _request_keys(keys).withColumn("nid_key", F.lower("national_id"))
    m = _members_by_national_id(members, persons).select(
        "nid_key",
        "member_id",
        F.concat("last_name", F.lit(" "), "first_name").alias("member_name"),
        "email",
        "active",
    )
    joined = k.join(m, "nid_key", "left")
    found = F.col("member_id").isNotNull()
    return joined.select(
        "national_id",
        found.alias("found"),
        "member_id",
        "member_name",
        "email",
        F.when(found, F.when(F.col("active"), "Activo").otherwise("Inactivo")).alias("status"),
    )


LOOKUP_MEMBERS_SQL = """
WITH k AS (SELECT DISTINCT rtrim(national_id) AS national_id FROM member_requests WHERE national_id IS NOT NULL),
mp AS (SELECT m.member_id, lower(rtrim(p.national_id)) AS nid, p.last_name || ' ' || p.first_name AS member_name,
              m.email, m.active FROM members m JOIN persons p ON p.person_id = m.person_id)
SELECT k.national_id, mp.member_id IS NOT NULL AS found, mp.member_id, mp.member_name, mp.email,
       CASE WHEN mp.member_id IS NULL THEN NULL WHEN mp.active THEN 'Activo' ELSE 'Inactivo' END AS status
FROM k LEFT JOIN mp ON mp.nid = lower(k.national_id)
"""


def lookup_member_details(keys: DataFrame, members: DataFrame, persons: DataFrame) -> DataFrame:
    """Full records of the members matched by any looked-up national id; misses give no row."""
    k = _request_keys(keys).select(F.lower("national_id").alias("nid_key"))
    return (
        _members_by_national_id(members, persons)
        .join(k, "nid_key", "left_semi")
        .select("member_id", "last_name", "first_name", "national_id", "active", "joined_at", "notes")
    )


LOOKUP_MEMBER_DETAILS_SQL = """
SELECT m.member_id, p.last_name, p.first_name, p.national_id, m.active, m.joined_at, m.notes
FROM members m JOIN persons p ON p.person_id = m.person_id
WHERE lower(rtrim(p.national_id)) IN (SELECT lower(rtrim(national_id)) FROM member_requests
                                      WHERE national_id IS NOT NULL)
"""


def list_members(members: DataFrame) -> DataFrame:
    """Every member row as stored, all columns."""
    return members.select(*MEMBER_COLUMNS)


LIST_MEMBERS_SQL = """
SELECT member_id, person_id, email, active, birth_date, joined_at, notes FROM members
"""


def shared_national_ids(members: DataFrame, persons: DataFrame) -> DataFrame:
    """Members whose national id is also held by another member (two memberships of one person included)."""
    mp = _members_by_national_id(members, persons).select(
        "member_id", "nid_key", F.rtrim("national_id").alias("national_id")
    )
    counts = mp.groupBy("nid_key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2)
    return mp.join(counts, "nid_key", "inner").select(
        "member_id", "national_id", (F.col("holders") - 1).cast("bigint").alias("others")
    )


SHARED_NATIONAL_IDS_SQL = """
WITH mp AS (SELECT m.member_id, rtrim(p.national_id) AS national_id, lower(rtrim(p.national_id)) AS k
            FROM members m JOIN persons p ON p.person_id = m.person_id),
g AS (SELECT k, count(*) AS n FROM mp GROUP BY k HAVING count(*) >= 2)
SELECT mp.member_id, mp.national_id, CAST(g.n - 1 AS BIGINT) AS others FROM mp JOIN g USING (k)
"""
