"""Hand-built cases for the single-step rules, expressions, layouts and audits."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clubledger.functions.expressions import age_years, remaining_uses, week_start
from clubledger.operators import attendance as A
from clubledger.operators import passes as P
from clubledger.operators import quality as Q
from clubledger.plans import jobs
from clubledger.sources.defaults import apply_defaults
from clubledger.sources.schema import CHECK_INS, CLASS_SESSIONS, MEMBERS, PASSES, PERSONS
from clubledger.sources.tables import load_tables

D = dt.date
T = dt.datetime
AS_OF = T(2024, 1, 15, 12)


def test_age_in_completed_years(spark):
    df = spark.createDataFrame([(D(2000, 1, 15),), (D(2000, 1, 16),), (None,), (D(2030, 1, 1),)], "b date")
    got = [r[0] for r in df.select(age_years("b", D(2024, 1, 15))).collect()]
    assert got == [24, 23, None, -6]
    leap = spark.createDataFrame([(D(2000, 2, 29),)], "b date").select(age_years("b", D(2023, 2, 28))).first()[0]
    assert leap == 23


def test_remaining_uses(spark):
    df = spark.createDataFrame([(8, 3), (None, 3), (1, 2)], "m int, u int")
    assert [r[0] for r in df.select(remaining_uses("m", "u")).collect()] == [5, None, -1]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(D(2024, 6, 16),), (D(2024, 6, 17),), (D(2024, 6, 15),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [D(2024, 6, 10), D(2024, 6, 17), D(2024, 6, 10)]


def _passes(spark, rows):
    return spark.createDataFrame(rows, PASSES)


def _members_persons(spark):
    # made-up member, person and national id for the test
    members = spark.createDataFrame([(7, 70, "a@mail.test", True, None, T(2023, 1, 1), None)], MEMBERS)
    persons = spark.createDataFrame([(70, "12345678", "Last", "First")], PERSONS)
    types = spark.createDataFrame([(2, "Ocho", 30)], "type_id long, name string, price int").selectExpr(
        "type_id", "name", "CAST(price AS DECIMAL(10,2)) AS price")
    return members, persons, types


def test_expiring_soon_window_is_closed_at_both_ends(spark):
    members, persons, types = _members_persons(spark)
    p = _passes(spark, [(i, 7, 2, D(2024, 1, 1), D(2024, 1, day), 8, 0, True)
                        for i, day in ((1, 14), (2, 15), (3, 22), (4, 23))])
    got = {r["pass_id"]: r["days_left"] for r in P.passes_expiring_soon(p, members, persons, types, AS_OF).collect()}
    assert got == {2: 0, 3: 7}
    names = {r["member_name"] for r in P.passes_expiring_soon(p, members, persons, types, AS_OF).collect()}
    assert names == {"Last, First"}


def test_current_pass_used_up_is_listed_with_zero_left(spark):
    members, persons, types = _members_persons(spark)
    p = _passes(spark, [(1, 7, 2, D(2024, 1, 1), D(2024, 1, 15), 8, 8, True)])
    rows = P.current_passes(p, members, persons, types, AS_OF).collect()
    assert [(r["pass_id"], r["remaining_uses"]) for r in rows] == [(1, 0)]


def test_monthly_report_bounds_and_guard(spark):
    members, persons, _ = _members_persons(spark)
    idle = spark.createDataFrame([(8, 70, "b@mail.test", False, None, T(2023, 1, 1), None)], MEMBERS)
    ci = spark.createDataFrame([(1, 7, None, T(2024, 1, 1), T(2024, 1, 1)), (2, 7, None, T(2024, 2, 1), T(2024, 2, 1))],
                               CHECK_INS)
    rows = {r["member_id"]: tuple(r)[2:] for r in
            A.monthly_attendance(ci, members.unionByName(idle), persons, 2024, 1, AS_OF).collect()}
    assert rows == {7: (1, T(2024, 1, 1), T(2024, 1, 1)), 8: (0, None, None)}
    for year, month in ((2023, 1), (2024, 13), (None, 1), (2024, None)):
        with pytest.raises(ValueError):
            A.monthly_attendance(ci, members, persons, year, month, AS_OF)


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(5, 6, "c@mail.test")], "member_id long, person_id long, email string")
    row = apply_defaults(df, "members", AS_OF).first()
    assert (row["active"], row["joined_at"], row["birth_date"], row["notes"]) == (True, AS_OF, None, None)
    explicit = df.withColumn("active", F.lit(None).cast("boolean"))
    assert apply_defaults(explicit, "members", AS_OF).first()["active"] is None


def test_capacity_check_and_null_references(spark):
    sessions = spark.createDataFrame([(1, 1, D(2024, 1, 20), "10:00:00", "11:00:00", 0, None, True),
                                      (2, 1, D(2024, 1, 20), "10:00:00", "11:00:00", 5, None, True)], CLASS_SESSIONS)
    assert [r["row_key"] for r in Q.check_violations({"class_sessions": sessions}).collect()] == ["1"]
    instructors = spark.createDataFrame([], "instructor_id long, person_id long, specialty string, active boolean, "
                                            "joined_at timestamp_ntz")
    fk = Q.foreign_key_violations({"class_sessions": sessions, "instructors": instructors})
    assert fk.count() == 0


def test_audit_quarantines_exactly_the_offending_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    violations = jobs.data_quality_audit(spark, folder)
    run = violations.inputFiles()[0].rsplit("/violations/", 1)[0].replace("file:", "")
    t = load_tables(spark, folder)
    for name in ("members", "check_ins", "passes", "enrollments", "persons"):
        found = {(r["row_key"], r["rule"]) for r in violations.where(F.col("table_name") == name).collect()}
        stored = getattr(t, name)
        bad = spark.read.parquet(f"{run}/tables/{name}/state=quarantined")
        good = spark.read.parquet(f"{run}/tables/{name}/state=clean")
        pk = stored.columns[0]
        assert {(str(r[pk]), rule) for r in bad.collect() for rule in r["failed_rules"]} == found
        assert not {str(r[pk]) for r in good.collect()} & {key for key, _ in found}
        both = bad.select(stored.columns).unionByName(good.select(stored.columns))
        assert sorted(map(repr, both.collect())) == sorted(map(repr, stored.collect()))


def test_month_names_in_spanish(spark):
    assert A.month_period(2024, 6, "es") == "junio 2024"
    assert A.month_period(2024, 6) == "June 2024"
