"""Registration and pass activation equal request-by-request application."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import models
from clubledger.operators import registration as REG
from clubledger.sources.schema import MEMBER_REQUESTS, MEMBERS, PERSONS
from clubledger.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_registration_matches_model(spark, folder):
    t = load_tables(spark, folder)
    outcomes, new_persons, new_members = REG.register_members(t.member_requests, t.members, t.persons)
    got = {r["request_id"]: (r["status"], r["person_reused"]) for r in outcomes.collect()}
    want = models.registration(models.read_rows(folder, "member_requests"), models.read_rows(folder, "members"),
                               models.read_rows(folder, "persons"))
    assert got == want
    ids = [r["member_id"] for r in new_members.collect()]
    accepted = [k for k, v in want.items() if v[0] == "ACCEPTED"]
    assert len(ids) == len(set(ids)) == len(accepted)
    stored = {r["member_id"] for r in t.members.collect()}
    assert not stored & set(ids)
    assert new_persons.count() == sum(1 for k in accepted if not want[k][1])


def test_two_key_clash_does_not_block_a_later_request(spark):
    # made-up sign-ups for the test: (A, x), (A, y), (B, y)
    ts = dt.datetime(2024, 6, 15, 9)
    reqs = spark.createDataFrame([
        (1, "A", "L", "F", "x@mail.test", ts),
        (2, "A", "L", "F", "y@mail.test", ts + dt.timedelta(minutes=1)),
        (3, "B", "L", "F", "y@mail.test", ts + dt.timedelta(minutes=2)),
    ], MEMBER_REQUESTS)
    members = spark.createDataFrame([], MEMBERS)
    persons = spark.createDataFrame([], PERSONS)
    outcomes, _, _ = REG.register_members(reqs, members, persons)
    got = {r["request_id"]: r["status"] for r in outcomes.collect()}
    assert got == {1: "ACCEPTED", 2: "DUPLICATE_NATIONAL_ID", 3: "ACCEPTED"}


def test_registration_reuses_an_instructors_person(spark):
    # a made-up sign-up whose national id belongs to a made-up instructor's person
    ts = dt.datetime(2024, 6, 15, 9)
    reqs = spark.createDataFrame([(1, "12345678 ", "L", "F", "new@mail.test", ts)], MEMBER_REQUESTS)
    persons = spark.createDataFrame([(5, "12345678", "L", "F")], PERSONS)
    members = spark.createDataFrame([], MEMBERS)
    outcomes, new_persons, new_members = REG.register_members(reqs, members, persons)
    assert [tuple(r)[1:3] for r in outcomes.collect()] == [("ACCEPTED", True)]
    assert new_persons.count() == 0
    m = new_members.collect()[0]
    assert (m["person_id"], m["active"], m["joined_at"], m["birth_date"], m["notes"]) == (5, True, ts, None, None)


def test_registration_job_writes_snapshots_with_the_new_rows(spark, data_dir, tmp_path):
    from clubledger.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    run = str(tmp_path / "run")
    outcomes = jobs.member_registration(spark, folder, run_dir=run)
    t = load_tables(spark, folder)
    accepted = outcomes.where("status = 'ACCEPTED'").count()
    members = spark.read.parquet(f"{run}/members")
    persons = spark.read.parquet(f"{run}/persons")
    assert members.count() == t.members.count() + accepted
    assert members.select("member_id").distinct().count() == members.count()
    created = outcomes.where("status = 'ACCEPTED' AND NOT person_reused").count()
    assert persons.count() == t.persons.count() + created
    new = members.join(t.members.select("member_id"), "member_id", "left_anti")
    assert new.where("active AND birth_date IS NULL AND notes IS NULL").count() == accepted
    assert new.join(persons, "person_id", "left_anti").count() == 0
