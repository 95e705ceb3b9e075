"""Properties on random small inputs: the ordered jobs equal their sequential models."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models
from clubledger.operators import registration as REG
from clubledger.sources.schema import (
    CHECK_IN_ATTEMPTS,
    CHECK_INS,
    MEMBER_REQUESTS,
    MEMBERS,
    PASSES,
    PERSONS,
)

DAY0 = dt.date(2024, 3, 4)
SETTINGS = dict(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _day(i: int) -> dt.date:
    return DAY0 + dt.timedelta(days=i)


def _at(day: int, minute: int) -> dt.datetime:
    return dt.datetime.combine(_day(day), dt.time(6)) + dt.timedelta(minutes=minute)


pass_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from([1, 2, 3]), st.integers(0, 4), st.integers(0, 3),
              st.sampled_from([None, 1, 2, 8]), st.integers(0, 3), st.booleans()),
    min_size=0, max_size=7,
)
attempt_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(0, 600), st.booleans()), min_size=1, max_size=25,
)
stored_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 8), st.integers(0, 5)), max_size=6)


def _admission_frames(spark, ps, ats, cis):
    passes = [(100 + i, m, t, _day(s), _day(s + span), mu, (used if mu is None else min(used, mu + 1)), act)
              for i, (m, t, s, span, mu, used, act) in enumerate(ps)]
    attempts = [(1 + i, m, None if no_time else _at(d, mi), _at(d, mi + 2))
                for i, (m, d, mi, no_time) in enumerate(ats)]
    stored = [(1000 + i, m, (100 + p) if p < len(passes) else None, _at(d, 0), _at(d, 0))
              for i, (m, p, d) in enumerate(cis)]
    return (spark.createDataFrame(attempts, CHECK_IN_ATTEMPTS), spark.createDataFrame(passes, PASSES),
            spark.createDataFrame(stored, CHECK_INS))


def _rows(df):
    return [dict(zip(df.columns, r)) for r in df.collect()]


signups = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "a ", None]), st.sampled_from(["x@m.test", "y@m.test", "X@m.test",
                                                                            "z@m.test ", None]),
              st.integers(0, 50)),
    min_size=1, max_size=12,
)


@settings(max_examples=12, **SETTINGS)
@given(reqs=signups, taken_nid=st.sampled_from(["A", "D"]), taken_email=st.sampled_from(["y@m.test", "w@m.test"]))
def test_registration_equals_model(spark, reqs, taken_nid, taken_email):
    # made-up sign-ups and one made-up existing member, with tiny key spaces so keys clash often
    rows = [(1 + i, nid, "L", "F", email, _at(0, minute)) for i, (nid, email, minute) in enumerate(reqs)]
    requests = spark.createDataFrame(rows, MEMBER_REQUESTS)
    persons = spark.createDataFrame([(1, taken_nid, "L", "F"), (2, "E", "L", "F")], PERSONS)
    members = spark.createDataFrame([(1, 1, taken_email, False, None, _at(0, 0), None)], MEMBERS)
    outcomes, _, _ = REG.register_members(requests, members, persons)
    got = {r["request_id"]: (r["status"], r["person_reused"]) for r in outcomes.collect()}
    assert got == models.registration(_rows(requests), _rows(members), _rows(persons))


sales = st.lists(
    st.tuples(st.sampled_from([7, 8, 9, None]), st.sampled_from([1, 2, 3, 5, None]), st.integers(-3, 3),
              st.integers(-1, 3), st.integers(0, 50)),
    min_size=1, max_size=10,
)
