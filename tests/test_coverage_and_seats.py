"""Cover periods, passes found for stored check-ins, seats and visit cohorts against plain loops over small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clubledger.operators import attendance, coverage
from clubledger.sources.schema import SCHEMAS

FIRST = dt.date(1969, 12, 20)


def day(n):
    return FIRST + dt.timedelta(days=n)


def made_up_passes(seed):
    """Member 1 holds most passes; some end before they start, some last for months, and days lie around 1970."""
    rng = random.Random(seed)
    rows = []
    for pass_id in range(1, 120):
        start = rng.randrange(400)
        rows.append((pass_id, rng.choice([1, 1, 1, 2, 3, 4, 5]), 1, day(start), day(start + rng.choice([-3, 0, 0, 1, 2, 7, 31, 90])),
                     None, 0, rng.random() < 0.5))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_cover_periods_equal_the_covered_days(spark, seed):
    rows = made_up_passes(seed)
    want = set()
    for member in {r[1] for r in rows}:
        own = [(r[3], r[4]) for r in rows if r[1] == member and r[3] <= r[4]]
        covered = sorted({start + dt.timedelta(days=i) for start, end in own for i in range((end - start).days + 1)})
        last = None
        while covered:
            n = next((i for i in range(1, len(covered)) if (covered[i] - covered[i - 1]).days > 1), len(covered))
            start, end = covered[0], covered[n - 1]
            want.add((member, start, end, sum(start <= s <= end for s, _ in own), last and (start - last).days - 1))
            covered, last = covered[n:], end
    got = coverage.member_coverage_periods(spark.createDataFrame(rows, SCHEMAS["passes"])).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("seed", range(3))
def test_each_day_finds_the_covering_pass_that_ends_first(spark, seed):
    rows = made_up_passes(seed)
    check_ins = [(i, i % 6 + 1, dt.datetime.combine(day(i % 500), dt.time(23, 59)), 7 if i % 10 == 0 else None) for i in range(900)]
    want = {}
    for check_in, member, at, known in check_ins:
        if known is None:
            fits = [(r[4], r[0]) for r in rows if r[1] == member and r[3] <= at.date() <= r[4]]
            want[check_in] = min(fits)[1] if fits else None
    frame = spark.createDataFrame([(i, m, p, at, at) for i, m, at, p in check_ins + check_ins[:50]],
                                  "check_in_id long, member_id long, pass_id long, checked_in_at timestamp_ntz, synced_at timestamp_ntz")
    filled = coverage.backfill_passes(frame, spark.createDataFrame(rows, SCHEMAS["passes"]))
    got = coverage.backfilled(filled).collect()
    assert len(got) == len(want) and {r["check_in_id"]: r["pass_id"] for r in got} == want


def test_without_passes_no_check_in_finds_one(spark):
    at = dt.datetime(2024, 6, 1, 9)
    frame = spark.createDataFrame([(1, 1, None, at, at)],
                                  "check_in_id long, member_id long, pass_id long, checked_in_at timestamp_ntz, synced_at timestamp_ntz")
    none = spark.createDataFrame([], SCHEMAS["passes"])
    assert [r["pass_id"] for r in coverage.backfill_passes(frame, none).collect()] == [None]
    assert coverage.member_coverage_periods(none).isEmpty()


def test_months_without_visitors_are_listed(spark):
    at = lambda month, d=3: dt.datetime(2023 + (month > 12), (month - 1) % 12 + 1, d, 10)
    visits = [(1, at(11)), (1, at(11)), (2, at(11, 30)), (2, at(14)), (3, at(13)), (3, at(14))]
    frame = spark.createDataFrame(visits, "member_id long, checked_in_at timestamp_ntz")
    got = {(r["cohort"].month, r["months_after"]): (r["members"], r["visitors"], r["share"])
           for r in attendance.visit_retention_cohorts(frame).collect()}
    assert got == {(11, 0): (2, 2, 1.0), (11, 1): (2, 0, 0.0), (11, 2): (2, 0, 0.0), (11, 3): (2, 1, 0.5),
                   (1, 0): (1, 1, 1.0), (1, 1): (1, 1, 1.0)}
