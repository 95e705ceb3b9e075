"""Approximate statistics stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from clubledger.plans import approx
from compare import duck_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_unique_visitors_within_five_percent(spark, folder):
    got = {r["day"]: r["members_est"] for r in approx.approx_daily_unique_visitors(spark, folder).collect()}
    exact = dict(duck_connection(folder).sql(
        "SELECT CAST(checked_in_at AS DATE), count(DISTINCT member_id) FROM check_ins GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_visit_quantiles_rank_within_one_percent(spark, folder):
    con = duck_connection(folder)
    pops: dict = {}
    for month, visits in con.sql(
        "SELECT CAST(date_trunc('month', checked_in_at) AS DATE), count(DISTINCT check_in_id) "
        "FROM check_ins GROUP BY member_id, 1").fetchall():
        pops.setdefault(month, []).append(visits)
    rows = approx.approx_visit_quantiles(spark, folder).collect()
    assert {r["month"] for r in rows} == set(pops)
    for r in rows:
        pop = sorted(pops[r["month"]])
        n = len(pop)
        assert r["members"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in pop
            exact_rank = q * n
            lo = sum(1 for x in pop if x < v)
            hi = sum(1 for x in pop if x <= v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_top_visitors_bounds(spark, folder):
    con = duck_connection(folder)
    n = con.sql("SELECT count(DISTINCT check_in_id) FROM check_ins").fetchall()[0][0]
    exact = dict(con.sql("SELECT member_id, count(DISTINCT check_in_id) FROM check_ins GROUP BY 1").fetchall())
    got = {r["member_id"]: r["visits_est"] for r in approx.approx_top_visitors(spark, folder).collect()}
    for m, v in exact.items():
        if v >= 0.002 * n:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.001 * n
        assert exact[m] <= est <= exact[m] + 0.001 * n
    assert 1 in got
