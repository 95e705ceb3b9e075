"""Every report equals its independently written DuckDB statement, on the
regular tables and on the small copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from clubledger.oracles import reference_sql
from clubledger.plans import reports
from compare import assert_same_rows, duck_connection

ORDERED = {"monthly_attendance", "monthly_attendance_by_pass", "available_classes", "available_classes_flat"}

CASES = sorted(n for n in reference_sql() if hasattr(reports, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duck_connection(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, folder, con, name):
    df = getattr(reports, name)(spark, folder)
    sql = reference_sql()[name]
    assert_same_rows(df, con, sql, ordered=name in ORDERED and "odd" not in folder)
