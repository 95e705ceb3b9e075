"""Physical plans of the reports stay Spark-native and push their work to the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clubledger.operators import quality
from clubledger.plans import approx, jobs, reports
from clubledger.oracles import reference_sql
from clubledger.sources.tables import load_tables

PLAIN_JOBS = ["expire_passes_at_instant", "recompute_pass_status", "enforce_single_active_pass", "null_violations",
              "unique_violations", "foreign_key_violations", "check_violations", "width_violations"]
REPORTS = sorted(n for n in reference_sql() if hasattr(reports, n))
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", REPORTS + PLAIN_JOBS + ["approx_daily_unique_visitors", "approx_visit_quantiles"])
def test_no_cartesian_products_or_python(spark, folder, name):
    module = reports if hasattr(reports, name) else jobs if hasattr(jobs, name) else approx
    text = plan_text(getattr(module, name)(spark, folder))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_month_range_and_columns_reach_the_scan(spark, folder):
    text = plan_text(reports.monthly_attendance(spark, folder))
    scan = text.split("check_ins.parquet]", 1)[1].split("\n\n", 1)[0]
    assert "GreaterThanOrEqual(checked_in_at,2024-06-01T00:00)" in scan
    assert "LessThan(checked_in_at,2024-07-01T00:00)" in scan
    assert "ReadSchema: struct<check_in_id:bigint,member_id:bigint,checked_in_at:timestamp_ntz>" in scan


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    text = plan_text(reports.top_visitors_monthly(spark, folder))
    tree = text.split("\n\n", 1)[0]
    lines = [ln for ln in tree.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    kinds = [("limit" if "WindowGroupLimit" in ln else "exchange") for ln in lines]
    assert kinds[:3] == ["limit", "exchange", "limit"]


def test_distinct_visitors_use_sketches_without_deduplication(spark, folder):
    text = plan_text(approx.approx_daily_unique_visitors(spark, folder))
    assert "approx_count_distinct" in text
    assert text.split("\n\n", 1)[0].count("Exchange") == 1


def test_rows_of_a_unique_key_are_dealt_by_their_number(spark, folder, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    members = load_tables(spark, folder).members
    tasks = -(-members.count() // 100)
    text = plan_text(quality.unique_violations({"members": members}))
    assert tasks > 8 and "hashpartitioning(member_id#" in text
    assert text.count(f", {tasks}), REPARTITION_BY_NUM") >= 2


def test_rows_with_a_foreign_key_are_never_sorted(spark, folder):
    t = load_tables(spark, folder)
    text = plan_text(quality.foreign_key_violations({"check_ins": t.check_ins, "members": t.members, "passes": t.passes}))
    assert "ShuffledHashJoin" in text and "Sort" not in text


def test_the_audit_deals_rows_of_unique_keys_by_their_number(spark, folder, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    members = load_tables(spark, folder).members
    text = plan_text(quality.broken_keys({"members": members}))
    assert text.count(f", {-(-members.count() // 100)}), REPARTITION_BY_NUM") >= 2
