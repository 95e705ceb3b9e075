"""Sales and entries in one time line against a sequential model, and the lasting pass history."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

import models
from clubledger.plans import jobs
from clubledger.sources.schema import SCHEMAS

TABLES = ("pass_requests", "check_in_attempts", "members", "pass_types", "passes", "check_ins")
CLOSING = dt.date(2024, 6, 22)


def outcomes(rows):
    return {(r["event"], r["event_id"]): (r["status"], r["pass_id"], r["sale_id"]) for r in rows}


@pytest.fixture
def history(tmp_path):
    return str(tmp_path / "history")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_week_equals_a_sequential_run(spark, data_dir, folder, history):
    path = os.path.join(data_dir, folder)
    got = outcomes(jobs.front_desk_week(spark, path, history=history).collect())
    want, after = models.front_desk(*(models.read_rows(path, name) for name in TABLES), CLOSING)
    assert got == want
    passes = jobs.passes_at_instant(spark, path, "2024-06-22 00:00:00", history=history)
    logged = {r["pass_id"]: (r["used_count"], r["active"]) for r in passes.collect()}
    before = {p["pass_id"]: (p["used_count"], p["active"]) for p in models.read_rows(path, "passes")}
    changed = {p["pass_id"]: state for p in after if p["pass_id"] and (state := (p["used_count"], p["active"])) != before[p["pass_id"]]}
    assert {i: logged[i] for i in changed} == changed
    known = set(before) | {h["pass_id"] for h in models.read_rows(path, "pass_history")}
    sold = sorted((p["used_count"], p["active"]) for p in after if p["sale_id"])
    assert sorted(state for i, state in logged.items() if i not in known) == sold


def made_up_week(seed):
    """Three members, two of them active, buying and entering at random within four days."""
    rng = random.Random(seed)
    at = lambda: dt.datetime(2024, 6, 17, 8) + dt.timedelta(hours=rng.randrange(96))
    day = lambda: dt.date(2024, 6, rng.randint(15, 23))
    types = [(1, "Diario", 5), (2, "ocho ", 30), (3, "Libre", 50)]
    return {
        "pass_types": [(i, name, price) for i, name, price in types],
        "members": [(i, i, f"m{i}@club.test", i < 3, None, at(), None) for i in (1, 2, 3)],
        "passes": [(i, rng.randint(1, 3), rng.randint(1, 3), day(), day(), rng.choice([None, 1, 8]), rng.randint(0, 1),
                    rng.random() < 0.8) for i in range(1, 9)],
        "pass_requests": [(i, rng.choice([1, 1, 2, 3, None]), rng.choice([1, 2, 3, 9]), day(), day(), at()) for i in range(1, 13)],
        "check_in_attempts": [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([at(), at(), None]), at()) for i in range(1, 60)],
        "check_ins": [(i, rng.randint(1, 3), None, at(), at()) for i in range(1, 3)],
        "pass_history": [],
    }


@pytest.mark.parametrize("seed", range(6))
def test_random_weeks_equal_a_sequential_run(spark, tmp_path, seed):
    for name, rows in made_up_week(seed).items():
        if name == "pass_types":
            spark.createDataFrame(rows, "type_id long, name string, price int").selectExpr(
                "type_id", "name", "CAST(price AS DECIMAL(10,2)) AS price").write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = outcomes(jobs.front_desk_week(spark, str(tmp_path)).collect())
    assert got == models.front_desk(*(models.read_rows(str(tmp_path), name) for name in TABLES), CLOSING)[0]


def test_jobs_share_one_history_and_catching_up_ends(spark, data_dir, history):
    path = os.path.join(data_dir, "sf0.001")
    stored = {r["history_id"] for r in models.read_rows(path, "pass_history")}
    added = [jobs.pass_activation_history(spark, path, history=history), jobs.nightly_expiry_history(spark, path, history=history),
             jobs.pass_history_catch_up(spark, path, history=history)]
    ids = [r["history_id"] for rows in added for r in rows.collect()]
    assert all(not rows.isEmpty() for rows in added)
    assert len(ids) == len(set(ids)) and min(ids) > max(stored)
    assert jobs.pass_history_catch_up(spark, path, history=history).isEmpty()


def test_an_unfinished_version_is_never_read(spark, data_dir, history):
    from clubledger.sources.tables import load_tables

    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    ledger = jobs.pass_ledger(tables, history)
    with pytest.raises(ZeroDivisionError):
        ledger.append(lambda base: 1 / 0)
    first = ledger.append(lambda base: tables.pass_history.limit(2))
    assert len(ledger.versions()) == 1
    assert ledger.read().count() == tables.pass_history.count() + first.count()
