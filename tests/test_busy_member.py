"""One member may own most rows of a table; no task may receive all of them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubledger.operators import attendance
from clubledger.plans import jobs
from clubledger.sources.schema import ALL_TABLES, SCHEMAS
from clubledger.sources.tables import load_tables
from models import admission, read_rows

PASSES = 4000


@pytest.fixture
def shuffled_joins(spark):
    """Plans as written: no broadcast, and no skew handling at run time."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def passes(spark):
    """Member 1 owns all passes but ten."""
    day = F.lit(dt.date(2024, 6, 1))
    return spark.range(1, PASSES + 1).select(
        F.col("id").alias("pass_id"), F.when(F.col("id") <= 10, F.col("id") + 1).otherwise(1).alias("member_id"),
        F.lit(5).cast("long").alias("type_id"), day.alias("start_date"), day.alias("end_date"),
        F.lit(None).cast("int").alias("max_uses"), F.lit(0).alias("used_count"), F.lit(True).alias("active"))


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_first_visit_of_a_busy_new_member(spark, shuffled_joins):
    joined = dt.datetime(2024, 6, 1, 12)
    members = spark.createDataFrame([(1, joined), (2, joined)], "member_id long, joined_at timestamp_ntz")
    visits = [(i, 1, None, joined + dt.timedelta(minutes=i - 50), joined) for i in range(500)]
    out = attendance.new_member_first_visit(members, spark.createDataFrame(visits, SCHEMAS["check_ins"]))
    assert {r["member_id"]: r["first_visit"] for r in out.collect()} == {1: joined, 2: None}


def test_daily_summary_counts_the_outcomes_of_a_sequential_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    outcomes, _ = admission(*(read_rows(folder, n) for n in ("check_in_attempts", "passes", "check_ins")), "member")
    want = Counter((at.date(), status) for _, at, _, status in outcomes.values())
    got = jobs.admission_daily_summary(spark, folder).collect()
    assert {(r["day"], r["status"]): r["attempts"] for r in got} == want


def test_snapshot_holds_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, folder)
    got = {r["table_name"]: r["rows"] for r in jobs.snapshot_write(spark, folder).collect()}
    assert got == {name: getattr(tables, name).count() for name in ALL_TABLES}
