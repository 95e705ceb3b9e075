"""Ids beyond what a float holds, reversed passes, late enrolments, and other report periods."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from clubledger.plans import reports
from clubledger.sources.schema import SCHEMAS

BIG = 2**53 + 1


def at(day, hour=10):
    return dt.datetime(2024, 6, day, hour)


def club(spark, attempts, passes):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return frame("check_in_attempts", attempts), frame("passes", passes), frame("check_ins", [])


def test_reports_take_other_periods(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    may = reports.monthly_attendance(spark, path, month=5)
    assert may.agg({"first_visit": "max"}).first()[0].month == 5
    assert reports.attendance_today(spark, path, as_of="2024-06-10 09:00:00").where("to_date(checked_in_at) <> '2024-06-10'").isEmpty()
    with pytest.raises(ValueError):
        reports.monthly_attendance(spark, path, month=13)
