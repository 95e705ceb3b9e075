"""Report entry points: ``fn(spark, path)`` reads the tables under ``path`` and
returns the report as a lazy DataFrame. Keyword arguments reach the report's
operator (``as_of``, ``year`` and ``month``, ``days``, ``k``, ``day``, as it
takes them); by default ``as_of`` is 2024-06-15 12:00:00 and monthly reports
show June 2024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import admission as ADM
from ..operators import attendance as A
from ..operators import classes as C
from ..operators import coverage as COV
from ..operators import members as M
from ..operators import passes as P
from ..operators import registration as REG
from ..sources.tables import load_tables


def monthly_attendance(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.monthly_attendance(t.check_ins, t.members, t.persons, **options)


def monthly_attendance_by_pass(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.monthly_attendance_by_pass(t.check_ins, t.passes, t.members, t.persons, **options)


def monthly_attendance_history(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.monthly_attendance_history(t.check_ins, t.members, t.persons, **options)


def attendance_current_month(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.attendance_current_month(t.check_ins, t.members, t.persons, **options)


def attendance_today(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.attendance_today(t.check_ins, t.members, t.persons, **options)


def daily_attendance(spark: SparkSession, path: str, **options) -> DataFrame:
    return A.daily_attendance(load_tables(spark, path).check_ins, **options)


def attendance_by_weekday_hour(spark: SparkSession, path: str, **options) -> DataFrame:
    return A.attendance_by_weekday_hour(load_tables(spark, path).check_ins, **options)


def check_ins_by_inactive_members(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.check_ins_by_inactive_members(t.check_ins, t.members, **options)


def check_ins_on_others_passes(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.check_ins_on_others_passes(t.check_ins, t.passes, **options)


def check_ins_outside_pass_dates(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.check_ins_outside_pass_dates(t.check_ins, t.passes, **options)


def repeated_daily_check_ins(spark: SparkSession, path: str, **options) -> DataFrame:
    return A.repeated_daily_check_ins(load_tables(spark, path).check_ins, **options)


def lapsed_members(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.lapsed_members(t.members, t.persons, t.check_ins, **options)


def new_member_first_visit(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.new_member_first_visit(t.members, t.check_ins, **options)


def top_visitors_monthly(spark: SparkSession, path: str, **options) -> DataFrame:
    return A.top_visitors_monthly(load_tables(spark, path).check_ins, **options)


def member_activity_profile(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return A.member_activity_profile(t.members, t.persons, t.passes, t.check_ins, **options)


def passes_expiring_soon(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.passes_expiring_soon(t.passes, t.members, t.persons, t.pass_types, **options)


def expiring_without_renewal(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.expiring_without_renewal(t.passes, t.members, t.persons, t.pass_types, **options)


def current_passes(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.current_passes(t.passes, t.members, t.persons, t.pass_types, **options)


def passes_with_remaining_uses(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.passes_with_remaining_uses(t.passes, t.members, t.persons, t.pass_types, **options)


def pass_type_mix(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.pass_type_mix(t.passes, t.pass_types, **options)


def multiple_active_passes(spark: SparkSession, path: str, **options) -> DataFrame:
    return P.multiple_active_passes(load_tables(spark, path).passes, **options)


def members_without_current_pass(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.members_without_current_pass(t.members, t.persons, t.passes, **options)


def pass_usage_reconciliation(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return P.pass_usage_reconciliation(t.passes, t.check_ins, **options)


def invalid_pass_periods(spark: SparkSession, path: str, **options) -> DataFrame:
    return P.invalid_pass_periods(load_tables(spark, path).passes, **options)


def active_members(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.active_members(t.members, t.persons, **options)


def members_with_age(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.members_with_age(t.members, t.persons, **options)


def age_bands(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.age_bands(t.members, t.persons, **options)


def lookup_members(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.lookup_members(t.member_requests, t.members, t.persons, **options)


def lookup_member_details(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.lookup_member_details(t.member_requests, t.members, t.persons, **options)


def list_members(spark: SparkSession, path: str, **options) -> DataFrame:
    return M.list_members(load_tables(spark, path).members, **options)


def shared_national_ids(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return M.shared_national_ids(t.members, t.persons, **options)


def full_classes(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.full_classes(t.class_sessions, t.class_types, t.enrollments, **options)


def full_classes_flat(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.full_classes_flat(t.class_sessions, t.class_types, t.enrollments, **options)


def available_classes(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.available_classes(t.class_sessions, t.class_types, t.enrollments, t.instructors, t.persons, **options)


def available_classes_flat(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.available_classes_flat(t.class_sessions, t.class_types, t.enrollments, **options)


def overbooked_sessions(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.overbooked_sessions(t.class_sessions, t.enrollments, **options)


def class_occupancy_by_type_week(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.class_occupancy_by_type_week(t.class_sessions, t.class_types, t.enrollments, **options)


def instructor_weekly_load(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.instructor_weekly_load(t.class_sessions, t.enrollments, t.instructors, **options)


def enrollment_no_shows(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.enrollment_no_shows(t.enrollments, t.class_sessions, t.check_ins, **options)


def session_roster(spark: SparkSession, path: str, **options) -> DataFrame:
    t = load_tables(spark, path)
    return C.session_roster(t.class_sessions, t.enrollments, t.members, t.persons, **options)


def attempt_pass_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Which stored pass each turnstile attempt would use, with what is left on it."""
    t = load_tables(spark, path)
    return ADM.attempt_pass_resolution(t.check_in_attempts, t.passes)


def duplicate_new_national_ids(spark: SparkSession, path: str) -> DataFrame:
    """Sign-ups whose national id belongs to a member or to another sign-up."""
    t = load_tables(spark, path)
    return REG.duplicate_new_national_ids(t.member_requests, t.members, t.persons)


def revenue_by_pass_type(spark: SparkSession, path: str) -> DataFrame:
    """Passes sold and their revenue at catalogue price, per pass type and month."""
    t = load_tables(spark, path)
    return P.revenue_by_pass_type(t.passes, t.pass_types)


def member_coverage_periods(spark: SparkSession, path: str) -> DataFrame:
    """Each member's unbroken periods of pass cover and the gaps between them."""
    return COV.member_coverage_periods(load_tables(spark, path).passes)


def class_seat_allocation(spark: SparkSession, path: str) -> DataFrame:
    """Who holds a seat in each class session and who waits."""
    t = load_tables(spark, path)
    return C.class_seat_allocation(t.enrollments, t.class_sessions)


def visit_retention_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """How many members of each first-visit month still come in each later month."""
    return A.visit_retention_cohorts(load_tables(spark, path).check_ins)
