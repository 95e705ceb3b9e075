"""Reference SQL, one statement per query, as independent checks of the Spark code.

Each statement is written for DuckDB over the raw tables registered as views
under their own names, with the default parameters of the query it checks.
They live beside the query code; this module only gathers them by name.
"""

from __future__ import annotations
from .operators import attendance as A
from .operators import coverage as COV
from .operators import history as H
from .operators import members as M
from .operators import passes as P
from .operators import quality as Q
from .operators import registration as REG


def reference_sql() -> dict[str, str]:
    return {
        "monthly_attendance": A.MONTHLY_ATTENDANCE_SQL,
        "monthly_attendance_by_pass": A.MONTHLY_ATTENDANCE_BY_PASS_SQL,
        "monthly_attendance_history": A.MONTHLY_ATTENDANCE_HISTORY_SQL,
        "attendance_current_month": A.ATTENDANCE_CURRENT_MONTH_SQL,
        "attendance_today": A.ATTENDANCE_TODAY_SQL,
        "daily_attendance": A.DAILY_ATTENDANCE_SQL,
        "attendance_by_weekday_hour": A.ATTENDANCE_BY_WEEKDAY_HOUR_SQL,
        "check_ins_by_inactive_members": A.CHECK_INS_BY_INACTIVE_MEMBERS_SQL,
        "check_ins_on_others_passes": A.CHECK_INS_ON_OTHERS_PASSES_SQL,
        "check_ins_outside_pass_dates": A.CHECK_INS_OUTSIDE_PASS_DATES_SQL,
        "repeated_daily_check_ins": A.REPEATED_DAILY_CHECK_INS_SQL,
        "lapsed_members": A.LAPSED_MEMBERS_SQL,
        "new_member_first_visit": A.NEW_MEMBER_FIRST_VISIT_SQL,
        "top_visitors_monthly": A.TOP_VISITORS_MONTHLY_SQL,
        "member_activity_profile": A.MEMBER_ACTIVITY_PROFILE_SQL,
        "passes_expiring_soon": P.PASSES_EXPIRING_SOON_SQL,
        "expiring_without_renewal": P.EXPIRING_WITHOUT_RENEWAL_SQL,
        "current_passes": P.CURRENT_PASSES_SQL,
        "passes_with_remaining_uses": P.PASSES_WITH_REMAINING_USES_SQL,
        "pass_type_mix": P.PASS_TYPE_MIX_SQL,
        "multiple_active_passes": P.MULTIPLE_ACTIVE_PASSES_SQL,
        "members_without_current_pass": P.MEMBERS_WITHOUT_CURRENT_PASS_SQL,
        "pass_usage_reconciliation": P.PASS_USAGE_RECONCILIATION_SQL,
        "invalid_pass_periods": P.INVALID_PASS_PERIODS_SQL,
        "duplicate_new_national_ids": REG.DUPLICATE_NEW_NATIONAL_IDS_SQL,
        "revenue_by_pass_type": P.REVENUE_BY_PASS_TYPE_SQL,
        "active_members": M.ACTIVE_MEMBERS_SQL,
        "members_with_age": M.MEMBERS_WITH_AGE_SQL,
        "age_bands": M.AGE_BANDS_SQL,
        "lookup_members": M.LOOKUP_MEMBERS_SQL,
        "lookup_member_details": M.LOOKUP_MEMBER_DETAILS_SQL,
        "list_members": M.LIST_MEMBERS_SQL,
        "shared_national_ids": M.SHARED_NATIONAL_IDS_SQL,
        "pass_history_catch_up": H.PASS_HISTORY_CATCH_UP_SQL,
        "passes_at_instant": H.PASSES_AT_INSTANT_SQL,
        "check_in_pass_backfill": COV.CHECK_IN_PASS_BACKFILL_SQL,
        "member_coverage_periods": COV.MEMBER_COVERAGE_PERIODS_SQL,
        "visit_retention_cohorts": A.VISIT_RETENTION_COHORTS_SQL,
        "null_violations": Q.NULL_VIOLATIONS_SQL,
        "unique_violations": Q.UNIQUE_VIOLATIONS_SQL,
        "foreign_key_violations": Q.FOREIGN_KEY_VIOLATIONS_SQL,
        "check_violations": Q.CHECK_VIOLATIONS_SQL,
        "width_violations": Q.WIDTH_VIOLATIONS_SQL,
        "data_quality_audit": Q.DATA_QUALITY_AUDIT_SQL,
    }
