"""Declared schemas of the club's tables.

Every table is read with an explicit schema, never inferred, so a feed that
changes a type fails loudly at the scan instead of drifting silently through
the reports. Times of day stay ``HH:mm:ss`` strings (they sort correctly and
need no session time zone); instants are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


PERSONS = _struct(
    ("person_id", _L, False),
    ("national_id", _S, False),
    ("last_name", _S, False),
    ("first_name", _S, True),
)

MEMBERS = _struct(
    ("member_id", _L, False),
    ("person_id", _L, False),
    ("email", _S, False),
    ("active", _B, False),
    ("birth_date", _D, True),
    ("joined_at", _TS, False),
    ("notes", _S, True),
)

INSTRUCTORS = _struct(
    ("instructor_id", _L, False),
    ("person_id", _L, False),
    ("specialty", _S, True),
    ("active", _B, False),
    ("joined_at", _TS, False),
)

PASS_TYPES = _struct(
    ("type_id", _L, False),
    ("name", _S, False),
    ("price", T.DecimalType(10, 2), False),
)

PASSES = _struct(
    ("pass_id", _L, False),
    ("member_id", _L, False),
    ("type_id", _L, False),
    ("start_date", _D, False),
    ("end_date", _D, False),
    ("max_uses", _I, True),
    ("used_count", _I, False),
    ("active", _B, False),
)

PASS_HISTORY = _struct(
    ("history_id", _L, False),
    ("pass_id", _L, False),
    ("member_id", _L, False),
    ("type_id", _L, False),
    ("start_date", _D, False),
    ("end_date", _D, False),
    ("max_uses", _I, True),
    ("used_count", _I, False),
    ("active", _B, False),
    ("action", _S, False),
    ("event_at", _TS, False),
)

CLASS_TYPES = _struct(
    ("class_type_id", _L, False),
    ("name", _S, False),
    ("description", _S, True),
    ("active", _B, False),
)

CLASS_SESSIONS = _struct(
    ("session_id", _L, False),
    ("class_type_id", _L, False),
    ("session_date", _D, False),
    ("start_time", _S, False),
    ("end_time", _S, False),
    ("capacity", _I, False),
    ("instructor_id", _L, True),
    ("active", _B, False),
)

ENROLLMENTS = _struct(
    ("enrollment_id", _L, False),
    ("member_id", _L, False),
    ("session_id", _L, False),
    ("enrolled_at", _TS, False),
    ("status", _S, True),
)

CHECK_INS = _struct(
    ("check_in_id", _L, False),
    ("member_id", _L, False),
    ("pass_id", _L, True),
    ("checked_in_at", _TS, False),
    ("synced_at", _TS, False),
)

CHECK_IN_ATTEMPTS = _struct(
    ("attempt_id", _L, False),
    ("member_id", _L, False),
    ("attempted_at", _TS, True),
    ("received_at", _TS, False),
)

PASS_REQUESTS = _struct(
    ("request_id", _L, False),
    ("member_id", _L, True),
    ("type_id", _L, True),
    ("start_date", _D, True),
    ("end_date", _D, True),
    ("requested_at", _TS, False),
)

MEMBER_REQUESTS = _struct(
    ("request_id", _L, False),
    ("national_id", _S, True),
    ("last_name", _S, True),
    ("first_name", _S, True),
    ("email", _S, True),
    ("requested_at", _TS, False),
)

SCHEMAS: dict[str, T.StructType] = {
    "persons": PERSONS,
    "members": MEMBERS,
    "instructors": INSTRUCTORS,
    "pass_types": PASS_TYPES,
    "passes": PASSES,
    "class_types": CLASS_TYPES,
    "class_sessions": CLASS_SESSIONS,
    "enrollments": ENROLLMENTS,
    "check_ins": CHECK_INS,
    "check_in_attempts": CHECK_IN_ATTEMPTS,
    "pass_requests": PASS_REQUESTS,
    "member_requests": MEMBER_REQUESTS,
    "pass_history": PASS_HISTORY,
}

# The nine stored tables the declared constraints apply to.
STORED_TABLES = (
    "persons",
    "members",
    "instructors",
    "pass_types",
    "passes",
    "class_types",
    "class_sessions",
    "enrollments",
    "check_ins",
)

# The twelve tables a club hands over (stored tables plus the three request feeds).
ALL_TABLES = STORED_TABLES + ("check_in_attempts", "pass_requests", "member_requests")


def primary_key(table: str) -> str:
    """The identity column of a table: always its first column."""
    return SCHEMAS[table].fieldNames()[0]
