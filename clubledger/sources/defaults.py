"""Column defaults for new rows.

Only a column that is *omitted* from the new rows is defaulted; a column
given explicitly, even as null, keeps its value (a null in a NOT NULL column
is then a data-quality violation, not silently repaired). "now" is the job's
``as_of``, never the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_as_of, ts_lit
from .schema import SCHEMAS


def _defaults(as_of) -> dict[str, dict[str, Column]]:
    now = ts_lit(parse_as_of(as_of))
    return {
        "members": {"active": F.lit(True), "joined_at": now, "birth_date": F.lit(None), "notes": F.lit(None)},
        "instructors": {"active": F.lit(True), "joined_at": now, "specialty": F.lit(None)},
        "pass_types": {"price": F.lit(0)},
        "passes": {"used_count": F.lit(0), "active": F.lit(True), "max_uses": F.lit(None)},
        "pass_history": {"event_at": now},
        "class_types": {"active": F.lit(True), "description": F.lit(None)},
        "class_sessions": {"active": F.lit(True), "instructor_id": F.lit(None)},
        "enrollments": {"enrolled_at": now, "status": F.lit("Activa")},
        "check_ins": {"checked_in_at": now, "pass_id": F.lit(None)},
    }


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Add the defaults of the columns ``df`` omits and return the table's columns in order."""
    schema = SCHEMAS[table]
    defaults = _defaults(as_of).get(table, {})
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table}.{f.name} has no default and was not given")
    return df.select(*cols)
