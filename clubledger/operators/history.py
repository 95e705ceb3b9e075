"""The log of changes to passes: reading past states from it, and closing its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import date_lit, parse_as_of, ts_lit
from ..sources.keys import min_key, new_keys
from .lifecycle import PASS_COLUMNS

STATE = PASS_COLUMNS[1:]


def last_entries(history: DataFrame) -> DataFrame:
    """Each pass's entry with the highest id: pass_id and ``last``, a struct of the entry's other columns.

    Entries are combined before the shuffle, so a pass with a long history is no burden.
    """
    return history.groupBy("pass_id").agg(F.max(F.struct("history_id", *STATE, "event_at")).alias("last"))


def passes_at(history: DataFrame, at) -> DataFrame:
    """The passes as they stood at a past moment, those deleted since included.

    Entries up to ``at`` count, whatever later ones say. ``changed_at`` is the
    time of the entry that gives a pass's state.
    """
    then = last_entries(history.where(F.col("event_at") <= ts_lit(parse_as_of(at))))
    return then.select("pass_id", *(F.col("last")[c].alias(c) for c in STATE), F.col("last.event_at").alias("changed_at"))


PASSES_AT_INSTANT_SQL = """
SELECT pass_id, member_id, type_id, start_date, end_date, max_uses, used_count, active, event_at AS changed_at
FROM pass_history WHERE event_at <= TIMESTAMP '2024-04-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY pass_id ORDER BY history_id DESC) = 1
"""


def missing_entries(passes: DataFrame, history: DataFrame, as_of=None, base_id: int = 0) -> DataFrame:
    """Entries that the log lacks: one for each pass that has none or differs from its last one.

    ``INSERT`` for a pass without an entry, ``VENCER`` for one that has become
    inactive with its end date before today, else ``UPDATE``. Once they are
    added, nothing is missing.
    """
    as_of = parse_as_of(as_of)
    found = passes.join(last_entries(history), "pass_id", "left")
    same = F.col("last").isNotNull()
    for column in STATE:
        same = same & F.col(column).eqNullSafe(F.col("last")[column])
    expired = F.col("last.active") & ~F.col("active") & (F.col("end_date") < date_lit(as_of.date()))
    action = F.when(F.col("last").isNull(), "INSERT").when(expired, "VENCER").otherwise("UPDATE")
    return found.where(~same).select(
        new_keys("pass_id", base_id, min_key(passes, "pass_id")).alias("history_id"), *PASS_COLUMNS,
        action.alias("action"), ts_lit(as_of).alias("event_at"))


PASS_HISTORY_CATCH_UP_SQL = """
WITH last_entry AS (
  SELECT * FROM pass_history QUALIFY row_number() OVER (PARTITION BY pass_id ORDER BY history_id DESC) = 1)
SELECT CAST((SELECT max(history_id) FROM pass_history) + p.pass_id - (SELECT min(pass_id) FROM passes) + 1 AS BIGINT) AS history_id,
       p.pass_id, p.member_id, p.type_id, p.start_date, p.end_date, p.max_uses, p.used_count, p.active,
       CASE WHEN h.pass_id IS NULL THEN 'INSERT'
            WHEN h.active AND NOT p.active AND p.end_date < DATE '2024-06-15' THEN 'VENCER' ELSE 'UPDATE' END AS action,
       TIMESTAMP '2024-06-15 12:00:00' AS event_at
FROM passes p LEFT JOIN last_entry h ON h.pass_id = p.pass_id
WHERE h.pass_id IS NULL OR (p.member_id, p.type_id, p.start_date, p.end_date, p.used_count, p.active)
        IS DISTINCT FROM (h.member_id, h.type_id, h.start_date, h.end_date, h.used_count, h.active)
   OR p.max_uses IS DISTINCT FROM h.max_uses
"""
