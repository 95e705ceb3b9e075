"""Pass cover over time: unbroken periods per member, and the pass that covers a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import date_lit, day_of
from ..sources.tables import distinct_rows


def covering(passes: DataFrame) -> DataFrame:
    """Passes that cover at least one day."""
    return passes.where(F.col("start_date") <= F.col("end_date"))


def member_coverage_periods(passes: DataFrame) -> DataFrame:
    """Each member's unbroken periods of cover, and the days without cover before each.

    Passes that overlap, or follow each other without a free day, belong to one
    period, whatever their flag, type or uses. Passes that start on one day are
    combined before the shuffle, so a member reaches the window with at most one
    row per calendar day, however many passes they hold.
    """
    starts = covering(passes).groupBy("member_id", "start_date").agg(F.max("end_date").alias("end_date"), F.count("*").alias("passes"))
    in_order = Window.partitionBy("member_id").orderBy("start_date")
    covered_until = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("start_date", covered_until) > 1, F.lit(True))
    periods = (
        starts.withColumn("opens", opens.cast("int"))
        .withColumn("period", F.sum("opens").over(in_order))
        .groupBy("member_id", "period")
        .agg(F.min("start_date").alias("period_start"), F.max("end_date").alias("period_end"), F.sum("passes").alias("passes"))
    )
    previous_end = F.lag("period_end").over(Window.partitionBy("member_id").orderBy("period_start"))
    return periods.select("member_id", "period_start", "period_end", "passes",
                          (F.datediff("period_start", previous_end) - 1).alias("gap_days"))


MEMBER_COVERAGE_PERIODS_SQL = """
WITH days AS (
  SELECT DISTINCT member_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM passes WHERE start_date <= end_date),
islands AS (SELECT member_id, day, day - CAST(row_number() OVER (PARTITION BY member_id ORDER BY day) AS INTEGER) AS island FROM days),
periods AS (SELECT member_id, min(day) AS period_start, max(day) AS period_end FROM islands GROUP BY member_id, island)
SELECT d.member_id, d.period_start, d.period_end,
       (SELECT count(*) FROM passes p WHERE p.member_id = d.member_id AND p.start_date <= p.end_date
          AND p.start_date BETWEEN d.period_start AND d.period_end) AS passes,
       CAST(d.period_start - lag(d.period_end) OVER (PARTITION BY d.member_id ORDER BY d.period_start) - 1 AS INTEGER) AS gap_days
FROM periods d
"""


def _number(day: Column | str) -> Column:
    return F.datediff(day, date_lit(dt.date(1970, 1, 1)))


def pass_per_day(days: DataFrame, passes: DataFrame) -> DataFrame:
    """For distinct (member_id, day): the covering pass that ends first, lowest id on a tie.

    Days are grouped into blocks of 1, 2, 4, 8 ... days. Every period is the
    union of a few such blocks, at most two of each size, and every day lies in
    one block of each size. So periods and days meet in an equi-join on (member,
    size, block) that grows with the logarithm of a pass's length, and neither
    the passes nor the days of a busy member come together in one task. Days
    without a pass are left out.
    """
    found = covering(passes)
    longest = found.agg(F.max(F.datediff("end_date", "start_date") + 1)).first()[0] or 1
    size = F.explode(F.sequence(F.lit(0), F.lit(int(longest).bit_length() - 1))).alias("size")
    ends = found.select("member_id", "pass_id", "end_date", _number("start_date").alias("first"),
                        (_number("end_date") + 1).alias("after"), size)
    low, high = F.expr("shiftright(first + shiftleft(1, size) - 1, size)"), F.expr("shiftright(after, size)")
    odd = lambda block: F.col(block).bitwiseAND(1) == 1
    blocks = ends.withColumn("low", low).withColumn("high", high).where("low < high").select(
        "member_id", "size", "pass_id", "end_date",
        F.explode(F.array_compact(F.array(F.when(odd("low"), F.col("low")), F.when(odd("high"), F.col("high") - 1)))).alias("block"))
    best = blocks.groupBy("member_id", "size", "block").agg(F.min(F.struct("end_date", "pass_id")).alias("best"))
    asked = days.select("member_id", "day", size).withColumn("number", _number("day")).withColumn(
        "block", F.expr("shiftright(number, size)"))
    return asked.join(best, ["member_id", "size", "block"]).groupBy("member_id", "day").agg(
        F.min("best")["pass_id"].alias("pass_id"))


def backfill_passes(check_ins: DataFrame, passes: DataFrame) -> DataFrame:
    """The check-ins stored without a pass, each with the member's pass that covered its day, if any.

    The flag and uses of a pass tell of today, not of that day, and are ignored.
    """
    without = check_ins.where(F.col("pass_id").isNull()).drop("pass_id").withColumn("day", day_of("checked_in_at"))
    found = pass_per_day(without.select("member_id", "day").distinct(), passes)
    return without.join(found, ["member_id", "day"], "left").select(*check_ins.columns)


def backfilled(filled: DataFrame) -> DataFrame:
    """One row per check-in of ``backfill_passes``."""
    return distinct_rows(filled.select("check_in_id", "member_id", "checked_in_at", "pass_id"), "check_in_id")


CHECK_IN_PASS_BACKFILL_SQL = """
WITH c AS (SELECT DISTINCT check_in_id, member_id, checked_in_at FROM check_ins WHERE pass_id IS NULL)
SELECT c.check_in_id, c.member_id, c.checked_in_at, p.pass_id
FROM c LEFT JOIN passes p ON p.member_id = c.member_id AND CAST(c.checked_in_at AS DATE) BETWEEN p.start_date AND p.end_date
QUALIFY row_number() OVER (PARTITION BY c.check_in_id ORDER BY p.end_date, p.pass_id) = 1
"""
