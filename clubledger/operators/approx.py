"""Approximate attendance statistics, for when exact answers cost a shuffle or a sort.

* Daily distinct visitors use HyperLogLog++ sketches (``approx_count_distinct``),
  merged map-side: the raw check-ins are never shuffled, and repeated rows
  cannot change a distinct count, so no deduplication pass is needed.
* Visit quantiles use ``percentile_approx`` (a mergeable quantile summary),
  so no month's population is ever sorted in one task.
* Heavy hitters count visits per member with map-side combining and keep
  members above a share threshold between the two bounds callers rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day_of, month_start
from ..sources.tables import distinct_rows

# HyperLogLog++ relative standard deviation: 1%, so a 5% error bound is five
# standard deviations away.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most population / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(check_ins: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct members per day (the set of days is exact)."""
    return check_ins.groupBy(day_of("checked_in_at").alias("day")).agg(
        F.approx_count_distinct("member_id", rsd).cast("bigint").alias("members_est")
    )


def approx_visit_quantiles(check_ins: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visits per visiting member, per month.

    ``members`` (the population size) is exact; each percentile is one of the
    population's values.
    """
    ci = distinct_rows(check_ins.select("check_in_id", "member_id", "checked_in_at"), "check_in_id")
    per = ci.groupBy(month_start("checked_in_at").alias("month"), "member_id").agg(F.count(F.lit(1)).alias("visits"))
    q = per.groupBy("month").agg(
        F.count(F.lit(1)).alias("members"),
        F.percentile_approx("visits", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "month", "members",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_visitors(check_ins: DataFrame, share: float = 0.0015) -> DataFrame:
    """Members holding at least ``share`` of all distinct check-ins: the heavy hitters.

    With the default share (0.15%), every member with 0.2% or more is returned
    and none with less than 0.1%. Counts are combined map-side per member, so
    the busiest member (the walk-in guest account) reaches the reducer as one
    partial count per input partition; the estimate reported is the count
    itself, which is within any error bound above the true count.
    """
    ci = distinct_rows(check_ins.select("check_in_id", "member_id"), "check_in_id")
    per = ci.groupBy("member_id").agg(F.count(F.lit(1)).alias("visits_est"))
    total = per.agg(F.sum("visits_est").cast("double")).scalar()
    return per.where(F.col("visits_est") >= total * share).select("member_id", "visits_est")
