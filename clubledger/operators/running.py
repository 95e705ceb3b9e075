"""Running totals that spread a busy key over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, order: list[str], value: F.Column, partitions: int,
                  name: str) -> tuple[DataFrame, DataFrame]:
    """Inclusive running total of ``value`` per ``key`` in ``order``, and each key's total.

    Computed without gathering a key in one task: range partitions keep the
    ordering across partitions, so a key spread over several of them gets its
    totals from per-partition running sums plus the sums of its earlier
    partitions (a table with at most one row per key and partition).
    """
    chunked = (
        df.withColumn("__v", value)
        .repartitionByRange(partitions, key, *order)
        .withColumn("__chunk", F.spark_partition_id())
    )
    local = Window.partitionBy("__chunk", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chunked = chunked.withColumn("__local", F.sum("__v").over(local)).checkpoint()
    sizes = chunked.groupBy("__chunk", key).agg(F.sum("__v").alias("__part"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__part").over(before), F.lit(0)))
    out = (
        chunked.join(offsets.select("__chunk", key, "__offset"), ["__chunk", key])
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__chunk", "__local", "__offset", "__v")
    )
    totals = sizes.groupBy(key).agg(F.sum("__part").cast("long").alias(f"{name}_total"))
    return out, totals
