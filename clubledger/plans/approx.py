"""Approximate-statistics entry points ``fn(spark, path)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx as X
from ..sources.tables import load_tables


def approx_daily_unique_visitors(spark: SparkSession, path: str) -> DataFrame:
    return X.approx_daily_unique_visitors(load_tables(spark, path).check_ins)


def approx_visit_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return X.approx_visit_quantiles(load_tables(spark, path).check_ins)


def approx_top_visitors(spark: SparkSession, path: str) -> DataFrame:
    return X.approx_top_visitors(load_tables(spark, path).check_ins)
