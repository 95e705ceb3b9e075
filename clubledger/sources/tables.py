"""Typed scans of the club's tables and the first clean-up every report needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference).

    Filters and projections applied later are pushed into this scan by Catalyst.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The bundle of tables of one data folder, loaded lazily by attribute.

    ``Tables(spark, path).passes`` is a lazy DataFrame; nothing is read until an
    action runs. Individual tables can be replaced, which is how jobs hand a new
    snapshot to the next step: ``t.with_tables(passes=new_passes)``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name!r} was not given and no folder is set")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Typed, lazy scan of every table under ``root``."""
    return Tables(spark, root)


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated copies of a row, identified by ``key``.

    The feeds may deliver one row twice, identically. Deduplicating on the id
    shuffles by that id, which is spread evenly, so the later per-member
    aggregates can combine map-side even for a very busy member (the walk-in
    guest account) instead of funnelling its raw rows into one reducer as a
    ``count(distinct ...)`` grouped by member would. Apply filters and
    projections first: they cannot be pushed below the deduplication.
    """
    return df.dropDuplicates([key])
