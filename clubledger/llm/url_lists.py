"""Filtering web captures by the block lists that held when they were fetched.

List entries are dated: a host is listed one day and cleared another. Each
entry is valid from its date to the host's next entry, and every capture is
judged by the entries valid at its own fetch time, for its host and all parent
domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listed_periods(entries: DataFrame) -> DataFrame:
    """``(domain, listed_from, listed_to)`` from ``entries(domain, at, blocked)``; an open end is null.

    Of entries with one domain and time, a blocking one wins. Entries without
    a domain, a time or a verdict are ignored.
    """
    entries = entries.select(F.lower(F.trim("domain")).alias("domain"), "at", "blocked").dropna()
    entries = entries.groupBy("domain", "at").agg(F.max("blocked").alias("blocked"))
    until = F.lead("at").over(Window.partitionBy("domain").orderBy("at"))
    return entries.withColumn("listed_to", until).where("blocked").select(
        "domain", F.col("at").alias("listed_from"), "listed_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, host, blocked, by_domain, listed_from)``, one row for each capture.

    ``by_domain`` is the most specific listed domain. Captures without a host or
    a fetch time cannot be matched and are not blocked.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    captures = captures.select("page_id", "url", "fetched_at", F.nullif(host, F.lit("")).alias("host"))
    # Captures of one host and time share their verdict, so a busy host is matched once for each time.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = captures.select("host", "fetched_at").dropna().distinct().withColumn("domain", F.explode(parents))
    valid = F.expr("fetched_at >= listed_from AND (listed_to IS NULL OR fetched_at < listed_to)")
    found = asked.join(listed_periods(entries), "domain").where(valid).groupBy("host", "fetched_at").agg(
        F.max_by(F.struct("domain", "listed_from"), F.struct(F.length("domain"), "listed_from")).alias("entry"))
    return captures.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("by_domain"), F.col("entry.listed_from").alias("listed_from"))
