"""Member registration: apply a batch of sign-ups in order, without a sequential loop over rows.

A sign-up is refused if its national id, or else its email, is already taken
by an existing member or by a sign-up accepted earlier in the batch. Because a
*rejected* request must not block a later one, a single ``row_number`` per key
gets this wrong: of (A, x), (A, y), (B, y) the first and third are accepted.
The batch is resolved in rounds instead. Each round accepts every pending
request that comes first on both of its keys among the pending ones (nothing
earlier can block it), then drops the pending requests that share a key with a
newly accepted one. Every round accepts at least the earliest pending request,
and rounds continue until none is pending; each round's state is checkpointed
so the plan does not grow with the number of rounds. Rejection reasons are
derived at the end from the final set of accepted requests, national id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import norm_key
from ..session import shared_dir
from ..sources.defaults import apply_defaults
from ..sources.keys import max_key, min_key, new_keys
from .lifecycle import fail_if_rejected

MISSING_FIELD = "MISSING_FIELD"
DUPLICATE_NATIONAL_ID = "DUPLICATE_NATIONAL_ID"
DUPLICATE_EMAIL = "DUPLICATE_EMAIL"
ACCEPTED = "ACCEPTED"

_FIELDS = ("national_id", "last_name", "first_name", "email")


def _order(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}requested_at").alias("t"), F.col(f"{prefix}request_id").alias("id"))


def resolve_registrations(requests: DataFrame, members: DataFrame, persons: DataFrame,
                          max_rounds: int | None = None) -> DataFrame:
    """Status of every sign-up: request_id, status, plus the two comparison keys."""
    shared_dir(requests.sparkSession)
    r = requests.select(
        "request_id", "requested_at", *_FIELDS,
        norm_key("national_id").alias("nid_key"), norm_key("email").alias("email_key"),
    )
    member_nids = (
        members.select("person_id").join(persons.select("person_id", norm_key("national_id").alias("nid_key")),
                                         "person_id", "inner")
        .select("nid_key").distinct()
    )
    member_emails = members.select(norm_key("email").alias("email_key")).distinct()
    missing = F.lit(False)
    for c in _FIELDS:
        missing = missing | F.col(c).isNull()
    flagged = (
        r.withColumn("missing", missing)
        .join(member_nids.withColumn("nid_taken", F.lit(True)), "nid_key", "left")
        .join(member_emails.withColumn("email_taken", F.lit(True)), "email_key", "left")
        .select(
            "request_id", "requested_at", "nid_key", "email_key", "missing",
            F.coalesce("nid_taken", F.lit(False)).alias("nid_taken"),
            F.coalesce("email_taken", F.lit(False)).alias("email_taken"),
        )
        .checkpoint()
    )
    pending = flagged.where(~F.col("missing") & ~F.col("nid_taken") & ~F.col("email_taken")).select(
        "request_id", "requested_at", "nid_key", "email_key"
    )
    accepted_parts: list[DataFrame] = []
    rounds = 0
    while True:
        if pending.isEmpty():
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"registration did not settle within {max_rounds} rounds")
        first_nid = pending.groupBy("nid_key").agg(F.min(_order()).alias("first_by_nid"))
        first_email = pending.groupBy("email_key").agg(F.min(_order()).alias("first_by_email"))
        ranked = pending.join(first_nid, "nid_key").join(first_email, "email_key")
        me = _order()
        winners = ranked.where((F.col("first_by_nid") == me) & (F.col("first_by_email") == me)).select(
            "request_id", "requested_at", "nid_key", "email_key"
        ).checkpoint()
        accepted_parts.append(winners)
        won_nids = winners.select("nid_key").distinct()
        won_emails = winners.select("email_key").distinct()
        pending = (
            pending.join(winners.select("request_id"), "request_id", "left_anti")
            .join(won_nids, "nid_key", "left_anti")
            .join(won_emails, "email_key", "left_anti")
            .checkpoint()
        )
    spark = requests.sparkSession
    if accepted_parts:
        accepted = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted = accepted.unionByName(part)
        accepted = accepted.checkpoint()
    else:
        accepted = spark.createDataFrame(
            [], "request_id long, requested_at timestamp_ntz, nid_key string, email_key string"
        )
    acc_flag = accepted.select("request_id", F.lit(True).alias("is_accepted"))
    first_acc_nid = accepted.groupBy("nid_key").agg(F.min(_order()).alias("acc_nid_first"))
    first_acc_email = accepted.groupBy("email_key").agg(F.min(_order()).alias("acc_email_first"))
    j = (
        flagged.join(acc_flag, "request_id", "left")
        .join(first_acc_nid, "nid_key", "left")
        .join(first_acc_email, "email_key", "left")
    )
    me = _order()
    status = (
        F.when(F.col("missing"), F.lit(MISSING_FIELD))
        .when(F.col("nid_taken"), F.lit(DUPLICATE_NATIONAL_ID))
        .when(F.col("is_accepted").isNotNull(), F.lit(ACCEPTED))
        .when(F.col("acc_nid_first").isNotNull() & (F.col("acc_nid_first") < me), F.lit(DUPLICATE_NATIONAL_ID))
        .otherwise(F.lit(DUPLICATE_EMAIL))
    )
    return j.select("request_id", "nid_key", "email_key", status.alias("status"))


def register_members(requests: DataFrame, members: DataFrame, persons: DataFrame, as_of=None,
                     strict: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply sign-ups. Returns (outcomes, new persons, new members).

    An accepted sign-up reuses an existing person holding that national id
    (such as an instructor who joins), else creates a person from the request.
    New members are active, with joined_at the request time and no birth date
    or notes. Outcomes: request_id, status, person_reused, new_member_id. With
    ``strict`` a batch holding any refused sign-up fails as a whole instead.
    """
    judged = resolve_registrations(requests, members, persons)
    fail_if_rejected(judged, strict)
    least = min_key(requests, "request_id")
    base_member = max_key(members, "member_id")
    base_person = max_key(persons, "person_id")
    reusable = persons.groupBy(norm_key("national_id").alias("nid_key")).agg(
        F.min("person_id").alias("existing_person_id")
    )
    acc = (
        judged.where(F.col("status") == ACCEPTED)
        .join(requests, "request_id", "inner")
        .join(reusable, "nid_key", "left")
        .select(
            "request_id", "national_id", "last_name", "first_name", "email", "requested_at", "existing_person_id",
            new_keys("request_id", base_member, least).alias("new_member_id"),
            F.coalesce("existing_person_id", new_keys("request_id", base_person, least)).alias("person_id"),
        )
    )
    new_persons = acc.where(F.col("existing_person_id").isNull()).select(
        "person_id", "national_id", "last_name", "first_name"
    )
    new_members = apply_defaults(
        acc.select(F.col("new_member_id").alias("member_id"), "person_id", "email",
                   F.col("requested_at").alias("joined_at")),
        "members", as_of,
    )
    outcomes = judged.join(
        acc.select("request_id", "new_member_id", F.col("existing_person_id").isNotNull().alias("person_reused")),
        "request_id",
        "left",
    ).select("request_id", "status", "person_reused", "new_member_id")
    return outcomes, new_persons, new_members


def duplicate_national_ids(members: DataFrame, persons: DataFrame, new_members: DataFrame) -> DataFrame:
    """New members sharing a national id with any other member, old or new."""
    allm = members.select("member_id", "person_id").unionByName(new_members.select("member_id", "person_id"))
    keyed = allm.join(persons.select("person_id", norm_key("national_id").alias("nid_key")), "person_id", "inner")
    counts = keyed.groupBy("nid_key").agg(F.countDistinct("member_id").alias("holders")).where(F.col("holders") > 1)
    return keyed.join(counts, "nid_key", "inner").join(new_members.select("member_id"), "member_id", "left_semi")


def duplicate_new_national_ids(requests: DataFrame, members: DataFrame, persons: DataFrame) -> DataFrame:
    """Sign-ups whose national id belongs to an existing member or to another sign-up.

    Ids compare without trailing spaces and case. Holders are counted per id
    before they meet the requests.
    """
    key = F.lower(F.rtrim("national_id")).alias("nid")
    asked = requests.where("national_id IS NOT NULL").select("request_id", "national_id", key)
    held = members.select("member_id", "person_id").join(persons.select("person_id", key), "person_id").groupBy("nid").agg(
        F.count_distinct("member_id").alias("existing"))
    wanted = asked.groupBy("nid").agg(F.count_distinct("request_id").alias("requests"))
    return asked.join(wanted, "nid").join(held, "nid", "left").select(
        "request_id", "national_id", F.coalesce("existing", F.lit(0)).alias("existing_members"),
        (F.col("requests") - 1).alias("other_requests")).where("existing_members > 0 OR other_requests > 0")


DUPLICATE_NEW_NATIONAL_IDS_SQL = """
WITH r AS (SELECT request_id, national_id, lower(rtrim(national_id, ' ')) AS nid FROM member_requests WHERE national_id IS NOT NULL),
m AS (SELECT m.member_id, lower(rtrim(p.national_id, ' ')) AS nid FROM members m JOIN persons p ON p.person_id = m.person_id)
SELECT * FROM (
  SELECT r.request_id, r.national_id,
         (SELECT count(DISTINCT m.member_id) FROM m WHERE m.nid = r.nid) AS existing_members,
         (SELECT count(DISTINCT o.request_id) FROM r o WHERE o.nid = r.nid AND o.request_id <> r.request_id) AS other_requests
  FROM r) WHERE existing_members > 0 OR other_requests > 0
"""
