"""Job entry points: ``fn(spark, path)`` applies one job to the tables under ``path``.

Each run writes its outputs (new snapshots, appended rows, audit history) to
a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
and returns the job's result read back from what it wrote, so the caller's
actions never recompute the job. Inputs are never modified.

Jobs that change passes also log the changes. Given the folder of a lasting
``history``, they all add to that one; otherwise each run keeps its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission as ADM
from ..operators import coverage as COV
from ..operators import history as H
from ..operators import lifecycle as L
from ..operators import quality as Q
from ..operators import registration as REG
from ..operators.desk import run_desk
from ..session import new_run_dir, shared_dir
from ..sources.keys import max_key, min_key, new_keys
from ..sources.ledger import Ledger
from ..sources.schema import ALL_TABLES, SCHEMAS, STORED_TABLES
from ..sources.snapshot import read_snapshot_table, write_and_read, write_many, write_snapshot, write_table
from ..sources.tables import Tables, load_tables, table_path
from ..streaming.batches import path_exists


def _run(spark: SparkSession, job: str) -> str:
    shared_dir(spark)
    return new_run_dir(spark, job)


def check_in_admission(spark: SparkSession, path: str, scope: str = "member", order: str = "effective",
                       run_dir: str | None = None) -> DataFrame:
    """Judge the week's turnstile attempts, record accepted entries and pass usage.

    Writes ``outcomes``, the ``passes`` snapshot after usage, and
    ``check_ins_appended`` (the new check-in rows; the check-in table is the
    stored folder plus appended folders, so a run costs its new rows, not a
    rewrite of the largest table).
    """
    t = load_tables(spark, path)
    run = run_dir or _run(spark, f"admission-{scope}")
    judged = write_and_read(spark, ADM.judge_attempts(t.check_in_attempts, t.passes, t.check_ins, scope, order),
                            f"{run}/judged")
    outcomes = write_and_read(spark, ADM.admission_outcomes(judged, t.check_in_attempts), f"{run}/outcomes")
    base = max_key(t.check_ins, "check_in_id")
    least = min_key(t.check_in_attempts, "attempt_id")
    write_many([
        (ADM.apply_pass_usage(t.passes, judged), f"{run}/passes", {}),
        (ADM.accepted_check_ins(outcomes, t.check_in_attempts, base, least), f"{run}/check_ins_appended", {}),
    ])
    return outcomes


def admission_daily_duplicates(spark: SparkSession, path: str, scope: str = "member") -> DataFrame:
    """New check-ins of an admission run that share a pass and a day with another check-in.

    Under the per-member daily rule a pass may be used more than once a day;
    this lists the entries the one-entry-per-pass-per-day rule would have
    refused, checked against stored and newly appended check-ins together.
    """
    t = load_tables(spark, path)
    run = _run(spark, f"admission-duplicates-{scope}")
    check_in_admission(spark, path, scope, run_dir=run)
    new_rows = spark.read.parquet(f"{run}/check_ins_appended")
    return ADM.duplicate_daily_check_ins(t.check_ins, new_rows).select(
        "check_in_id", "member_id", "pass_id", "checked_in_at", "same_day"
    )


def check_in_admission_by_member(spark: SparkSession, path: str) -> DataFrame:
    """Admit or refuse every turnstile attempt; a daily pass admits a member once a day."""
    return check_in_admission(spark, path, "member")


def check_in_admission_by_pass(spark: SparkSession, path: str) -> DataFrame:
    """Admit or refuse every turnstile attempt; every pass admits once a day."""
    return check_in_admission(spark, path, "pass")


def admission_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Outcome counts of the week's attempts per day and status (admission judged per member)."""
    return ADM.daily_summary(check_in_admission(spark, path, "member"))


def front_desk_week(spark: SparkSession, path: str, closing="2024-06-22 00:00:00", history: str | None = None) -> DataFrame:
    """Work through the week's pass sales and turnstile attempts in time order, so that a new pass admits its buyer.

    Returns one row per sale and per attempt. Writes the new check-ins, the
    passes after the week, with those whose last day is before ``closing``
    retired, and their history.
    """
    t = load_tables(spark, path)
    run = _run(spark, "front-desk-week")
    requests = L.judge_pass_requests(t.pass_requests, t.members, t.pass_types)
    requests = write_and_read(spark, requests.withColumn("max_uses", L.type_use_limit(F.col("type_name"))), f"{run}/sales")
    sales = requests.where(F.col("status") == L.ACCEPTED)
    attempts = ADM.effective_attempts(t.check_in_attempts)
    answers, usage = run_desk(attempts, t.passes, t.check_ins, sales=sales)
    entries = attempts.join(answers, F.col("attempt_id") == F.col("event_id")).select(
        F.lit("ENTRY").alias("event"), "event_id", "member_id", F.col("effective_at").alias("event_at"), "status", "pass_id", "sale_id")
    sold = requests.select(F.lit("SALE").alias("event"), F.col("request_id").alias("event_id"), "member_id",
                           F.col("requested_at").alias("event_at"), "status")
    events = write_and_read(spark, entries.unionByName(sold, allowMissingColumns=True), f"{run}/events")
    ledger = pass_ledger(t, history or f"{run}/pass_history")
    # Passes deleted since live on in the history, so their ids are taken too.
    taken = max(max_key(t.passes, "pass_id"), max_key(ledger.read(), "pass_id"))
    new_pass = new_keys("sale_id", taken, min_key(t.pass_requests, "request_id"))
    created = sales.join(usage.where("sale_id IS NOT NULL").drop("pass_id"), F.col("request_id") == F.col("sale_id")).select(
        new_pass.alias("pass_id"), "member_id", "type_id", "start_date", "end_date", "max_uses", "used_count", "active")
    used = ADM.apply_pass_usage(t.passes, usage.select(F.lit("U").alias("kind"), "pass_id", "used_count", "active"))
    after = write_and_read(spark, L.expire_passes(L.supersede_passes(used, created), closing), f"{run}/passes")
    accepted = events.where("event = 'ENTRY'").select(
        F.col("event_id").alias("attempt_id"), "member_id", F.col("event_at").alias("attempted_at"),
        F.coalesce("pass_id", new_pass).alias("pass_id"), "status")
    write_table(ADM.accepted_check_ins(accepted, t.check_in_attempts, max_key(t.check_ins, "check_in_id"),
                                       min_key(t.check_in_attempts, "attempt_id")), f"{run}/check_ins_appended")
    least = min_key(t.passes, "pass_id")
    ledger.append(lambda base: L.pass_history(t.passes, after, closing, base, least))
    return events


def pass_ledger(t: Tables, folder: str) -> Ledger:
    """The pass history: the stored table, if there is one, and what jobs have added in ``folder``."""
    stored = t.pass_history if path_exists(t.spark, table_path(t.root, "pass_history")) else None
    return Ledger(t.spark, folder, stored, SCHEMAS["pass_history"])


def _append_history(t: Tables, folder: str, after: DataFrame, as_of) -> DataFrame:
    least = min_key(t.passes, "pass_id")
    return pass_ledger(t, folder).append(lambda base: L.pass_history(t.passes, after, as_of, base, least))


def pass_history_catch_up(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """Append the entries that the pass history lacks, so that each pass's last entry shows it as stored.

    ``history`` is the folder of the lasting history; run again with the same
    one, the job appends nothing. By default a run keeps its own.
    """
    t = load_tables(spark, path)
    ledger = pass_ledger(t, history or f"{_run(spark, 'history-catch-up')}/pass_history")
    return ledger.append(lambda base: H.missing_entries(t.passes, ledger.read(), as_of, base))


def passes_at_instant(spark: SparkSession, path: str, at="2024-04-01 00:00:00", history: str | None = None) -> DataFrame:
    """The passes as they stood at a past moment, read from the pass history (with what ``history`` adds to it)."""
    t = load_tables(spark, path)
    return H.passes_at(pass_ledger(t, history).read() if history else t.pass_history, at)


def check_in_pass_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Give stored check-ins without a pass the one that covered their day; returns those check-ins.

    Writes the whole ``check_ins`` table, with the rows in question in a folder of their own.
    """
    t = load_tables(spark, path)
    table = f"{_run(spark, 'check-in-backfill')}/check_ins"
    write_many([
        (COV.backfill_passes(t.check_ins, t.passes), f"{table}/backfilled=true", {}),
        (t.check_ins.where(F.col("pass_id").isNotNull()), f"{table}/backfilled=false", {}),
    ])
    return COV.backfilled(spark.read.parquet(f"{table}/backfilled=true"))


def pass_activation(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """Apply the week's pass sales; writes the passes snapshot and its history."""
    return _pass_activation(spark, path, as_of, history)[0]


def pass_activation_history(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """The audit rows the pass sales append: INSERT per new pass, VENCER per expiry, UPDATE otherwise."""
    return _pass_activation(spark, path, as_of, history)[1]


def _pass_activation(spark: SparkSession, path: str, as_of, history: str | None) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, path)
    run = _run(spark, "pass-activation")
    outcomes, after = L.activate_passes(t.passes, t.pass_requests, t.members, t.pass_types, as_of)
    after = write_and_read(spark, after, f"{run}/passes")
    added = _append_history(t, history or f"{run}/pass_history", after, as_of)
    return write_and_read(spark, outcomes, f"{run}/outcomes"), added


def member_registration(spark: SparkSession, path: str, as_of=None, run_dir: str | None = None) -> DataFrame:
    """Apply the week's sign-ups; writes new persons and members snapshots (and the appended rows alone)."""
    t = load_tables(spark, path)
    run = run_dir or _run(spark, "member-registration")
    outcomes, new_persons, new_members = REG.register_members(t.member_requests, t.members, t.persons, as_of)
    outcomes = write_and_read(spark, outcomes, f"{run}/outcomes")
    new_persons = write_and_read(spark, new_persons, f"{run}/persons_appended")
    new_members = write_and_read(spark, new_members, f"{run}/members_appended")
    write_many([
        (t.persons.unionByName(new_persons.select(*t.persons.columns)), f"{run}/persons", {}),
        (t.members.unionByName(new_members.select(*t.members.columns)), f"{run}/members", {}),
    ])
    return outcomes


def _nightly_expiry(spark: SparkSession, path: str, as_of, history: str | None) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, path)
    run = _run(spark, "nightly-expiry")
    after = write_and_read(spark, L.expire_passes(t.passes, as_of, "date"), f"{run}/passes")
    least = min_key(t.passes, "pass_id")
    ledger = pass_ledger(t, history or f"{run}/pass_history")
    return after, ledger.append(lambda base: L.expiry_history(t.passes, as_of, base, least))


def nightly_pass_expiry(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """Retire passes whose last day is before today; records a VENCER row per expiry."""
    return _nightly_expiry(spark, path, as_of, history)[0]


def nightly_expiry_history(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """The audit rows the nightly expiry appends: one VENCER row per retired pass, with its new values."""
    return _nightly_expiry(spark, path, as_of, history)[1]


def expire_passes_at_instant(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Retire passes whose end date's midnight is before the ``as_of`` instant."""
    return L.expire_passes(load_tables(spark, path).passes, as_of, "instant")


def recompute_pass_status(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return L.recompute_pass_status(load_tables(spark, path).passes, as_of)


def enforce_single_active_pass(spark: SparkSession, path: str) -> DataFrame:
    return L.enforce_single_active_pass(load_tables(spark, path).passes)


def member_deactivation_cascade(spark: SparkSession, path: str, as_of=None, history: str | None = None) -> DataFrame:
    """Deactivate the passes of inactive members; writes the snapshot and UPDATE history rows."""
    t = load_tables(spark, path)
    run = _run(spark, "deactivation-cascade")
    after = write_and_read(spark, L.cascade_member_deactivation(t.passes, t.members), f"{run}/passes")
    least = min_key(t.passes, "pass_id")
    pass_ledger(t, history or f"{run}/pass_history").append(
        lambda base: L.pass_history(t.passes, after, as_of, base, least).withColumn("action", F.lit("UPDATE")))
    return after


def enrollment_cancellation(spark: SparkSession, path: str) -> DataFrame:
    """Remove cancelled enrolments and release a seat per affected session; writes both tables."""
    t = load_tables(spark, path)
    run = _run(spark, "enrollment-cancellation")
    kept, sessions = L.cancel_enrollments(t.enrollments, t.class_sessions)
    write_many([(kept, f"{run}/enrollments", {}), (sessions, f"{run}/class_sessions", {})])
    return spark.read.parquet(f"{run}/class_sessions")


def data_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    """Every declared rule over the stored tables, as one violation list; quarantines offending rows.

    Writes each table once, under ``tables/<table>``: offending rows with their
    ``failed_rules`` in the folder ``state=quarantined``, the rest in
    ``state=clean``. ``violations`` is read off the quarantined rows.
    """
    t = load_tables(spark, path)
    run = _run(spark, "quality-audit")
    tables = {name: getattr(t, name) for name in STORED_TABLES}
    write_table(Q.broken_keys(tables), f"{run}/broken_keys")
    broken = spark.read.schema(Q.BROKEN_KEYS_SCHEMA).parquet(f"{run}/broken_keys")
    # At most one row per declared rule comes back.
    faults = {(r["table_name"], r["rule"]) for r in broken.select("table_name", "rule").distinct().collect()}
    state = F.when(F.size("failed_rules") > 0, "quarantined").otherwise("clean")
    flagged = {name: Q.flag_rows(df, name, broken, {rule for of, rule in faults if of == name}).withColumn("state", state)
               for name, df in tables.items()}
    write_many([(df, f"{run}/tables/{name}", {"split_by": "state"}) for name, df in flagged.items()])
    found = [Q.row_violations(spark.read.schema(df.schema).parquet(f"{run}/tables/{name}").where("state = 'quarantined'"), name)
             for name, df in flagged.items()]
    return write_and_read(spark, reduce(DataFrame.unionByName, found), f"{run}/violations")


def snapshot_write(spark: SparkSession, path: str) -> DataFrame:
    """Save all twelve tables to a new snapshot folder; returns rows written per table."""
    t = load_tables(spark, path)
    run = _run(spark, "snapshot")
    paths = write_snapshot({name: getattr(t, name) for name in ALL_TABLES}, run)
    counts = None
    for name, p in paths.items():
        back = read_snapshot_table(spark, p, name)
        c = back.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def null_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return Q.null_violations({n: getattr(t, n) for n in STORED_TABLES})


def unique_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return Q.unique_violations({n: getattr(t, n) for n in STORED_TABLES})


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return Q.foreign_key_violations({n: getattr(t, n) for n in STORED_TABLES})


def check_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return Q.check_violations({"class_sessions": t.class_sessions})


def width_violations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return Q.width_violations({n: getattr(t, n) for n in STORED_TABLES})
