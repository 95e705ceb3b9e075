"""Data-quality rules declared by the schema, checked over whole tables.

Every checker returns ``(table_name, rule, row_key)``, one row per distinct
violation, where ``row_key`` is the offending row's first-column value as
decimal text. A clean table contributes no rows.

The stored tables are large, so no task holds more of them the larger they get.
Keys that should be unique hardly combine before a shuffle; their rows are dealt
by key to as many tasks as their number asks for. For a foreign key, a task holds
the referenced keys only and lets the rows that refer to them stream past, however
many of them share one busy key.

The audit of whole tables works in two steps: ``broken_keys`` lists the key
values that break a unique or foreign key, and ``flag_rows`` then marks each row
with every rule it fails, in one pass over the table.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import norm_key
from ..sources.schema import STORED_TABLES, primary_key

# Columns declared NOT NULL, besides each table's first column.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "persons": ("national_id", "last_name", "first_name"),
    "members": ("person_id", "email", "active", "joined_at"),
    "instructors": ("person_id", "active", "joined_at"),
    "pass_types": ("name", "price"),
    "passes": ("member_id", "type_id", "start_date", "end_date", "used_count", "active"),
    "class_types": ("name", "active"),
    "class_sessions": ("class_type_id", "session_date", "start_time", "end_time", "capacity", "active"),
    "enrollments": ("member_id", "session_id", "enrolled_at", "status"),
    "check_ins": ("member_id", "checked_in_at"),
}

# Declared unique keys besides the primary keys; strings compare ignoring case
# and trailing spaces.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "persons": (("national_id",),),
    "members": (("email",),),
    "pass_types": (("name",),),
    "class_types": (("name",),),
    "enrollments": (("member_id", "session_id"),),
}

# Declared foreign keys: (table, column, referenced table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("members", "person_id", "persons"),
    ("instructors", "person_id", "persons"),
    ("passes", "member_id", "members"),
    ("passes", "type_id", "pass_types"),
    ("class_sessions", "class_type_id", "class_types"),
    ("class_sessions", "instructor_id", "instructors"),
    ("enrollments", "member_id", "members"),
    ("enrollments", "session_id", "class_sessions"),
    ("check_ins", "member_id", "members"),
    ("check_ins", "pass_id", "passes"),
)

# Declared string widths, in Unicode code points.
WIDTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "persons": (("national_id", 8), ("last_name", 100), ("first_name", 100)),
    "members": (("email", 150),),
    "instructors": (("specialty", 100),),
    "pass_types": (("name", 100),),
    "class_types": (("name", 100), ("description", 200)),
}

#: Rows whose keys one task compares.
TASK_ROWS = 1_000_000

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")


def _violations(df: DataFrame, table: str, rule: F.Column | str, key_col: str) -> DataFrame:
    r = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"), r.alias("rule"), F.col(key_col).cast("string").alias("row_key")
    )


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, row_key string")


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return _empty(spark)
    return reduce(DataFrame.unionByName, frames).distinct()


def _null_checks(table: str) -> list[F.Column]:
    """Per NOT NULL column, the rule's name where the row breaks it, else null."""
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in (primary_key(table),) + NOT_NULL.get(table, ())]


def _width_checks(table: str) -> list[F.Column]:
    return [F.when(F.length(c) > n, F.lit(f"width:{c}")) for c, n in WIDTHS.get(table, ())]


def _failed(checks: list[F.Column]) -> F.Column:
    """Names of the failed rules among ``checks``."""
    return F.filter(F.array(*checks), lambda rule: rule.isNotNull())


def _dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, from a table of ``rows`` rows, with equal keys in one task and about ``TASK_ROWS`` rows in each."""
    return df.repartition(max(1, ceil(rows / TASK_ROWS)), *keys)


def _repeated_ids(df: DataFrame, rows: int, pk: str) -> DataFrame:
    """First-column values that several rows share."""
    return _dealt(df.select(pk).where(F.col(pk).isNotNull()), rows, pk).groupBy(pk).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def _unique_key(df: DataFrame, cols: tuple[str, ...]) -> list[F.Column]:
    """The compared values of a unique key."""
    types = dict(df.dtypes)
    return [norm_key(c) if types[c] == "string" else F.col(c) for c in cols]


def _clashing_keys(keyed: DataFrame, keys: list[str], pk: str) -> DataFrame:
    """Values of a unique key that rows with different first columns share."""
    counted = keyed.select(*keys, pk).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("ids"))
    return counted.where(F.col("ids") > 1)


def _orphans(tables: dict[str, DataFrame], table: str, col: str, ref: str, *columns: str) -> DataFrame:
    """``col`` and ``columns`` of the rows whose non-null reference the referenced table lacks."""
    ref_keys = tables[ref].select(F.col(primary_key(ref)).alias(col)).where(F.col(col).isNotNull())
    return tables[table].select(col, *columns).where(F.col(col).isNotNull()).join(
        ref_keys.hint("shuffle_hash"), col, "left_anti")


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a null in a NOT NULL column: one scan per table, an array of failed rules, exploded."""
    frames = []
    for table in NOT_NULL:
        if table not in tables:
            continue
        df = tables[table]
        pk = primary_key(table)
        failed = df.select(pk, _failed(_null_checks(table)).alias("failed")).where(F.size("failed") > 0)
        frames.append(_violations(failed.select(pk, F.explode("failed").alias("rule")), table, F.col("rule"), pk))
    return _union(frames, _spark_of(tables))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a primary key (identical repeats included) or a declared unique key."""
    frames = []
    for table in STORED_TABLES:
        if table not in tables:
            continue
        df = tables[table]
        pk = primary_key(table)
        rows = df.count()
        frames.append(_violations(_repeated_ids(df, rows, pk), table, f"unique:{pk}", pk))
        for cols in UNIQUE_KEYS.get(table, ()):
            keys = [f"k_{c}" for c in cols]
            keyed = df.select(pk, *[value.alias(k) for k, value in zip(keys, _unique_key(df, cols))]).dropna(subset=keys)
            keyed = _dealt(keyed, rows, *keys)
            clashing = _clashing_keys(keyed, keys, pk)
            offenders = keyed.join(clashing, keys, "left_semi")
            frames.append(_violations(offenders, table, "unique:" + ",".join(cols), pk))
    return _union(frames, _spark_of(tables))


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null reference matches no first-column value of the referenced table."""
    frames = []
    for table, col, ref in FOREIGN_KEYS:
        if table not in tables or ref not in tables:
            continue
        pk = primary_key(table)
        frames.append(_violations(_orphans(tables, table, col, ref, pk), table, f"foreign_key:{col}", pk))
    return _union(frames, _spark_of(tables))


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Class sessions breaking the only declared check, ``capacity > 0``; a null capacity passes."""
    s = tables["class_sessions"]
    bad = s.where(F.col("capacity") <= 0)
    return _violations(bad, "class_sessions", "check:capacity", "session_id").distinct()


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings longer than their declared width (code points as stored, never cut)."""
    frames = []
    for table in WIDTHS:
        if table not in tables:
            continue
        df = tables[table]
        pk = primary_key(table)
        failed = df.select(pk, _failed(_width_checks(table)).alias("failed")).where(F.size("failed") > 0)
        frames.append(_violations(failed.select(pk, F.explode("failed").alias("rule")), table, F.col("rule"), pk))
    return _union(frames, _spark_of(tables))


BROKEN_KEYS_SCHEMA = "id long, other_id long, text string, table_name string, rule string"


def _key_rules(df: DataFrame, table: str) -> dict[str, dict[str, F.Column]]:
    """The unique and foreign keys of a table: rule name to the row's compared values, by column of ``broken_keys``."""
    types = dict(df.dtypes)
    pk = primary_key(table)
    rules = {f"unique:{pk}": {"id": F.col(pk)}}
    for cols in UNIQUE_KEYS.get(table, ()):
        names = ["text"] if types[cols[0]] == "string" else ["id", "other_id"]
        rules["unique:" + ",".join(cols)] = dict(zip(names, _unique_key(df, cols)))
    return rules | {f"foreign_key:{col}": {"id": F.col(col)} for of, col, _ in FOREIGN_KEYS if of == table}


def broken_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that break a unique or foreign key of ``tables``, once per table and rule."""
    frames = []

    def add(values: DataFrame, table: str, rule: str, names: dict[str, str]) -> None:
        kinds = {"id": "long", "other_id": "long", "text": "string"}
        columns = [(F.col(names[c]) if c in names else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        frames.append(values.select(*columns, F.lit(table).alias("table_name"), F.lit(rule).alias("rule")))

    for table, df in tables.items():
        pk = primary_key(table)
        rows = df.count()
        add(_repeated_ids(df, rows, pk), table, f"unique:{pk}", {"id": pk})
        for cols in UNIQUE_KEYS.get(table, ()):
            rule = "unique:" + ",".join(cols)
            values = {f"k_{name}": value for name, value in _key_rules(df, table)[rule].items()}
            keyed = df.select(pk, *[value.alias(k) for k, value in values.items()]).dropna(subset=list(values))
            add(_clashing_keys(_dealt(keyed, rows, *values), list(values), pk), table, rule, {k[2:]: k for k in values})
    for table, col, ref in FOREIGN_KEYS:
        if table in tables and ref in tables:
            add(_orphans(tables, table, col, ref).distinct(), table, f"foreign_key:{col}", {"id": col})
    return reduce(DataFrame.unionByName, frames)


def flag_rows(df: DataFrame, table: str, broken: DataFrame, rules: set[str]) -> DataFrame:
    """``df`` with ``failed_rules``, the names of all rules each row breaks (empty for a clean row).

    ``broken`` is a written table of ``broken_keys``, and ``rules`` names those
    that this table breaks at all; keys without a fault cost no join.
    """
    checks = _null_checks(table) + _width_checks(table)
    if table == "class_sessions":
        checks.append(F.when(F.col("capacity") <= 0, F.lit("check:capacity")))
    flagged = df
    for i, (rule, values) in enumerate(_key_rules(df, table).items()):
        if rule not in rules:
            continue
        keys = broken.where((F.col("table_name") == table) & (F.col("rule") == rule)).select(
            *[F.col(c).alias(f"__{c}_{i}") for c in values], F.col("rule").alias(f"__rule_{i}"))
        same = reduce(lambda a, b: a & b, [value == F.col(f"__{c}_{i}") for c, value in values.items()])
        flagged = flagged.join(keys, same, "left")
        checks.append(F.col(f"__rule_{i}"))
    return flagged.select(*df.columns, _failed(checks).alias("failed_rules"))


def row_violations(flagged: DataFrame, table: str) -> DataFrame:
    """The violations that ``failed_rules`` names, one row per rule and first-column value."""
    pk = primary_key(table)
    return _violations(flagged.select(pk, F.explode("failed_rules").alias("rule")), table, F.col("rule"), pk).distinct()


def _spark_of(tables: dict[str, DataFrame]):
    return next(iter(tables.values())).sparkSession


def _not_null_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        pk = primary_key(table)
        for c in (pk,) + cols:
            parts.append(
                f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, CAST({pk} AS VARCHAR) AS row_key "
                f"FROM {table} WHERE {c} IS NULL"
            )
    return "\nUNION\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        pk = primary_key(table)
        parts.append(
            f"SELECT '{table}', 'unique:{pk}', CAST({pk} AS VARCHAR) FROM {table} "
            f"WHERE {pk} IN (SELECT {pk} FROM {table} GROUP BY {pk} HAVING count(*) > 1)"
        )
    string_keys = {("persons", "national_id"), ("members", "email"), ("pass_types", "name"), ("class_types", "name")}
    for table, keysets in UNIQUE_KEYS.items():
        pk = primary_key(table)
        for cols in keysets:
            exprs = [f"lower(rtrim({c}))" if (table, c) in string_keys else c for c in cols]
            tup = ", ".join(exprs)
            notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(
                f"SELECT '{table}', 'unique:{','.join(cols)}', CAST({pk} AS VARCHAR) FROM {table} "
                f"WHERE {notnull} AND ({tup}) IN (SELECT ({tup}) FROM {table} WHERE {notnull} "
                f"GROUP BY {tup} HAVING count(DISTINCT {pk}) > 1)"
            )
    return "\nUNION\n".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for table, col, ref in FOREIGN_KEYS:
        pk = primary_key(table)
        rpk = primary_key(ref)
        parts.append(
            f"SELECT '{table}', 'foreign_key:{col}', CAST({pk} AS VARCHAR) FROM {table} t "
            f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{rpk} = t.{col})"
        )
    return "\nUNION\n".join(parts)


def _width_sql() -> str:
    parts = []
    for table, widths in WIDTHS.items():
        pk = primary_key(table)
        for c, n in widths:
            parts.append(
                f"SELECT '{table}', 'width:{c}', CAST({pk} AS VARCHAR) FROM {table} WHERE length({c}) > {n}"
            )
    return "\nUNION\n".join(parts)


CHECK_VIOLATIONS_SQL = """
SELECT DISTINCT 'class_sessions' AS table_name, 'check:capacity' AS rule, CAST(session_id AS VARCHAR) AS row_key
FROM class_sessions WHERE capacity <= 0
"""

NULL_VIOLATIONS_SQL = _not_null_sql()
UNIQUE_VIOLATIONS_SQL = "SELECT * FROM (" + _unique_sql() + ") AS u(table_name, rule, row_key)"
FOREIGN_KEY_VIOLATIONS_SQL = "SELECT * FROM (" + _foreign_key_sql() + ") AS f(table_name, rule, row_key)"
WIDTH_VIOLATIONS_SQL = "SELECT * FROM (" + _width_sql() + ") AS w(table_name, rule, row_key)"
DATA_QUALITY_AUDIT_SQL = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (NULL_VIOLATIONS_SQL, UNIQUE_VIOLATIONS_SQL, FOREIGN_KEY_VIOLATIONS_SQL, CHECK_VIOLATIONS_SQL,
              WIDTH_VIOLATIONS_SQL)
)
