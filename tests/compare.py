"""Helpers to compare a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from clubledger.sources.schema import SCHEMAS


def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


def duck_connection(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=_key)
    return out


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.sql(sql).fetchall())


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    want = con.sql(sql).fetchall()
    names = df.columns
    duck_names = [d[0] for d in con.sql(sql).description]
    assert names == duck_names, (names, duck_names)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        assert g == w, _diff(g, w)
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}; {_diff(g, w)}"
    assert g == w, _diff(g, w)


def _diff(g, w) -> str:
    gs, ws = set(g), set(w)
    extra = list(gs - ws)[:5]
    missing = list(ws - gs)[:5]
    return f"unexpected {extra}; missing {missing}"
