"""Compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd

TABLES = ["user_keys", "profiles", "commit_log", "preference_changes", "demographic_changes", "merge_log", "erasure_keys", "customer", "events"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return "NULL"
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}={_canon(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return "[" + ",".join(_canon(x) for x in list(v)) + "]"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return str((v - epoch) // dt.timedelta(microseconds=1))
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return repr(round(v, 9))
    return str(v)


def canonical_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    g, w = canonical_rows(got), canonical_rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = sorted(gs - ws)[:5]
        only_w = sorted(ws - gs)[:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs duckdb {len(w)}\nonly spark: {only_g}\nonly duckdb: {only_w}"
        )
