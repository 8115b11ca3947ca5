"""A few made-up profiles, commits and change rows as a data folder."""

from __future__ import annotations

import datetime as dt

from keyedflow import schemas as S
from keyedflow.session import new_run_folder

NAMES = {S.PREFERENCES: "preference_changes", S.DEMOGRAPHICS: "demographic_changes"}


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n - 1)


def seconds(n: float) -> int:
    return int((day(n) - dt.datetime(1970, 1, 1)).total_seconds())


def write_folder(spark, commits: list[tuple], changes: dict[str, list[dict]], profiles=(), merged=(), erased=(), listed=()) -> str:
    """``commits`` are (id, source, day, state); rows of ``changes`` name columns, with the day as ``at``."""
    path = new_run_folder(spark, "made-up")
    log = [(c, source, day(at), day(at) if state == "completed" else None, state) for c, source, at, state in commits]
    tables = {"commit_log": (S.COMMIT_LOG, log), "profiles": (S.PROFILE, list(profiles)), "merge_log": (S.MERGE_LOG, [(c, day(at)) for c, at in merged])}
    tables["erasure_keys"] = S.USER_KEYS, [(key,) for key in erased]
    tables["user_keys"] = S.USER_KEYS, [(key,) for key in listed]
    for source, name in NAMES.items():
        schema = S.CHANGE_SCHEMAS[source]
        full = [{S.ORDER: None if row["at"] is None else day(row["at"]), **row} for row in changes.get(source, [])]
        tables[name] = schema, [tuple(row.get(f.name) for f in schema.fields) for row in full]
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path
