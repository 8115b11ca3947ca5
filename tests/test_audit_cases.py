"""Audits on a few made-up commits, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from keyedflow import schemas as S
from keyedflow.plans import audits as A
from keyedflow.session import new_run_folder


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = new_run_folder(spark, "audit-cases")
    log = [(1, day(10), "completed"), (2, day(11), "completed"), (3, day(12), "failed")]
    commits = [{"commit_id": c, "source_table": S.PREFERENCES, "started_at": t, "committed_at": t, "state": s} for c, t, s in log]
    # In commit 2, "a" has one row older than its row in c1, and "b" has two rows of one time.
    rows = [(1, "a", 5, "x"), (2, "a", 3, "x"), (2, "a", 6, "x"), (2, "b", 4, "x"), (2, "b", 4, "y"), (3, "a", 1, "x")]
    text = next(f.name for f in S.PREFERENCE_CHANGES.fields if f.name not in ("commit_id", S.KEY, S.ORDER))
    changes = [{"commit_id": c, S.KEY: k, S.ORDER: day(t), text: v} for c, k, t, v in rows]
    complete = lambda row, schema: tuple(row.get(f.name) for f in schema.fields)
    for name, schema, data in [("commit_log", S.COMMIT_LOG, commits), ("preference_changes", S.PREFERENCE_CHANGES, changes)]:
        spark.createDataFrame([complete(row, schema) for row in data], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_late_rows(spark, folder):
    assert [tuple(r) for r in A.late_change_rows(spark, folder).collect()] == [(2, "a", day(3), day(5))]


def test_duplicate_keys(spark, folder):
    found = {tuple(r) for r in A.duplicate_keys_in_commit(spark, folder).collect()}
    assert found == {(2, "a", 2, 2, False), (2, "b", 2, 2, True)}
