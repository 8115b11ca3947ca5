"""As-of joins, switches, published changes, golden records and the nightly merge, with results written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.plans import nightly as N
from keyedflow.plans.inputs import Inputs
from keyedflow.session import new_run_folder
from made_up_tables import day, seconds, write_folder
ANA, BO = "0a000000-0000-4000-8000-00000000000a", "0b000000-0000-4000-8000-00000000000b"


@pytest.fixture(scope="module")
def folder(spark) -> str:
    p, d = S.PREFERENCES, S.DEMOGRAPHICS
    commits = [(1, p, 10, "completed"), (2, d, 11, "completed"), (3, p, 12, "completed"), (4, p, 14, "completed"), (5, d, 15, "completed"), (6, p, 16, "completed")]
    game = lambda commit, key, value, **more: {"commit_id": commit, "userId": key, "at": 5, "favoriteEsports": value, **more}
    changes = {
        p: [game(1, ANA, "Chess", favoriteColor="red"), game(3, ANA, "Chess"), game(4, ANA, None), game(6, ANA, "Golf"), game(3, BO, "Judo"), game(3, "B0", "Polo"), game(6, BO, "Judo", at=None)],
        d: [
            {"commit_id": 2, "userId": ANA, "at": 6, "name": "Ana", "age": 30, "streetName": "High Street", "city": "Oslo"},
            {"commit_id": 5, "userId": ANA, "at": 7, "name": None, "age": 31, "country": "Norway"},
        ],
    }
    return write_folder(spark, commits, changes, [(ANA, seconds(1), ("Old",), None)], merged=[(1, 11)])


def test_nightly_merge(spark, folder):
    inputs, run = Inputs(spark, folder), new_run_folder(spark, "nightly")
    inputs.merge_log.write.parquet(f"{run}/merge_log")
    tonight = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    got = {r.commit_id: tuple(r)[1:] for r in N.merge_waiting_commits(spark, inputs, run, tonight).collect()}
    assert got == {
        2: (S.DEMOGRAPHICS, 1, 0, 0, 1),
        3: (S.PREFERENCES, 3, 1, 1, 1),
        4: (S.PREFERENCES, 1, 0, 0, 1),
        5: (S.DEMOGRAPHICS, 1, 0, 0, 1),
        6: (S.PREFERENCES, 2, 1, 0, 1),
    }
    profiles = {r.userId: (r.updatedAt, r.info and r.info.name, r.persona.favoriteEsports) for r in N.profile_table(run).read(spark).collect()}
    assert profiles == {ANA: (seconds(5), None, "Golf"), BO: (seconds(5), None, "Judo")}
    rejected = spark.read.parquet(f"{run}/quarantine/{S.PREFERENCES}")
    assert {(r.userId, tuple(r.failed_checks)) for r in rejected.collect()} == {("B0", ("bad_key",)), (BO, ("null_time",))}
    # The next night finds nothing to do.
    assert N.merge_waiting_commits(spark, inputs, run, tonight).count() == 0
    assert spark.read.parquet(f"{run}/merge_log").agg(F.count("*"), F.count_distinct("commit_id")).first() == (6, 6)
