"""Hand-made commits that exercise each merge rule through the streaming path.

All keys, names and values below are made up for the test.  Times are on
2024-01-01 UTC; midnight is epoch second 1704067200.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.plans.profiles import NAME_INSERT, NAME_UPDATE, NOT_OLDER, PERSONA_INSERT, PERSONA_UPDATE, profile_table
from keyedflow.session import new_run_folder
from keyedflow.sources.keyed import KeyedSource, commit, recover
from keyedflow.sources.tables import ensure_table, merge_into, overwrite_table
from keyedflow.streaming.incremental import merge_incremental

MIDNIGHT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(seconds=seconds)


START = [
    ("u1", 1704067100, ("Ana",), ("Old",)),
    ("u2", 1704067900, ("Bo",), ("Newer",)),
    ("u9", 1704067100, ("Zed",), None),
]

COMMITS = {
    1: [("u1", at(10), "Chess"), ("u1", at(20.9), "Go"), ("u2", at(30), "Shogi"), ("u3", at(40), None)],
    2: [("u1", at(60), "Bridge"), ("u4", at(60), "Darts")],
    3: [("u1", at(5), "Late")],
}

AFTER_1 = {
    ("u1", 1704067220, "Ana", "Go"),
    ("u2", 1704067230, "Bo", "Shogi"),
    ("u3", 1704067240, None, None),
    ("u9", 1704067100, "Zed", None),
}
AFTER_3 = {
    ("u1", 1704067205, "Ana", "Late"),
    ("u2", 1704067230, "Bo", "Shogi"),
    ("u3", 1704067240, None, None),
    ("u4", 1704067260, None, "Darts"),
    ("u9", 1704067100, "Zed", None),
}


def rows_of(df):
    out = set()
    for r in df.collect():
        out.add((r.userId, r.updatedAt, r.info.name if r.info else None, r.persona.favoriteEsports if r.persona else None))
    return out


def structs_of(df):
    return {r.userId: (r.info is None, r.persona is None) for r in df.collect()}


def change_rows(spark, rows):
    df = spark.createDataFrame(rows, "userId string, updatedAt timestamp, favoriteEsports string")
    return df.select("userId", "updatedAt", "favoriteEsports", *[F.lit(None).cast("string").alias(c) for c in ("favoriteArtist", "favoriteColor", "favoriteCharacter")])


@pytest.fixture()
def setup(spark):
    folder = new_run_folder(spark, "golden")
    source = KeyedSource(S.PREFERENCES, f"{folder}/preferences")
    target = profile_table(folder)
    ensure_table(spark, target)
    overwrite_table(target, spark.createDataFrame(START, S.PROFILE))
    return folder, source, target


def catch_up(spark, folder, source, target, **kw):
    return merge_incremental(
        spark, S.PREFERENCES, source.timeline, [source.changes], target, PERSONA_UPDATE, PERSONA_INSERT,
        checkpoint_root=folder, **kw,
    )


def test_commit_by_commit_and_spanning_batch(spark, setup):
    folder, source, target = setup
    commit(spark, source, change_rows(spark, COMMITS[1]), 1)
    assert catch_up(spark, folder, source, target) == [0]
    assert rows_of(target.read(spark)) == AFTER_1
    # The insert with a NULL attribute gets a struct holding NULL, and NULL info.
    assert structs_of(target.read(spark))["u3"] == (True, False)

    commit(spark, source, change_rows(spark, COMMITS[2]), 2)
    commit(spark, source, change_rows(spark, COMMITS[3]), 3)
    assert catch_up(spark, folder, source, target) == [1]
    assert rows_of(target.read(spark)) == AFTER_3

    # Nothing new: no batch runs and the table is unchanged.
    assert catch_up(spark, folder, source, target) == []
    assert rows_of(target.read(spark)) == AFTER_3


def test_replaying_every_commit_from_a_new_checkpoint_changes_nothing(spark, setup):
    folder, source, target = setup
    for cid in (1, 2, 3):
        commit(spark, source, change_rows(spark, COMMITS[cid]), cid)
    catch_up(spark, folder, source, target)
    assert rows_of(target.read(spark)) == AFTER_3
    again = merge_incremental(
        spark, S.PREFERENCES, source.timeline, [source.changes], target, PERSONA_UPDATE, PERSONA_INSERT,
        checkpoint_root=f"{folder}/second",
    )
    assert again == [0]
    assert rows_of(target.read(spark)) == AFTER_3


def test_one_commit_per_batch_gives_the_same_table(spark, setup):
    folder, source, target = setup
    for cid in (1, 2, 3):
        commit(spark, source, change_rows(spark, COMMITS[cid]), cid)
    ids = catch_up(spark, folder, source, target, max_files_per_trigger=1)
    assert ids == [0, 1, 2]
    assert rows_of(target.read(spark)) == AFTER_3


def test_newer_only_keeps_the_newer_stored_row(spark, setup):
    folder, source, target = setup
    commit(spark, source, change_rows(spark, COMMITS[1]), 1)
    incoming = source.current.read(spark)
    merge_into(spark, target, incoming, PERSONA_UPDATE, PERSONA_INSERT, matched_condition=NOT_OLDER)
    expected = {r for r in AFTER_1 if r[0] != "u2"} | {("u2", 1704067900, "Bo", "Newer")}
    assert rows_of(target.read(spark)) == expected


def test_empty_source_leaves_the_target_unchanged(spark, setup):
    folder, source, target = setup
    empty = spark.createDataFrame([], S.PREFERENCE_CHANGES)
    assert merge_into(spark, target, empty, PERSONA_UPDATE, PERSONA_INSERT) == []
    assert rows_of(target.read(spark)) == {(k, t, i[0], p[0] if p else None) for k, t, i, p in START}


def test_empty_target_inserts_every_key_with_null_info(spark):
    folder = new_run_folder(spark, "golden-empty")
    source = KeyedSource(S.PREFERENCES, f"{folder}/preferences")
    target = profile_table(folder)
    ensure_table(spark, target)
    assert target.read(spark).count() == 0
    commit(spark, source, change_rows(spark, COMMITS[1]), 1)
    merge_into(spark, target, source.current.read(spark), PERSONA_UPDATE, PERSONA_INSERT)
    got = rows_of(target.read(spark))
    assert got == {("u1", 1704067220, None, "Go"), ("u2", 1704067230, None, "Shogi"), ("u3", 1704067240, None, None)}
    assert all(info_null for info_null, _ in structs_of(target.read(spark)).values())


def test_names_merge_leaves_persona_alone(spark, setup):
    folder, _, target = setup
    names = spark.createDataFrame(
        [("u1", at(100), "Ana Maria"), ("u5", at(100), None)], "userId string, updatedAt timestamp, name string"
    )
    merge_into(spark, target, names, NAME_UPDATE, NAME_INSERT)
    got = {r.userId: r for r in target.read(spark).collect()}
    assert got["u1"].persona.favoriteEsports == "Old" and got["u1"].info.name == "Ana Maria"
    assert got["u1"].updatedAt == 1704067300
    assert got["u5"].persona is None and got["u5"].info is not None and got["u5"].info.name is None


def test_same_key_and_time_twice_gives_one_winner_under_any_partitioning(spark):
    from keyedflow.operators.latest import latest_per_key

    rows = [("k", at(1), "b"), ("k", at(1), "a"), ("k", at(1), "b"), ("j", at(2), None), ("j", at(2), "x")]
    df = spark.createDataFrame(rows, "userId string, updatedAt timestamp, v string")
    winners = set()
    for n in (1, 3, 8):
        out = latest_per_key(df.repartition(n), "userId", ["updatedAt"]).collect()
        winners.add(tuple(sorted((r.userId, r.v) for r in out)))
    assert winners == {(("j", "x"), ("k", "b"))}


def test_recover_rebuilds_current_after_a_lost_write(spark):
    folder = new_run_folder(spark, "golden-recover")
    source = KeyedSource(S.PREFERENCES, f"{folder}/preferences")
    for cid in (1, 2, 3):
        commit(spark, source, change_rows(spark, COMMITS[cid]), cid)
    before = {(r.userId, r.favoriteEsports) for r in source.current.read(spark).collect()}
    # Lose the current table's contents, as a write that died half way might.
    overwrite_table(source.current, spark.createDataFrame([], S.PREFERENCE_CHANGES))
    assert source.current.read(spark).count() == 0
    recover(spark, source)
    assert {(r.userId, r.favoriteEsports) for r in source.current.read(spark).collect()} == before
    assert before == {("u1", "Late"), ("u2", "Shogi"), ("u3", None), ("u4", "Darts")}


def test_null_key_fails_before_writing(spark, setup):
    from keyedflow.sources.tables import NullKeyError

    folder, _, target = setup
    before = rows_of(target.read(spark))
    bad = change_rows(spark, [(None, at(1), "Chess"), ("u7", at(2), "Go")])
    with pytest.raises(NullKeyError):
        merge_into(spark, target, bad, PERSONA_UPDATE, PERSONA_INSERT)
    assert rows_of(target.read(spark)) == before


def test_a_batch_replayed_after_a_crash_changes_nothing(spark, setup):
    import os

    from keyedflow.session import list_names
    from keyedflow.streaming.incremental import checkpoint_path

    folder, source, target = setup
    for cid in (1, 2):
        commit(spark, source, change_rows(spark, COMMITS[cid]), cid)
    assert catch_up(spark, folder, source, target) == [0]
    commit(spark, source, change_rows(spark, COMMITS[3]), 3)
    assert catch_up(spark, folder, source, target) == [1]
    assert rows_of(target.read(spark)) == AFTER_3
    # Forget that batch 1 finished, as if the job died after merging it but before
    # the stream recorded it: the restart runs batch 1 again on the same commits.
    marker = f"{checkpoint_path(folder, S.PREFERENCES, target.name)}/commits"
    assert "1" in list_names(spark, marker)
    local = marker.removeprefix("file:")
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{local}/{name}"):
            os.remove(f"{local}/{name}")
    assert catch_up(spark, folder, source, target) == [1]
    assert rows_of(target.read(spark)) == AFTER_3
    assert catch_up(spark, folder, source, target) == []


def test_a_running_stream_merges_commits_as_they_arrive(spark, setup):
    from keyedflow.streaming.incremental import start_merge_stream

    folder, source, target = setup
    commit(spark, source, change_rows(spark, COMMITS[1]), 1)
    query = start_merge_stream(
        spark, S.PREFERENCES, source.timeline, [source.changes], target, PERSONA_UPDATE, PERSONA_INSERT,
        checkpoint_root=folder, every="1 second",
    )
    try:
        query.processAllAvailable()
        assert rows_of(target.read(spark)) == AFTER_1
        commit(spark, source, change_rows(spark, COMMITS[2]), 2)
        commit(spark, source, change_rows(spark, COMMITS[3]), 3)
        query.processAllAvailable()
        assert rows_of(target.read(spark)) == AFTER_3
    finally:
        query.stop()
    # The stopped stream's checkpoint is shared: a drain afterwards finds nothing.
    assert catch_up(spark, folder, source, target) == []


def test_demographics_stream_sets_names_and_an_idle_rerun_changes_nothing(spark, setup):
    folder, _, target = setup
    names = KeyedSource(S.DEMOGRAPHICS, f"{folder}/demographics")
    rows = spark.createDataFrame(
        [("u1", at(300), "Ana Maria", 40), ("u6", at(310), "Kit", None)],
        "userId string, updatedAt timestamp, name string, age int",
    )
    commit(spark, names, rows, 11)
    ids = merge_incremental(
        spark, S.DEMOGRAPHICS, names.timeline, [names.changes], target, NAME_UPDATE, NAME_INSERT,
        checkpoint_root=folder,
    )
    assert ids == [0]
    after = rows_of(target.read(spark))
    assert ("u1", 1704067500, "Ana Maria", "Old") in after and ("u6", 1704067510, "Kit", None) in after
    again = merge_incremental(
        spark, S.DEMOGRAPHICS, names.timeline, [names.changes], target, NAME_UPDATE, NAME_INSERT,
        checkpoint_root=folder,
    )
    assert again == [] and rows_of(target.read(spark)) == after
