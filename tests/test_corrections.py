"""Erasing users, withdrawing and folding commits: results, laws, and files that must stay as they are."""

from __future__ import annotations

import os

import pytest

from keyedflow import schemas as S
from keyedflow.plans import corrections as C
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import profile_table
from keyedflow.plans.snapshots import changes_between
from keyedflow.session import new_run_folder
from keyedflow.sources import corrections
from keyedflow.sources.changes import counted_changes, source_snapshot
from keyedflow.sources.keyed import recover

from duck_compare import assert_same, duck_for
from made_up_tables import day, write_folder

JOBS = [
    (C.delete_profiles, C.DELETE_PROFILES_SQL),
    (C.failed_commit_rows, C.FAILED_COMMIT_ROWS_SQL),
    (C.withdraw_preference_commit, C.WITHDRAW_PREFERENCE_COMMIT_SQL),
    (C.compact_preference_history, C.COMPACT_PREFERENCE_HISTORY_SQL),
    (C.repair_user_keys, C.REPAIR_USER_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)


@pytest.fixture
def folder(spark) -> str:
    """Three completed commits and a failed one.  "a" is in all, "b" and "c" in one each."""
    p = S.PREFERENCES
    commits = [(1, p, 10, "completed"), (2, p, 11, "completed"), (3, p, 12, "completed"), (4, p, 13, "rolledback")]
    row = lambda commit, key, at, game: {"commit_id": commit, "userId": key, "at": at, "favoriteEsports": game}
    rows = [row(1, "a", 5, "Chess"), row(1, "c", 5, "Go"), row(1, "c", 5, "Go"), row(2, "a", 4, "Darts"), row(2, "b", 6, "Golf"), row(2, None, 6, "Golf"), row(3, "a", 3, "Judo"), row(4, "a", 9, "Polo"), row(4, "d", 9, "Polo")]
    return write_folder(spark, commits, {p: rows}, [("a", 1, None, None), ("z", 1, None, None)], erased=["a", "a", "", None, "unknown"])


def stored(spark, folder):
    return C.stored_source(Inputs(spark, folder), S.PREFERENCES, new_run_folder(spark, "corrected"))


def files(path: str) -> dict[str, set[str]]:
    """Data files by partition folder."""
    return {name: {f for f in os.listdir(f"{path}/{name}") if f.startswith("part-")} for name in os.listdir(path) if "=" in name}


def games(rows) -> set[tuple]:
    return {(r.userId, r.favoriteEsports) for r in rows.collect()}


def snapshot(spark, table):
    return source_snapshot(table.all_changes(spark), table.all_commits(spark), table.source)


def test_erased_users_leave_no_row(spark, folder):
    table = stored(spark, folder)
    keys = spark.createDataFrame([("a",), ("unknown",)], S.USER_KEYS)
    before = files(table.changes)
    assert corrections.erase_from_source(spark, table, keys) == corrections.Removed(1, 4, 5)
    assert "a" not in {r.userId for r in table.all_changes(spark).collect()}
    assert games(table.current.read(spark)) == {("b", "Golf"), ("c", "Go")}
    recover(spark, table)
    assert games(table.current.read(spark)) == {("b", "Golf"), ("c", "Go")}
    assert corrections.erase_from_source(spark, table, keys) == corrections.Removed(0, 0, 5)
    # The commit that held nothing but the user is empty now.
    assert table.all_changes(spark).filter("commit_id = 3").count() == 0 and before.keys() == files(table.changes).keys()


def test_erasing_rewrites_only_what_holds_the_users(spark, folder):
    table = stored(spark, folder)
    changes, current = files(table.changes), files(table.current.path)
    corrections.erase_from_source(spark, table, spark.createDataFrame([("b",)], S.USER_KEYS))
    same = lambda before, after: {name for name in before if before[name] == after.get(name)}
    assert same(changes, files(table.changes)) == {"commit_id=1", "commit_id=3", "commit_id=4"}
    bucket = table.current.with_bucket(spark.createDataFrame([("b",)], S.USER_KEYS)).first().key_bucket
    assert same(current, files(table.current.path)) == current.keys() - {f"key_bucket={bucket}"}


def test_deleting_reports_each_table(spark, folder):
    found = {tuple(r) for r in C.delete_profiles(spark, folder).collect()}
    assert found == {("profiles", 1, 1, 1), ("preferences", 1, 4, 5), ("demographics", 0, 0, 0)}


def test_withdrawn_commit(spark, folder):
    got = {(r.userId, r.outcome, r.commit_id, r.favoriteEsports) for r in C.withdraw_preference_commit(spark, folder, 2).collect()}
    assert got == {("a", "unchanged", 3, "Judo"), ("b", "removed", None, None)}
    got = {(r.userId, r.outcome, r.commit_id, r.favoriteEsports) for r in C.withdraw_preference_commit(spark, folder).collect()}
    assert got == {("a", "restored", 2, "Darts")}


def test_withdrawing_changes_table_log_and_history(spark, folder):
    table = stored(spark, folder)
    corrections.withdraw_commit(spark, table, 3)
    assert games(table.current.read(spark)) == games(snapshot(spark, table)) == {("a", "Darts"), ("b", "Golf"), ("c", "Go")}
    assert {r.commit_id: r.state for r in table.all_commits(spark).collect()}[3] == "rolledback"
    assert table.all_changes(spark).filter("commit_id = 3").count() == 0
    # Again, as after an interruption, gives the same report; a commit that never completed has none.
    assert games(corrections.withdraw_commit(spark, table, 3)) == {("a", "Darts")}
    assert games(table.current.read(spark)) == {("a", "Darts"), ("b", "Golf"), ("c", "Go")}
    with pytest.raises(ValueError):
        corrections.withdraw_commit(spark, table, 4)


def test_failed_commits_are_removed_once(spark, folder):
    table = stored(spark, folder)
    assert corrections.remove_failed_commits(spark, table) == [(4, "rolledback", 2)]
    assert corrections.remove_failed_commits(spark, table) == []
    assert table.all_changes(spark).count() == 7


def test_folded_history_keeps_later_reads(spark, folder):
    table = stored(spark, folder)
    since = lambda: games(changes_between(counted_changes(table.all_changes(spark), table.all_commits(spark), S.PREFERENCES), day(11), None))
    before, later = games(snapshot(spark, table)), since()
    assert corrections.fold_history(spark, table, day(11)) == 2
    rows = sorted((r.commit_id, r.userId, r.favoriteEsports) for r in table.all_changes(spark).collect())
    assert rows == [(2, "a", "Darts"), (2, "b", "Golf"), (2, "c", "Go"), (3, "a", "Judo"), (4, "a", "Polo"), (4, "d", "Polo")]
    assert games(snapshot(spark, table)) == before and since() == later
    assert {r.commit_id for r in table.all_commits(spark).collect()} == {2, 3, 4}
    assert {(r.userId, r.commit_id) for r in table.current.read(spark).collect()} == {("a", 3), ("b", 2), ("c", 2)}
    kept = files(table.changes), files(table.current.path), os.listdir(table.timeline)
    assert corrections.fold_history(spark, table, day(11)) == 2
    assert (files(table.changes), files(table.current.path), os.listdir(table.timeline)) == kept


def test_folding_without_old_commits_changes_nothing(spark, folder):
    table = stored(spark, folder)
    assert corrections.fold_history(spark, table, day(1)) is None
    assert table.all_changes(spark).count() == 9 and table.all_commits(spark).count() == 4


def test_folding_writes_as_often_for_many_commits_as_for_few(spark, monkeypatch):
    """Made-up users, one in each commit."""
    writer, writes = type(spark.range(1).write), []
    for name in ("parquet", "text"):
        write = getattr(writer, name)
        monkeypatch.setattr(writer, name, lambda self, path, *args, _write=write, **kw: (writes.append(path), _write(self, path, *args, **kw))[1])
    counts = []
    for commits in (3, 12):
        rows = [{"commit_id": c, "userId": f"u{c}", "at": c, "favoriteEsports": "Chess"} for c in range(1, commits + 1)]
        path = write_folder(spark, [(c, S.PREFERENCES, c + 1, "completed") for c in range(1, commits + 1)], {S.PREFERENCES: rows})
        table = stored(spark, path)
        writes.clear()
        assert corrections.fold_history(spark, table, day(commits + 1)) == commits
        counts.append(len(writes))
        assert sorted((r.commit_id, r.userId) for r in table.all_changes(spark).collect()) == sorted((commits, f"u{c}") for c in range(1, commits + 1))
    assert counts[0] == counts[1]


@pytest.fixture
def misspelt(spark) -> str:
    """Made-up users: "a" in three spellings, one of them only in a failed commit, and one with a blank key."""
    p, d = S.PREFERENCES, S.DEMOGRAPHICS
    commits = [(1, p, 10, "completed"), (2, d, 11, "completed"), (3, p, 12, "completed"), (4, p, 13, "rolledback")]
    game = lambda commit, key, value, at=5: {"commit_id": commit, "userId": key, "at": at, "favoriteEsports": value}
    changes = {
        p: [game(1, "a", "Chess"), game(1, "b", "Go"), game(3, " A", "Judo", at=4), game(3, " A", "Judo", at=4), game(3, None, "Golf"), game(3, "\t", "Golf"), game(4, "a\n", "Polo"), game(4, "C", "Polo")],
        d: [{"commit_id": 2, "userId": "A", "at": 6, "name": "Ana"}],
    }
    return write_folder(spark, commits, changes, [("a", 1, None, ("Chess",)), (" A", 1, None, ("Judo",)), ("b", 1, None, ("Go",))], erased=["B ", None, "b"], listed=["a", "A", None, ""])


def test_misspelt_keys_go_back_to_their_users(spark, misspelt):
    run = new_run_folder(spark, "repaired")
    assert {tuple(r) for r in C.repair_keys(Inputs(spark, misspelt), run).collect()} == {("a", 4, 3, 2), ("c", 1, None, None)}
    profiles = {r.userId: (r.info and r.info.name, r.persona and r.persona.favoriteEsports) for r in profile_table(run).read(spark).collect()}
    assert profiles == {"a": ("Ana", "Judo"), "b": (None, "Go")}
    listed = lambda name: sorted(r.userId or "-" for r in spark.read.parquet(f"{run}/{name}.parquet").fillna("-").collect())
    assert listed("erasure_keys") == ["-", "b", "b"] and listed("user_keys") == ["-", "-", "a", "a"]


def test_repairing_keys_again_changes_nothing(spark, misspelt):
    table = C.stored_source(Inputs(spark, misspelt), S.PREFERENCES, new_run_folder(spark, "repaired"))
    before = files(table.changes)
    assert {(r.spelling, r.userId, r.rows) for r in corrections.respell_keys(spark, table).collect()} == {(" A", "a", 2), ("\t", "", 1), ("a\n", "a", 1), ("C", "c", 1)}
    assert games(table.current.read(spark)) == games(snapshot(spark, table)) == {("a", "Judo"), ("b", "Go"), ("", "Golf")}
    assert table.all_changes(spark).count() == 8
    after = files(table.changes), files(table.current.path)
    assert after[0]["commit_id=1"] == before["commit_id=1"]
    assert corrections.respell_keys(spark, table).count() == 0
    assert (files(table.changes), files(table.current.path)) == after


def _erase(spark, table):
    corrections.erase_from_source(spark, table, spark.createDataFrame([("a",), (" B",)], "userId string"))


@pytest.mark.parametrize("correct, left, dealt_by", [
    (_erase, ["b", "b"], []),
    (corrections.respell_keys, ["a", "a", "b", "b", "b", "b"], ["key_bucket"]),
])
def test_change_rows_are_corrected_without_a_shuffle(spark, monkeypatch, correct, left, dealt_by):
    """Rows that stay in their commit need no dealing by commit."""
    rows = [{"commit_id": c, "userId": user, "favoriteEsports": "chess", "at": c} for c in (1, 2) for user in ("a", "b", " B")]
    path = write_folder(spark, [(c, "preferences", c, "completed") for c in (1, 2)], {"preferences": rows})
    table = C.stored_source(Inputs(spark, path), "preferences", new_run_folder(spark, "made-up"))
    frame, columns = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *on: (columns.extend(on), hint(self, name, *on))[1])
    correct(spark, table)
    assert columns == dealt_by
    assert sorted(row.userId for row in table.all_changes(spark).collect()) == left
