"""Counts kept up to date from a change stream: results, any split into batches, replays."""

from __future__ import annotations

import pytest

from keyedflow import schemas as S
from keyedflow.plans import catch_up as C
from keyedflow.plans.inputs import Inputs
from keyedflow.session import new_run_folder
from keyedflow.streaming.counts import KeptCounts, count_batch, update_counts
from keyedflow.streaming.incremental import publish_commits

from duck_compare import assert_same, duck_for
from made_up_tables import write_folder


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(C.keep_game_counts(spark, path), duck_for(path), C.KEEP_GAME_COUNTS_SQL)


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    """Made-up users: "a" switches, "b" loses the game, "c" has tied rows, and rows that never count."""
    p = S.PREFERENCES
    commits = [(1, p, 10, "completed"), (2, p, 11, "completed"), (3, p, 12, "rolledback"), (4, p, 13, "completed")]
    row = lambda commit, key, game, at=5: {"commit_id": commit, "userId": key, "at": at, "favoriteEsports": game}
    rows = [row(1, "a", "Chess"), row(1, "b", "Go"), row(1, "b", "Go"), row(1, None, "Go"), row(2, "a", "Judo", at=1), row(2, "c", None), row(2, "c", "Chess"), row(2, "c", "Belote"), row(3, "d", "Polo"), row(4, "b", None), row(4, "A", "Judo"), row(4, "a", "Golf", at=None)]
    return Inputs(spark, write_folder(spark, commits, {p: rows}))


def users(spark, kept) -> dict[str, int]:
    return {r.favoriteEsports: r.users for r in kept.read(spark).collect()}


def test_counts_follow_each_commit(spark, inputs):
    root = new_run_folder(spark, "counts")
    kept, timeline = KeptCounts(f"{root}/games", S.PREFERENCES, "favoriteEsports"), f"{root}/timeline"
    assert users(spark, kept) == {}
    states = [{"Chess": 1, "Go": 1}, {"Judo": 1, "Chess": 1, "Go": 1}, {"Judo": 1, "Chess": 1, "Go": 1}, {"Judo": 2, "Chess": 1}]
    for number, expected in enumerate(states):
        publish_commits(inputs.commit_log.filter(f"commit_id = {number + 1}"), timeline)
        assert update_counts(spark, kept, timeline, [inputs.path("preference_changes")]) == [number]
        assert users(spark, kept) == expected
    # Nothing new, then a commit that is published a second time.
    assert update_counts(spark, kept, timeline, [inputs.path("preference_changes")]) == []
    publish_commits(inputs.commit_log.filter("commit_id = 1"), timeline)
    assert update_counts(spark, kept, timeline, [inputs.path("preference_changes")]) == [4]
    assert users(spark, kept) == states[-1]


def test_replayed_batches_count_once(spark, inputs):
    kept = KeptCounts(new_run_folder(spark, "counts"), S.PREFERENCES, "favoriteEsports")
    changes = [inputs.path("preference_changes")]
    first, rest = inputs.commit_log.filter("commit_id = 1"), inputs.commit_log.filter("commit_id > 1")
    for batch_id, commits in ((0, first), (0, first), (1, rest), (1, rest)):
        count_batch(kept, commits, batch_id, changes)
    assert users(spark, kept) == {"Judo": 2, "Chess": 1}
