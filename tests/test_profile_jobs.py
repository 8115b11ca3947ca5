"""Jobs that write the profile table, batch and streaming, against expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import catch_up as C
from keyedflow.plans import profiles as P
from keyedflow.plans.inputs import Inputs
from keyedflow.session import new_run_folder
from keyedflow.streaming import incremental as I

from duck_compare import assert_same, duck_for
from made_up_tables import write_folder

CASES = [
    (P.refresh_profiles, P.REFRESH_PROFILES_SQL),
    (P.build_full_profiles, P.BUILD_FULL_PROFILES_SQL),
    (P.rebuild_profiles_from_sources, P.REBUILD_PROFILES_FROM_SOURCES_SQL),
    (C.catch_up_profiles, P.REFRESH_PROFILES_SQL),
    (C.catch_up_names_into_profiles, P.MERGE_NAMES_INTO_PROFILES_SQL),
    (C.catch_up_both_sources, P.BUILD_FULL_PROFILES_SQL),
    (C.resume_profile_catch_up, P.REFRESH_PROFILES_SQL),
    (C.stream_preference_changes, C.STREAM_PREFERENCE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)


def test_resumed_runs_split_the_commits(spark, sf001):
    runs = C.catch_up_batch_ids(spark, sf001).collect()
    by_run = {}
    for r in runs:
        by_run.setdefault(r.run, []).append(r.batch_id)
    assert by_run[1] == [0]
    assert by_run[2] == [1]
    assert by_run[3] == [None]


@pytest.mark.parametrize("cut", ["2024-03-01", "2024-03-20", "2024-05-10", "2024-07-01"])
def test_any_cut_gives_the_snapshot_merge(spark, odd, cut):
    import datetime as dt

    at = dt.datetime.fromisoformat(cut).replace(tzinfo=dt.timezone.utc)
    assert_same(C.resume_profile_catch_up(spark, odd, at), duck_for(odd), P.REFRESH_PROFILES_SQL)


def test_one_commit_per_batch_gives_the_snapshot_merge(spark, sf001):
    from pyspark.sql import functions as F

    from keyedflow import schemas as S
    from keyedflow.plans.inputs import Inputs
    from keyedflow.session import new_run_folder
    from keyedflow.streaming.incremental import merge_incremental, publish_commits

    inputs = Inputs(spark, sf001)
    folder = new_run_folder(spark, "per-commit")
    table = P.stage_profiles(spark, inputs, folder)
    timeline = C.timeline_of(folder, S.PREFERENCES)
    log = inputs.commit_log.filter(F.col("source_table") == S.PREFERENCES)
    ordered = log.orderBy(F.col("committed_at").asc_nulls_first(), "commit_id").collect()
    for row in ordered:
        publish_commits(log.filter(F.col("commit_id") == row.commit_id), timeline)
    ids = merge_incremental(
        spark, S.PREFERENCES, timeline, [inputs.path("preference_changes")], table,
        P.PERSONA_UPDATE, P.PERSONA_INSERT, checkpoint_root=folder, max_files_per_trigger=1,
    )
    assert ids == list(range(len(ordered)))
    assert_same(table.read(spark), duck_for(sf001), P.REFRESH_PROFILES_SQL)


def test_first_catch_up_takes_several_batches_in_commit_order(spark, sf001, monkeypatch):
    from keyedflow.plans.inputs import Inputs
    from keyedflow.session import new_run_folder

    monkeypatch.setattr(C, "COMMITS_PER_BATCH", 4)
    inputs = Inputs(spark, sf001)
    folder = new_run_folder(spark, "batches")
    table = P.stage_profiles(spark, inputs, folder)
    C.publish_source_commits(inputs, "preferences", C.timeline_of(folder, "preferences"))
    commits = inputs.commit_log.filter("source_table = 'preferences'").count()
    assert C.catch_up(spark, inputs, folder, table, "preferences") == list(range(-(-commits // 4)))
    assert commits > 8
    assert_same(table.read(spark), duck_for(sf001), P.REFRESH_PROFILES_SQL)


def _many_commits(spark) -> str:
    """Made-up users, one in each of 14 commits of both sources."""
    rows = lambda first, **more: [{"commit_id": first + n, "userId": f"u{n}", "at": n, **more} for n in range(1, 15)]
    changes = {"preferences": rows(0, favoriteEsports="chess"), "demographics": rows(100, name="A")}
    commits = [(first + n, source, n + 1, "completed") for first, source in ((0, "preferences"), (100, "demographics")) for n in range(1, 15)]
    return write_folder(spark, commits, changes)


@pytest.mark.parametrize("job, runs", [("catch_up_batch_ids", 2)])
def test_batches_of_a_catch_up_do_not_grow_with_the_log(spark, monkeypatch, capsys, job, runs):
    monkeypatch.setattr(C, "COMMITS_PER_BATCH", 1)
    getattr(C, job)(spark, _many_commits(spark)).count()
    assert 0 < capsys.readouterr().out.count("Batch id:") <= runs * C.MOST_BATCHES


def test_batches_of_kept_counts_do_not_grow_with_the_log(spark, monkeypatch):
    ids = []
    update = C.update_counts
    monkeypatch.setattr(C, "COMMITS_PER_BATCH", 1)
    monkeypatch.setattr(C, "update_counts", lambda *args, **kw: ids.extend(update(*args, **kw)))
    assert [tuple(row) for row in C.keep_game_counts(spark, _many_commits(spark)).collect()] == [("chess", 14)]
    assert 0 < len(ids) <= C.MOST_BATCHES


def test_a_long_demographics_log_is_published_in_few_files(spark, monkeypatch):
    monkeypatch.setattr(C, "COMMITS_PER_BATCH", 1)
    timeline = new_run_folder(spark, "made-up-log")
    C.publish_source_commits(Inputs(spark, _many_commits(spark)), "demographics", timeline)
    published = spark.read.parquet(timeline)
    assert published.count() == 14
    assert len(published.inputFiles()) <= C.MOST_BATCHES


@pytest.mark.parametrize("job", ["catch_up_profiles", "catch_up_names_into_profiles", "catch_up_both_sources"])
def test_a_catch_up_broadcasts_nothing_but_commit_records(spark, monkeypatch, job):
    """Rows and keys of the batches would all pass through the driver, batch after batch."""
    sent, broadcast = set(), F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda rows: (sent.update(rows.columns), broadcast(rows))[1])
    assert getattr(C, job)(spark, _many_commits(spark)).count() == 14
    assert sent == {"commit_id", "started_at", "committed_at"}


def test_a_catch_up_stores_nothing_but_commit_records(spark, monkeypatch):
    """Rows of a batch are reduced, merged and written in one job."""
    frame, stored = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: (stored.append(rows.columns), persist(rows, *level))[1])
    assert C.resume_profile_catch_up(spark, _many_commits(spark)).count() == 14
    assert stored and not [columns for columns in stored if "userId" in columns]


def test_small_splits_are_for_the_stream_only(spark, monkeypatch):
    size = "spark.sql.files.maxPartitionBytes"
    before, seen, merge = spark.conf.get(size), set(), I.merge_batch
    monkeypatch.setattr(I, "merge_batch", lambda commits, *rest: (seen.add(commits.sparkSession.conf.get(size)), merge(commits, *rest))[1])
    assert C.catch_up_profiles(spark, _many_commits(spark)).count() == 14
    assert seen == {str(I.SPLIT_BYTES)}
    assert spark.conf.get(size) == before


def test_a_batch_reads_only_ranges_of_ids_that_hold_its_commits(spark):
    """Two made-up writers number their commits apart: a batch takes some of each."""
    ids = [*range(1, 9), *range(1001, 1009)]
    rows = [{"commit_id": n, "userId": f"u{n}", "at": n % 1000, "favoriteEsports": "chess"} for n in ids]
    path = write_folder(spark, [(n, "preferences", n % 1000 + 1, "completed") for n in ids], {"preferences": rows})
    inputs = Inputs(spark, path)
    batch = inputs.commit_log.filter(F.col("commit_id") % 1000 > 4)
    assert I.id_ranges(batch) == (8, [(5, 8), (1005, 1008)])
    read = I.batch_changes(spark, batch, "preferences", [inputs.path("preference_changes")])
    assert sorted(row.commit_id for row in read.collect()) == [5, 6, 7, 8, 1005, 1006, 1007, 1008]
    assert "Or(And(" in read._jdf.queryExecution().executedPlan().toString()
    assert I.id_ranges(batch.filter("false")) == (0, [(None, None)])
