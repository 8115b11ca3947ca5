"""Incremental profile jobs: stream new commits of a source into the profile table.

Each job publishes the data folder's commit log of a source into the run's
timeline (as a writer would at commit time), then drains the timeline with a
checkpoint named after the source/target pair.  The change rows themselves are
read where they are stored; nothing but the small commit records is copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import (
    NAME_INSERT,
    NAME_UPDATE,
    PERSONA_INSERT,
    PERSONA_UPDATE,
    publish_profiles,
    stage_profiles,
)
from keyedflow.plans.snapshots import counted_sql
from keyedflow.session import new_run_folder
from keyedflow.sources.tables import BucketedTable
from keyedflow.streaming.counts import KeptCounts, update_counts
from keyedflow.streaming.incremental import checkpoint_path, deliver_changes, merge_incremental, publish_commits, publish_log

RULES = {
    S.PREFERENCES: (PERSONA_UPDATE, PERSONA_INSERT),
    S.DEMOGRAPHICS: (NAME_UPDATE, NAME_INSERT),
}
# The source columns that these rules read.
COLUMNS = {
    S.PREFERENCES: (S.KEY, S.ORDER, "favoriteEsports"),
    S.DEMOGRAPHICS: (S.KEY, S.ORDER, "name"),
}

# A first catch-up merges at least so many commits at a time, and takes at most so many batches:
# each may rewrite the whole target, so their number must not grow with the history.
COMMITS_PER_BATCH = 20
MOST_BATCHES = 6

# Default cut of the resumed run: commits completed up to this instant go to the
# first run, the rest to the second.
RESUME_CUT = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)


def timeline_of(folder: str, source: str) -> str:
    """The timeline folder of a source within a run folder."""
    return f"{folder}/{source}/timeline"


def publish_source_commits(
    inputs: Inputs,
    source: str,
    timeline: str,
    after: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> None:
    """Publish the source's commit records, optionally split at an instant.

    ``until`` keeps the records completed at or before it; ``after`` keeps exactly
    the others, so two publishes split at one instant cover every record once.
    The stream applies only records whose state is ``completed``.  A log that holds nothing
    yet still gets a folder, so that a stream can start on it.
    """
    log = inputs.commit_log.filter(F.col("source_table") == source)
    if until is not None:
        log = log.filter(F.coalesce(F.col("committed_at") <= F.lit(until), F.lit(False)))
    if after is not None:
        log = log.filter(~F.coalesce(F.col("committed_at") <= F.lit(after), F.lit(False)))
    if not publish_log(log, timeline, COMMITS_PER_BATCH, MOST_BATCHES):
        publish_commits(log, timeline)


def catch_up(
    spark: SparkSession, inputs: Inputs, folder: str, table: BucketedTable, source: str
) -> list[int]:
    """Drain the source's timeline into the profile table, then re-register it."""
    update, insert = RULES[source]
    ids = merge_incremental(
        spark,
        source,
        timeline_of(folder, source),
        [inputs.path("preference_changes" if source == S.PREFERENCES else "demographic_changes")],
        table,
        update,
        insert,
        checkpoint_root=folder,
        max_files_per_trigger=1,
        columns=COLUMNS[source],
    )
    publish_profiles(spark, table)
    return ids


def catch_up_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream preference commits not yet merged into profiles, merge each batch, stop."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "catch-up-profiles")
    table = stage_profiles(spark, inputs, folder)
    publish_source_commits(inputs, S.PREFERENCES, timeline_of(folder, S.PREFERENCES))
    catch_up(spark, inputs, folder, table, S.PREFERENCES)
    return table.read(spark)


def catch_up_names_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream demographic commits into profiles (info.name and time), then stop."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "catch-up-names")
    table = stage_profiles(spark, inputs, folder)
    publish_source_commits(inputs, S.DEMOGRAPHICS, timeline_of(folder, S.DEMOGRAPHICS))
    catch_up(spark, inputs, folder, table, S.DEMOGRAPHICS)
    return table.read(spark)


def catch_up_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream preferences, then demographics, into one profile table.

    Each source has its own timeline and checkpoint, so each advances separately.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "catch-up-both")
    table = stage_profiles(spark, inputs, folder)
    for source in (S.PREFERENCES, S.DEMOGRAPHICS):
        publish_source_commits(inputs, source, timeline_of(folder, source))
        catch_up(spark, inputs, folder, table, source)
    return table.read(spark)


def _resumed_runs(spark: SparkSession, data_dir: str, cut: dt.datetime) -> tuple[BucketedTable, list[tuple[int, list[int]]]]:
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "resume-catch-up")
    table = stage_profiles(spark, inputs, folder)
    timeline = timeline_of(folder, S.PREFERENCES)
    runs = []
    publish_source_commits(inputs, S.PREFERENCES, timeline, until=cut)
    runs.append((1, catch_up(spark, inputs, folder, table, S.PREFERENCES)))
    publish_source_commits(inputs, S.PREFERENCES, timeline, after=cut)
    runs.append((2, catch_up(spark, inputs, folder, table, S.PREFERENCES)))
    runs.append((3, catch_up(spark, inputs, folder, table, S.PREFERENCES)))
    return table, runs


def resume_profile_catch_up(spark: SparkSession, data_dir: str, cut: dt.datetime = RESUME_CUT) -> DataFrame:
    """Stop the stream at a cut time and restart it from its checkpoint.

    Run one sees the commits completed up to ``cut``; run two, on the same
    checkpoint, merges only the later ones; run three finds nothing to do.
    """
    table, _ = _resumed_runs(spark, data_dir, cut)
    return table.read(spark)


def catch_up_batch_ids(spark: SparkSession, data_dir: str, cut: dt.datetime = RESUME_CUT) -> DataFrame:
    """The micro-batch ids each run of a resumed profile stream processed.

    One row per run and batch: ``run`` (1, 2, 3) and ``batch_id``; a run that
    found nothing new has a row with a NULL batch id.
    """
    _, runs = _resumed_runs(spark, data_dir, cut)
    rows = [(run, b) for run, ids in runs for b in ids] + [(run, None) for run, ids in runs if not ids]
    return spark.createDataFrame(rows, "run int, batch_id long").orderBy("run", "batch_id")


def stream_preference_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference change rows of completed commits, delivered once through a stream."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "stream-preferences")
    timeline = timeline_of(folder, S.PREFERENCES)
    publish_source_commits(inputs, S.PREFERENCES, timeline)
    output = f"{folder}/delivered"
    deliver_changes(
        spark,
        S.PREFERENCES,
        timeline,
        [inputs.path("preference_changes")],
        output,
        checkpoint_path(folder, S.PREFERENCES, "delivered"),
    )
    return spark.read.schema(S.PREFERENCE_CHANGES).parquet(f"{output}/batch_id=*")


STREAM_PREFERENCE_CHANGES_SQL = """
SELECT x.commit_id, x.userId, x.updatedAt, x.favoriteEsports, x.favoriteArtist,
       x.favoriteColor, x.favoriteCharacter
FROM preference_changes x JOIN commit_log c ON x.commit_id = c.commit_id
WHERE c.state = 'completed' AND c.source_table = 'preferences'
"""


def keep_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per favourite game, brought up to date commit by commit without recounting everyone."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "game-counts")
    timeline = timeline_of(folder, S.PREFERENCES)
    publish_source_commits(inputs, S.PREFERENCES, timeline)
    kept = KeptCounts(f"{folder}/games", S.PREFERENCES, "favoriteEsports")
    update_counts(spark, kept, timeline, [inputs.path("preference_changes")], max_files_per_trigger=1)
    return kept.read(spark).withColumnRenamed("favoriteEsports", "game")


KEEP_GAME_COUNTS_SQL = f"""
SELECT favoriteEsports AS game, count(*) AS users
FROM (
  SELECT * FROM ({counted_sql("preference_changes", S.PREFERENCES)})
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY committed_at DESC, commit_id DESC, updatedAt DESC, favoriteEsports DESC NULLS LAST) = 1
) WHERE favoriteEsports IS NOT NULL GROUP BY favoriteEsports
"""
