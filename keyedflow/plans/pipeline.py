"""The user-profile pipeline on one root folder, end to end.

::

    root/user_ids/                 headered CSV key list
    root/preferences/{changes,timeline,current}
    root/demographics/{changes,timeline,current}
    root/profiles/key_bucket=<b>/  nested profile table
    root/checkpoints/              one per source/target pair

Steps, each a Spark job:

1. ``seed_keys``     generate keys and write the key list;
2. ``load``          give every listed key a generated row of a source, as one commit;
3. ``refresh``       merge the preferences snapshot into profiles, report them;
4. ``catch_up``      stream a source's new commits into profiles, then stop;
5. ``inspect``       preview a table by catalog name and count its rows;
6. ``drop``          remove the catalog entries, keeping files and checkpoints.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyedflow import schemas as S
from keyedflow.functions.columns import stamp
from keyedflow.functions.generators import demographic_attributes, preference_attributes
from keyedflow.plans.audits import listed_keys
from keyedflow.plans.profiles import (
    NAME_INSERT,
    NAME_UPDATE,
    PERSONA_INSERT,
    PERSONA_UPDATE,
    merge_whole_source,
    profile_table,
    publish_profiles,
    report,
)
from keyedflow.plans.storage import drop_pipeline, inspect_registered
from keyedflow.sources.changes import source_snapshot
from keyedflow.sources.files import read_csv
from keyedflow.sources.keyed import KeyedSource, commit, next_commit_id
from keyedflow.sources.keys import seed_keys
from keyedflow.sources.tables import BucketedTable, ensure_table
from keyedflow.streaming.incremental import merge_incremental

GENERATORS = {S.PREFERENCES: preference_attributes, S.DEMOGRAPHICS: demographic_attributes}
RULES = {S.PREFERENCES: (PERSONA_UPDATE, PERSONA_INSERT), S.DEMOGRAPHICS: (NAME_UPDATE, NAME_INSERT)}


@dataclass(frozen=True)
class ProfilePipeline:
    """The profile pipeline's tables under one root folder, and its steps."""

    root: str
    buckets: int = 10

    @property
    def key_list(self) -> str:
        return f"{self.root}/user_ids"

    def source(self, name: str) -> KeyedSource:
        return KeyedSource(name, f"{self.root}/{name}", self.buckets)

    @property
    def profiles(self) -> BucketedTable:
        return profile_table(self.root, self.buckets)

    def seed_keys(self, spark: SparkSession, n: int = 100, seed: int | None = None) -> DataFrame:
        """Write ``n`` generated keys as the key list (fails if it exists)."""
        return seed_keys(spark, self.key_list, n, seed)

    def keys(self, spark: SparkSession) -> DataFrame:
        return listed_keys(read_csv(spark, self.key_list, S.USER_KEYS))

    def load(self, spark: SparkSession, name: str, seed: int, at: dt.datetime | None = None) -> list[int]:
        """Generate a row of source ``name`` for every listed key, as one new commit.

        Returns the buckets of the source's current table that were rewritten.
        """
        table = self.source(name)
        rows = stamp(GENERATORS[name](self.keys(spark), seed), S.ORDER, at or dt.datetime.now(dt.timezone.utc))
        commits = [table.commit_records(spark)]
        other = self.source(S.DEMOGRAPHICS if name == S.PREFERENCES else S.PREFERENCES)
        commits.append(other.commit_records(spark))
        # Commit ids are unique across both sources of the pipeline.
        return commit(spark, table, rows, max(next_commit_id(c) for c in commits))

    def refresh(self, spark: SparkSession, rebuild: bool = False) -> int:
        """Merge the whole preferences snapshot into profiles; print and return the count.

        The snapshot is the source's current table, which every commit keeps up to
        date, so a refresh reads one row per key instead of the change history.
        ``rebuild=True`` recomputes it from the stored rows instead (after a failed
        write left the current table behind).
        """
        table = self.profiles
        ensure_table(spark, table)
        prefs = self.source(S.PREFERENCES)
        if rebuild:
            snapshot = source_snapshot(prefs.all_changes(spark), prefs.all_commits(spark), S.PREFERENCES)
        else:
            snapshot = prefs.current.read(spark)
        merge_whole_source(spark, table, snapshot, PERSONA_UPDATE, PERSONA_INSERT)
        publish_profiles(spark, table)
        return report(table.read(spark))

    def catch_up(self, spark: SparkSession, name: str) -> list[int]:
        """Merge the source's commits not yet merged into profiles; returns batch ids."""
        table = self.profiles
        ensure_table(spark, table)
        source = self.source(name)
        update, insert = RULES[name]
        ids = merge_incremental(
            spark, name, source.timeline, [source.changes], table, update, insert, checkpoint_root=self.root
        )
        publish_profiles(spark, table)
        return ids

    def inspect(self, spark: SparkSession, name: str) -> DataFrame:
        return inspect_registered(spark, name)

    def drop(self, spark: SparkSession) -> list[str]:
        return drop_pipeline(spark)
