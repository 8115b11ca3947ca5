"""The pipeline's raw inputs in one data folder, read with declared schemas.

A data folder holds ``user_keys``, ``profiles``, ``commit_log``,
``preference_changes`` and ``demographic_changes`` as Parquet, and for some jobs
``merge_log`` and ``erasure_keys``.  Every reader
applies the declared schema, so column order and types never depend on the files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keyedflow import schemas as S
from keyedflow.operators.broadcast import DEFAULT_MAX_ROWS
from keyedflow.operators.merge import is_small
from keyedflow.sources.changes import counted_changes, read_changes, read_commit_log, source_snapshot


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def user_keys(self) -> DataFrame:
        return self.spark.read.schema(S.USER_KEYS).parquet(self.path("user_keys"))

    @property
    def profiles(self) -> DataFrame:
        return self.spark.read.schema(S.PROFILE).parquet(self.path("profiles"))

    @property
    def commit_log(self) -> DataFrame:
        return read_commit_log(self.spark, self.path("commit_log"))

    @property
    def merge_log(self) -> DataFrame:
        """Commits merged into the profile table, and when."""
        return self.spark.read.schema(S.MERGE_LOG).parquet(self.path("merge_log"))

    @property
    def erasure_keys(self) -> DataFrame:
        """Keys of users who asked to be erased, as collected."""
        return self.spark.read.schema(S.USER_KEYS).parquet(self.path("erasure_keys"))

    @cached_property
    def small_log(self) -> bool:
        """Whether the whole commit log is small enough to broadcast, checked once.

        It bounds every filtered view of the log, so one check serves every join.
        """
        return is_small(self.commit_log, DEFAULT_MAX_ROWS)

    def changes(self, source: str) -> DataFrame:
        name = "preference_changes" if source == S.PREFERENCES else "demographic_changes"
        return read_changes(self.spark, source, self.path(name))

    def counted(self, source: str) -> DataFrame:
        """Rows that count: completed commit, non-null key and time, with commit times."""
        return counted_changes(self.changes(source), self.commit_log, source, self.small_log)

    def snapshot(self, source: str) -> DataFrame:
        """Current state of a source table: one row per key, change columns."""
        return source_snapshot(self.changes(source), self.commit_log, source, self.small_log)
