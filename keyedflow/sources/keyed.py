"""A keyed source table written as commits.

Layout under the table's root folder::

    changes/commit_id=<id>/   change rows of each commit (append-only)
    timeline/                 commit records (append-only), the stream source
    current/key_bucket=<b>/   one row per key: the table's current state

A commit appends its change rows, then its commit record, then rewrites the
buckets of ``current`` that hold its keys.  If a writer dies in between, the rows
and records already written are enough to rebuild ``current`` (``recover``).

Rows written before a table took this layout (``history``) stay where they are and
are read alongside the table's own rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.operators.latest import latest_per_key
from keyedflow.operators.merge import conform
from keyedflow.session import exists
from keyedflow.sources.catalog import register_table
from keyedflow.sources.changes import read_changes, read_commit_log, source_snapshot
from keyedflow.sources.tables import BUCKET, BucketedTable, ensure_table, overwrite_table, upsert_into
from keyedflow.streaming.incremental import publish_commits


@dataclass(frozen=True)
class KeyedSource:
    """Where a keyed source table lives: change rows, timeline and current table."""

    source: str
    root: str
    buckets: int = 10
    history_changes: tuple[str, ...] = field(default_factory=tuple)
    history_commits: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self):
        return S.CHANGE_SCHEMAS[self.source]

    @property
    def current(self) -> BucketedTable:
        return BucketedTable(f"{self.root}/current", self.schema, S.KEY, self.buckets, self.source)

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def timeline(self) -> str:
        return f"{self.root}/timeline"

    def all_changes(self, spark: SparkSession) -> DataFrame:
        """Every stored change row: the history plus the table's own commits."""
        parts = [read_changes(spark, self.source, p) for p in self.history_changes]
        if exists(spark, self.changes):
            parts.append(read_changes(spark, self.source, self.changes))
        out = parts[0] if parts else spark.createDataFrame([], self.schema)
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def all_commits(self, spark: SparkSession) -> DataFrame:
        """The commit log as it stands: per commit the record furthest along, without folded commits.

        The timeline only ever grows: a commit that is withdrawn or folded gets a further record.
        """
        stage = F.array_position(F.array(*map(F.lit, (S.INFLIGHT, S.COMPLETED, S.ROLLEDBACK, S.FOLDED))), F.col("state"))
        latest = latest_per_key(self.commit_records(spark), "commit_id", [stage])
        return latest.filter(F.col("state") != S.FOLDED).select(*S.column_names(S.COMMIT_LOG))

    def commit_records(self, spark: SparkSession) -> DataFrame:
        """Every record of the commit log, those that later ones replace included."""
        paths = [*self.history_commits, *([self.timeline] if exists(spark, self.timeline) else [])]
        if not paths:
            return spark.createDataFrame([], S.COMMIT_LOG)
        return read_commit_log(spark, *paths)


def publish_source(spark: SparkSession, table: KeyedSource) -> str:
    """Register the source's current table in the catalog with its bucket layout."""
    current = table.current
    return register_table(spark, table.source, current.path, current.stored_schema, [BUCKET])


def take_over(spark: SparkSession, table: KeyedSource, changes: DataFrame, commits: DataFrame, with_current: bool = True) -> None:
    """Store existing change rows and commit records in the table's own layout.

    Rows are stored as they are, partitioned by commit, so that one commit can be rewritten
    alone; ``with_current`` also writes the current table that they define.
    """
    changes.hint("rebalance", "commit_id").write.partitionBy("commit_id").parquet(table.changes)
    publish_commits(commits.filter(F.col("source_table") == table.source), table.timeline)
    if with_current:
        recover(spark, table)


def next_commit_id(commits: DataFrame) -> int:
    """One more than the greatest commit id recorded (1 for an empty log)."""
    top = commits.agg(F.max("commit_id")).first()[0]
    return 1 if top is None else int(top) + 1


def commit(
    spark: SparkSession,
    table: KeyedSource,
    rows: DataFrame,
    commit_id: int,
    started_at: dt.datetime | None = None,
) -> list[int]:
    """Write ``rows`` as one completed commit and apply it to ``current``.

    Rows are stored as given; the upsert applies, per key, the row with the
    greatest ``updatedAt`` (exact repeats once, ties broken by the row's values)
    and replaces whole rows of known keys.  Returns the rewritten bucket ids.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc)
    stored = conform(rows.withColumn("commit_id", F.lit(commit_id).cast("bigint")), table.schema)
    # A writer that died before recording its commit may have left rows under this id.
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("commit_id").parquet(table.changes)
    record = spark.createDataFrame(
        [(commit_id, table.source, started, dt.datetime.now(dt.timezone.utc), S.COMPLETED)], S.COMMIT_LOG
    )
    publish_commits(record, table.timeline)
    applied = read_changes(spark, table.source, table.changes).filter(F.col("commit_id") == commit_id)
    applied = applied.filter(F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull())
    incoming = latest_per_key(applied, S.KEY, [S.ORDER], keep=[c for c in applied.columns if c != S.KEY])
    ensure_table(spark, table.current)
    touched = upsert_into(spark, table.current, incoming.select(*applied.columns))
    publish_source(spark, table)
    return touched


def recover(spark: SparkSession, table: KeyedSource) -> None:
    """Rebuild ``current`` from every stored change row and commit record.

    Rows of rolled-back or in-flight commits take no part.  Replaces the stored
    current table and registers it again.
    """
    snapshot = source_snapshot(table.all_changes(spark), table.all_commits(spark), table.source)
    overwrite_table(table.current, snapshot)
    publish_source(spark, table)
