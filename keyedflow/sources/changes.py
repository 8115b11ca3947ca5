"""Change rows and commit logs: which rows count, and the snapshot they define.

A keyed source table is written as commits.  Each commit appends change rows that
name it by ``commit_id`` and records itself in the commit log.  Only rows of
commits whose state is ``completed`` are part of the table; rows with a NULL key or
NULL ordering value are never applied.  Commits apply in order of
``committed_at``, then ``commit_id``; the current state (snapshot) of a key is the
row of its latest commit with the greatest ``updatedAt`` -- a later commit replaces
a key's row even when its time is older.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key

COMMIT_ORDER = ("committed_at", "commit_id")


def read_changes(spark: SparkSession, source: str, *paths: str) -> DataFrame:
    """Change rows of a source, read with its declared schema (never inferred)."""
    schema = S.CHANGE_SCHEMAS[source]
    # A column that partitions the files would come last.
    return spark.read.schema(schema).parquet(*paths).select(*S.column_names(schema))


def read_commit_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Commit records, read with the declared schema."""
    return spark.read.schema(S.COMMIT_LOG).parquet(*paths)


def completed_commits(commit_log: DataFrame, source_table: str | None = None) -> DataFrame:
    """Completed commits, optionally of one source: commit_id, started_at, committed_at."""
    cond = F.col("state") == F.lit(S.COMPLETED)
    if source_table is not None:
        cond = cond & (F.col("source_table") == F.lit(source_table))
    return commit_log.filter(cond).select("commit_id", "started_at", "committed_at")


def in_completed_commits(
    changes: DataFrame,
    commit_log: DataFrame,
    source_table: str | None,
    with_times: bool = True,
    small_log: bool | None = None,
) -> DataFrame:
    """Stored rows of completed commits, with the commit's times when asked.

    The commit log is joined as a broadcast only behind a size check; a caller that
    has already checked the log passes ``small_log``.
    """
    commits = completed_commits(commit_log, source_table)
    if not with_times:
        commits = commits.select("commit_id")
    if small_log is None:
        side = broadcast_if_small(commits)
    else:
        side = F.broadcast(commits) if small_log else commits
    return changes.join(side, "commit_id", "inner")


def counted_changes(
    changes: DataFrame, commit_log: DataFrame, source_table: str | None, small_log: bool | None = None
) -> DataFrame:
    """Rows that take part in the table: completed commit, non-null key and time.

    Adds the commit's ``started_at`` and ``committed_at`` after the change columns.
    """
    rows = changes.filter(F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull())
    cols = changes.columns
    return in_completed_commits(rows, commit_log, source_table, small_log=small_log).select(
        *cols, "started_at", "committed_at"
    )


def snapshot_of(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per key, the row of its latest commit with the greatest ``updatedAt``."""
    payload = [c for c in columns if c != S.KEY]
    out = latest_per_key(counted, S.KEY, [*COMMIT_ORDER, S.ORDER], keep=payload)
    return out.select(*columns)


def source_snapshot(
    changes: DataFrame, commit_log: DataFrame, source_table: str, small_log: bool | None = None
) -> DataFrame:
    """Current state of a keyed source table: one row per key, change columns as stored."""
    return snapshot_of(counted_changes(changes, commit_log, source_table, small_log), changes.columns)


def latest_by_time(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``updatedAt`` over all commits, commit order ignored."""
    payload = [c for c in columns if c != S.KEY]
    return latest_per_key(counted, S.KEY, [S.ORDER], keep=payload).select(*columns)


def precombine_per_commit(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per commit and key, the row with the greatest ``updatedAt`` (exact repeats once)."""
    payload = [c for c in columns if c not in ("commit_id", S.KEY)]
    keep = [*payload, "committed_at"] if "committed_at" in counted.columns else payload
    out = latest_per_key(counted, ["commit_id", S.KEY], [S.ORDER], keep=keep)
    extra = ["committed_at"] if "committed_at" in counted.columns else []
    return out.select(*columns, *extra)
