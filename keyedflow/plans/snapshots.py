"""Reading keyed source tables: snapshots, per-commit precombine, time ranges.

All of these are one aggregation over the counted change rows: a partial
aggregate per map task, one shuffle on the key, a final aggregate.  The expected-result
SQL constants state the same results for DuckDB over views of the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.plans.inputs import Inputs
from keyedflow.sources.changes import completed_commits, counted_changes, latest_by_time, precombine_per_commit, snapshot_of

PREF_COLS = S.column_names(S.PREFERENCE_CHANGES)
DEMO_COLS = S.column_names(S.DEMOGRAPHIC_CHANGES)


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def counted_sql(table: str, source: str) -> str:
    """DuckDB SQL of the counted rows of one change table, with commit times."""
    return (
        f"SELECT x.*, c.started_at, c.committed_at FROM {table} x "
        f"JOIN commit_log c ON x.commit_id = c.commit_id "
        f"WHERE c.state = 'completed' AND c.source_table = '{source}' "
        f"AND x.userId IS NOT NULL AND x.updatedAt IS NOT NULL"
    )


def snapshot_sql(table: str, source: str, cols: list[str]) -> str:
    """DuckDB SQL of a source snapshot, with the same tie-break as the job."""
    payload = [c for c in cols if c != "userId"]
    order = ["committed_at", "commit_id", "updatedAt", *payload]
    return (
        f"SELECT {', '.join(cols)} FROM ({counted_sql(table, source)}) "
        f"QUALIFY row_number() OVER (PARTITION BY userId ORDER BY {_desc(order)}) = 1"
    )


PREFERENCE_SNAPSHOT_SQL = snapshot_sql("preference_changes", S.PREFERENCES, PREF_COLS)
DEMOGRAPHIC_SNAPSHOT_SQL = snapshot_sql("demographic_changes", S.DEMOGRAPHICS, DEMO_COLS)

LATEST_CHANGE_PER_USER_SQL = (
    f"SELECT {', '.join(PREF_COLS)} FROM ({counted_sql('preference_changes', S.PREFERENCES)}) "
    f"QUALIFY row_number() OVER (PARTITION BY userId ORDER BY "
    f"{_desc(['updatedAt'] + [c for c in PREF_COLS if c != 'userId'])}) = 1"
)

PRECOMBINE_EACH_COMMIT_SQL = (
    f"SELECT {', '.join(PREF_COLS)} FROM ({counted_sql('preference_changes', S.PREFERENCES)}) "
    f"QUALIFY row_number() OVER (PARTITION BY commit_id, userId ORDER BY "
    f"{_desc(['updatedAt'] + [c for c in PREF_COLS if c not in ('userId', 'commit_id')])}) = 1"
)

# Default range of changes_between_commits: commits completed after the first
# instant and up to the second.
RANGE_BEGIN = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)

CHANGES_BETWEEN_COMMITS_SQL = (
    f"SELECT {', '.join(PREF_COLS)} FROM ({counted_sql('preference_changes', S.PREFERENCES)}) "
    f"WHERE committed_at > TIMESTAMPTZ '2024-04-01 00:00:00+00' "
    f"AND committed_at <= TIMESTAMPTZ '2024-05-15 00:00:00+00' "
    f"QUALIFY row_number() OVER (PARTITION BY userId ORDER BY "
    f"{_desc(['committed_at', 'commit_id', 'updatedAt'] + [c for c in PREF_COLS if c != 'userId'])}) = 1"
)

SNAPSHOT_VS_NEWEST_SQL = f"""
WITH counted AS ({counted_sql('preference_changes', S.PREFERENCES)}),
snap AS (
  SELECT userId, commit_id AS snapshot_commit_id, updatedAt AS snapshot_updatedAt FROM counted
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY
    {_desc(['committed_at', 'commit_id', 'updatedAt'])}) = 1
),
newest AS (
  SELECT userId, commit_id AS newest_commit_id, updatedAt AS newest_updatedAt FROM counted
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY
    {_desc(['updatedAt', 'committed_at', 'commit_id'])}) = 1
)
SELECT s.userId, snapshot_commit_id, snapshot_updatedAt, newest_commit_id, newest_updatedAt
FROM snap s JOIN newest n ON s.userId = n.userId
WHERE snapshot_updatedAt < newest_updatedAt
"""


def preference_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current preferences table: per user, the row of the latest completed commit."""
    return Inputs(spark, data_dir).snapshot(S.PREFERENCES)


def demographic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demographics table: per user, the row of the latest completed commit."""
    return Inputs(spark, data_dir).snapshot(S.DEMOGRAPHICS)


def latest_change_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the counted row with the greatest update time, commit order ignored."""
    return latest_by_time(Inputs(spark, data_dir).counted(S.PREFERENCES), PREF_COLS)


def precombine_each_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit and user, the counted row with the greatest update time."""
    return precombine_per_commit(Inputs(spark, data_dir).counted(S.PREFERENCES), PREF_COLS).select(*PREF_COLS)


def completed_between(rows: DataFrame, begin: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Commits, or rows with their commit's times, completed in ``(begin, end]``."""
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col("committed_at") > F.lit(begin))
    if end is not None:
        cond = cond & (F.col("committed_at") <= F.lit(end))
    return rows.filter(cond)


def changes_between(counted: DataFrame, begin: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Latest row per key among commits completed in ``(begin, end]``."""
    columns = [c for c in counted.columns if c not in ("started_at", "committed_at")]
    return snapshot_of(completed_between(counted, begin, end), columns)


def changes_between_commits(
    spark: SparkSession,
    data_dir: str,
    begin: dt.datetime | None = RANGE_BEGIN,
    end: dt.datetime | None = RANGE_END,
) -> DataFrame:
    """Incremental read: one latest row per user among commits in ``(begin, end]``.

    The smallest and largest id of the range's commits bound the scan; the join with
    the commit list then drops rows of other commits between them.
    """
    inputs = Inputs(spark, data_dir)
    commits = completed_between(completed_commits(inputs.commit_log, S.PREFERENCES), begin, end)
    least, most = commits.agg(F.min("commit_id"), F.max("commit_id")).first()
    changes = inputs.changes(S.PREFERENCES).filter(F.col("commit_id").between(F.lit(least), F.lit(most)))
    return changes_between(counted_changes(changes, inputs.commit_log, S.PREFERENCES, inputs.small_log), begin, end)


def snapshot_vs_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose snapshot row is older than a newer row they had in an earlier commit.

    One aggregation computes both the snapshot winner (commit order first) and the
    newest row (time first) per key.
    """
    counted = Inputs(spark, data_dir).counted(S.PREFERENCES)
    per_key = counted.groupBy(S.KEY).agg(
        F.max(F.struct("committed_at", "commit_id", "updatedAt")).alias("snap"),
        F.max(F.struct("updatedAt", "committed_at", "commit_id")).alias("newest"),
    )
    return per_key.filter(F.col("snap.updatedAt") < F.col("newest.updatedAt")).select(
        S.KEY,
        F.col("snap.commit_id").alias("snapshot_commit_id"),
        F.col("snap.updatedAt").alias("snapshot_updatedAt"),
        F.col("newest.commit_id").alias("newest_commit_id"),
        F.col("newest.updatedAt").alias("newest_updatedAt"),
    )

