"""Jobs that correct stored history: erased users, bad and failed commits, misspelt keys, old commits.

Each first stores the data folder's change rows and commit log in the layout that the
corrections work on (see ``keyedflow.sources.corrections``), in a fresh folder, and then
corrects the tables there in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import normal_key
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.plans.audits import listed_keys
from keyedflow.plans.catch_up import RULES
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import publish_profiles, stage_profiles
from keyedflow.plans.snapshots import PREF_COLS, counted_sql
from keyedflow.session import new_run_folder
from keyedflow.sources.changes import COMMIT_ORDER
from keyedflow.sources.corrections import erase_from_source, erase_from_table, fold_history, remove_failed_commits, respell_keys, withdraw_commit
from keyedflow.sources.keyed import KeyedSource, take_over
from keyedflow.sources.tables import merge_into, replace_keys

SOURCES = (S.PREFERENCES, S.DEMOGRAPHICS)


def stored_source(inputs: Inputs, source: str, folder: str, with_current: bool = True) -> KeyedSource:
    """A source of the data folder, stored under ``folder`` in its own layout."""
    table = KeyedSource(source, f"{folder}/{source}")
    take_over(inputs.spark, table, inputs.changes(source), inputs.commit_log, with_current)
    return table


def delete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the listed users from the profile table and both sources, history included.

    One row per table: the keys and stored rows removed, and the rows left.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "delete-profiles")
    keys = listed_keys(inputs.erasure_keys)
    profiles = stage_profiles(spark, inputs, folder)
    removed = {S.PROFILES: erase_from_table(spark, profiles, keys)}
    for source in SOURCES:
        removed[source] = erase_from_source(spark, stored_source(inputs, source, folder), keys)
    rows = [(name, r.keys, r.rows, r.left) for name, r in removed.items()]
    return spark.createDataFrame(rows, "table_name string, keys_removed long, rows_removed long, rows_left long")


DELETE_PROFILES_SQL = "WITH gone AS (SELECT DISTINCT userId FROM erasure_keys WHERE userId <> '')" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(DISTINCT t.userId) FILTER (WHERE g.userId IS NOT NULL) AS keys_removed,
       count(g.userId) AS rows_removed, count(*) - count(g.userId) AS rows_left
FROM {table} t LEFT JOIN gone g ON t.userId = g.userId"""
    for name, table in ((S.PROFILES, "profiles"), (S.PREFERENCES, "preference_changes"), (S.DEMOGRAPHICS, "demographic_changes"))
)


def failed_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the rows of commits that never completed, and report them per source and commit."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "failed-commits")
    found = []
    for source in SOURCES:
        table = stored_source(inputs, source, folder, with_current=False)
        found += [(source, *row) for row in remove_failed_commits(spark, table)]
    return spark.createDataFrame(found, "source_table string, commit_id long, state string, rows long")


FAILED_COMMIT_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_table, x.commit_id, c.state, count(*) AS rows
FROM {table} x LEFT JOIN commit_log c ON x.commit_id = c.commit_id
WHERE c.state IS NULL OR c.state <> 'completed' GROUP BY x.commit_id, c.state"""
    for source, table in ((S.PREFERENCES, "preference_changes"), (S.DEMOGRAPHICS, "demographic_changes"))
)


def withdraw_preference_commit(spark: SparkSession, data_dir: str, commit_id: int | None = None) -> DataFrame:
    """Undo a completed preferences commit, by default the latest that changed the table.

    One row per user of the commit: whether their row is unchanged, restored or removed, and
    what it is now.
    """
    inputs = Inputs(spark, data_dir)
    table = stored_source(inputs, S.PREFERENCES, new_run_folder(spark, "withdraw-commit"))
    if commit_id is None:
        last = inputs.counted(S.PREFERENCES).agg(F.max(F.struct(*COMMIT_ORDER))).first()[0]
        if last is None:
            raise ValueError("no completed commit has changed the preferences table")
        commit_id = last.commit_id
    return withdraw_commit(spark, table, commit_id)


_COUNTED = counted_sql("preference_changes", S.PREFERENCES)
_PAYLOAD = ", ".join(c for c in PREF_COLS if c != S.KEY)
_LATEST = "committed_at DESC, x.commit_id DESC, updatedAt DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in PREF_COLS if c.startswith("favorite"))

WITHDRAW_PREFERENCE_COMMIT_SQL = f"""
WITH counted AS ({_COUNTED}),
bad AS (SELECT committed_at, commit_id FROM counted ORDER BY committed_at DESC, commit_id DESC LIMIT 1),
keys AS (SELECT DISTINCT userId FROM counted WHERE commit_id = (SELECT commit_id FROM bad)),
rest AS (
  SELECT * FROM counted x WHERE commit_id <> (SELECT commit_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY {_LATEST}) = 1
)
SELECT k.userId,
       CASE WHEN r.userId IS NULL THEN 'removed'
            WHEN (r.committed_at, r.commit_id) > (SELECT (committed_at, commit_id) FROM bad) THEN 'unchanged'
            ELSE 'restored' END AS outcome,
       {_PAYLOAD}
FROM keys k LEFT JOIN rest r ON k.userId = r.userId
"""

# By default, commits of up to this instant are folded.
RETENTION = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def compact_preference_history(spark: SparkSession, data_dir: str, until: dt.datetime = RETENTION) -> DataFrame:
    """Fold the preferences commits of up to an instant into one; returns the rows stored afterwards."""
    table = stored_source(Inputs(spark, data_dir), S.PREFERENCES, new_run_folder(spark, "compact-history"))
    fold_history(spark, table, until)
    return table.all_changes(spark)


COMPACT_PREFERENCE_HISTORY_SQL = f"""
WITH old AS (SELECT * FROM ({_COUNTED}) WHERE committed_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'),
base AS (
  SELECT * FROM old x QUALIFY row_number() OVER (PARTITION BY userId ORDER BY {_LATEST}) = 1
)
SELECT (SELECT commit_id FROM old ORDER BY committed_at DESC, commit_id DESC LIMIT 1) AS commit_id,
       userId, updatedAt, favoriteEsports, favoriteArtist, favoriteColor, favoriteCharacter FROM base
UNION ALL
SELECT {', '.join(f'x.{c}' for c in PREF_COLS)} FROM preference_changes x LEFT JOIN commit_log c ON x.commit_id = c.commit_id
WHERE NOT coalesce(c.state = 'completed' AND c.committed_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00', false)
"""


def repair_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every stored key to its normal form, and the profiles of the users who get rows back up to date."""
    return repair_keys(Inputs(spark, data_dir), new_run_folder(spark, "repair-keys"))


def repair_keys(inputs: Inputs, folder: str) -> DataFrame:
    """Store the inputs under ``folder`` with their keys in normal form.

    One row per user who had change rows under another spelling: how many, and the commit of
    their current row in each source now.  A profile that such rows had made under the other
    spelling goes; key lists keep their NULLs and repeats.
    """
    spark = inputs.spark
    for name, keys in (("user_keys", inputs.user_keys), ("erasure_keys", inputs.erasure_keys)):
        keys.select(normal_key(S.KEY).alias(S.KEY)).write.parquet(f"{folder}/{name}.parquet")
    tables = {source: stored_source(inputs, source, folder) for source in SOURCES}
    preferences, demographics = (respell_keys(spark, table) for table in tables.values())
    moved = preferences.union(demographics)
    users = moved.filter(F.col(S.KEY) != "").groupBy(S.KEY).agg(F.sum("rows").alias("moved_rows"))

    profiles = stage_profiles(spark, inputs, folder)
    replace_keys(spark, profiles, moved.select(F.col("spelling").alias(S.KEY)).distinct())
    report = users
    for source, table in tables.items():
        rows = table.current.read(spark).join(broadcast_if_small(users.select(S.KEY)), S.KEY, "left_semi")
        merge_into(spark, profiles, rows, *RULES[source])
        name = "preference_commit_id" if source == S.PREFERENCES else "demographic_commit_id"
        report = report.join(rows.select(S.KEY, F.col("commit_id").alias(name)), S.KEY, "left")
    publish_profiles(spark, profiles)
    return report


_NORMAL = "lower(trim(userId, ' ' || chr(9) || chr(10) || chr(13)))"
_CURRENT_COMMIT = """(
  SELECT x.commit_id FROM stored x JOIN commit_log c ON x.commit_id = c.commit_id AND x.source = c.source_table
  WHERE x.normal = m.userId AND c.state = 'completed' AND x.updatedAt IS NOT NULL AND x.source = '{}'
  ORDER BY c.committed_at DESC, x.commit_id DESC LIMIT 1)"""

REPAIR_USER_KEYS_SQL = f"""
WITH stored AS (
  SELECT 'preferences' AS source, userId, {_NORMAL} AS normal, commit_id, updatedAt FROM preference_changes
  UNION ALL SELECT 'demographics', userId, {_NORMAL}, commit_id, updatedAt FROM demographic_changes
), m AS (SELECT normal AS userId, count(*) AS moved_rows FROM stored WHERE normal <> userId AND normal <> '' GROUP BY normal)
SELECT userId, moved_rows, {_CURRENT_COMMIT.format('preferences')} AS preference_commit_id,
       {_CURRENT_COMMIT.format('demographics')} AS demographic_commit_id
FROM m
"""
