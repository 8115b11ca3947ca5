"""Correcting what a keyed source table has stored: failed and bad commits, erased and misspelt keys, old history.

The table's change rows are partitioned by commit and its current rows by bucket, and each
correction rewrites only the partitions that hold affected rows.  What a correction still
has to know is written down, and the commit log updated, before any row goes, so one that
was interrupted can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import normal_key
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key
from keyedflow.session import exists, new_run_folder
from keyedflow.sources.changes import COMMIT_ORDER, counted_changes, snapshot_of, source_snapshot
from keyedflow.sources.keyed import KeyedSource
from keyedflow.sources.tables import BucketedTable, empty_partitions, fill_partitions, replace_keys, write_buckets, write_partitions
from keyedflow.streaming.incremental import publish_commits

COMMIT = "commit_id"


@dataclass(frozen=True)
class Removed:
    """What a removal took out of a table and left in it."""

    keys: int
    rows: int
    left: int


def empty_commits(spark: SparkSession, table: KeyedSource, commit_ids: list[int]) -> None:
    """Remove all stored rows of the given commits."""
    empty_partitions(spark, table.changes, COMMIT, commit_ids)


def _record_as(commits: DataFrame, state: str, table: KeyedSource) -> None:
    publish_commits(commits.withColumn("state", F.lit(state)), table.timeline)


# ----------------------------------------------------------------------------
# Commits


def rows_of_failed_commits(spark: SparkSession, table: KeyedSource) -> DataFrame:
    """``commit_id``, ``state`` and ``rows`` of stored commits that never completed.

    ``state`` is NULL for rows whose commit is not in the log at all.
    """
    states = table.all_commits(spark).select(COMMIT, "state")
    stored = table.all_changes(spark).groupBy(COMMIT).agg(F.count(F.lit(1)).alias("rows"))
    failed = F.col("state").isNull() | (F.col("state") != S.COMPLETED)
    return stored.join(broadcast_if_small(states), COMMIT, "left").filter(failed).select(COMMIT, "state", "rows")


def remove_failed_commits(spark: SparkSession, table: KeyedSource) -> list[tuple[int, str | None, int]]:
    """Remove the stored rows of commits that never completed; returns what each held.

    Run it while no write is under way: a commit still being written counts as failed.
    """
    failed = [tuple(row) for row in rows_of_failed_commits(spark, table).collect()]
    empty_commits(spark, table, [commit_id for commit_id, *_ in failed])
    return failed


def withdraw_commit(spark: SparkSession, table: KeyedSource, commit_id: int) -> DataFrame:
    """Undo a completed commit: its rows go, and its keys get the rows they would have without it.

    Returns one row per key with counted rows in the commit: its ``outcome`` (``unchanged``
    where a later commit holds the key, ``restored`` from an earlier one, or ``removed``)
    and the table's row for it afterwards.
    """
    log = table.all_commits(spark)
    record = log.filter(F.col(COMMIT) == commit_id).first()
    report = f"{table.root}/withdrawn/{commit_id}"
    # A withdrawal that was interrupted goes on from its report.
    if record is None or record.state != S.COMPLETED and not (record.state == S.ROLLEDBACK and exists(spark, report)):
        raise ValueError(f"{table.source} has no completed commit {commit_id}")
    if record.state == S.COMPLETED:
        _without_commit(spark, table, log, record).write.mode("overwrite").parquet(report)
        _record_as(log.filter(F.col(COMMIT) == commit_id), S.ROLLEDBACK, table)
    found = spark.read.parquet(report)
    affected = found.filter("outcome != 'unchanged'")
    replace_keys(spark, table.current, affected, affected.filter("outcome = 'restored'"))
    empty_commits(spark, table, [commit_id])
    return found


def _without_commit(spark: SparkSession, table: KeyedSource, log: DataFrame, record: Row) -> DataFrame:
    """Per key of a commit, the row that the other commits give it."""
    counted = counted_changes(table.all_changes(spark), log, table.source)
    keys = counted.filter(F.col(COMMIT) == record.commit_id).select(S.KEY).distinct()
    others = counted.filter(F.col(COMMIT) != record.commit_id).join(broadcast_if_small(keys), S.KEY, "left_semi")
    payload = [name for name in S.column_names(table.schema) if name != S.KEY]
    rest = latest_per_key(others, S.KEY, [*COMMIT_ORDER, S.ORDER], keep=[*payload, "committed_at"])
    withdrawn = F.struct(F.lit(record.committed_at).cast("timestamp"), F.lit(record.commit_id).cast("long"))
    later = F.struct(*COMMIT_ORDER) > withdrawn
    outcome = F.when(F.col(COMMIT).isNull(), "removed").when(later, "unchanged").otherwise("restored")
    return keys.join(rest, S.KEY, "left").select(S.KEY, outcome.alias("outcome"), *payload)


def fold_history(spark: SparkSession, table: KeyedSource, until: dt.datetime) -> int | None:
    """Fold all commits completed up to an instant into one base commit; returns its id.

    The base holds one row per key, the one that the table held at that instant, and takes
    the place of the latest of the folded commits; the others leave the log.  Later
    snapshots and incremental reads stay as they were.  Without old commits nothing happens.
    """
    log = table.all_commits(spark)
    old = log.filter((F.col("source_table") == table.source) & (F.col("state") == S.COMPLETED) & (F.col("committed_at") <= F.lit(until)))
    stored = table.all_changes(spark)
    counted = counted_changes(stored, old, table.source)
    last = counted.agg(F.max(F.struct(*COMMIT_ORDER))).first()[0]
    base = None if last is None else last[COMMIT]
    folded = old if base is None else old.filter(F.col(COMMIT) != base)
    others = folded.count()
    if others or base is not None and _needs_folding(stored.filter(F.col(COMMIT) == base)):
        if base is not None:
            rows = snapshot_of(counted, stored.columns).withColumn(COMMIT, F.lit(base).cast("long"))
            fill_partitions(table.changes, COMMIT, rows)
            if exists(spark, table.current.path):
                gone = broadcast_if_small(folded.select(COMMIT, F.lit(base).cast("long").alias("base")))
                current = table.current.read(spark).join(gone, COMMIT, "left")
                write_buckets(table.current, current.withColumn(COMMIT, F.coalesce("base", COMMIT)))
        if others:
            _record_as(folded, S.FOLDED, table)
    # Rows of folded commits, those of an interrupted run included.
    folded = table.commit_records(spark).filter(F.col("state") == S.FOLDED).select(COMMIT)
    held = table.all_changes(spark).join(broadcast_if_small(folded), COMMIT, "left_semi").select(COMMIT).distinct()
    empty_commits(spark, table, [row[0] for row in held.collect()])
    return base


def _needs_folding(rows: DataFrame) -> bool:
    """Whether the rows of one commit hold a key twice, or rows that never count."""
    keys = F.count_distinct(F.when(F.col(S.ORDER).isNotNull(), F.col(S.KEY)))
    stored, counted = rows.agg(F.count(F.lit(1)), keys).first()
    return stored != counted


# ----------------------------------------------------------------------------
# Keys


def _held(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The keys that ``rows`` hold, with the number of their rows."""
    return rows.join(broadcast_if_small(keys), S.KEY, "left_semi").groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n"))


def _removed(rows: DataFrame, held: DataFrame) -> Removed:
    keys, gone = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    return Removed(keys, gone, rows.count() - gone)


def erase_from_table(spark: SparkSession, table: BucketedTable, keys: DataFrame) -> Removed:
    """Remove the rows of the given distinct keys, rewriting only the buckets that hold any."""
    rows = table.read(spark)
    held = _held(rows, keys)
    removed = _removed(rows, held)
    replace_keys(spark, table, held.select(S.KEY))
    return removed


def erase_from_source(spark: SparkSession, table: KeyedSource, keys: DataFrame) -> Removed:
    """Remove every stored row of the given distinct keys, whatever its commit, and their current rows.

    Only commits and buckets that hold such keys are rewritten.  Counts are of stored change
    rows.  Nothing is left from which a recovery, snapshot or merge could bring a key back.
    """
    rows = table.all_changes(spark)
    removed = _removed(rows, _held(rows, keys))
    side = broadcast_if_small(keys)
    touched = [row[0] for row in rows.join(side, S.KEY, "left_semi").select(COMMIT).distinct().collect()]
    write_partitions(table.changes, COMMIT, rows.filter(F.col(COMMIT).isin(touched)).join(side, S.KEY, "left_anti").select(*rows.columns), touched, in_place=True)
    erase_from_table(spark, table.current, keys)
    return removed


def respell_keys(spark: SparkSession, table: KeyedSource) -> DataFrame:
    """Give rows stored under a misspelt key to the key's normal form, whatever their commit.

    Returns each ``spelling`` that was replaced, its normal form as the key, and the ``rows`` it
    had.  Only commits and buckets that hold such rows are rewritten, the current rows first: a
    run that was interrupted can be repeated, and then reports what was left.
    """
    stored = table.all_changes(spark)
    misspelt = stored.filter(normal_key(S.KEY) != F.col(S.KEY))
    report = new_run_folder(spark, "replaced-spellings")
    spellings = misspelt.groupBy(F.col(S.KEY).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    spellings.select("spelling", normal_key("spelling").alias(S.KEY), "rows").write.parquet(report)
    found = spark.read.parquet(report)

    respelt = stored.withColumn(S.KEY, normal_key(S.KEY))
    users = found.select(S.KEY).distinct()
    theirs = respelt.join(broadcast_if_small(users), S.KEY, "left_semi").select(*stored.columns)
    replace_keys(spark, table.current, users.union(found.select("spelling")).distinct(), source_snapshot(theirs, table.all_commits(spark), table.source))
    touched = [row[0] for row in misspelt.select(COMMIT).distinct().collect()]
    write_partitions(table.changes, COMMIT, respelt.filter(F.col(COMMIT).isin(touched)), touched, in_place=True)
    return found
