"""Checkpointed incremental merges: consume new commits of a source, merge, stop.

A source table's **timeline** is an append-only Parquet folder of commit records
(``commit_id, source_table, started_at, committed_at, state``).  A writer appends
its change rows first and its commit record last, so a record in the timeline
means the rows are all there.  The stream reads the timeline, not the change rows:

* each micro-batch holds the commit records published since the last one; only
  ``completed`` commits of the source are applied, so rows of rolled-back or
  in-flight writes are never delivered;
* the batch's change rows are read with the declared schema and a filter on the
  batch's commit ids, which prunes commit partitions (or Parquet row groups)
  instead of scanning the whole change history;
* within a batch, a key's row comes from its latest commit, then its greatest
  ``updatedAt`` -- the same rule as the snapshot, so any split into batches gives
  the same table as one snapshot merge;
* the checkpoint (one per source/target pair) remembers which timeline files were
  consumed: a rerun with nothing new runs no batch, a restart merges only new
  commits, and a replayed batch re-applies the same values;
* across batches, commits apply in the order their records were published (the
  file source follows modification time), so a source has one writer at a time
  and each writer publishes its record when its commit completes.

``trigger(availableNow=True)`` processes what is there and stops, like a batch job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.operators.broadcast import DEFAULT_MAX_ROWS
from keyedflow.operators.merge import Rule
from keyedflow.sources.changes import read_changes, snapshot_of
from keyedflow.sources.tables import BucketedTable, buckets_in, merge_into

BatchHandler = Callable[[DataFrame, int], None]

# The ids of a batch's commits bound the scan of the change rows as so many ranges at most.
MOST_RANGES = 32

# Merging streams read files in splits of this size.
SPLIT_BYTES = 16 * 1024 * 1024


def checkpoint_path(root: str, source: str, target: str) -> str:
    """One checkpoint per source/target pair, so each target advances on its own."""
    return f"{root.rstrip('/')}/checkpoints/merge_{source}_into_{target}"


def publish_commits(commits: DataFrame, timeline: str) -> None:
    """Append commit records to a timeline as one new file."""
    commits.select(*S.column_names(S.COMMIT_LOG)).coalesce(1).write.mode("append").parquet(timeline)


def publish_log(log: DataFrame, timeline: str, commits_per_file: int, most_files: int) -> int:
    """Append a whole commit log to a timeline as several files, in the order of the commits.

    A stream that takes a file at a time then catches up in several batches.  Every batch may
    rewrite the whole target, so a longer log gets larger files instead of more than
    ``most_files``.  Files are written one after the other, as a stream orders them by their
    time.  Records of commits that never completed come first; returns the number of files.
    """
    place = F.row_number().over(Window.orderBy(F.col("committed_at").asc_nulls_first(), "commit_id"))
    numbered = log.withColumn("place", place - 1).persist()
    try:
        commits = numbered.count()
        size = max(commits_per_file, -(-commits // most_files))
        files = -(-commits // size)
        for file in range(files):
            publish_commits(numbered.filter(F.floor(F.col("place") / size) == file), timeline)
        return files
    finally:
        numbered.unpersist()


def stream_commits(spark: SparkSession, timeline: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The timeline as a stream of commit records, read with the declared schema.

    Without a limit a micro-batch takes every record published since the last one;
    ``max_files_per_trigger`` caps how many published files one batch takes.
    """
    reader = spark.readStream.schema(S.COMMIT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(timeline)


def id_ranges(commits: DataFrame) -> tuple[int, list[tuple[int, int]]]:
    """The number of commits, and at most ``MOST_RANGES`` ranges that hold all their ids.

    Ids need not follow the order of the commits, for instance when several writers
    number theirs apart.  One range over all of them would then span most of the history.
    """
    ends = F.min("commit_id"), F.max("commit_id")
    least, most, count = commits.agg(*ends, F.count("commit_id")).first()
    if count < 2 or most - least < count:
        return count, [(least, most)]
    part = F.width_bucket("commit_id", F.lit(least), F.lit(most), F.lit(MOST_RANGES - 1))
    ranges: list[tuple[int, int]] = []
    for _, low, high in sorted(commits.groupBy(part).agg(*ends).collect(), key=lambda row: row[1]):
        if ranges and low == ranges[-1][1] + 1:
            low = ranges.pop()[0]
        ranges.append((low, high))
    return count, ranges


def batch_changes(
    spark: SparkSession, commits: DataFrame, source: str, change_paths: Sequence[str]
) -> DataFrame:
    """Stored change rows of a batch's completed commits, with the commit times.

    The batch's commit records are joined to the rows; only their number and a few
    ranges of ids reach the driver, and the ranges bound the scan.
    """
    done = commits.filter(
        (F.col("state") == S.COMPLETED) & (F.col("source_table") == source)
    ).select("commit_id", "started_at", "committed_at")
    count, ranges = id_ranges(done)
    in_range = reduce(or_, [F.col("commit_id").between(least, most) for least, most in ranges])
    rows = None
    for path in change_paths:
        part = read_changes(spark, source, path).filter(in_range)
        rows = part if rows is None else rows.unionByName(part)
    side = F.broadcast(done) if count <= DEFAULT_MAX_ROWS else done
    return rows.join(side, "commit_id", "inner")


def drain(
    spark: SparkSession,
    timeline: str,
    checkpoint: str,
    on_batch: BatchHandler,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run ``on_batch`` over every unconsumed commit record, then stop."""
    query = (
        stream_commits(spark, timeline, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_batch(
    commits: DataFrame,
    source: str,
    change_paths: Sequence[str],
    target: BucketedTable,
    update: dict[str, Rule],
    insert: dict[str, Rule] | None,
    columns: Sequence[str] | None = None,
) -> list[int]:
    """Merge the change rows of one micro-batch of commit records into ``target``.

    Within the batch a key's row comes from its latest commit, then its greatest
    time.  ``columns`` names the source columns that the rules read, key included;
    without it all are read.  Returns the rewritten buckets.

    The batch is never broadcast: a catch-up runs many merges, and each would send
    its rows and keys through the driver again.  Nor is it stored: it is reduced, merged
    and written in one job, once the buckets that it touches are known.
    """
    session = commits.sparkSession
    rows = batch_changes(session, commits, source, change_paths)
    counted = rows.filter(F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull())
    latest = snapshot_of(counted, columns or S.column_names(S.CHANGE_SCHEMAS[source]))
    touched = buckets_in(target, counted)
    return merge_into(session, target, latest, update, insert, broadcast_max_rows=0, touched=touched)


def spread_scan(commits: DataFrame) -> None:
    """Read files in small splits in the session of a stream, which no other query uses.

    A batch's commits lie together in a few files.  In large splits a few tasks would get all
    its rows to sort, and the others none.
    """
    commits.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)


def start_merge_stream(
    spark: SparkSession,
    source: str,
    timeline: str,
    change_paths: Sequence[str],
    target: BucketedTable,
    update: dict[str, Rule],
    insert: dict[str, Rule] | None,
    checkpoint_root: str,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keep merging new commits as they are published, checking every ``every``.

    Returns the running query; stop it with ``query.stop()``.  It shares the
    checkpoint of ``merge_incremental`` for the same source and target, so the two
    can take turns.
    """

    def on_batch(commits: DataFrame, batch_id: int) -> None:
        spread_scan(commits)
        merge_batch(commits, source, change_paths, target, update, insert)

    return (
        stream_commits(spark, timeline)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path(checkpoint_root, source, target.name or "target"))
        .trigger(processingTime=every)
        .start()
    )


def merge_incremental(
    spark: SparkSession,
    source: str,
    timeline: str,
    change_paths: Sequence[str],
    target: BucketedTable,
    update: dict[str, Rule],
    insert: dict[str, Rule] | None,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    columns: Sequence[str] | None = None,
) -> list[int]:
    """Merge the source's unconsumed commits into ``target``; returns the batch ids run.

    ``columns`` names the source columns that the rules read, see ``merge_batch``.
    """
    batch_ids: list[int] = []

    def on_batch(commits: DataFrame, batch_id: int) -> None:
        print(f"Batch id: {batch_id}")
        spread_scan(commits)
        merge_batch(commits, source, change_paths, target, update, insert, columns)
        batch_ids.append(batch_id)

    drain(
        spark,
        timeline,
        checkpoint_path(checkpoint_root, source, target.name or "target"),
        on_batch,
        max_files_per_trigger,
    )
    return batch_ids


def deliver_changes(
    spark: SparkSession,
    source: str,
    timeline: str,
    change_paths: Sequence[str],
    output: str,
    checkpoint: str,
) -> list[int]:
    """Copy the stored rows of each newly completed commit to ``output``, once.

    Rows are delivered as stored (repeats, NULL keys and NULL times included).
    Each batch overwrites its own ``batch_id=`` folder, so a replayed batch does
    not deliver twice.
    """
    batch_ids: list[int] = []
    columns = S.column_names(S.CHANGE_SCHEMAS[source])

    def on_batch(commits: DataFrame, batch_id: int) -> None:
        rows = batch_changes(commits.sparkSession, commits, source, change_paths).select(*columns)
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        batch_ids.append(batch_id)

    drain(spark, timeline, checkpoint, on_batch)
    return batch_ids
