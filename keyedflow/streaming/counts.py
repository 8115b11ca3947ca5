"""Counts of users per value of an attribute, kept up to date from a source's change stream.

Under its root folder a count keeps each user's current value, and for every micro-batch the
users that it moved and the counts after it.  A batch only looks at the users in its commits::

    current/key_bucket=<b>/   per user the value that counts, and the commit that it came from
    moves/batch_id=<n>/       users whose row the batch replaced, with their value before
    counts/batch_id=<n>/      users per value after the batch

The moves are written first and never again, so a batch that is replayed repeats the same
steps with the same result.  The checkpoint lies under the same root, as batches are numbered by it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key
from keyedflow.session import exists, list_names
from keyedflow.sources.changes import COMMIT_ORDER
from keyedflow.sources.tables import BucketedTable, ensure_table, touched_buckets, upsert_into
from keyedflow.streaming.incremental import batch_changes, checkpoint_path, drain

_BEFORE = "before"


@dataclass(frozen=True)
class KeptCounts:
    """Where the counts of one attribute of a source are kept."""

    root: str
    source: str
    value: str
    buckets: int = 10

    @property
    def current(self) -> BucketedTable:
        names = (S.KEY, "commit_id", S.ORDER, self.value)
        fields = [field for field in S.CHANGE_SCHEMAS[self.source].fields if field.name in names]
        schema = T.StructType([*fields, T.StructField("committed_at", T.TimestampType())])
        return BucketedTable(f"{self.root}/current", schema, S.KEY, self.buckets)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([S.CHANGE_SCHEMAS[self.source][self.value], T.StructField("users", T.LongType())])

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The counts after a batch; before the first there are none."""
        if batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/counts/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The counts after the last finished batch: one row per value that any user has."""
        batches = sorted((int(name.partition("=")[2]) for name in list_names(spark, f"{self.root}/counts") if "=" in name), reverse=True)
        done = (batch for batch in batches if _finished(spark, f"{self.root}/counts/batch_id={batch}"))
        return self.after(spark, next(done, -1))


def _finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def _write_moves(kept: KeptCounts, commits: DataFrame, change_paths: Sequence[str], folder: str) -> None:
    """Store the users whose current row comes from these commits now, with the value that they had before."""
    spark, table = commits.sparkSession, kept.current
    rows = batch_changes(spark, commits, kept.source, change_paths)
    counted = rows.filter(F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull())
    columns = S.column_names(table.schema)
    # Of tied rows the greatest value counts.
    latest = latest_per_key(counted, S.KEY, [*COMMIT_ORDER, S.ORDER], keep=[name for name in columns if name != S.KEY]).persist()
    place = F.struct(*COMMIT_ORDER, S.ORDER, kept.value)
    # The stored rows are reduced to the batch's users before anything is shuffled.
    stored = table.read(spark, touched_buckets(table, latest)).join(broadcast_if_small(latest.select(S.KEY)), S.KEY, "left_semi")
    known = stored.select(S.KEY, place.alias(_BEFORE))
    moved = latest.join(known, S.KEY, "left").filter(F.col(_BEFORE).isNull() | (place > F.col(_BEFORE)))
    moved.select(*columns, F.col(_BEFORE)[kept.value].alias(_BEFORE)).write.mode("overwrite").parquet(folder)
    latest.unpersist()


def count_batch(kept: KeptCounts, commits: DataFrame, batch_id: int, change_paths: Sequence[str]) -> None:
    """Bring the counts up to date with one micro-batch of commit records.

    A user who has a new value leaves one count and joins another; a value without users goes,
    and users whose value is NULL count nowhere.
    """
    spark, table = commits.sparkSession, kept.current
    ensure_table(spark, table)
    folder = f"{kept.root}/moves/batch_id={batch_id}"
    if not _finished(spark, folder):
        _write_moves(kept, commits, change_paths, folder)
    moved = spark.read.parquet(folder)
    upsert_into(spark, table, moved.drop(_BEFORE))

    side = lambda name, users: moved.select(F.col(name).alias(kept.value), F.lit(users).cast("long").alias("users"))
    steps = side(_BEFORE, -1).union(side(kept.value, 1)).filter(F.col(kept.value).isNotNull())
    totals = kept.after(spark, batch_id - 1).union(steps).groupBy(kept.value).agg(F.sum("users").alias("users"))
    totals.filter("users > 0").write.mode("overwrite").parquet(f"{kept.root}/counts/batch_id={batch_id}")


def update_counts(spark: SparkSession, kept: KeptCounts, timeline: str, change_paths: Sequence[str], max_files_per_trigger: int | None = None) -> list[int]:
    """Count all commits published since the last run, then stop; returns the batch ids run."""
    batch_ids: list[int] = []

    def on_batch(commits: DataFrame, batch_id: int) -> None:
        count_batch(kept, commits, batch_id, change_paths)
        batch_ids.append(batch_id)

    drain(spark, timeline, checkpoint_path(kept.root, kept.source, kept.value), on_batch, max_files_per_trigger)
    return batch_ids
