"""Hash-bucketed Parquet tables with one row per key.

A table's current rows live under ``<path>/key_bucket=<b>/``, where the bucket is
``pmod(hash(key), buckets)``.  Writes use dynamic partition overwrite, so an update
rewrites only the buckets that hold its keys and leaves every other bucket's files
alone -- copy-on-write at bucket granularity.  Writes are rebalanced on the bucket
column: adaptive execution splits a large bucket across several tasks and packs
small ones together, so files stay evenly sized whatever the bucket sizes.

Limits: a write is not atomic across buckets, and a table supports one writer at a
time.  The change rows behind a source's current table are kept, so that one can be
rebuilt after a half-finished write (see ``recover``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.columns import key_bucket
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.merge import Rule, conform, merge
from keyedflow.session import exists

BUCKET = "key_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """Where a keyed table lives and how it is laid out."""

    path: str
    schema: T.StructType
    key: str = "userId"
    buckets: int = 10
    name: str | None = None

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """Current rows in the declared schema; only the given buckets when listed.

        The bucket filter is on the partition column, so unlisted buckets are not
        even listed or opened.
        """
        df = spark.read.schema(self.stored_schema).parquet(self.path)
        if buckets is not None:
            df = df.filter(F.col(BUCKET).isin(list(buckets)))
        return df.select(*[f.name for f in self.schema.fields])

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, key_bucket(self.key, self.buckets))


def ensure_table(spark: SparkSession, table: BucketedTable) -> None:
    """Create the table with its schema if absent, by appending zero rows.

    An existing folder is left alone (one metadata call); appending nothing would
    not touch existing rows either, so this is safe to run before every write.
    """
    if exists(spark, table.path):
        return
    spark.createDataFrame([], table.stored_schema).write.mode("append").partitionBy(BUCKET).parquet(
        table.path
    )


def write_buckets(table: BucketedTable, rows: DataFrame) -> None:
    """Overwrite exactly the buckets that ``rows`` holds keys for.

    ``rows`` must hold every row those buckets should keep: writing only the changed
    rows of a bucket would lose the rest.
    """
    out = table.with_bucket(conform(rows, table.schema))
    (
        out.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table.path)
    )


def fill_partitions(path: str, column: str, rows: DataFrame, in_place: bool = False) -> None:
    """Give the partitions of a folder that ``rows`` lie in exactly these rows; others keep their files.

    ``rows`` may be read from the partitions themselves; when all of them are, and still
    lie in the partition that they came from, ``in_place`` writes them without a shuffle.
    """
    dealt = rows if in_place else rows.hint("rebalance", column)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def empty_partitions(spark: SparkSession, path: str, column: str, values: Iterable[int]) -> None:
    """Remove all rows of the listed partitions of a folder, in one write however many they are.

    A dynamic overwrite leaves a partition alone for which there are no rows, so each gets
    a file with one mark instead, under a name with a leading underscore: readers pass over it.
    """
    marks = [(value, "emptied") for value in sorted(set(values))]
    if marks:
        out = spark.createDataFrame(marks, f"{column} long, mark string").write.mode("overwrite")
        out = out.option("partitionOverwriteMode", "dynamic").option("mapreduce.output.basename", "_emptied")
        out.partitionBy(column).text(path)


def write_partitions(path: str, column: str, rows: DataFrame, values: Iterable[int], in_place: bool = False) -> None:
    """Give the listed partitions of a folder exactly ``rows``; all others keep their files.

    See ``fill_partitions`` for ``rows`` and ``in_place``; partitions without rows are emptied.
    """
    filled = {row[0] for row in rows.select(column).distinct().collect()}
    if filled:
        fill_partitions(path, column, rows, in_place)
    empty_partitions(rows.sparkSession, path, column, set(values) - filled)


def replace_keys(spark: SparkSession, table: BucketedTable, keys: DataFrame, rows: DataFrame | None = None) -> list[int]:
    """Remove all rows of the given keys and put ``rows``, which hold some of them, in their place.

    Only buckets that hold such keys are read and rewritten; returns their ids.  ``keys``
    must not repeat or be NULL, and both must not be read from the table itself.
    """
    touched = touched_buckets(table, keys)
    if not touched:
        return []
    left = table.read(spark, touched).join(broadcast_if_small(keys.select(table.key)), table.key, "left_anti")
    if rows is not None:
        left = left.unionByName(conform(rows, table.schema))
    write_partitions(table.path, BUCKET, table.with_bucket(conform(left, table.schema)), touched, in_place=rows is None)
    return touched


def overwrite_table(table: BucketedTable, rows: DataFrame) -> None:
    """Replace the whole table (every bucket) with ``rows``."""
    out = table.with_bucket(conform(rows, table.schema))
    out.hint("rebalance", BUCKET).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(BUCKET).parquet(table.path)


class NullKeyError(ValueError):
    """Raised before writing when incoming rows have a NULL key."""


class RepeatedKeyError(ValueError):
    """Raised before writing when incoming rows hold a key more than once."""


def bucket_counts(table: BucketedTable, source: DataFrame) -> dict[int, int]:
    """Rows of the source per bucket it touches: at most ``table.buckets`` entries.

    The same pass checks the keys: a NULL key raises ``NullKeyError`` and a repeated one
    ``RepeatedKeyError`` before anything is written (Parquet reads every column back as nullable, so the
    declared non-null key cannot be left to the schema).
    """
    keyed = table.with_bucket(source.select(table.key))
    rows = (
        keyed.groupBy(BUCKET, table.key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(BUCKET)
        .agg(F.sum("rows").alias("n"), F.max("rows").alias("most"), F.max(F.col(table.key).isNull()).alias("null_key"))
        .collect()
    )
    if any(r.null_key for r in rows):
        raise NullKeyError(f"incoming rows with a NULL {table.key}; nothing was written")
    if any(r.most > 1 for r in rows):
        raise RepeatedKeyError(f"incoming rows repeat a {table.key}; nothing was written")
    return {r[BUCKET]: r.n for r in rows}


def touched_buckets(table: BucketedTable, source: DataFrame) -> list[int]:
    """Bucket ids holding the source's keys (see ``bucket_counts``)."""
    return sorted(bucket_counts(table, source))


def buckets_in(table: BucketedTable, rows: DataFrame) -> list[int]:
    """Bucket ids holding the keys of ``rows``, which may repeat (unlike in ``bucket_counts``)."""
    return sorted(row[0] for row in table.with_bucket(rows.select(table.key)).select(BUCKET).distinct().collect())


def upsert_into(spark: SparkSession, table: BucketedTable, incoming: DataFrame, broadcast_max_rows: int = 200_000) -> list[int]:
    """Insert new keys and replace whole rows of known keys, bucket by bucket.

    ``incoming`` holds one row per key.  Only buckets holding incoming keys are
    read and rewritten; the incoming keys are broadcast when there are at most
    ``broadcast_max_rows`` of them.  Returns the rewritten bucket ids.
    """
    incoming = conform(incoming, table.schema).persist()
    try:
        counts = bucket_counts(table, incoming)
        if not counts:
            return []
        touched = sorted(counts)
        current = table.read(spark, touched)
        keys = incoming.select(table.key)
        if 0 < broadcast_max_rows and sum(counts.values()) <= broadcast_max_rows:
            keys = F.broadcast(keys)
        kept = current.join(keys, table.key, "left_anti")
        write_buckets(table, kept.unionByName(incoming))
        return touched
    finally:
        incoming.unpersist()


def merge_into(
    spark: SparkSession,
    table: BucketedTable,
    source: DataFrame,
    update: dict[str, Rule],
    insert: dict[str, Rule] | None,
    matched_condition: Rule | None = None,
    broadcast_max_rows: int = 200_000,
    touched: list[int] | None = None,
    source_rows: int | None = None,
    target_rows: int | None = None,
) -> list[int]:
    """Merge a one-row-per-key source into the table, rewriting only touched buckets.

    Without ``touched`` the source is persisted, so that finding the touched buckets
    and the merge itself compute it once.  A caller that knows the touched buckets
    and the source's row count passes them, and the merge is a single job.

    The source is broadcast (the table is scanned twice but never shuffled) when it
    holds at most ``broadcast_max_rows`` rows and, if ``target_rows`` is known, at
    most a tenth of the table; otherwise both sides are shuffled on the key.
    Returns the rewritten bucket ids.
    """
    persisted = touched is None
    if persisted:
        source = source.persist()
    try:
        if touched is None:
            counts = bucket_counts(table, source)
            touched = sorted(counts)
            if source_rows is None:
                source_rows = sum(counts.values())
        if not touched:
            return []
        small = None
        if source_rows is not None:
            small = 0 < broadcast_max_rows and source_rows <= broadcast_max_rows
            if target_rows is not None:
                small = small and source_rows * 10 <= target_rows
        target = table.read(spark, touched if len(touched) < table.buckets else None)
        merged = merge(
            target,
            source,
            table.key,
            update,
            insert,
            matched_condition=matched_condition,
            broadcast_max_rows=broadcast_max_rows,
            small_source=small,
        )
        write_buckets(table, merged)
        return touched
    finally:
        if persisted:
            source.unpersist()
