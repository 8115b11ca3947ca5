"""Headered CSV and Parquet files, read and written with declared schemas.

CSV is written so that text reads back exactly: leading and trailing white space
is kept (Spark trims it on write by default), quotes are doubled as in RFC 4180,
values may span lines, and NULL is an empty field while an empty string is a
quoted ``""``.  One limit: in a one-column file a NULL is a blank line, which
readers skip, so such rows do not come back.

Reading with ``multiLine`` lets a file be read by one task only; Spark writes one
file per task, so a folder written by Spark still reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"

# A null marker no text contains, so that an empty field reads as NULL and a
# quoted "" reads as the empty string.
_READ_NULL = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headered CSV folder; by default fail, writing nothing, if it exists."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema (no type inference)."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS).option("nullValue", _READ_NULL)
    return reader.option("mode", "FAILFAST").csv(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    nanos_as_long: bool = False,
    merge_schema: bool = False,
) -> DataFrame:
    """Read Parquet, optionally under a declared (possibly wider) schema.

    ``schema`` may list columns the files lack; those read as NULL, which is how
    files written before a column was added are read.  ``merge_schema`` instead
    unions the schemas found in the files.  ``nanos_as_long`` makes nanosecond
    timestamps, which Spark cannot represent, read as 64-bit integers; Spark has only a
    session setting for that, so the read gets a session of its own.
    """
    if nanos_as_long:
        spark = spark.newSession()
        spark.conf.set(NANOS_AS_LONG, "true")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def widen(schema: T.StructType, **extra: T.DataType) -> T.StructType:
    """``schema`` with extra nullable columns appended."""
    return T.StructType([*schema.fields, *[T.StructField(n, t, True) for n, t in extra.items()]])
