"""Column helpers shared by the jobs: nesting, time units, key forms, buckets.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical key text: lower-case hex UUID in groups 8-4-4-4-12.
CANONICAL_KEY_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Surrounding white space ignored when comparing key spellings: space, tab, line breaks.
KEY_WHITESPACE = " \t\n\r"


def nest(**fields: Column | str) -> Column:
    """A struct built from columns, fields named and ordered as given.

    ``nest(favoriteEsports="favoriteEsports")`` gives ``struct<favoriteEsports>``;
    a NULL value gives a struct holding NULL, never a NULL struct.
    """
    return F.struct(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in fields.items()])


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, fraction dropped (floored).

    Takes a zoned timestamp; the result does not depend on the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def utc_instant(time: Column | str) -> Column:
    """The instant that a time without a zone names in UTC, whatever the session time zone."""
    c = F.col(time) if isinstance(time, str) else time
    parts = [F.extract(F.lit(part), c) for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp(*parts, F.lit("UTC"))


def to_epoch(df: DataFrame, column: str, unit: str = "seconds") -> DataFrame:
    """Replace a timestamp column with epoch seconds, milliseconds or microseconds.

    Times without a zone are taken as UTC.
    """
    fn = {"seconds": F.unix_seconds, "millis": F.unix_millis, "micros": F.unix_micros}[unit]
    zoneless = isinstance(df.schema[column].dataType, T.TimestampNTZType)
    return df.withColumn(column, fn(utc_instant(column) if zoneless else F.col(column)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def stamp(df: DataFrame, column: str = "updatedAt", at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one instant: ``at`` when given, else the query's start time."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, value)


def is_canonical_key(key: Column | str) -> Column:
    """True when the key is 36 characters of lower-case hex in UUID groups."""
    c = F.col(key) if isinstance(key, str) else key
    return c.rlike(CANONICAL_KEY_PATTERN)


def normal_key(key: Column | str) -> Column:
    """The key with surrounding white space removed at both ends, then lower-cased."""
    c = F.col(key) if isinstance(key, str) else key
    return F.lower(F.btrim(c, F.lit(KEY_WHITESPACE)))


def key_bucket(key: Column | str, buckets: int) -> Column:
    """Bucket of a key: Murmur3 hash of the key text modulo the bucket count.

    A fixed function of the key's string value, the same hash Spark uses for its own
    bucketing, so equal keys land in equal buckets in every run and every table.
    The key is cast to string first: hashing 7, 7L and '7' gives three buckets.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(c.cast("string")), F.lit(buckets)).cast("int")
