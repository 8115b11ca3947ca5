"""Declared schemas of the pipeline's tables.

Readers always apply these schemas instead of inferring them, so an empty folder,
an older file that lacks a column, or a file written by another tool reads the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "userId"
ORDER = "updatedAt"

PREFERENCES = "preferences"
DEMOGRAPHICS = "demographics"
PROFILES = "profiles"

# States of a commit, in the order that it can go through.
INFLIGHT = "inflight"
COMPLETED = "completed"
ROLLEDBACK = "rolledback"
FOLDED = "folded"

USER_KEYS = T.StructType([T.StructField("userId", T.StringType(), True)])

COMMIT_LOG = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("source_table", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("state", T.StringType(), False),
    ]
)

MERGE_LOG = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("merged_at", T.TimestampType(), False),
    ]
)

PREFERENCE_CHANGES = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("updatedAt", T.TimestampType(), True),
        T.StructField("favoriteEsports", T.StringType(), True),
        T.StructField("favoriteArtist", T.StringType(), True),
        T.StructField("favoriteColor", T.StringType(), True),
        T.StructField("favoriteCharacter", T.StringType(), True),
    ]
)

DEMOGRAPHIC_CHANGES = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("updatedAt", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("streetName", T.StringType(), True),
        T.StructField("buildingNumber", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

INFO = T.StructType([T.StructField("name", T.StringType(), True)])
PERSONA = T.StructType([T.StructField("favoriteEsports", T.StringType(), True)])

PROFILE = T.StructType(
    [
        T.StructField("userId", T.StringType(), False),
        T.StructField("updatedAt", T.LongType(), False),
        T.StructField("info", INFO, True),
        T.StructField("persona", PERSONA, True),
    ]
)

CHANGE_SCHEMAS = {PREFERENCES: PREFERENCE_CHANGES, DEMOGRAPHICS: DEMOGRAPHIC_CHANGES}


def column_names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
