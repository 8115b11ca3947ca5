"""Storage jobs: key lists and flat exports as CSV, the profile table's creation,
layout and catalog entry, table inspection, and reads under other schemas.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.plans import snapshots as SN
from keyedflow.plans.audits import listed_keys
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import profile_table, publish_profiles, report, stage_profiles
from keyedflow.session import exists, list_names, new_run_folder
from keyedflow.sources.catalog import drop_tables, read_table, register_table, row_count
from keyedflow.sources.files import read_csv, read_parquet, widen, write_csv
from keyedflow.sources.tables import BUCKET, BucketedTable, ensure_table, overwrite_table

FLAT_PROFILE = T.StructType(
    [
        T.StructField("userId", T.StringType(), True),
        T.StructField("updatedAt", T.LongType(), True),
        T.StructField("info_name", T.StringType(), True),
        T.StructField("persona_favoriteEsports", T.StringType(), True),
    ]
)


# ----------------------------------------------------------------------------
# Key lists


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct keys of a headered one-column CSV key list, exactly as stored.

    NULL and empty values are dropped; nothing is trimmed or case-folded.
    """
    return listed_keys(read_csv(spark, path, S.USER_KEYS))


def export_keys(keys: DataFrame, path: str) -> None:
    """Write a key list as a new headered CSV folder (fails if it exists)."""
    write_csv(keys.select(S.KEY), path)


def export_user_keys_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct listed keys to a new CSV folder and read them back."""
    inputs = Inputs(spark, data_dir)
    path = f"{new_run_folder(spark, 'user-keys-csv')}/user_ids"
    export_keys(listed_keys(inputs.user_keys), path)
    return read_key_list(spark, path)


EXPORT_USER_KEYS_CSV_SQL = "SELECT DISTINCT userId FROM user_keys WHERE userId IS NOT NULL AND userId <> ''"


# ----------------------------------------------------------------------------
# Flat export


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with the nested fields as plain columns; a NULL struct gives NULL."""
    return profiles.select(
        S.KEY,
        S.ORDER,
        F.col("info.name").alias("info_name"),
        F.col("persona.favoriteEsports").alias("persona_favoriteEsports"),
    )


def export_profiles_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile table as a flat headered CSV folder and read it back."""
    inputs = Inputs(spark, data_dir)
    path = f"{new_run_folder(spark, 'profiles-csv')}/profiles"
    write_csv(flatten_profiles(inputs.profiles), path)
    return read_csv(spark, path, FLAT_PROFILE)


EXPORT_PROFILES_FLAT_SQL = """
SELECT userId, updatedAt, info.name AS info_name, persona.favoriteEsports AS persona_favoriteEsports
FROM profiles
"""


# ----------------------------------------------------------------------------
# The profile table: creation, preview, layout, catalog


def ensure_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the profile table if absent -- twice -- on a table that already holds rows.

    Neither run touches existing rows; the table is registered in the catalog.
    """
    inputs = Inputs(spark, data_dir)
    table = stage_profiles(spark, inputs, new_run_folder(spark, "ensure-profiles"))
    ensure_table(spark, table)
    ensure_table(spark, table)
    publish_profiles(spark, table)
    return table.read(spark)


PROFILES_AS_STORED_SQL = "SELECT userId, updatedAt, info, persona FROM profiles"


def preview_profiles(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Up to ``rows`` profile rows, in no set order (a limit, not a sort)."""
    return Inputs(spark, data_dir).profiles.limit(rows)


def bucket_profiles(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Lay out the profile table in hash buckets on userId, partitioned by bucket.

    Later updates rewrite only the buckets holding their keys (see
    ``keyedflow.sources.tables``).  Returns the stored rows with their bucket.
    """
    inputs = Inputs(spark, data_dir)
    table = profile_table(new_run_folder(spark, "bucketed-profiles"), buckets)
    ensure_table(spark, table)
    overwrite_table(table, inputs.profiles)
    stored = spark.read.schema(table.stored_schema).parquet(table.path)
    return stored.withColumnRenamed(BUCKET, "bucket")


def register_and_read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the written profile table in ``default`` and read it back by name.

    The name ``profiles`` follows the latest run.  The result is read by a name of the run's
    own: Spark looks a table's files up when a result is read, so a shared name would show
    the rows of the latest run in all results.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "registered-profiles")
    table = stage_profiles(spark, inputs, folder)
    name = f"{S.PROFILES}_{folder.rpartition('-')[2]}"
    publish_profiles(spark, table)
    publish_profiles(spark, replace(table, name=name))
    return read_table(spark, name).select(*S.column_names(S.PROFILE))


# ----------------------------------------------------------------------------
# Inspecting and dropping pipeline tables


def inspect_table(spark: SparkSession, data_dir: str, table_name: str = S.PREFERENCES) -> DataFrame:
    """Print up to 20 rows of one keyed table and return its row count.

    ``profiles`` counts the profile rows; ``preferences`` and ``demographics``
    count the keys of that source's snapshot.
    """
    inputs = Inputs(spark, data_dir)
    if table_name == S.PROFILES:
        df = inputs.profiles
    elif table_name in (S.PREFERENCES, S.DEMOGRAPHICS):
        df = inputs.snapshot(table_name)
    else:
        raise ValueError(f"unknown table {table_name!r}")
    df = df.persist()
    n = report(df)
    df.unpersist()
    return spark.createDataFrame([(table_name, n)], "table_name string, row_count bigint")


INSPECT_TABLE_SQL = f"SELECT 'preferences' AS table_name, count(*) AS row_count FROM ({SN.PREFERENCE_SNAPSHOT_SQL})"


def inspect_registered(spark: SparkSession, name: str, database: str = "default") -> DataFrame:
    """Preview a registered table read by name through SQL, and return its row count.

    Prints up to 20 rows in any order; the count is a separate aggregate, so the
    preview never forces the whole table through the driver.
    """
    table = read_table(spark, name, database)
    table.show(20, truncate=False)
    return row_count(table).select(F.lit(name).alias("table_name"), F.col("row_count"))


# ----------------------------------------------------------------------------
# Completeness of the nested parts


def completeness(profiles: DataFrame) -> DataFrame:
    """Per nested part, how many profiles lack it, hold it empty, or hold a value.

    A NULL struct (the part never set) is told apart from a struct holding NULL
    (set from a source row whose value was NULL).
    """
    def state(struct_col: str, field: str) -> F.Column:
        c = F.col(struct_col)
        return (
            F.when(c.isNull(), F.lit("missing"))
            .when(c.getField(field).isNull(), F.lit("empty"))
            .otherwise(F.lit("filled"))
        )

    parts = profiles.select(
        F.explode(
            F.array(
                F.struct(F.lit("info").alias("part"), state("info", "name").alias("state")),
                F.struct(F.lit("persona").alias("part"), state("persona", "favoriteEsports").alias("state")),
            )
        ).alias("p")
    )
    counts = parts.groupBy("p.part").pivot("p.state", ["missing", "empty", "filled"]).agg(F.count(F.lit(1)))
    return counts.select(
        "part", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("missing", "empty", "filled")]
    )


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the profile table's nested parts are: missing, empty or filled."""
    return completeness(Inputs(spark, data_dir).profiles)


PROFILE_COMPLETENESS_SQL = """
SELECT part,
       count(*) FILTER (WHERE state = 'missing') AS missing,
       count(*) FILTER (WHERE state = 'empty') AS empty,
       count(*) FILTER (WHERE state = 'filled') AS filled
FROM (
  SELECT 'info' AS part, CASE WHEN info IS NULL THEN 'missing' WHEN info.name IS NULL THEN 'empty' ELSE 'filled' END AS state FROM profiles
  UNION ALL
  SELECT 'persona', CASE WHEN persona IS NULL THEN 'missing' WHEN persona.favoriteEsports IS NULL THEN 'empty' ELSE 'filled' END FROM profiles
) GROUP BY part
"""


def drop_pipeline(spark: SparkSession, names: tuple[str, ...] = (S.PREFERENCES, S.DEMOGRAPHICS, S.PROFILES)) -> list[str]:
    """Drop the pipeline's catalog entries; files and checkpoints stay."""
    return drop_tables(spark, names)


def drop_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three pipeline tables, drop them twice, and report what remains.

    One row per table: whether it was registered before the drop and after it,
    and whether its files are still in place.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "drop-tables")
    profiles = stage_profiles(spark, inputs, folder)
    publish_profiles(spark, profiles)
    paths = {S.PROFILES: profiles.path}
    for source in (S.PREFERENCES, S.DEMOGRAPHICS):
        current = BucketedTable(f"{folder}/{source}/current", S.CHANGE_SCHEMAS[source], S.KEY, 10, source)
        ensure_table(spark, current)
        overwrite_table(current, inputs.snapshot(source))
        register_table(spark, source, current.path, current.stored_schema, [BUCKET])
        paths[source] = current.path
    before = {n: spark.catalog.tableExists(f"default.{n}") for n in paths}
    drop_pipeline(spark)
    drop_pipeline(spark)
    rows = [
        (n, before[n], spark.catalog.tableExists(f"default.{n}"), exists(spark, p) and bool(list_names(spark, p)))
        for n, p in paths.items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, registered_before boolean, registered_after boolean, files_kept boolean"
    )


# ----------------------------------------------------------------------------
# Reads under other schemas


def read_with_wider_schema(spark: SparkSession, data_dir: str, column: str = "favoriteFood") -> DataFrame:
    """Preference change files read under a schema with one more column (NULL throughout)."""
    inputs = Inputs(spark, data_dir)
    return read_parquet(spark, inputs.path("preference_changes"), widen(S.PREFERENCE_CHANGES, **{column: T.StringType()}))


READ_WITH_WIDER_SCHEMA_SQL = """
SELECT commit_id, userId, updatedAt, favoriteEsports, favoriteArtist, favoriteColor, favoriteCharacter,
       CAST(NULL AS VARCHAR) AS favoriteFood
FROM preference_changes
"""


def read_nanos_as_long(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files with nanosecond timestamps, those columns read as 64-bit integers."""
    return read_parquet(spark, path, nanos_as_long=True)


# ----------------------------------------------------------------------------
# Freshness


def profile_update_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``updatedAt``: how many profiles were last updated that day,
    and how many of those hold a name and a favourite game.

    Shows how stale the table is and which merges last touched it.
    """
    profiles = Inputs(spark, data_dir).profiles
    day = F.date_from_unix_date(F.floor(F.col(S.ORDER) / F.lit(86400)).cast("int"))
    return profiles.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.col("info.name")).alias("with_name"),
        F.count(F.col("persona.favoriteEsports")).alias("with_game"),
    )


PROFILE_UPDATE_DAYS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(updatedAt / 86400) AS INTEGER) AS day, count(*) AS profiles,
       count(info.name) AS with_name, count(persona.favoriteEsports) AS with_game
FROM profiles GROUP BY 1
"""
