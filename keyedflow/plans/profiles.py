"""The nested profile table and the jobs that merge sources into it.

Profiles have one row per ``userId`` with ``updatedAt`` in epoch seconds and two
nested parts, each owned by one source: ``persona`` (from preferences) and
``info`` (from demographics).  A merge updates the part its source owns for
matched users, inserts unseen users with the other part NULL, and leaves every
other user as it is.

Each job here is a function of ``(spark, data_folder)``: it reads the raw inputs
of one data folder, keeps any table it writes in a fresh folder under the
session's shared folder, and returns the resulting rows as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import epoch_seconds, nest
from keyedflow.operators.merge import conform, merge
from keyedflow.plans import snapshots as SN
from keyedflow.plans.inputs import Inputs
from keyedflow.session import new_run_folder
from keyedflow.sources.catalog import register_table
from keyedflow.sources.tables import BUCKET, BucketedTable, ensure_table, merge_into, overwrite_table

# Merge rules of each source, written as the assignments of a MERGE statement.
PERSONA_UPDATE = {"persona": "struct(source.favoriteEsports)", "updatedAt": "source.updatedAt"}
PERSONA_INSERT = {
    "userId": "source.userId",
    "info": "NULL",
    "persona": "struct(source.favoriteEsports)",
    "updatedAt": "source.updatedAt",
}
NAME_UPDATE = {"info": "struct(source.name)", "updatedAt": "source.updatedAt"}
NAME_INSERT = {
    "userId": "source.userId",
    "info": "struct(source.name)",
    "persona": "NULL",
    "updatedAt": "source.updatedAt",
}
# Apply a matched row only when it is not older than the stored one.
NOT_OLDER = "unix_seconds(source.updatedAt) >= target.updatedAt"

BUCKETS = 10


def profile_table(folder: str, buckets: int = BUCKETS) -> BucketedTable:
    """The profile table kept under ``folder``, bucketed on ``userId``."""
    return BucketedTable(f"{folder}/profiles", S.PROFILE, S.KEY, buckets, S.PROFILES)


def merge_whole_source(spark: SparkSession, table: BucketedTable, source: DataFrame, update, insert, **kw) -> None:
    """Merge a whole-table source in place: it touches every bucket, so no bucket
    discovery, and it is large, so both sides are shuffled on the key (no size probe)."""
    merge_into(
        spark, table, source, update, insert,
        touched=list(range(table.buckets)), broadcast_max_rows=0, **kw,
    )


def merge_as_new_version(
    table: BucketedTable, current: DataFrame, source: DataFrame, update, insert, **kw
) -> None:
    """Write ``merge(current, source)`` as the whole of ``table`` (copy-on-write).

    For a whole-table source every bucket is rewritten anyway, so the current rows
    are read where they are and the merged table is written once.  ``current`` must
    not be read from ``table.path``.
    """
    overwrite_table(table, merge(current, source, S.KEY, update, insert, **kw))


def publish_profiles(spark: SparkSession, table: BucketedTable) -> str:
    """Register the profile table in ``default`` with its location and bucket layout."""
    return register_table(
        spark,
        table.name or S.PROFILES,
        table.path,
        table.stored_schema,
        partition_by=[BUCKET],
        properties={"keyedflow.key": table.key, "keyedflow.buckets": str(table.buckets)},
    )


def stage_profiles(spark: SparkSession, inputs: Inputs, folder: str) -> BucketedTable:
    """The profile table of a run, holding the data folder's starting profiles."""
    table = profile_table(folder)
    overwrite_table(table, inputs.profiles)
    return table


def report(df: DataFrame, rows: int = 20) -> int:
    """Print up to ``rows`` rows in no set order and return the row count."""
    df.show(rows, truncate=False)
    n = df.count()
    print(f"Total count: {n}")
    return n


def merge_persona(target: DataFrame, snapshot: DataFrame, **kw) -> DataFrame:
    """Merge a preferences snapshot into profiles (persona and time)."""
    return merge(target, snapshot, S.KEY, PERSONA_UPDATE, PERSONA_INSERT, **kw)


def merge_names(target: DataFrame, snapshot: DataFrame, **kw) -> DataFrame:
    """Merge a demographics snapshot into profiles (info.name and time)."""
    return merge(target, snapshot, S.KEY, NAME_UPDATE, NAME_INSERT, **kw)


# ----------------------------------------------------------------------------
# Jobs that write the profile table


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole preferences snapshot into profiles, then report them.

    The profile rows of the data folder are the table's current state; the merged
    table is written once, in 10 buckets, as its new version.  Registers the table
    and prints a preview and the row count.
    """
    inputs = Inputs(spark, data_dir)
    table = profile_table(new_run_folder(spark, "refresh-profiles"))
    merge_as_new_version(table, inputs.profiles, inputs.snapshot(S.PREFERENCES), PERSONA_UPDATE, PERSONA_INSERT)
    publish_profiles(spark, table)
    # Read by path: the catalog entry moves on with the next run.
    result = table.read(spark)
    report(result)
    return result


def combined_source(pref: DataFrame, demo: DataFrame) -> DataFrame:
    """Both snapshots side by side, one row per key in either.

    Both inputs come out of a window partitioned on the key, and a union keeps that
    shared partitioning, so grouping the union by key adds no shuffle and the
    result stays partitioned by key for the merge that follows.  (A full outer
    join would give a ``coalesce`` of both keys, which Spark would shuffle again.)
    Each snapshot holds at most one row per key, so ``max_by`` over the side flag
    takes exactly that side's values, NULLs included.
    """
    none_s, none_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    p = pref.select(
        S.KEY,
        F.col("favoriteEsports"),
        F.col(S.ORDER).alias("pref_time"),
        none_s.alias("name"),
        none_t.alias("demo_time"),
        F.lit(True).alias("from_pref"),
    )
    d = demo.select(
        S.KEY,
        none_s.alias("favoriteEsports"),
        none_t.alias("pref_time"),
        F.col("name"),
        F.col(S.ORDER).alias("demo_time"),
        F.lit(False).alias("from_pref"),
    )
    return (
        p.unionByName(d)
        .groupBy(S.KEY)
        .agg(
            F.max_by("favoriteEsports", "from_pref").alias("favoriteEsports"),
            F.max("pref_time").alias("pref_time"),
            F.max("from_pref").alias("has_pref"),
            F.max_by("name", ~F.col("from_pref")).alias("name"),
            F.max("demo_time").alias("demo_time"),
            F.max(~F.col("from_pref")).alias("has_demo"),
        )
    )


# Rules for merging the combined source: each part comes from its own source when
# that source has the key, and the time comes from demographics first.
BOTH_UPDATE = {
    "persona": "CASE WHEN source.has_pref THEN struct(source.favoriteEsports) ELSE target.persona END",
    "info": "CASE WHEN source.has_demo THEN struct(source.name) ELSE target.info END",
    "updatedAt": "unix_seconds(coalesce(source.demo_time, source.pref_time))",
}
BOTH_INSERT = {
    "userId": "source.userId",
    "persona": "CASE WHEN source.has_pref THEN struct(source.favoriteEsports) END",
    "info": "CASE WHEN source.has_demo THEN struct(source.name) END",
    "updatedAt": "unix_seconds(coalesce(source.demo_time, source.pref_time))",
}


def build_full_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge preferences, then demographics, into profiles, written once.

    Applying the two merges in that order equals one merge of both snapshots
    joined side by side, which shuffles the profile table once instead of twice.
    """
    inputs = Inputs(spark, data_dir)
    table = profile_table(new_run_folder(spark, "full-profiles"))
    source = combined_source(inputs.snapshot(S.PREFERENCES), inputs.snapshot(S.DEMOGRAPHICS))
    merge_as_new_version(table, inputs.profiles, source, BOTH_UPDATE, BOTH_INSERT)
    publish_profiles(spark, table)
    return table.read(spark)


def rebuild_profiles_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile table from nothing but the two source snapshots."""
    inputs = Inputs(spark, data_dir)
    table = profile_table(new_run_folder(spark, "rebuilt-profiles"))
    ensure_table(spark, table)
    source = combined_source(inputs.snapshot(S.PREFERENCES), inputs.snapshot(S.DEMOGRAPHICS))
    rows = source.select(
        F.col(S.KEY),
        F.unix_seconds(F.coalesce("demo_time", "pref_time")).alias(S.ORDER),
        F.when(F.col("has_demo"), nest(name="name")).alias("info"),
        F.when(F.col("has_pref"), nest(favoriteEsports="favoriteEsports")).alias("persona"),
    )
    overwrite_table(table, rows)
    publish_profiles(spark, table)
    return table.read(spark)


# ----------------------------------------------------------------------------
# Merges computed without writing


def update_matched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update persona and time of profiles that have a preferences row; add no users."""
    inputs = Inputs(spark, data_dir)
    return merge(inputs.profiles, inputs.snapshot(S.PREFERENCES), S.KEY, PERSONA_UPDATE, None)


def insert_new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert profiles for users with a preferences row but no profile; change no profile."""
    inputs = Inputs(spark, data_dir)
    return merge(inputs.profiles, inputs.snapshot(S.PREFERENCES), S.KEY, {}, PERSONA_INSERT)


def merge_names_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the demographics snapshot into profiles: info.name and time, persona kept."""
    inputs = Inputs(spark, data_dir)
    return merge_names(inputs.profiles, inputs.snapshot(S.DEMOGRAPHICS))


def merge_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge preferences, updating a matched user only if the row is not older."""
    inputs = Inputs(spark, data_dir)
    return merge_persona(inputs.profiles, inputs.snapshot(S.PREFERENCES), matched_condition=NOT_OLDER)


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a snapshot merge treats users: counts of updated, inserted and untouched keys."""
    inputs = Inputs(spark, data_dir)
    t = inputs.profiles.select(S.KEY, F.lit(True).alias("in_t"))
    # The snapshot holds one row for every key with counted rows, so its key set is
    # the distinct counted keys: no need to pick winning rows or read attributes.
    s = inputs.counted(S.PREFERENCES).select(S.KEY).distinct().withColumn("in_s", F.lit(True))
    flags = t.join(s, S.KEY, "full_outer")
    counts = flags.agg(
        F.count(F.when(F.col("in_t") & F.col("in_s"), 1)).alias("updated"),
        F.count(F.when(F.col("in_s") & F.col("in_t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("in_t") & F.col("in_s").isNull(), 1)).alias("untouched"),
    )
    return counts.select(
        F.expr("stack(3, 'updated', updated, 'inserted', inserted, 'untouched', untouched) AS (outcome, rows)")
    )


def conform_to_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preferences snapshot as profile rows: persona nested, time in seconds, info NULL."""
    inputs = Inputs(spark, data_dir)
    snap = inputs.snapshot(S.PREFERENCES)
    shaped = snap.select(
        S.KEY,
        epoch_seconds(S.ORDER).alias(S.ORDER),
        nest(favoriteEsports="favoriteEsports").alias("persona"),
    )
    return conform(shaped, S.PROFILE)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over views named after the raw tables)

_PREF = f"pref AS ({SN.PREFERENCE_SNAPSHOT_SQL})"
_DEMO = f"demo AS ({SN.DEMOGRAPHIC_SNAPSHOT_SQL})"
_SECS = "epoch_us({}.updatedAt) // 1000000"

REFRESH_PROFILES_SQL = f"""
WITH {_PREF}
SELECT coalesce(p.userId, s.userId) AS userId,
       CASE WHEN s.userId IS NOT NULL THEN {_SECS.format('s')} ELSE p.updatedAt END AS updatedAt,
       p.info AS info,
       CASE WHEN s.userId IS NOT NULL THEN {{'favoriteEsports': s.favoriteEsports}} ELSE p.persona END AS persona
FROM profiles p FULL OUTER JOIN pref s ON p.userId = s.userId
"""

UPDATE_MATCHED_PROFILES_SQL = f"""
WITH {_PREF}
SELECT p.userId,
       CASE WHEN s.userId IS NOT NULL THEN {_SECS.format('s')} ELSE p.updatedAt END AS updatedAt,
       p.info,
       CASE WHEN s.userId IS NOT NULL THEN {{'favoriteEsports': s.favoriteEsports}} ELSE p.persona END AS persona
FROM profiles p LEFT JOIN pref s ON p.userId = s.userId
"""

INSERT_NEW_PROFILES_SQL = f"""
WITH {_PREF}
SELECT userId, updatedAt, info, persona FROM profiles
UNION ALL
SELECT s.userId, {_SECS.format('s')}, NULL, {{'favoriteEsports': s.favoriteEsports}}
FROM pref s WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.userId = s.userId)
"""

MERGE_NAMES_INTO_PROFILES_SQL = f"""
WITH {_DEMO}
SELECT coalesce(p.userId, s.userId) AS userId,
       CASE WHEN s.userId IS NOT NULL THEN {_SECS.format('s')} ELSE p.updatedAt END AS updatedAt,
       CASE WHEN s.userId IS NOT NULL THEN {{'name': s.name}} ELSE p.info END AS info,
       p.persona AS persona
FROM profiles p FULL OUTER JOIN demo s ON p.userId = s.userId
"""

MERGE_NEWER_ONLY_SQL = f"""
WITH {_PREF}, j AS (
  SELECT p.*, s.userId AS s_key, s.favoriteEsports, {_SECS.format('s')} AS s_secs,
         s.userId IS NOT NULL AND (p.userId IS NULL OR {_SECS.format('s')} >= p.updatedAt) AS apply
  FROM profiles p FULL OUTER JOIN pref s ON p.userId = s.userId
)
SELECT coalesce(userId, s_key) AS userId,
       CASE WHEN apply THEN s_secs ELSE updatedAt END AS updatedAt,
       info,
       CASE WHEN apply THEN {{'favoriteEsports': favoriteEsports}} ELSE persona END AS persona
FROM j
"""

MERGE_OUTCOMES_SQL = f"""
WITH {_PREF}, j AS (
  SELECT p.userId AS t, s.userId AS s FROM profiles p FULL OUTER JOIN pref s ON p.userId = s.userId
)
SELECT 'updated' AS outcome, count(*) FILTER (WHERE t IS NOT NULL AND s IS NOT NULL) AS rows FROM j
UNION ALL SELECT 'inserted', count(*) FILTER (WHERE t IS NULL) FROM j
UNION ALL SELECT 'untouched', count(*) FILTER (WHERE s IS NULL) FROM j
"""

CONFORM_TO_PROFILE_SCHEMA_SQL = f"""
WITH {_PREF}
SELECT userId, {_SECS.format('pref')} AS updatedAt, CAST(NULL AS STRUCT(name VARCHAR)) AS info,
       {{'favoriteEsports': favoriteEsports}} AS persona
FROM pref
"""

BUILD_FULL_PROFILES_SQL = f"""
WITH {_PREF}, {_DEMO}
SELECT coalesce(p.userId, ps.userId, ds.userId) AS userId,
       CASE WHEN ds.userId IS NOT NULL THEN {_SECS.format('ds')}
            WHEN ps.userId IS NOT NULL THEN {_SECS.format('ps')}
            ELSE p.updatedAt END AS updatedAt,
       CASE WHEN ds.userId IS NOT NULL THEN {{'name': ds.name}} ELSE p.info END AS info,
       CASE WHEN ps.userId IS NOT NULL THEN {{'favoriteEsports': ps.favoriteEsports}} ELSE p.persona END AS persona
FROM profiles p
FULL OUTER JOIN pref ps ON p.userId = ps.userId
FULL OUTER JOIN demo ds ON coalesce(p.userId, ps.userId) = ds.userId
"""

REBUILD_PROFILES_FROM_SOURCES_SQL = f"""
WITH {_PREF}, {_DEMO}
SELECT coalesce(ps.userId, ds.userId) AS userId,
       CASE WHEN ds.userId IS NOT NULL THEN {_SECS.format('ds')} ELSE {_SECS.format('ps')} END AS updatedAt,
       CASE WHEN ds.userId IS NOT NULL THEN {{'name': ds.name}} END AS info,
       CASE WHEN ps.userId IS NOT NULL THEN {{'favoriteEsports': ps.favoriteEsports}} END AS persona
FROM pref ps FULL OUTER JOIN demo ds ON ps.userId = ds.userId
"""
