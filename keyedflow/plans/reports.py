"""Reports over both sources: profiles that lag behind them, how fresh profiles are, who plays what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import utc_day
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.snapshots import counted_sql
from keyedflow.sources.changes import COMMIT_ORDER

SOURCES = (S.PREFERENCES, S.DEMOGRAPHICS)

# ----------------------------------------------------------------------------
# Profiles that disagree with their sources


def tied_latest(counted: DataFrame, value: str) -> DataFrame:
    """Per key, every row of its latest commit that shares the greatest time: key, commit and ``value``."""
    latest = Window.partitionBy(S.KEY).orderBy(*[F.desc(c) for c in (*COMMIT_ORDER, S.ORDER)])
    tied = counted.select(S.KEY, *COMMIT_ORDER, S.ORDER, F.col(value).alias("value")).withColumn("rank", F.rank().over(latest))
    return tied.where("rank = 1").select(S.KEY, "commit_id", "value")


def reconcile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose profile is missing or differs from a source's current row, with that row's commit.

    Where rows tie for being current, a profile that agrees with any of them is right.
    """
    inputs = Inputs(spark, data_dir)
    preferences = tied_latest(inputs.counted(S.PREFERENCES), "favoriteEsports").withColumn("part", F.lit("persona"))
    demographics = tied_latest(inputs.counted(S.DEMOGRAPHICS), "name").withColumn("part", F.lit("info"))
    profiles = inputs.profiles.select(S.KEY, "info", "persona", F.lit(True).alias("known"))
    both = preferences.unionByName(demographics).join(profiles, S.KEY, "left")
    of_persona = F.col("part") == "persona"
    set_ = F.when(of_persona, F.col("persona").isNotNull()).otherwise(F.col("info").isNotNull())
    agrees = set_ & F.when(of_persona, F.col("persona.favoriteEsports")).otherwise(F.col("info.name")).eqNullSafe(F.col("value"))
    per_part = {f"{name}_{what}": F.max(F.when(F.col("part") == part, value)) for name, part in (("preference", "persona"), ("demographic", "info")) for what, value in (("agrees", agrees), ("commit", F.col("commit_id")))}
    found = both.groupBy(S.KEY).agg(F.max("known").isNull().alias("missing"), *[column.alias(name) for name, column in per_part.items()])
    behind = {name: F.when(~F.col(f"{name}_agrees"), F.col(f"{name}_commit")) for name in ("preference", "demographic")}
    wrong = found.select(S.KEY, "missing", *[column.alias(f"{name}_commit_id") for name, column in behind.items()])
    return wrong.where("preference_commit_id is not null or demographic_commit_id is not null")


def _tied_sql(table: str, source: str, value: str) -> str:
    return (
        f"SELECT userId, commit_id, {value} AS value FROM ({counted_sql(table, source)}) "
        "QUALIFY rank() OVER (PARTITION BY userId ORDER BY committed_at DESC, commit_id DESC, updatedAt DESC) = 1"
    )


RECONCILE_PROFILES_SQL = f"""
WITH pref AS (
  SELECT t.userId, any_value(commit_id) AS commit_id
  FROM ({_tied_sql('preference_changes', S.PREFERENCES, 'favoriteEsports')}) t LEFT JOIN profiles p ON t.userId = p.userId
  GROUP BY t.userId HAVING NOT bool_or(p.persona IS NOT NULL AND p.persona.favoriteEsports IS NOT DISTINCT FROM value)
), demo AS (
  SELECT t.userId, any_value(commit_id) AS commit_id
  FROM ({_tied_sql('demographic_changes', S.DEMOGRAPHICS, 'name')}) t LEFT JOIN profiles p ON t.userId = p.userId
  GROUP BY t.userId HAVING NOT bool_or(p.info IS NOT NULL AND p.info.name IS NOT DISTINCT FROM value)
)
SELECT userId, NOT EXISTS (SELECT 1 FROM profiles p WHERE p.userId = j.userId) AS missing,
       preference_commit_id, demographic_commit_id
FROM (SELECT coalesce(a.userId, b.userId) AS userId, a.commit_id AS preference_commit_id, b.commit_id AS demographic_commit_id
      FROM pref a FULL OUTER JOIN demo b ON a.userId = b.userId) j
"""

# ----------------------------------------------------------------------------
# Freshness


def profile_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the profiles last updated then, and how long their commits had waited to be merged.

    Merged commits are numbered by the time of their merge, then by their own, so a key's last
    update is the greatest number among its commits: one long per key, combined before the shuffle.
    """
    inputs = Inputs(spark, data_dir)
    merged = inputs.merge_log.join(inputs.commit_log.where(F.col("state") == S.COMPLETED), "commit_id")
    number = F.row_number().over(Window.orderBy("merged_at", "committed_at", "commit_id"))
    merges = broadcast_if_small(merged.select("commit_id", "source_table", "merged_at", "committed_at", number.alias("merge")))

    def touched(source: str) -> DataFrame:
        rows = inputs.changes(source).where(F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull()).select("commit_id", S.KEY)
        return rows.join(merges, "commit_id").where(F.col("source_table") == source).select(S.KEY, "merge")

    last = touched(S.PREFERENCES).union(touched(S.DEMOGRAPHICS)).groupBy(S.KEY).agg(F.max("merge").alias("merge"))
    keys = inputs.profiles.select(S.KEY, F.timestamp_seconds(S.ORDER).alias("stored")).join(last, S.KEY, "full_outer")
    updated = keys.join(merges, "merge", "left")
    # Decimals, as sums of doubles depend on their order and sums of longs could overflow.
    lag = (F.unix_micros("merged_at") - F.unix_micros("committed_at")).cast("decimal(20, 0)")
    seconds = lambda micros: micros.cast("double") / 1_000_000
    days = updated.groupBy(utc_day(F.coalesce("merged_at", "stored")).alias("day"))
    return days.agg(F.count(F.lit(1)).alias("profiles"), F.count("merge").alias("merged"), seconds(F.avg(lag)).alias("avg_lag_s"), seconds(F.max(lag)).alias("max_lag_s"))


PROFILE_FRESHNESS_SQL = f"""
WITH touched AS (
  SELECT userId, commit_id, committed_at FROM ({counted_sql('preference_changes', S.PREFERENCES)})
  UNION ALL SELECT userId, commit_id, committed_at FROM ({counted_sql('demographic_changes', S.DEMOGRAPHICS)})
), last AS (
  SELECT userId, merged_at, committed_at FROM touched t JOIN merge_log m ON t.commit_id = m.commit_id
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY merged_at DESC, committed_at DESC) = 1
), updated AS (
  SELECT coalesce(l.merged_at, to_timestamp(p.updatedAt)) AS updated, l.merged_at,
         (epoch_us(l.merged_at) - epoch_us(l.committed_at)) / 1000000 AS lag
  FROM profiles p FULL OUTER JOIN last l ON p.userId = l.userId
)
SELECT CAST(updated AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS profiles, count(merged_at) AS merged,
       avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM updated GROUP BY day
"""

# ----------------------------------------------------------------------------
# Games by country


def games_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and favourite game: its users, their share of the country's, and its rank there.

    Among a user's tied rows the greatest value counts.  Windows run over counts, so they
    hold a country's games, not its users.
    """
    inputs = Inputs(spark, data_dir)
    current = lambda source, value: latest_per_key(inputs.counted(source), S.KEY, [*COMMIT_ORDER, S.ORDER], keep=[value]).where(F.col(value).isNotNull())
    users = current(S.PREFERENCES, "favoriteEsports").join(current(S.DEMOGRAPHICS, "country"), S.KEY)
    counts = users.groupBy("country", F.col("favoriteEsports").alias("game")).agg(F.count(F.lit(1)).alias("users"))
    country = Window.partitionBy("country")
    return counts.withColumns({"share": F.col("users") / F.sum("users").over(country), "rank": F.rank().over(country.orderBy(F.desc("users")))})


def _value_sql(table: str, source: str, value: str) -> str:
    return (
        f"SELECT userId, {value} FROM ({counted_sql(table, source)}) QUALIFY row_number() OVER "
        f"(PARTITION BY userId ORDER BY committed_at DESC, commit_id DESC, updatedAt DESC, {value} DESC NULLS LAST) = 1"
    )


GAMES_BY_COUNTRY_SQL = f"""
SELECT country, game, users, users / sum(users) OVER (PARTITION BY country) AS share,
       CAST(rank() OVER (PARTITION BY country ORDER BY users DESC) AS INTEGER) AS rank
FROM (
  SELECT country, favoriteEsports AS game, count(*) AS users
  FROM ({_value_sql('preference_changes', S.PREFERENCES, 'favoriteEsports')}) p
  JOIN ({_value_sql('demographic_changes', S.DEMOGRAPHICS, 'country')}) d ON p.userId = d.userId
  WHERE favoriteEsports IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
"""
