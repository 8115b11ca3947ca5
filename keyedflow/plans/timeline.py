"""How every profile stood over time, both sources combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import epoch_seconds, nest
from keyedflow.operators.latest import latest_per_key
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.snapshots import counted_sql


def timeline_of_parts(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per profile's start and per key and commit that changed it, with its whole state then.

    ``changes`` holds one row per key and commit: ``updatedAt`` in seconds, ``committed_at``
    and the one part that the commit sets.  The other part carries over from the key's row
    before; a struct holding NULL is a value and carries over too, a NULL struct is not.

    A window holds a key's commits, not its change rows.
    """
    start = profiles.withColumns({"commit_id": F.lit(None).cast("long"), "committed_at": F.lit(None).cast("timestamp")})
    steps = start.unionByName(changes.select(*start.columns))
    by_time = Window.partitionBy(S.KEY).orderBy(F.col("committed_at").asc_nulls_first(), F.col("commit_id").asc_nulls_first())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        S.KEY,
        "commit_id",
        F.col("committed_at").alias("valid_from"),
        F.lead("committed_at").over(by_time).alias("valid_to"),
        S.ORDER,
        F.last("info", ignorenulls=True).over(so_far).alias("info"),
        F.last("persona", ignorenulls=True).over(so_far).alias("persona"),
    )


def profile_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each profile had, with the commit that set it and when it held.

    The row of a key's last commit has no ``valid_to`` and equals its full profile.
    """
    inputs = Inputs(spark, data_dir)

    def changes(source: str, info: F.Column, persona: F.Column) -> DataFrame:
        return inputs.counted(source).select("commit_id", S.KEY, S.ORDER, "committed_at", info.alias("info"), persona.alias("persona"))

    preferences = changes(S.PREFERENCES, F.lit(None).cast(S.INFO), nest(favoriteEsports="favoriteEsports"))
    demographics = changes(S.DEMOGRAPHICS, nest(name="name"), F.lit(None).cast(S.PERSONA))
    per_commit = latest_per_key(preferences.unionByName(demographics), ["commit_id", S.KEY], [S.ORDER])
    return timeline_of_parts(inputs.profiles, per_commit.withColumn(S.ORDER, epoch_seconds(S.ORDER)))


PROFILE_TIMELINE_SQL = f"""
WITH steps AS (
  SELECT userId, NULL::BIGINT AS commit_id, NULL::TIMESTAMPTZ AS committed_at, updatedAt, info, persona FROM profiles
  UNION ALL
  SELECT userId, commit_id, committed_at, epoch_us(updatedAt) // 1000000, NULL, {{'favoriteEsports': favoriteEsports}}
  FROM (SELECT * FROM ({counted_sql('preference_changes', S.PREFERENCES)})
        QUALIFY row_number() OVER (PARTITION BY userId, commit_id ORDER BY updatedAt DESC, favoriteEsports DESC NULLS LAST) = 1)
  UNION ALL
  SELECT userId, commit_id, committed_at, epoch_us(updatedAt) // 1000000, {{'name': name}}, NULL
  FROM (SELECT * FROM ({counted_sql('demographic_changes', S.DEMOGRAPHICS)})
        QUALIFY row_number() OVER (PARTITION BY userId, commit_id ORDER BY updatedAt DESC, name DESC NULLS LAST) = 1)
)
SELECT userId, commit_id, committed_at AS valid_from,
       lead(committed_at) OVER w AS valid_to, updatedAt,
       last_value(info IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS info,
       last_value(persona IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS persona
FROM steps
WINDOW w AS (PARTITION BY userId ORDER BY committed_at NULLS FIRST, commit_id NULLS FIRST)
"""
