"""The nightly update of the profile table: check, merge, log and report every waiting commit.

A run's folder holds ``merge_log`` (grows by the commits of each run), ``profiles``,
``quarantine/<source>`` (rejected rows with every check they failed) and ``report``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import nest
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key
from keyedflow.operators.merge import merge
from keyedflow.operators.quality import FAILED, with_failed_checks
from keyedflow.plans.audits import key_checks
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import profile_table, publish_profiles
from keyedflow.session import new_run_folder
from keyedflow.sources.changes import COMMIT_ORDER
from keyedflow.sources.tables import overwrite_table

PARTS = {S.PREFERENCES: ("persona", "favoriteEsports"), S.DEMOGRAPHICS: ("info", "name")}
LATER_WINS = {
    "persona": "coalesce(source.persona, target.persona)",
    "info": "coalesce(source.info, target.info)",
    "updatedAt": "source.updatedAt",
}
NEW_USER = {"userId": "source.userId", "persona": "source.persona", "info": "source.info", "updatedAt": "source.updatedAt"}


def numbered_commits(commit_log: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Completed commits with their ``place`` in the run: from 1 in commit order, and 0 once merged."""
    done = commit_log.where(F.col("state") == S.COMPLETED).select("commit_id", "source_table", "committed_at")
    merged = done.join(merge_log.select("commit_id"), "commit_id", "left_semi").withColumn("place", F.lit(0))
    waiting = done.join(merge_log.select("commit_id"), "commit_id", "left_anti")
    return merged.union(waiting.withColumn("place", F.row_number().over(Window.orderBy(*COMMIT_ORDER))))


def report_commits(commits: DataFrame, rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per waiting commit: its rows, those rejected, and the users it adds and updates.

    A user counts as new in the first commit that has a good row of theirs, unless they have a
    profile.  Users are reduced to one row per commit first, so a window holds a user's commits.
    """
    rejected = F.size(FAILED) > 0
    counts = rows.where("place > 0").groupBy("place").agg(F.count(F.lit(1)).alias("rows"), F.count_if(rejected).alias("rejected"))
    touched = rows.where(~rejected).select(S.KEY, "place").union(profiles.select(S.KEY, F.lit(0))).distinct()
    first = touched.withColumn("first", F.min("place").over(Window.partitionBy(S.KEY))).where("place > 0")
    users = first.groupBy("place").agg(F.count_if(F.col("first") == F.col("place")).alias("inserted"), F.count_if(F.col("first") < F.col("place")).alias("updated"))
    found = commits.where("place > 0").join(counts, "place", "left").join(users, "place", "left")
    return found.select("commit_id", "source_table", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows", "rejected", "inserted", "updated")])


def latest_parts(rows: DataFrame) -> DataFrame:
    """Per user the latest value of each part, and the time of the latest commit of either source."""
    latest = latest_per_key(rows, [S.KEY, "source_table"], [*COMMIT_ORDER, S.ORDER], keep=["info", "persona", "committed_at", "commit_id", S.ORDER])
    return latest.groupBy(S.KEY).agg(F.max("info").alias("info"), F.max("persona").alias("persona"), F.max_by(S.ORDER, F.struct(*COMMIT_ORDER)).alias(S.ORDER))


def merge_waiting_commits(spark: SparkSession, inputs: Inputs, folder: str, at: dt.datetime) -> DataFrame:
    """One nightly run in ``folder``, whose merge log tells what earlier runs merged.

    The log is written last, so a run that was interrupted is simply repeated.  Without waiting
    commits nothing is written, and the report is empty.
    """
    merge_log = spark.read.schema(S.MERGE_LOG).parquet(f"{folder}/merge_log")
    commits = numbered_commits(inputs.commit_log, merge_log)
    if not commits.where("place > 0").head(1):
        return report_commits(commits, _checked(inputs, commits), inputs.profiles).limit(0)
    rows = _checked(inputs, broadcast_if_small(commits))
    for source in PARTS:
        bad = inputs.changes(source).join(broadcast_if_small(commits.where(f"place > 0 and source_table = '{source}'").select("commit_id")), "commit_id", "left_semi")
        with_failed_checks(bad, key_checks()).where(F.size(FAILED) > 0).write.mode("overwrite").parquet(f"{folder}/quarantine/{source}")
    report_commits(commits, rows, inputs.profiles).write.mode("overwrite").parquet(f"{folder}/report")

    table = profile_table(folder)
    overwrite_table(table, merge(inputs.profiles, latest_parts(rows.where(F.size(FAILED) == 0)), S.KEY, LATER_WINS, NEW_USER))
    publish_profiles(spark, table)
    commits.where("place > 0").select("commit_id", F.lit(at).cast("timestamp").alias("merged_at")).coalesce(1).write.mode("append").parquet(f"{folder}/merge_log")
    return spark.read.parquet(f"{folder}/report")


def _checked(inputs: Inputs, commits: DataFrame) -> DataFrame:
    """Rows of merged and waiting commits of both sources, each with the part it sets and the checks it fails."""

    def of(source: str) -> DataFrame:
        name, value = PARTS[source]
        parts = {"info": F.lit(None).cast(S.INFO), "persona": F.lit(None).cast(S.PERSONA), name: nest(**{value: value})}
        rows = with_failed_checks(inputs.changes(source), key_checks()).select("commit_id", S.KEY, S.ORDER, FAILED, *[c.alias(n) for n, c in parts.items()])
        return rows.join(commits, "commit_id").where(F.col("source_table") == source)

    return of(S.PREFERENCES).unionByName(of(S.DEMOGRAPHICS))


def run_nightly_merge(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Merge all commits that wait for it into the profile table; one row per commit tells how it went."""
    inputs = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "nightly-merge")
    inputs.merge_log.write.parquet(f"{folder}/merge_log")
    return merge_waiting_commits(spark, inputs, folder, at or dt.datetime.now(dt.timezone.utc))


_GOOD = "updatedAt IS NOT NULL AND coalesce(regexp_full_match(userId, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)"

RUN_NIGHTLY_MERGE_SQL = f"""
WITH commits AS (
  SELECT commit_id, source_table, 0 AS place FROM commit_log SEMI JOIN merge_log USING (commit_id) WHERE state = 'completed'
  UNION ALL
  SELECT commit_id, source_table, row_number() OVER (ORDER BY committed_at, commit_id)
  FROM commit_log ANTI JOIN merge_log USING (commit_id) WHERE state = 'completed'
), stored AS (
  SELECT commit_id, userId, {_GOOD} AS good, 'preferences' AS source_table FROM preference_changes
  UNION ALL SELECT commit_id, userId, {_GOOD}, 'demographics' FROM demographic_changes
), rows AS (SELECT * FROM stored JOIN commits USING (commit_id, source_table)),
touched AS (SELECT DISTINCT userId, place FROM rows WHERE good UNION SELECT userId, 0 FROM profiles),
firsts AS (SELECT userId, place, min(place) OVER (PARTITION BY userId) AS first FROM touched)
SELECT c.commit_id, c.source_table,
       (SELECT count(*) FROM rows r WHERE r.place = c.place) AS rows,
       (SELECT count(*) FROM rows r WHERE r.place = c.place AND NOT good) AS rejected,
       (SELECT count(*) FROM firsts f WHERE f.place = c.place AND first = f.place) AS inserted,
       (SELECT count(*) FROM firsts f WHERE f.place = c.place AND first < f.place) AS updated
FROM commits c WHERE c.place > 0
"""
