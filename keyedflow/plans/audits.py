"""Audits of the source tables: commit statistics, late and duplicate rows, key
spellings, orphan and missing keys, key skew, lag and daily
activity, validity histories and row validation.

Every audit is a few aggregations over the change rows.  Aggregations run a
partial aggregate before their shuffle, so the user that holds a large share of
all rows never lands whole in one task; windows only run over rows already
reduced to one per key and commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.functions.columns import is_canonical_key, normal_key, utc_day
from keyedflow.operators.history import validity_intervals
from keyedflow.operators.quality import PASSED, write_checked
from keyedflow.operators.quantiles import relative_quantiles
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.snapshots import DEMO_COLS, PREF_COLS, counted_sql
from keyedflow.session import new_run_folder
from keyedflow.sources.changes import in_completed_commits, precombine_per_commit

SOURCES = (S.PREFERENCES, S.DEMOGRAPHICS)
CHANGE_TABLES = {S.PREFERENCES: "preference_changes", S.DEMOGRAPHICS: "demographic_changes"}


def both_sources(inputs: Inputs, *columns: str) -> DataFrame:
    """The given columns of both change tables in one frame, tagged ``source_table``.

    Audits over both sources then run as one plan instead of two.
    """
    parts = [
        inputs.changes(s).select(F.lit(s).alias("source_table"), *columns) for s in SOURCES
    ]
    return parts[0].unionByName(parts[1])


def counted_both(inputs: Inputs, *columns: str) -> DataFrame:
    """Counted rows of both sources (tagged), with their commit's times."""
    rows = both_sources(inputs, "commit_id", S.KEY, S.ORDER, *columns).filter(
        F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull()
    )
    commits = inputs.commit_log.filter(F.col("state") == S.COMPLETED).select(
        "commit_id", "source_table", "started_at", "committed_at"
    )
    return rows.join(F.broadcast(commits) if inputs.small_log else commits, ["commit_id", "source_table"])


# ----------------------------------------------------------------------------
# Commit statistics


def commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed commit of both sources: stored, valid, distinct and first-seen keys.

    One partial aggregation per (commit, key) feeds every figure: per-commit sums
    give stored and valid rows and distinct keys; the first commit of each key
    gives first-seen keys.  The per-commit results hold one row per commit, so they
    join the (size-checked) commit list without a shuffle of change rows.
    """
    inputs = Inputs(spark, data_dir)
    commits = inputs.commit_log.filter(F.col("state") == S.COMPLETED).select(
        "commit_id", "source_table", "committed_at"
    )
    few = inputs.small_log
    small = F.broadcast(commits) if few else commits
    valid = F.col(S.KEY).isNotNull() & F.col(S.ORDER).isNotNull()
    rows = both_sources(inputs, "commit_id", S.KEY, S.ORDER).join(small, ["commit_id", "source_table"])
    pairs = rows.groupBy("source_table", "commit_id", "committed_at", F.when(valid, F.col(S.KEY)).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(valid, 1)).alias("v")
    )
    per_commit = pairs.groupBy("source_table", "commit_id").agg(
        F.sum("n").alias("rows"), F.sum("v").alias("valid_rows"), F.count("key").alias("distinct_keys")
    )
    first = (
        pairs.filter(F.col("key").isNotNull())
        .groupBy("source_table", "key")
        .agg(F.min(F.struct("committed_at", "commit_id")).alias("first"))
        .groupBy("source_table", F.col("first.commit_id").alias("commit_id"))
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    if few:
        # Both results hold at most one row per commit of a log proven small.
        per_commit, first = F.broadcast(per_commit), F.broadcast(first)
    out = commits.join(per_commit, ["commit_id", "source_table"], "left").join(first, ["commit_id", "source_table"], "left")
    return out.select(
        "commit_id",
        "source_table",
        "committed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "valid_rows", "distinct_keys", "new_keys")],
    )


def _commit_stats_sql(source: str) -> str:
    table = CHANGE_TABLES[source]
    return f"""
SELECT c.commit_id, c.source_table, c.committed_at,
  (SELECT count(*) FROM {table} x WHERE x.commit_id = c.commit_id) AS rows,
  (SELECT count(*) FROM {table} x WHERE x.commit_id = c.commit_id
     AND x.userId IS NOT NULL AND x.updatedAt IS NOT NULL) AS valid_rows,
  (SELECT count(DISTINCT userId) FROM {table} x WHERE x.commit_id = c.commit_id
     AND x.userId IS NOT NULL AND x.updatedAt IS NOT NULL) AS distinct_keys,
  (SELECT count(*) FROM (
     SELECT userId, arg_min(commit_id, (committed_at, commit_id)) AS first_commit
     FROM ({counted_sql(table, source)}) GROUP BY userId) f
   WHERE f.first_commit = c.commit_id) AS new_keys
FROM commit_log c WHERE c.state = 'completed' AND c.source_table = '{source}'
"""


COMMIT_STATS_SQL = _commit_stats_sql(S.PREFERENCES) + " UNION ALL " + _commit_stats_sql(S.DEMOGRAPHICS)


# ----------------------------------------------------------------------------
# Late rows, duplicates within a commit


def late_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted rows older than the key's newest time in earlier commits."""
    counted = Inputs(spark, data_dir).counted(S.PREFERENCES)
    per_commit = counted.groupBy(S.KEY, "commit_id", "committed_at").agg(F.max(S.ORDER).alias("commit_max"))
    w = (
        Window.partitionBy(S.KEY)
        .orderBy("committed_at", "commit_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = per_commit.withColumn("prior_updatedAt", F.max("commit_max").over(w)).select(
        S.KEY, "commit_id", "prior_updatedAt"
    )
    rows = counted.select("commit_id", S.KEY, S.ORDER).distinct()
    return (
        rows.join(prior, [S.KEY, "commit_id"])
        .filter(F.col(S.ORDER) < F.col("prior_updatedAt"))
        .select("commit_id", S.KEY, S.ORDER, "prior_updatedAt")
    )


LATE_CHANGE_ROWS_SQL = f"""
WITH counted AS ({counted_sql('preference_changes', S.PREFERENCES)}),
pc AS (SELECT userId, commit_id, committed_at, max(updatedAt) AS m FROM counted GROUP BY ALL),
prior AS (
  SELECT userId, commit_id, max(m) OVER (PARTITION BY userId ORDER BY committed_at, commit_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_updatedAt FROM pc
)
SELECT DISTINCT c.commit_id, c.userId, c.updatedAt, p.prior_updatedAt
FROM counted c JOIN prior p ON c.userId = p.userId AND c.commit_id = p.commit_id
WHERE c.updatedAt < p.prior_updatedAt
"""


def duplicate_keys_in_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with two or more counted rows in one commit; ``tied`` when the newest time is shared."""
    counted = Inputs(spark, data_dir).counted(S.PREFERENCES).select(*PREF_COLS)
    distinct_rows = counted.groupBy(*PREF_COLS).agg(F.count(F.lit(1)).alias("n"))
    per_time = distinct_rows.groupBy("commit_id", S.KEY, S.ORDER).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d")
    )
    per_key = per_time.groupBy("commit_id", S.KEY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("d").cast("bigint").alias("distinct_rows"),
        F.max(F.struct(S.ORDER, "d")).alias("top"),
    )
    return per_key.filter(F.col("rows") >= 2).select(
        "commit_id", S.KEY, "rows", "distinct_rows", (F.col("top.d") >= 2).alias("tied")
    )


DUPLICATE_KEYS_IN_COMMIT_SQL = f"""
WITH counted AS (SELECT {', '.join(PREF_COLS)} FROM ({counted_sql('preference_changes', S.PREFERENCES)})),
d AS (SELECT *, count(*) AS n FROM counted GROUP BY ALL),
k AS (SELECT commit_id, userId, sum(n) AS rows, count(*) AS distinct_rows, max(updatedAt) AS mx
      FROM d GROUP BY commit_id, userId)
SELECT k.commit_id, k.userId, k.rows, k.distinct_rows,
       (SELECT count(*) FROM d WHERE d.commit_id = k.commit_id AND d.userId = k.userId
          AND d.updatedAt = k.mx) >= 2 AS tied
FROM k WHERE k.rows >= 2
"""


# ----------------------------------------------------------------------------
# Keys: spellings, orphans, missing, skew


def key_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal forms (trimmed, lower-cased) stored in two or more spellings."""
    inputs = Inputs(spark, data_dir)
    keys = (
        inputs.user_keys.select(S.KEY)
        .unionByName(inputs.profiles.select(S.KEY))
        .unionByName(inputs.changes(S.PREFERENCES).select(S.KEY))
        .unionByName(inputs.changes(S.DEMOGRAPHICS).select(S.KEY))
        .filter(F.col(S.KEY).isNotNull())
    )
    # collect_set combines map-side: each task sends one small set per normal form,
    # however many rows a key has.
    groups = keys.groupBy(normal_key(S.KEY).alias("normal_key")).agg(
        F.sort_array(F.collect_set(S.KEY)).alias("variants")
    )
    return groups.withColumn("n_variants", F.size("variants")).filter(F.col("n_variants") >= 2)


KEY_CASE_CONFLICTS_SQL = """
WITH k AS (
  SELECT userId FROM user_keys UNION SELECT userId FROM profiles
  UNION SELECT userId FROM preference_changes UNION SELECT userId FROM demographic_changes
), n AS (
  SELECT lower(trim(userId, ' ' || chr(9) || chr(10) || chr(13))) AS normal_key, userId
  FROM k WHERE userId IS NOT NULL
)
SELECT normal_key, list_sort(list(userId)) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM n GROUP BY normal_key HAVING count(*) >= 2
"""


def orphan_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that change in a source but are not in the key list (exact text)."""
    inputs = Inputs(spark, data_dir)
    listed = inputs.user_keys.filter(F.col(S.KEY).isNotNull()).select(S.KEY)
    per_key = counted_both(inputs).groupBy("source_table", S.KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(listed, S.KEY, "left_anti").select("source_table", S.KEY, "rows")


ORPHAN_SOURCE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source_table, userId, count(*) AS rows
FROM ({counted_sql(CHANGE_TABLES[s], s)}) c
WHERE NOT EXISTS (SELECT 1 FROM user_keys k WHERE k.userId = c.userId)
GROUP BY userId"""
    for s in SOURCES
)


def listed_keys(user_keys: DataFrame) -> DataFrame:
    """Distinct keys of the key list as stored, NULL and empty values dropped."""
    return user_keys.filter(F.col(S.KEY).isNotNull() & (F.col(S.KEY) != "")).select(S.KEY).distinct()


def keys_without_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed keys with no counted preferences row."""
    inputs = Inputs(spark, data_dir)
    # distinct() combines map-side, so a hot key reaches the join as one row.
    seen = inputs.counted(S.PREFERENCES).select(S.KEY).distinct()
    return listed_keys(inputs.user_keys).join(seen, S.KEY, "left_anti")


KEYS_WITHOUT_PREFERENCES_SQL = f"""
SELECT DISTINCT userId FROM user_keys k
WHERE userId IS NOT NULL AND userId <> ''
  AND NOT EXISTS (SELECT 1 FROM ({counted_sql('preference_changes', S.PREFERENCES)}) c WHERE c.userId = k.userId)
"""


def busiest_users(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most counted preference rows.

    Per-key counts are combined map-side; the top-k is a per-partition take of
    ``top`` rows merged on the driver, never a global sort.
    """
    per_key = Inputs(spark, data_dir).counted(S.PREFERENCES).groupBy(S.KEY).agg(F.count(F.lit(1)).alias("rows"))
    ranked = per_key.orderBy(F.col("rows").desc(), F.col(S.KEY).asc()).limit(top)
    w = Window.orderBy(F.col("rows").desc(), F.col(S.KEY).asc())
    return ranked.select(F.row_number().over(w).alias("rank"), S.KEY, "rows")


BUSIEST_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, userId) AS INTEGER) AS rank, userId, count(*) AS rows
FROM ({counted_sql('preference_changes', S.PREFERENCES)}) GROUP BY userId
ORDER BY rows DESC, userId LIMIT 10
"""


# ----------------------------------------------------------------------------
# Approximate daily statistics


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Per source and UTC day of commit: median and 95th percentile lag, within ``alpha``.

    Lag is the commit's start minus the row's ``updatedAt`` in seconds (negative
    when the row is ahead of its commit).  The quantiles come from a relative-error
    sketch (``keyedflow.operators.quantiles``): per-day bucket counts combined
    map-side, so state per day stays bounded and each estimate is within ``alpha``
    of the exact value, relative to it.
    """
    c = counted_both(Inputs(spark, data_dir))
    lag = (F.unix_micros("started_at") - F.unix_micros(S.ORDER)) / F.lit(1_000_000.0)
    lags = c.select("source_table", utc_day("committed_at").alias("day"), lag.alias("lag"))
    return relative_quantiles(
        lags, ["source_table", "day"], "lag", {"lag_p50_s": 0.5, "lag_p95_s": 0.95}, alpha
    ).select("source_table", "day", "lag_p50_s", "lag_p95_s")


def approx_keys_touched_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of commit: approximate distinct keys (HyperLogLog++, ~1% error)."""
    c = Inputs(spark, data_dir).counted(S.PREFERENCES)
    return (
        c.groupBy(utc_day("committed_at").alias("day"))
        .agg(F.approx_count_distinct(S.KEY, rsd).cast("double").alias("approx_keys"))
    )


# ----------------------------------------------------------------------------
# Validity histories


def history_of(inputs: Inputs, source: str, columns: list[str]) -> DataFrame:
    """Validity history of one source: per key and commit, the winning row and its interval."""
    per_commit = precombine_per_commit(inputs.counted(source), columns)
    return validity_intervals(per_commit, S.KEY).select(*columns, "valid_from", "valid_to")


def preference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's applied preference rows, one per commit, with validity intervals."""
    return history_of(Inputs(spark, data_dir), S.PREFERENCES, PREF_COLS)


def demographic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's applied demographic rows, one per commit, with validity intervals."""
    return history_of(Inputs(spark, data_dir), S.DEMOGRAPHICS, DEMO_COLS)


def _history_sql(source: str, cols: list[str]) -> str:
    payload = [c for c in cols if c not in ("commit_id", "userId")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["updatedAt", *payload])
    return f"""
WITH w AS (
  SELECT *, committed_at AS valid_from FROM ({counted_sql(CHANGE_TABLES[source], source)})
  QUALIFY row_number() OVER (PARTITION BY commit_id, userId ORDER BY {order}) = 1
)
SELECT {', '.join(cols)}, valid_from,
       lead(committed_at) OVER (PARTITION BY userId ORDER BY committed_at, commit_id) AS valid_to
FROM w
"""


PREFERENCE_HISTORY_SQL = _history_sql(S.PREFERENCES, PREF_COLS)
DEMOGRAPHIC_HISTORY_SQL = _history_sql(S.DEMOGRAPHICS, DEMO_COLS)


# ----------------------------------------------------------------------------
# Validation


def key_checks() -> dict:
    """Checks on every change row: NULL key, key not in canonical form, NULL time."""
    return {
        "null_key": F.col(S.KEY).isNull(),
        "bad_key": F.col(S.KEY).isNotNull() & ~is_canonical_key(S.KEY),
        "null_time": F.col(S.ORDER).isNull(),
    }


def demographic_checks() -> dict:
    """The key checks plus an age outside 18 to 79."""
    return {**key_checks(), "bad_age": F.col("age").isNotNull() & ~F.col("age").between(18, 79)}


def validate(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Check the stored rows of completed commits; return the rows that pass.

    Passed rows and the quarantine (with every failed check named) are written in
    one pass to a fresh folder; the passed rows are read back from it.
    """
    inputs = Inputs(spark, data_dir)
    rows = in_completed_commits(
        inputs.changes(source), inputs.commit_log, source, with_times=False, small_log=inputs.small_log
    )
    checks = key_checks() if source == S.PREFERENCES else demographic_checks()
    path = f"{new_run_folder(spark, f'validated-{source}')}/checked"
    write_checked(rows, checks, path)
    columns = PREF_COLS if source == S.PREFERENCES else DEMO_COLS
    stored = T.StructType([*S.CHANGE_SCHEMAS[source].fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(stored).parquet(path).where(F.col("outcome") == PASSED).select(*columns)


def validate_preference_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference rows passing the key and time checks; failures are quarantined."""
    return validate(spark, data_dir, S.PREFERENCES)


def validate_demographic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic rows passing the key, time and age checks; failures are quarantined."""
    return validate(spark, data_dir, S.DEMOGRAPHICS)


_CANON = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"
VALIDATE_PREFERENCE_CHANGES_SQL = f"""
SELECT {', '.join('x.' + c for c in PREF_COLS)} FROM preference_changes x
JOIN commit_log c ON x.commit_id = c.commit_id
WHERE c.state = 'completed' AND c.source_table = 'preferences'
  AND x.userId IS NOT NULL AND regexp_matches(x.userId, {_CANON}) AND x.updatedAt IS NOT NULL
"""
VALIDATE_DEMOGRAPHIC_CHANGES_SQL = f"""
SELECT {', '.join('x.' + c for c in DEMO_COLS)} FROM demographic_changes x
JOIN commit_log c ON x.commit_id = c.commit_id
WHERE c.state = 'completed' AND c.source_table = 'demographics'
  AND x.userId IS NOT NULL AND regexp_matches(x.userId, {_CANON}) AND x.updatedAt IS NOT NULL
  AND (x.age IS NULL OR x.age BETWEEN 18 AND 79)
"""
