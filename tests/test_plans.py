"""Plan shapes that the jobs rely on at scale, read from the physical plans."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.generators import demographic_attributes, preference_attributes
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.operators.latest import latest_per_key
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import profile_table
from keyedflow.plans.snapshots import changes_between_commits
from keyedflow.session import new_run_folder
from keyedflow.sources.tables import overwrite_table
from keyedflow.streaming.incremental import batch_changes


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_is_reduced_before_the_shuffle(spark):
    # One made-up key holds a third of the rows.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("userId"),
        F.col("id").alias("t"),
    )
    plan = physical(latest_per_key(rows, "userId", ["t"]))
    # Printed top-down: the final limit sits above the exchange, the partial one below.
    final, exchange, partial = plan.index("WindowGroupLimit"), plan.index("Exchange"), plan.rindex("WindowGroupLimit")
    assert final < exchange < partial
    assert ", Partial" in plan[partial:] and ", Final" in plan[final:exchange]


def test_merge_target_scan_is_pruned_to_touched_buckets(spark, sf001):
    table = profile_table(new_run_folder(spark, "plan-buckets"))
    overwrite_table(table, Inputs(spark, sf001).profiles)
    plan = physical(table.read(spark, [1, 4]))
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert len(filters) == 1 and re.fullmatch(r"key_bucket#\d+ IN \(1,4\)", filters[0])


def test_generators_stay_in_the_jvm(spark, sf001):
    keys = Inputs(spark, sf001).user_keys.select("userId")
    for df in (preference_attributes(keys, 1), demographic_attributes(keys, 1)):
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_batch_reads_bound_the_scan_by_commit_id(spark, sf001):
    inputs = Inputs(spark, sf001)
    commits = inputs.commit_log.filter(F.col("source_table") == S.PREFERENCES).limit(3)
    rows = batch_changes(spark, commits, S.PREFERENCES, [inputs.path("preference_changes")])
    plan = physical(rows)
    pushed = re.search(r"PushedFilters: \[([^\]]*)", plan[plan.index("preference_changes.parquet"):]).group(1)
    assert "GreaterThanOrEqual(commit_id" in pushed and "LessThanOrEqual(commit_id" in pushed


def test_broadcast_only_below_the_bound(spark):
    small, big = spark.range(10), spark.range(1000)
    probe = spark.range(100000)
    assert "BroadcastHashJoin" in physical(probe.join(broadcast_if_small(small, 100), "id"))
    assert broadcast_if_small(big, 100) is big


def test_snapshot_joins_commit_log_by_broadcast(spark, sf001):
    plan = physical(Inputs(spark, sf001).snapshot(S.PREFERENCES))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_window_partitions_are_bounded_by_commits(spark, sf001):
    from keyedflow.plans.audits import preference_history

    plan = physical(preference_history(spark, sf001))
    # The history window runs after the per-commit reduction (its own limit step).
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Window ") + plan.count("Window [") >= 2


def test_stamp_is_one_instant(spark):
    from keyedflow.functions.columns import epoch_seconds, stamp

    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    out = stamp(spark.range(5, numPartitions=3), "updatedAt", at).select(epoch_seconds("updatedAt").alias("s")).distinct()
    assert [r.s for r in out.collect()] == [int(at.timestamp())]
    now = stamp(spark.range(50, numPartitions=5), "updatedAt").select("updatedAt").distinct().count()
    assert now == 1


def test_shuffle_fallback_for_a_large_commit_log_gives_the_same_snapshot(spark, sf001):
    from keyedflow.sources.changes import source_snapshot

    inputs = Inputs(spark, sf001)
    changes, log = inputs.changes(S.PREFERENCES), inputs.commit_log
    by_broadcast = source_snapshot(changes, log, S.PREFERENCES, small_log=True)
    by_shuffle = source_snapshot(changes, log, S.PREFERENCES, small_log=False)
    assert "BroadcastHashJoin" in physical(by_broadcast)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in physical(by_shuffle)
        assert by_shuffle.exceptAll(by_broadcast).count() == 0
        assert by_broadcast.exceptAll(by_shuffle).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_commit_range_bounds_the_scan(spark, sf001):
    plan = physical(changes_between_commits(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)", plan[plan.index("preference_changes.parquet"):]).group(1)
    assert "GreaterThanOrEqual(commit_id" in pushed and "LessThanOrEqual(commit_id" in pushed


def test_commit_range_without_commits_gives_no_rows(spark, sf001):
    instant = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
    assert changes_between_commits(spark, sf001, None, instant).count() == 0
