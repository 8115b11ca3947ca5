"""Snapshots and merges over the raw tables, compared with expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from keyedflow.plans import profiles as P
from keyedflow.plans import snapshots as SN

from duck_compare import assert_same, duck_for

CASES = [
    (SN.preference_snapshot, SN.PREFERENCE_SNAPSHOT_SQL),
    (SN.demographic_snapshot, SN.DEMOGRAPHIC_SNAPSHOT_SQL),
    (SN.latest_change_per_user, SN.LATEST_CHANGE_PER_USER_SQL),
    (SN.precombine_each_commit, SN.PRECOMBINE_EACH_COMMIT_SQL),
    (SN.changes_between_commits, SN.CHANGES_BETWEEN_COMMITS_SQL),
    (SN.snapshot_vs_newest, SN.SNAPSHOT_VS_NEWEST_SQL),
    (P.update_matched_profiles, P.UPDATE_MATCHED_PROFILES_SQL),
    (P.insert_new_profiles, P.INSERT_NEW_PROFILES_SQL),
    (P.merge_names_into_profiles, P.MERGE_NAMES_INTO_PROFILES_SQL),
    (P.merge_newer_only, P.MERGE_NEWER_ONLY_SQL),
    (P.merge_outcomes, P.MERGE_OUTCOMES_SQL),
    (P.conform_to_profile_schema, P.CONFORM_TO_PROFILE_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)


def test_changes_between_full_range_is_snapshot(spark, sf001):
    whole = SN.changes_between_commits(spark, sf001, None, None)
    snap = SN.preference_snapshot(spark, sf001)
    assert whole.exceptAll(snap).count() == 0 and snap.exceptAll(whole).count() == 0


def test_merge_outcome_law(spark, sf001):
    counts = {r.outcome: r.rows for r in P.merge_outcomes(spark, sf001).collect()}
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet").count()
    assert counts["updated"] + counts["untouched"] == profiles
