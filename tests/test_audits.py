"""Audits compared with expected-result SQL, and approximate ones with exact answers."""

from __future__ import annotations

import pytest

from keyedflow.plans import audits as A

from duck_compare import assert_same, duck_for

CASES = [
    (A.commit_stats, A.COMMIT_STATS_SQL),
    (A.late_change_rows, A.LATE_CHANGE_ROWS_SQL),
    (A.duplicate_keys_in_commit, A.DUPLICATE_KEYS_IN_COMMIT_SQL),
    (A.key_case_conflicts, A.KEY_CASE_CONFLICTS_SQL),
    (A.orphan_source_keys, A.ORPHAN_SOURCE_KEYS_SQL),
    (A.keys_without_preferences, A.KEYS_WITHOUT_PREFERENCES_SQL),
    (A.busiest_users, A.BUSIEST_USERS_SQL),
    (A.preference_history, A.PREFERENCE_HISTORY_SQL),
    (A.demographic_history, A.DEMOGRAPHIC_HISTORY_SQL),
    (A.validate_preference_changes, A.VALIDATE_PREFERENCE_CHANGES_SQL),
    (A.validate_demographic_changes, A.VALIDATE_DEMOGRAPHIC_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)


EXACT_LAG = """
WITH c AS (
  SELECT x.*, l.started_at, l.committed_at, l.source_table FROM {table} x
  JOIN commit_log l ON x.commit_id = l.commit_id
  WHERE l.state = 'completed' AND x.userId IS NOT NULL AND x.updatedAt IS NOT NULL
)
SELECT source_table, CAST(committed_at AS DATE) AS day,
       quantile_disc((epoch_us(started_at) - epoch_us(updatedAt)) / 1e6, 0.5) AS p50,
       quantile_disc((epoch_us(started_at) - epoch_us(updatedAt)) / 1e6, 0.95) AS p95
FROM c GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lag_quantiles_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck_for(path)
    exact = {}
    for table in ("preference_changes", "demographic_changes"):
        for s, day, p50, p95 in con.sql(EXACT_LAG.format(table=table)).fetchall():
            exact[(s, day)] = (p50, p95)
    got = {(r.source_table, r.day): (r.lag_p50_s, r.lag_p95_s) for r in A.approx_update_lag_quantiles(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, (e50, e95) in exact.items():
        g50, g95 = got[k]
        assert abs(g50 - e50) <= 0.05 * abs(e50) + 1e-9, (k, g50, e50)
        assert abs(g95 - e95) <= 0.05 * abs(e95) + 1e-9, (k, g95, e95)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_keys_touched_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck_for(path)
    exact = dict(
        con.sql(
            "SELECT CAST(l.committed_at AS DATE), count(DISTINCT x.userId) FROM preference_changes x "
            "JOIN commit_log l ON x.commit_id = l.commit_id WHERE l.state = 'completed' "
            "AND x.userId IS NOT NULL AND x.updatedAt IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.approx_keys for r in A.approx_keys_touched_per_day(spark, path).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_quarantine_holds_every_other_row(spark, odd):
    from keyedflow.operators.quality import quarantined_rows
    from keyedflow.plans.inputs import Inputs
    from keyedflow.sources.changes import in_completed_commits
    from keyedflow import schemas as S

    inputs = Inputs(spark, odd)
    rows = in_completed_commits(inputs.changes(S.DEMOGRAPHICS), inputs.commit_log, S.DEMOGRAPHICS, with_times=False)
    bad = quarantined_rows(rows, A.demographic_checks())
    good = A.validate_demographic_changes(spark, odd)
    assert good.count() + bad.count() == rows.count()
    reasons = {r for row in bad.select("failed_checks").collect() for r in row[0]}
    assert reasons <= {"null_key", "bad_key", "null_time", "bad_age"}
    assert "bad_age" in reasons and "bad_key" in reasons
