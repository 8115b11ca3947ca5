"""Loads, single-commit upserts, recovery, replay and rule-driven merges."""

from __future__ import annotations

import datetime as dt

import pytest

from keyedflow import schemas as S
from keyedflow.plans import snapshots as SN
from keyedflow.plans.audits import listed_keys
from keyedflow.plans.inputs import Inputs

AT = dt.datetime(2024, 7, 1, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)


def test_seeded_values_do_not_depend_on_partitioning(spark, sf001):
    from keyedflow.functions.generators import preference_attributes

    keys = listed_keys(Inputs(spark, sf001).user_keys)
    a = preference_attributes(keys.repartition(1), 11)
    b = preference_attributes(keys.repartition(7, "userId"), 11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = preference_attributes(keys, 12)
    assert a.exceptAll(c).count() > 0


def _snapshot_until_sql(commit_id: int) -> str:
    return SN.PREFERENCE_SNAPSHOT_SQL.replace(
        "WHERE c.state = 'completed'",
        "WHERE (c.committed_at, c.commit_id) <= (SELECT (committed_at, commit_id) FROM commit_log "
        f"WHERE commit_id = {commit_id}) AND c.state = 'completed'",
    )
