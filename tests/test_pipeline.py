"""The whole pipeline in a fresh folder, on generated keys and rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.plans.pipeline import ProfilePipeline
from keyedflow.session import exists, new_run_folder

FIRST = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2024, 2, 2, 12, 30, 15, 700000, tzinfo=dt.timezone.utc)


def test_pipeline_end_to_end(spark):
    p = ProfilePipeline(new_run_folder(spark, "pipeline"))
    keys = p.seed_keys(spark, 300, seed=5)
    assert keys.count() == 300

    p.load(spark, S.PREFERENCES, seed=1, at=FIRST)
    p.load(spark, S.DEMOGRAPHICS, seed=1, at=FIRST)
    assert p.refresh(spark) == 300
    profiles = p.profiles.read(spark).persist()
    assert profiles.filter(F.col("info").isNotNull()).count() == 0
    assert profiles.filter(F.col("updatedAt") != int(FIRST.timestamp())).count() == 0

    # Recomputing the snapshot from the stored rows gives the same profiles.
    assert p.refresh(spark, rebuild=True) == 300
    assert sorted(p.profiles.read(spark).collect()) == sorted(profiles.collect())

    # A streaming catch-up over the same commits changes nothing...
    before = profiles.collect()
    assert p.catch_up(spark, S.PREFERENCES) == [0]
    assert sorted(p.profiles.read(spark).collect()) == sorted(before)

    # ...a second load is picked up alone, and names arrive from demographics.
    p.load(spark, S.PREFERENCES, seed=2, at=SECOND)
    assert p.catch_up(spark, S.PREFERENCES) == [1]
    assert p.catch_up(spark, S.DEMOGRAPHICS) == [0]
    after = p.profiles.read(spark)
    assert after.count() == 300
    assert after.filter(F.col("info.name").isNull() | F.col("persona.favoriteEsports").isNull()).count() == 0
    assert after.filter(F.col("updatedAt") != int(FIRST.timestamp())).count() == 0  # demographics time wins last
    changed = after.join(p.source(S.PREFERENCES).current.read(spark), "userId").filter(
        F.col("persona.favoriteEsports") != F.col("favoriteEsports")
    )
    assert changed.count() == 0

    # Commit ids are unique across the two sources.
    ids = [r.commit_id for s in (S.PREFERENCES, S.DEMOGRAPHICS) for r in p.source(s).all_commits(spark).collect()]
    assert len(ids) == len(set(ids)) == 3

    assert p.inspect(spark, S.PROFILES).first().row_count == 300
    p.drop(spark)
    assert not spark.catalog.tableExists(f"default.{S.PROFILES}")
    assert exists(spark, p.profiles.path) and exists(spark, f"{p.root}/checkpoints")
