"""Operators on small rows built here, checked against brute force."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import is_canonical_key, key_bucket, normal_key
from keyedflow.operators.merge import conform, merge
from keyedflow.operators.quantiles import relative_quantiles
from keyedflow.plans.profiles import PERSONA_INSERT, PERSONA_UPDATE


def exact_quantile(values: list[float], p: float) -> float:
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)), 1) - 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
            st.sampled_from([0.0, 1e-6, -1e-6, 86400.0, -900.0]),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_relative_quantiles_within_alpha(spark, values):
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in relative_quantiles(df, ["g"], "x", {"p50": 0.5, "p95": 0.95}, 0.01).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        for name, p in (("p50", 0.5), ("p95", 0.95)):
            want = exact_quantile(vals, p)
            assert abs(getattr(got[g], name) - want) <= 0.01 * abs(want) * (1 + 1e-9) + 1e-12


def test_relative_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", 5.0), ("b", None)], "g string, x double")
    out = relative_quantiles(df, ["g"], "x", {"p50": 0.5}).collect()
    assert [r.g for r in out] == ["a"]
    assert abs(out[0].p50 - 5.0) <= 0.05


# Made-up keys: canonical, upper-case, padded, and near misses.
KEYS = [
    ("8485bf5f-bcd9-48b6-adc0-4f2e558f4528", True),
    ("8485BF5F-BCD9-48B6-ADC0-4F2E558F4528", False),
    (" 8485bf5f-bcd9-48b6-adc0-4f2e558f4528", False),
    ("8485bf5f-bcd9-48b6-adc0-4f2e558f4528\t", False),
    ("8485bf5f-bcd9-48b6-adc0-4f2e558f452", False),
    ("8485bf5fbcd948b6adc04f2e558f4528", False),
    ("", False),
]


def test_canonical_key_and_normal_form(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEYS], "k string")
    got = df.select("k", is_canonical_key("k").alias("ok"), normal_key("k").alias("n")).collect()
    assert {r.k: r.ok for r in got} == dict(KEYS)
    assert {r.n for r in got if r.k.strip(" \t\n\r")} <= {
        "8485bf5f-bcd9-48b6-adc0-4f2e558f4528",
        "8485bf5f-bcd9-48b6-adc0-4f2e558f452",
        "8485bf5fbcd948b6adc04f2e558f4528",
    }


def test_bucket_depends_on_key_text_only(spark):
    df = spark.createDataFrame([("7",), ("7",), ("x",)], "k string")
    buckets = [r.b for r in df.select(key_bucket("k", 10).alias("b")).collect()]
    assert buckets[0] == buckets[1] and all(0 <= b < 10 for b in buckets)
    as_int = spark.createDataFrame([(7,)], "k int").select(key_bucket("k", 10).alias("b")).first().b
    assert as_int == buckets[0]


def _profiles(spark, n):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        info = None if i % 5 == 0 else ((None,) if i % 7 == 0 else (f"name{i}",))
        persona = None if i % 3 == 0 else ((None,) if i % 11 == 0 else (f"game{i % 4}",))
        rows.append((f"k{i}", rng.randint(1_600_000_000, 1_700_000_000), info, persona))
    return spark.createDataFrame(rows, S.PROFILE)


def _source(spark, keys):
    import datetime as dt

    base = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(k, base + dt.timedelta(seconds=i * 37.5), None if i % 4 == 0 else f"title{i}") for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "userId string, updatedAt timestamp, favoriteEsports string")


@pytest.mark.parametrize("insert", [PERSONA_INSERT, None])
def test_broadcast_and_shuffle_merges_agree(spark, insert):
    target = _profiles(spark, 40)
    source = _source(spark, [f"k{i}" for i in range(30, 55)])
    a = merge(target, source, "userId", PERSONA_UPDATE, insert, small_source=False)
    b = merge(target, source, "userId", PERSONA_UPDATE, insert, small_source=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    expected = 55 if insert else 40
    assert a.count() == expected and a.select("userId").distinct().count() == expected


def test_merge_keeps_untouched_rows_exactly(spark):
    target = _profiles(spark, 30)
    source = _source(spark, ["k1", "k2", "new"])
    out = merge(target, source, "userId", PERSONA_UPDATE, PERSONA_INSERT)
    untouched = out.filter(~F.col("userId").isin("k1", "k2", "new"))
    assert untouched.exceptAll(target.filter(~F.col("userId").isin("k1", "k2"))).count() == 0
    row = out.filter(F.col("userId") == "new").first()
    assert row.info is None and row.persona is not None


def test_merging_twice_equals_merging_once(spark):
    target = _profiles(spark, 30)
    source = _source(spark, [f"k{i}" for i in range(20, 40)])
    once = merge(target, source, "userId", PERSONA_UPDATE, PERSONA_INSERT)
    twice = merge(once, source, "userId", PERSONA_UPDATE, PERSONA_INSERT)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_conform_fills_missing_columns_and_converts_time(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("k", dt.datetime(1970, 1, 1, 0, 0, 1, 900000, tzinfo=dt.timezone.utc))], "userId string, updatedAt timestamp"
    )
    row = conform(df, S.PROFILE).first()
    assert (row.userId, row.updatedAt, row.info, row.persona) == ("k", 1, None, None)


def test_to_epoch_units(spark):
    import datetime as dt

    from keyedflow.functions.columns import to_epoch

    ts = dt.datetime(2024, 1, 1, 0, 0, 1, 250000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert to_epoch(df, "t").first().t == 1704067201
    assert to_epoch(df, "t", "millis").first().t == 1704067201250
    assert to_epoch(df, "t", "micros").first().t == 1704067201250000


def test_passed_and_quarantined_rows_split_the_input(spark):
    from keyedflow.operators.quality import passed_rows, quarantined_rows

    # Made-up rows: a good key, a NULL key, a padded key and an age out of range.
    rows = [("8485bf5f-bcd9-48b6-adc0-4f2e558f4528", 30), (None, 30), (" 8485bf5f-bcd9-48b6-adc0-4f2e558f4528", 131)]
    df = spark.createDataFrame(rows, "userId string, age int")
    checks = {
        "null_key": F.col("userId").isNull(),
        "bad_key": F.col("userId").isNotNull() & ~is_canonical_key("userId"),
        "bad_age": ~F.col("age").between(18, 79),
    }
    good = passed_rows(df, checks)
    bad = {(r.userId, tuple(r.failed_checks)) for r in quarantined_rows(df, checks).collect()}
    assert good.columns == ["userId", "age"] and good.count() == 1
    assert bad == {(None, ("null_key",)), (" 8485bf5f-bcd9-48b6-adc0-4f2e558f4528", ("bad_key", "bad_age"))}


def _model_merge(target, source, newer_only):
    """Plain-Python MERGE of (key, secs, info, persona) rows with (key, ts, game) rows."""
    out = {r[0]: r for r in target}
    for key, ts, game in source:
        secs = int(ts.timestamp() // 1)
        if key in out:
            _, old_secs, info, _ = out[key]
            if newer_only and secs < old_secs:
                continue
            out[key] = (key, secs, info, (game,))
        else:
            out[key] = (key, secs, None, (game,))
    return sorted(out.values(), key=lambda r: r[0])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 100), st.sampled_from([None, (None,), ("n",)]),
                       st.sampled_from([None, (None,), ("old",)])), max_size=10, unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 100), st.sampled_from([None, "g1", "g2"])),
             max_size=10, unique_by=lambda r: r[0]),
    st.booleans(),
    st.booleans(),
)
def test_merge_matches_a_plain_model(spark, target, source, newer_only, small):
    import datetime as dt

    from keyedflow.plans.profiles import NOT_OLDER

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t_rows = [(f"k{k}", 1704067200 + s, i, p) for k, s, i, p in target]
    s_rows = [(f"k{k}", base + dt.timedelta(seconds=s, microseconds=500), g) for k, s, g in source]
    t_df = spark.createDataFrame(t_rows, S.PROFILE)
    s_df = spark.createDataFrame(s_rows, "userId string, updatedAt timestamp, favoriteEsports string")
    out = merge(
        t_df, s_df, "userId", PERSONA_UPDATE, PERSONA_INSERT,
        matched_condition=NOT_OLDER if newer_only else None, small_source=small,
    )
    got = sorted(
        ((r.userId, r.updatedAt, tuple(r.info) if r.info is not None else None,
          tuple(r.persona) if r.persona is not None else None) for r in out.collect()),
        key=lambda r: r[0],
    )
    assert got == _model_merge(t_rows, s_rows, newer_only)
