"""Files, catalog and bucket layout of the profile and source tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import key_bucket
from keyedflow.plans import storage as ST
from keyedflow.plans.inputs import Inputs
from keyedflow.session import list_names, new_run_folder
from keyedflow.sources.files import read_csv, write_csv
from keyedflow.sources.tables import BucketedTable, ensure_table, overwrite_table, upsert_into

from duck_compare import assert_same, duck_for

CASES = [
    (ST.export_user_keys_csv, ST.EXPORT_USER_KEYS_CSV_SQL),
    (ST.export_profiles_flat, ST.EXPORT_PROFILES_FLAT_SQL),
    (ST.ensure_profile_table, ST.PROFILES_AS_STORED_SQL),
    (ST.register_and_read_profiles, ST.PROFILES_AS_STORED_SQL),
    (ST.read_with_wider_schema, ST.READ_WITH_WIDER_SCHEMA_SQL),
    (ST.profile_completeness, ST.PROFILE_COMPLETENESS_SQL),
    (ST.profile_update_days, ST.PROFILE_UPDATE_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)


def test_bucket_layout(spark, odd):
    first = ST.bucket_profiles(spark, odd)
    second = ST.bucket_profiles(spark, odd)
    profiles = Inputs(spark, odd).profiles
    assert first.count() == profiles.count()
    assert first.filter(~F.col("bucket").between(0, 9)).count() == 0
    assert first.filter(F.col("bucket") != key_bucket("userId", 10)).count() == 0
    a = first.select("userId", F.col("bucket").alias("a"))
    b = second.select("userId", F.col("bucket").alias("b"))
    assert a.join(b, "userId").filter("a != b").count() == 0


def test_update_keeps_untouched_bucket_files(spark, sf001):
    profiles = Inputs(spark, sf001).profiles
    table = BucketedTable(new_run_folder(spark, "test-buckets") + "/t", S.PROFILE)
    ensure_table(spark, table)
    overwrite_table(table, profiles)
    before = {b: list_names(spark, f"{table.path}/{b}") for b in list_names(spark, table.path) if b.startswith("key_bucket=")}
    one = profiles.orderBy("userId").limit(1).withColumn("updatedAt", F.lit(1).cast("bigint"))
    touched = upsert_into(spark, table, one)
    assert len(touched) == 1
    after = {b: list_names(spark, f"{table.path}/{b}") for b in before}
    changed = {b for b in before if before[b] != after[b]}
    assert changed == {f"key_bucket={touched[0]}"}
    assert table.read(spark).count() == profiles.count()
    key = one.first().userId
    assert table.read(spark).filter(F.col("userId") == key).first().updatedAt == 1


def test_preview_is_distinct_profile_rows(spark, odd):
    got = ST.preview_profiles(spark, odd)
    assert got.count() == 20
    assert got.distinct().count() == 20
    assert got.exceptAll(Inputs(spark, odd).profiles).count() == 0


@pytest.mark.parametrize("name", [S.PREFERENCES, S.DEMOGRAPHICS, S.PROFILES])
def test_inspect_counts(spark, sf001, name):
    row = ST.inspect_table(spark, sf001, name).first()
    inputs = Inputs(spark, sf001)
    want = inputs.profiles.count() if name == S.PROFILES else inputs.snapshot(name).count()
    assert (row.table_name, row.row_count) == (name, want)


def test_drop_keeps_files(spark, sf001):
    rows = ST.drop_profile_tables(spark, sf001).collect()
    assert len(rows) == 3
    assert all(r.registered_before and not r.registered_after and r.files_kept for r in rows)


def test_csv_refuses_existing_folder_and_keeps_text(spark):
    # Made-up keys with surrounding white space, an empty string and a NULL.
    rows = [(" padded",), ("tab\t",), ("UPPER",), ("",), (None,), ('quote"d, comma',), ("two\nlines",)]
    df = spark.createDataFrame(rows, S.USER_KEYS)
    path = new_run_folder(spark, "test-csv") + "/keys"
    write_csv(df, path)
    files = list_names(spark, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    assert list_names(spark, path) == files
    back = sorted(r.userId for r in read_csv(spark, path, S.USER_KEYS).collect())
    # A NULL in a one-column file is a blank line, which readers skip.
    assert back == sorted(r[0] for r in rows if r[0] is not None)


def test_csv_keeps_null_and_empty_apart_in_wider_rows(spark):
    # Made-up rows: a NULL name, an empty name and a name with trailing space.
    rows = [("a", None), ("b", ""), ("c", "Zoë  ")]
    df = spark.createDataFrame(rows, "k string, name string")
    path = new_run_folder(spark, "test-csv") + "/people"
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == rows


def test_nanosecond_timestamps_read_as_long(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    ts = pa.array([1_700_000_000_123_456_789, None], pa.timestamp("ns", tz="UTC"))
    pq.write_table(pa.table({"id": [1, 2], "ts": ts}), str(tmp_path / "nanos.parquet"))
    got = ST.read_nanos_as_long(spark, str(tmp_path)).orderBy("id").collect()
    assert [r.ts for r in got] == [1_700_000_000_123_456_789, None]


def test_inspect_registered_table(spark, sf001):
    ST.register_and_read_profiles(spark, sf001)
    row = ST.inspect_registered(spark, S.PROFILES).first()
    assert (row.table_name, row.row_count) == (S.PROFILES, Inputs(spark, sf001).profiles.count())


def test_read_by_name_right_after_a_rewrite_sees_the_new_rows(spark, sf001):
    from keyedflow.plans.profiles import PERSONA_INSERT, PERSONA_UPDATE, publish_profiles, stage_profiles
    from keyedflow.sources.catalog import read_table
    from keyedflow.sources.tables import merge_into

    table = stage_profiles(spark, Inputs(spark, sf001), new_run_folder(spark, "reread"))
    publish_profiles(spark, table)
    before = read_table(spark, S.PROFILES)
    n_before = before.count()
    assert n_before == Inputs(spark, sf001).profiles.count()
    key = before.orderBy("userId").first().userId
    # A made-up source row for an existing key and one for a new key.
    incoming = spark.createDataFrame(
        [(key, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), "Made-up Game"),
         ("new-key", dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), None)],
        "userId string, updatedAt timestamp, favoriteEsports string",
    )
    merge_into(spark, table, incoming, PERSONA_UPDATE, PERSONA_INSERT)
    publish_profiles(spark, table)
    after = read_table(spark, S.PROFILES)
    assert after.count() == n_before + 1
    row = after.filter(F.col("userId") == key).first()
    assert row.persona.favoriteEsports == "Made-up Game" and row.updatedAt == 1893456000


def test_flat_export_keeps_text_exactly(spark):
    from keyedflow.plans.storage import FLAT_PROFILE, flatten_profiles

    # Made-up profiles whose text stresses CSV: commas, quotes, line breaks,
    # accents, CJK, surrounding spaces, and NULL versus a struct holding NULL.
    rows = [
        ("k1", 1, ("Zoë, \"the\" Great",), ("Neon Rally",)),
        ("k2", 2, ("  padded  ",), None),
        ("k3", 3, ("两行\nname",), (None,)),
        ("k4", 4, None, ("tab\tinside",)),
        ("k5", 5, (None,), ("",)),
    ]
    profiles = spark.createDataFrame(rows, S.PROFILE)
    path = new_run_folder(spark, "flat") + "/profiles"
    write_csv(flatten_profiles(profiles), path)
    back = {tuple(r) for r in read_csv(spark, path, FLAT_PROFILE).collect()}
    assert back == {
        ("k1", 1, 'Zoë, "the" Great', "Neon Rally"),
        ("k2", 2, "  padded  ", None),
        ("k3", 3, "两行\nname", None),
        ("k4", 4, None, "tab\tinside"),
        ("k5", 5, None, ""),
    }
