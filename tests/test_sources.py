"""Key generation, key-list files, catalog helpers and user-registered generators."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.functions.columns import is_canonical_key
from keyedflow.functions.generators import register_generator
from keyedflow.session import new_run_folder
from keyedflow.sources.catalog import as_view, drop_tables, preview, read_table, register_table, row_count
from keyedflow.sources.keys import generate_keys, seed_keys
from keyedflow.plans.storage import read_key_list


def test_seeded_keys_are_canonical_distinct_and_repeatable(spark):
    a = generate_keys(spark, 500, seed=3, partitions=1)
    b = generate_keys(spark, 500, seed=3, partitions=7)
    assert a.filter(~is_canonical_key("userId")).count() == 0
    assert a.distinct().count() == 500
    assert a.exceptAll(b).count() == 0
    assert generate_keys(spark, 500, seed=4).exceptAll(a).count() == 500


def test_random_keys_are_canonical(spark):
    keys = generate_keys(spark, 100)
    assert keys.columns == ["userId"]
    assert keys.filter(~is_canonical_key("userId")).count() == 0


def test_seed_keys_writes_a_key_list_once(spark):
    path = new_run_folder(spark, "seed-keys") + "/user_ids"
    written = seed_keys(spark, path, 100)
    back = read_key_list(spark, path)
    assert back.count() == 100
    assert back.exceptAll(written).count() == 0
    with pytest.raises(Exception):
        seed_keys(spark, path, 100)


def test_view_count_preview_and_catalog(spark):
    df = generate_keys(spark, 30, seed=1)
    as_view(df, "some_keys")
    assert spark.sql("SELECT count(*) FROM some_keys").first()[0] == 30
    assert row_count(df).first().row_count == 30
    first = preview(df, 5, ["userId"]).collect()
    assert [r.userId for r in first] == sorted(r.userId for r in df.collect())[:5]
    path = new_run_folder(spark, "catalog") + "/keys"
    df.write.parquet(path)
    register_table(spark, "test_keys", path, S.USER_KEYS)
    assert read_table(spark, "test_keys").count() == 30
    drop_tables(spark, ["test_keys"])
    drop_tables(spark, ["test_keys"])
    assert not spark.catalog.tableExists("default.test_keys")


def test_user_registered_generator(spark):
    # A made-up generator: a constant label.
    call = register_generator(spark, "team_label", lambda: "blue", T.StringType())
    out = generate_keys(spark, 4, seed=2).withColumn("team", call)
    assert {r.team for r in out.collect()} == {"blue"}
    assert spark.sql("SELECT team_label() AS t").first().t == "blue"


def test_schema_on_read_merges_or_widens(spark):
    from keyedflow.sources.files import read_parquet, widen

    root = new_run_folder(spark, "schema-on-read")
    # Made-up rows: an older file without "city" and a newer one with it.
    spark.createDataFrame([("a", 1)], "userId string, age int").write.parquet(f"{root}/t/part=1")
    spark.createDataFrame([("b", 2, "Aldmoor")], "userId string, age int, city string").write.parquet(f"{root}/t/part=2")
    merged = read_parquet(spark, f"{root}/t", merge_schema=True)
    assert {"userId", "age", "city"} <= set(merged.columns)
    assert {(r.userId, r.city) for r in merged.collect()} == {("a", None), ("b", "Aldmoor")}
    older = read_parquet(spark, f"{root}/t/part=1", schema=widen(T.StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": "userId", "type": "string", "nullable": True, "metadata": {}},
            {"name": "age", "type": "integer", "nullable": True, "metadata": {}},
        ]}), city=T.StringType()))
    assert [tuple(r) for r in older.collect()] == [("a", 1, None)]
