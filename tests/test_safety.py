"""Writers and catalog entries never lose or mix up a user's rows."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.functions.columns import is_canonical_key
from keyedflow.operators.merge import conform
from keyedflow.plans import profiles, storage
from keyedflow.session import new_run_folder
from keyedflow.sources.catalog import ForeignTableError, drop_tables, register_table
from keyedflow.sources.tables import BucketedTable, NullKeyError, RepeatedKeyError, ensure_table, upsert_into

KEYED = T.StructType([T.StructField("userId", T.StringType()), T.StructField("v", T.IntegerType())])


def test_results_of_two_runs_stay_apart(spark, sf001, odd):
    for job in (profiles.refresh_profiles, storage.register_and_read_profiles):
        first, second = job(spark, sf001), job(spark, odd)
        alone = job(spark, sf001)
        assert sorted(r.userId for r in first.collect()) == sorted(r.userId for r in alone.collect())
        assert second.count() != first.count()


def test_managed_table_survives(spark):
    name = f"own_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    try:
        with pytest.raises(ForeignTableError):
            register_table(spark, name, new_run_folder(spark, "other"), S.USER_KEYS)
        with pytest.raises(ForeignTableError):
            drop_tables(spark, [name])
        assert spark.table(name).count() == 3
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_upsert_refuses_repeated_and_missing_keys(spark):
    table = BucketedTable(new_run_folder(spark, "keyed"), KEYED, buckets=2)
    ensure_table(spark, table)
    upsert_into(spark, table, spark.createDataFrame([("a", 1)], KEYED))
    with pytest.raises(RepeatedKeyError):
        upsert_into(spark, table, spark.createDataFrame([("a", 2), ("a", 3)], KEYED))
    with pytest.raises(NullKeyError):
        upsert_into(spark, table, spark.createDataFrame([(None, 2)], KEYED))
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 1)]


def test_struct_fields_and_zoneless_times_conform(spark):
    rows = spark.sql("SELECT named_struct('b', 'B', 'a', 'A') AS s, TIMESTAMP_NTZ'1970-01-01 00:01:00' AS t")
    target = T.StructType([
        T.StructField("s", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])),
        T.StructField("t", T.LongType()),
    ])
    row = conform(rows, target).first()
    assert (row.s.a, row.s.b, row.t) == ("A", "B", 60)


def test_key_ending_in_a_line_break_is_not_canonical(spark):
    key = str(uuid.UUID(int=7))
    found = spark.createDataFrame([(key,), (key + "\n",)], "k string").select(is_canonical_key(F.col("k")))
    assert [r[0] for r in found.collect()] == [True, False]
