"""Adding nested fields to the profile table while its stored files stay as they are."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import publish_profiles, stage_profiles
from keyedflow.plans.snapshots import DEMOGRAPHIC_SNAPSHOT_SQL
from keyedflow.session import new_run_folder
from keyedflow.sources.tables import BucketedTable, merge_into

# Fields of a demographics row that profiles can show beside the name.
DETAILS = [f for f in S.DEMOGRAPHIC_CHANGES.fields if f.name in ("age", "streetName", "buildingNumber", "city", "country")]


def widen_part(spark: SparkSession, table: BucketedTable, part: str, fields: list[T.StructField]) -> BucketedTable:
    """The table with further fields in one nested part, published under its name.

    Nothing is rewritten: files from before the change read with NULL in the new fields.
    """
    widened = [replace_type(f, T.StructType([*f.dataType.fields, *fields])) if f.name == part else f for f in table.schema.fields]
    wide = replace(table, schema=T.StructType(widened))
    publish_profiles(spark, wide)
    return wide


def replace_type(field: T.StructField, kind: T.DataType) -> T.StructField:
    return T.StructField(field.name, kind, field.nullable, field.metadata)


def extend_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the profiles' info with age and address, and fill them from current demographics.

    Names, times and the other part stay, and users without a profile get none.
    """
    inputs = Inputs(spark, data_dir)
    table = stage_profiles(spark, inputs, new_run_folder(spark, "widen-profiles"))
    publish_profiles(spark, table)
    wide = widen_part(spark, table, "info", DETAILS)
    details = ", ".join(f"source.{f.name}" for f in DETAILS)
    merge_into(spark, wide, inputs.snapshot(S.DEMOGRAPHICS), {"info": f"struct(target.info.name, {details})"}, None)
    return wide.read(spark)


EXTEND_PROFILE_SCHEMA_SQL = f"""
WITH demo AS ({DEMOGRAPHIC_SNAPSHOT_SQL})
SELECT p.userId, p.updatedAt,
       CASE WHEN p.info IS NOT NULL OR d.userId IS NOT NULL THEN
         {{'name': p.info.name, 'age': d.age, 'streetName': d.streetName, 'buildingNumber': d.buildingNumber,
           'city': d.city, 'country': d.country}} END AS info,
       p.persona
FROM profiles p LEFT JOIN demo d ON p.userId = d.userId
"""
