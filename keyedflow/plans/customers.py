"""Customer profiles kept up to date from an event table whose times carry no zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import schemas as S
from keyedflow.functions.columns import nest
from keyedflow.operators.latest import latest_per_key
from keyedflow.operators.merge import conform, merge
from keyedflow.session import new_run_folder
from keyedflow.sources.tables import BucketedTable, overwrite_table

KEY = "customer_id"
ACTIVITY = T.StructType([T.StructField("event_type", T.StringType(), True), T.StructField("value", T.DoubleType(), True)])
CUSTOMER_PROFILE = T.StructType(
    [
        T.StructField(KEY, T.LongType(), False),
        T.StructField("updatedAt", T.LongType(), True),
        T.StructField("info", S.INFO, True),
        T.StructField("activity", ACTIVITY, True),
    ]
)

# An event's time has no zone; assigned to seconds it is taken as UTC.
EVENT_UPDATE = {"updatedAt": "source.ts", "activity": "struct(source.event_type, source.value)"}
EVENT_INSERT = {KEY: f"source.{KEY}", **EVENT_UPDATE}


def merge_events_into_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's latest event into the customer list, and write the profile table.

    Customers without events and events of unknown customers are both kept.
    """
    customers = spark.read.parquet(f"{data_dir}/customer.parquet")
    named = customers.select(F.col("c_custkey").cast("long").alias(KEY), nest(name="c_name").alias("info"))
    events = spark.read.parquet(f"{data_dir}/events.parquet").where("user_id is not null and ts is not null")
    events = events.select(F.col("user_id").cast("long").alias(KEY), "ts", "event_id", "event_type", "value")
    latest = latest_per_key(events, KEY, ["ts", "event_id"])
    table = BucketedTable(f"{new_run_folder(spark, 'customer-profiles')}/customers", CUSTOMER_PROFILE, KEY, name="customers")
    overwrite_table(table, merge(conform(named, CUSTOMER_PROFILE), latest, KEY, EVENT_UPDATE, EVENT_INSERT))
    return table.read(spark)


MERGE_EVENTS_INTO_CUSTOMERS_SQL = """
WITH latest AS (
  SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST, value DESC NULLS LAST) = 1
)
SELECT coalesce(c_custkey, user_id) AS customer_id,
       CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS updatedAt,
       CASE WHEN c_custkey IS NOT NULL THEN {'name': c_name} END AS info,
       CASE WHEN user_id IS NOT NULL THEN {'event_type': event_type, 'value': value} END AS activity
FROM customer FULL OUTER JOIN latest ON c_custkey = user_id
"""
