"""Key lists: generating keys and seeding a key-list file.

Keys are generated by a distributed job (``spark.range``), never built as a list on
the driver.  Unseeded keys are random UUIDs; seeded keys are UUID-shaped text of
``md5(seed:row)``, the same for a seed on any cluster or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.sources.files import write_csv


def uuid_text(seed: int, n: Column) -> Column:
    """Lower-case 8-4-4-4-12 hex text of ``md5('<seed>:<n>')``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), n.cast("string")))
    return F.concat_ws("-", *[F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def generate_keys(
    spark: SparkSession, n: int, seed: int | None = None, column: str = "userId", partitions: int | None = None
) -> DataFrame:
    """``n`` distinct keys in one string column named ``column``."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    key = F.uuid() if seed is None else uuid_text(seed, F.col("id"))
    return ids.select(key.alias(column))


def seed_keys(spark: SparkSession, path: str, n: int = 100, seed: int | None = None) -> DataFrame:
    """Generate ``n`` keys and write them as a new headered CSV key list at ``path``.

    Fails, writing nothing, if ``path`` exists.  Returns the keys as written.
    """
    keys = generate_keys(spark, n, seed)
    if seed is None:
        # Random keys are drawn once: persist so the returned rows are the written ones.
        keys = keys.persist()
    write_csv(keys, path)
    return keys
