"""Publishing tables in the session catalog, reading and dropping them by name.

Tables are external: the catalog entry points at the table's folder, and dropping
the entry leaves the files (and any streaming checkpoints) in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_MARK = "keyedflow.published"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields)


def _location(spark: SparkSession, full_name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _published_here(spark: SparkSession, full_name: str) -> bool:
    """Whether an entry was made by ``register_table``, so dropping it leaves its files."""
    return any(r[0] == _MARK for r in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())


class ForeignTableError(ValueError):
    """Raised instead of replacing or dropping a table that ``register_table`` did not publish."""


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain(a) == _plain(b)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    types = lambda schema: {f.name: f.dataType.simpleString() for f in schema.fields}
    return types(a) == types(b)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Iterable[str] = (),
    database: str = "default",
    properties: Mapping[str, str] | None = None,
) -> str:
    """Publish ``database.name`` over the Parquet folder at ``path``.

    An entry of an earlier call that points elsewhere or has another schema is replaced
    (only the entry: files stay); any other table of that name raises ``ForeignTableError`` and is left alone.  The
    partition list is recovered and cached listings refreshed, so a read by name
    right after a write sees the new files.  Returns the full name.
    """
    full = f"{_quote(database)}.{_quote(name)}"
    parts = list(partition_by)
    if spark.catalog.tableExists(f"{database}.{name}") and not (_same_path(_location(spark, full), path) and _same_columns(spark.table(full).schema, schema)):
        if not _published_here(spark, full):
            raise ForeignTableError(f"{database}.{name} exists and was not published from a folder")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    kv = ", ".join(f"'{k}' = '{v}'" for k, v in {_MARK: "true", **(properties or {})}.items())
    props = f" TBLPROPERTIES ({kv})"
    part = f" PARTITIONED BY ({', '.join(_quote(p) for p in parts)})" if parts else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING parquet{part} "
        f"LOCATION '{path}'{props}"
    )
    refresh_table(spark, name, database, partitioned=bool(parts))
    return f"{database}.{name}"


def refresh_table(spark: SparkSession, name: str, database: str = "default", partitioned: bool = True) -> None:
    """Pick up partitions and files written since the entry was last read."""
    full = f"{_quote(database)}.{_quote(name)}"
    if partitioned:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {full}")


def read_table(spark: SparkSession, name: str, database: str = "default") -> DataFrame:
    """All rows and columns of a catalog table, through SQL."""
    return spark.sql(f"SELECT * FROM {_quote(database)}.{_quote(name)}")


def drop_tables(spark: SparkSession, names: Iterable[str], database: str = "default") -> list[str]:
    """Drop catalog entries if they exist; files and checkpoints are left alone.

    A table that ``register_table`` did not publish raises ``ForeignTableError``.
    """
    dropped = []
    for n in names:
        full = f"{_quote(database)}.{_quote(n)}"
        if spark.catalog.tableExists(f"{database}.{n}") and not _published_here(spark, full):
            raise ForeignTableError(f"{database}.{n} was not published from a folder")
        spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.{_quote(n)}")
        dropped.append(f"{database}.{n}")
    return dropped


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows of ``df`` as a one-row DataFrame (column ``row_count``)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] | None = None) -> DataFrame:
    """Up to ``n`` rows: any rows, or the first ``n`` in ``order_by`` order for a
    repeatable preview (a top-n, not a full sort)."""
    cols = list(order_by or [])
    return (df.orderBy(*cols) if cols else df).limit(n)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df
