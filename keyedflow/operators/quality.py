"""Row validation with quarantine.

Each check is a named boolean Column that is true when a row *fails*.  A row's
``failed_checks`` lists every failed check by name; rows with none pass.  Writing
both outcomes is one pass: the checked rows are written partitioned by outcome,
so the passed rows and the quarantine are two folders of one write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "failed_checks"
OUTCOME = "outcome"
PASSED = "passed"
QUARANTINED = "quarantined"


def with_failed_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_checks``: the names of the checks a row fails, in check order."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    return df.withColumn(FAILED, F.filter(F.array(*names), lambda x: x.isNotNull()))


def write_checked(df: DataFrame, checks: Mapping[str, Column], path: str) -> None:
    """Write every row once, under ``outcome=passed`` or ``outcome=quarantined``."""
    checked = with_failed_checks(df, checks)
    out = checked.withColumn(
        OUTCOME, F.when(F.size(FAILED) == 0, F.lit(PASSED)).otherwise(F.lit(QUARANTINED))
    )
    out.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)


def passed_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows failing no check, columns unchanged."""
    return with_failed_checks(df, checks).filter(F.size(FAILED) == 0).drop(FAILED)


def quarantined_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows failing at least one check, with ``failed_checks``."""
    return with_failed_checks(df, checks).filter(F.size(FAILED) > 0)
