"""Validity history of a keyed table: one row per key and commit that changed it.

Each commit's winning row of a key is valid from the commit's ``committed_at``
until the key's next commit, or open (NULL) for the current row.  The window is
partitioned by key and ordered by commit: after the per-commit precombine a key
has at most one row per commit, so a window partition is bounded by the number
of commits, not by the key's change volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(per_commit: DataFrame, key: str, committed_at: str = "committed_at") -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` to rows that are unique per (key, commit).

    Commits order by ``committed_at``, then ``commit_id``.
    """
    w = Window.partitionBy(key).orderBy(F.col(committed_at), F.col("commit_id"))
    return per_commit.withColumn("valid_from", F.col(committed_at)).withColumn(
        "valid_to", F.lead(F.col(committed_at)).over(w)
    )
