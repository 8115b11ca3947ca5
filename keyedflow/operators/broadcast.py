"""Broadcast a join side only when its size is proven small.

A commit log or a batch's bucket list is usually tiny, but nothing bounds it in
general.  ``broadcast_if_small`` counts at most ``max_rows + 1`` rows (a short job
that stops early) and hints a broadcast only below the bound; above it the side is
left to Spark's shuffle join, so a large side never lands whole on every executor.
In that join a commit holding a large share of the rows is one skewed partition,
which adaptive execution's skew-join handling splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast sides here are narrow (commit ids and times, a few columns): half a
# million rows stay within tens of MB on every executor.
DEFAULT_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it holds at most ``max_rows`` rows, else ``df`` itself."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
