"""Latest row per key (precombine).

Picks, per key, the row with the greatest ordering tuple, as
``row_number() OVER (PARTITION BY key ORDER BY order DESC, payload DESC) = 1``.
Spark plans this with a partial ``WindowGroupLimit`` before the shuffle: each map
task sorts its rows and keeps one per key, so a hot key's rows are reduced to one
per task before anything crosses the network, and no task ever holds all rows of
a key.  Ties on the ordering tuple are broken by the payload values themselves
(greatest first, NULLs last), so among rows that differ only outside the ordering
one whole row wins -- the same one under any partitioning -- and exact repeats
collapse to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple, NULLs lowest.

    ``order_by`` may hold column names or expressions.  ``keep`` lists the output
    columns besides the key, by default all other columns of ``df`` in their order.
    """
    keys = _as_list(key)
    payload = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    ties = [F.col(c) for c in payload if c not in {o for o in order_by if isinstance(o, str)}]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in [*order, *ties]])
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).select(*keys, *payload)
