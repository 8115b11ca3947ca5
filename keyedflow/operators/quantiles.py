"""Quantiles with a bound on the relative error of the value.

A rank-error sketch (``percentile_approx``) can land far from the true value where
the data is dense around the quantile.  This operator instead bounds the error
relative to the value itself, in the manner of the DDSketch paper (Masson, Rim and
Lee, VLDB 2019), built from native aggregations:

* each value ``x`` goes to a logarithmic bucket ``ceil(log_g |x|)`` with
  ``g = (1 + alpha) / (1 - alpha)``, kept apart by sign, with 0 in a bucket of
  its own;
* rows are counted per (group, bucket) with a map-side partial aggregate, so a
  group holds at most a few thousand buckets whatever its row count;
* a running count over each group's buckets, in value order, finds the bucket
  holding the rank-``ceil(p * n)`` value, and the bucket's midpoint
  ``2 g^i / (g + 1)`` is returned.

Every value in bucket ``i`` lies in ``(g^(i-1), g^i]``, so the returned value is
within ``alpha`` of the true quantile, relative to it.  The quantile is the
smallest value with at least a share ``p`` of the group's values at or below it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relative_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    alpha: float = 0.01,
) -> DataFrame:
    """Per group, one column per named probability: the quantile within ``alpha``.

    NULL values are ignored; a group with no values gets no row.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    x = F.col(value)
    sign = F.signum(x).cast("int")
    index = F.when(x != 0, F.ceil(F.log(F.abs(x)) / F.lit(log_gamma))).otherwise(F.lit(0)).cast("long")
    counts = (
        df.filter(x.isNotNull())
        .groupBy(*groups, sign.alias("sign"), index.alias("idx"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ordered = Window.partitionBy(*groups).orderBy("sign", F.col("sign") * F.col("idx"))
    whole = Window.partitionBy(*groups)
    running = counts.select(
        *groups,
        "sign",
        (F.col("sign") * F.col("idx")).alias("pos"),
        (F.col("sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("idx")) / F.lit(gamma + 1)).alias("estimate"),
        F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    picks = []
    for name, p in probabilities.items():
        rank = F.greatest(F.ceil(F.lit(p) * F.col("total")), F.lit(1))
        first = F.min(F.when(F.col("cum") >= rank, F.struct("sign", "pos", "estimate")))
        picks.append(first.getField("estimate").alias(name))
    return running.groupBy(*groups).agg(*picks)
