"""Exact search for the vectors with the largest inner products, by groups of like length.

Queries and vectors are dealt to a grid of bounded cells.  In a cell, vectors are ordered
by length and cut into buckets.  A query's k-th best score so far, divided by its own
length and a bucket's greatest, is the cosine that a vector of the bucket must reach:

* above 1, no vector there or later can enter the result, and the query is done;
* high, the query's largest coordinate leaves a narrow range for that of a partner, and
  only the vectors in that range are multiplied;
* low, all vectors of the bucket that are long enough are multiplied, many queries at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_ROWS = 2048
_QUERIES_AT_ONCE = 512
# In a bucket, no vector is shorter than this share of the longest.
_LENGTH_SPREAD = 0.8
# Looking up one query's range costs about as much as multiplying it with so many vectors at once.
_RANGE_COST = 400
_LARGE = np.iinfo(np.int64)
_SLACK = 1 + 1e-9


def _matrix(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of all components, vectors filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products of all rows of ``a`` and ``b``; doubles are exact below 2**53."""
    if exact:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, _LARGE.min + 1, _LARGE.max).astype(np.int64)


class _Best:
    """The k best partners of each query so far: greatest score, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.row, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(queries, _LARGE.min)

    def add(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        row, score, ids = (np.concatenate(pair) for pair in ((self.row, row), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[rank < self.k]
        self.row, self.score, self.ids = row[rank < self.k], score[kept], ids[kept]
        last = rank == self.k - 1
        self.least[row[last]] = score[order[last]]


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> _Best:
    """The k best of ``vectors`` for each query, the query's own id left out."""
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    exact = lengths.max(initial=0) * query_lengths.max(initial=0) < 2**52
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    focus = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(queries), int)
    best, start = _Best(len(queries), k), 0

    def offer(rows: np.ndarray, a: int, columns: np.ndarray | slice) -> None:
        """Multiply some queries with some vectors of the bucket at ``a``, and keep the best."""
        names = ids[a:end][columns]
        scores = _products(queries[rows], vectors[a:end][columns], exact)
        scores[query_ids[rows][:, None] == names] = _LARGE.min
        least = best.least[rows]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > _LARGE.min))
        best.add(rows[row], scores[row, column], names[column])

    while start < len(ids):
        longest = lengths[start]
        end = min(start + _BUCKET_ROWS, len(ids) - np.searchsorted(lengths[::-1], _LENGTH_SPREAD * longest))
        end = max(end, start + 1)
        least = best.least.astype(np.float64)
        open_ = np.flatnonzero(query_lengths * longest * _SLACK >= least)
        if not len(open_):
            break
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(least[open_] / (query_lengths[open_] * longest * _SLACK)).clip(0, 1)
            own = np.nan_to_num(queries[open_, focus[open_]] / query_lengths[open_])
        reach = np.sqrt((1 - cosine**2) * (1 - np.minimum(own**2, 1))) + 1e-9
        # The coordinate of any vector within the angle; around the axis itself it may be anything beyond.
        low = np.where(own <= -cosine, -1 - 1e-9, own * cosine - reach)
        high = np.where(own >= cosine, 1 + 1e-9, own * cosine + reach)
        narrow = (cosine > 0.5) & (end - start > _RANGE_COST)
        by_range = np.zeros(len(open_), bool)
        for i in np.flatnonzero(narrow):
            unit = vectors[start:end, focus[open_[i]]] / np.maximum(lengths[start:end], 1e-300)
            near = np.flatnonzero((unit >= low[i]) & (unit <= high[i]))
            if len(near) + _RANGE_COST < end - start:
                by_range[i] = True
                if len(near):
                    offer(open_[i : i + 1], start, near)
        rest = open_[~by_range]
        if len(rest):
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.nan_to_num(best.least[rest] / (query_lengths[rest] * _SLACK), posinf=0).clip(0).min()
            long_enough = end - start - np.searchsorted(lengths[start:end][::-1], needed)
            offer(rest, start, slice(0, max(long_enough, 0)))
        start = end
    return best


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024, key: str = "vec_id", vector: str = "embedding", cell_rows: int = 65_536
) -> DataFrame:
    """Per query its ``k`` vectors of largest inner product: ``query_id``, ``rank`` (from 1),
    the vector's ``key`` and ``score``; equal scores rank by the smaller key.

    Components become floor(scale * x) first, and products are exact integers; beyond 64 bits
    they count as the largest or smallest such number.  Short vectors are filled up with zeros.
    Vectors that are NULL or hold a NULL, NaN or infinite component take no part, nor do rows
    without a key.  A query is never its own partner.  Of queries that repeat a key, the one
    with the greatest vector is asked; repeated vectors are partners once each.  Empty tables
    give no rows, and other columns are ignored.

    Every task compares at most ``cell_rows`` queries with about as many vectors.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))

    asked = usable(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    offered = usable(vectors)
    count, width = offered.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked_count, asked_width = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, asked_width or 0)
    lanes = max(-(-count // cell_rows), min(spark.sparkContext.defaultParallelism, -(-count // _BUCKET_ROWS)), 1)
    groups = max(-(-asked_count // cell_rows), 1)

    def best_of_cell(asked: pa.Table, offered: pa.Table) -> pa.Table:
        ids, matrix = offered.column("id").to_numpy(), _matrix(offered.column("vector"), width, scale)
        names, found = asked.column("id").to_numpy(), []
        for at in range(0, len(names) if len(ids) else 0, _QUERIES_AT_ONCE):
            part = asked.slice(at, _QUERIES_AT_ONCE)
            best = _search(names[at : at + _QUERIES_AT_ONCE], _matrix(part.column("vector"), width, scale), ids, matrix, k)
            found.append((names[at + best.row], best.ids, best.score))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    # Every query meets every lane of vectors once, in a cell of its own.
    row = F.monotonically_increasing_id()
    left = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    right = offered.withColumn("lane", F.pmod(row, F.lit(lanes).cast("long"))).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    found = left.groupBy("lane", "group").cogroup(right.groupBy("lane", "group")).applyInArrow(best_of_cell, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
