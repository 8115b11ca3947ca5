"""Keyed merge: ``MERGE INTO target USING source ON key`` as a DataFrame plan.

Rules are SQL expressions (or Columns) over the qualifiers ``target`` and
``source``, as in a MERGE statement::

    merge(profiles, snapshot, "userId",
          update={"persona": "struct(source.favoriteEsports)",
                  "updatedAt": "source.updatedAt"},
          insert={"userId": "source.userId", "info": "NULL",
                  "persona": "struct(source.favoriteEsports)",
                  "updatedAt": "source.updatedAt"})

* matched keys (optionally only where ``matched_condition`` holds) take the
  ``update`` assignments; unassigned columns keep the target's value;
* source-only keys are inserted from ``insert`` (unassigned columns NULL), unless
  ``insert`` is None;
* target-only keys pass through unchanged, and nothing is deleted.

Values are fitted to the target schema by name: timestamps assigned to integer
columns become epoch seconds (times without a zone are taken as UTC), structs are cast
to the target's struct type.

The source must hold at most one row per key (use ``latest_per_key`` first).
A large source is merged with one shuffled full outer join.  A source proven small
is broadcast instead: the target is scanned twice but never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.columns import utc_instant

_IN_T = "__in_target"
_IN_S = "__in_source"

Rule = str | Column


def _expr(rule: Rule) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def fit(col: Column, source_type: T.DataType, target_type: T.DataType) -> Column:
    """Convert a value to a target column type the way an assignment would."""
    if source_type == target_type:
        return col
    if isinstance(source_type, T.TimestampNTZType) and isinstance(target_type, (T.TimestampType, T.LongType, T.IntegerType)):
        return fit(utc_instant(col), T.TimestampType(), target_type)
    if isinstance(source_type, T.TimestampType) and isinstance(target_type, (T.LongType, T.IntegerType)):
        return F.unix_seconds(col).cast(target_type)
    if isinstance(source_type, T.StructType) and isinstance(target_type, T.StructType):
        have = {f.name: f.dataType for f in source_type.fields}
        fields = [
            (fit(col[f.name], have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target_type.fields
        ]
        return F.when(col.isNotNull(), F.struct(*fields))
    return col.cast(target_type)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` in the columns, order and types of ``schema``, matched by name.

    Missing columns and struct fields become typed NULLs; extra ones are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(fit(F.col(f.name), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


_TYPE_CACHE: dict[tuple, dict[str, T.DataType]] = {}


def _rule_types(joined: DataFrame, rules: Mapping[str, Rule]) -> dict[str, T.DataType]:
    """Result types of the rules over the joined rows.

    Resolving them means analysing the whole plan, so results for SQL-text rules
    are remembered per input schema: a loop of merges analyses them once.
    """
    if not rules:
        return {}
    memo = None
    if all(isinstance(r, str) for r in rules.values()):
        memo = (joined.schema.json(), tuple(rules.items()))
        if memo in _TYPE_CACHE:
            return _TYPE_CACHE[memo]
    probe = joined.select(*[_expr(r).alias(f"__r{i}") for i, r in enumerate(rules.values())])
    types = {name: probe.schema.fields[i].dataType for i, name in enumerate(rules)}
    if memo is not None:
        _TYPE_CACHE[memo] = types
    return types


def _assignments(
    joined: DataFrame,
    schema: T.StructType,
    key: str,
    update: Mapping[str, Rule],
    insert: Mapping[str, Rule] | None,
    do_update: Column,
    is_insert: Column,
) -> list[Column]:
    up_types = _rule_types(joined, update)
    in_types = _rule_types(joined, insert or {})
    out = []
    for f in schema.fields:
        tgt = F.col(f"target.{f.name}")
        if f.name == key and f.name not in update:
            new_key = _expr(insert[key]) if insert and key in insert else F.col(f"source.{key}")
            out.append(F.when(is_insert, new_key.cast(f.dataType)).otherwise(tgt).alias(f.name))
            continue
        col = tgt
        if insert is not None:
            if f.name in insert:
                ins = fit(_expr(insert[f.name]), in_types[f.name], f.dataType)
            else:
                ins = F.lit(None).cast(f.dataType)
            col = F.when(is_insert, ins).otherwise(col)
        if f.name in update:
            upd = fit(_expr(update[f.name]), up_types[f.name], f.dataType)
            col = F.when(do_update, upd).otherwise(col)
        out.append(col.alias(f.name))
    return out


def merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update: Mapping[str, Rule],
    insert: Mapping[str, Rule] | None,
    matched_condition: Rule | None = None,
    broadcast_max_rows: int = 0,
    small_source: bool | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``; returns rows in the target schema.

    ``insert=None`` adds no keys (update only).  ``broadcast_max_rows`` > 0 lets a
    source proven to hold at most that many rows be merged by broadcast instead of
    a shuffle; the count is one short job, so pass a persisted source.  A caller
    that already knows the source's size passes ``small_source`` instead.
    """
    schema = target.schema
    t = target.withColumn(_IN_T, F.lit(True)).alias("target")
    s = source.withColumn(_IN_S, F.lit(True)).alias("source")
    cond = F.col(f"target.{key}") == F.col(f"source.{key}")
    in_s = F.col(f"source.{_IN_S}").isNotNull()

    def gate(matched: Column) -> Column:
        if matched_condition is None:
            return matched
        return matched & F.coalesce(_expr(matched_condition), F.lit(False))

    if small_source is None:
        small_source = broadcast_max_rows > 0 and is_small(source, broadcast_max_rows)
    if not small_source:
        how = "full_outer" if insert is not None else "left"
        joined = t.join(s, cond, how)
        in_t = F.col(f"target.{_IN_T}").isNotNull()
        is_insert = in_s & ~in_t
        return joined.select(
            *_assignments(joined, schema, key, update, insert, gate(in_t & in_s), is_insert)
        )

    # Small source: one pass over the target with the source broadcast applies the
    # updates; the inserts are the source keys missing from the matched-key set,
    # which is no larger than the source, so no side of the target is shuffled.
    left = t.join(F.broadcast(s), cond, "left")
    updated = left.select(*_assignments(left, schema, key, update, None, gate(in_s), F.lit(False)))
    if insert is None:
        return updated
    src_keys = source.select(F.col(key).alias("__k"))
    matched_keys = target.select(F.col(key).alias("__k")).join(F.broadcast(src_keys), "__k", "left_semi")
    new_rows = s.join(F.broadcast(matched_keys), F.col(f"source.{key}") == F.col("__k"), "left_anti")
    return updated.unionByName(_insert_only(new_rows, schema, key, insert))


def _insert_only(new_rows: DataFrame, schema: T.StructType, key: str, insert: Mapping[str, Rule]) -> DataFrame:
    """Rows built from the insert rules alone (no target side exists)."""
    types = _rule_types(new_rows, insert)
    cols = []
    for f in schema.fields:
        if f.name in insert:
            cols.append(fit(_expr(insert[f.name]), types[f.name], f.dataType).alias(f.name))
        elif f.name == key:
            cols.append(F.col(f"source.{key}").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new_rows.select(*cols)


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
