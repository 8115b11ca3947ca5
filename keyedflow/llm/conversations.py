"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation, the assistant's last.  Rows are kept (K), given the other role (R) or deleted
(D), and empty turns are inserted (I).  Of equally cheap repairs, the one whose edits spell
the least text is taken.

Each row extends the cheapest edits that lead to each of four states, so the edits form a
tree of linked nodes that share their beginnings.  A node knows its ancestors at distances
of powers of two and a rolling hash of the edits down to it, so two equally cheap sequences
are compared by a search for their longest common prefix, which is then verified.  As soon as all
states have a prefix in common it is decided: its turns are handed on and forgotten, so a
very long conversation never has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
_TRUNCATED_COST = 5
_ROLES = {"u": "user", "a": "assistant"}
# What may follow the start, a system turn, a user turn and an assistant turn, and the state that it leads to.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
# From any state, deleting a turn and inserting two brings an audit where any other state's could go on.
_HOPELESS = _COST[DELETE] + 2 * _COST[INSERT]
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
_DECIDE_EVERY = 64


class Node:
    """The last edit of a sequence, linked to the one before it."""

    __slots__ = ("edit", "turn", "depth", "hash", "up")

    def __init__(self, parent: Node | None, edit: str = "", turn: tuple[str, str] | None = None):
        self.edit, self.turn = edit, turn
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * _BASE + ord(edit)) % _MODULUS if parent else 0
        self.up = []
        while parent:
            self.up.append(parent)
            parent = parent.up[len(self.up) - 1] if len(parent.up) >= len(self.up) else None

    def ancestor(self, depth: int) -> Node:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def _same(a: Node, b: Node) -> bool:
    """Whether two nodes of one depth and hash really end equal sequences."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.up[0], b.up[0]
    return True


def common_prefix(a: Node, b: Node) -> int:
    """The number of edits that both sequences begin with."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    if a.hash != b.hash:
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        a, b = a.up[0], b.up[0]
    while not _same(a, b):
        a, b = a.up[0], b.up[0]
    return a.depth


def less(a: Node, b: Node) -> bool:
    """Whether the edits of ``a`` spell a lesser text than those of ``b``."""
    if a is b:
        return False
    depth = common_prefix(a, b)
    if depth == min(a.depth, b.depth):
        return a.depth < b.depth
    return a.ancestor(depth + 1).edit < b.ancestor(depth + 1).edit


@dataclass
class Repair:
    """The cheapest edits of one conversation, fed a row at a time."""

    states: dict[int, tuple[int, Node]] = field(default_factory=lambda: {_START: (0, Node(None))})
    fed: int = 0

    def __post_init__(self) -> None:
        self._insert()

    def _offer(self, states: dict, state: int, cost: int, parent: Node, edit: str, turn: tuple[str, str] | None) -> bool:
        known = states.get(state)
        if known and known[0] < cost:
            return False
        node = Node(parent, edit, turn)
        if known and known[0] == cost and not less(node, known[1]):
            return False
        states[state] = cost, node
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in sorted(self.states.items()):
                for initial, to in _NEXT[state].items():
                    if initial in _ROLES:
                        changed |= self._offer(self.states, to, cost + _COST[INSERT], node, INSERT, (_ROLES[initial], ""))

    def feed(self, role: str, text: str, must_go: bool, truncated: bool) -> list[Node]:
        """Take the next row; returns the edits that are decided now."""
        least = min(cost for cost, _ in self.states.values())
        states: dict[int, tuple[int, Node]] = {}
        extra = _TRUNCATED_COST if truncated else 0
        for state, (cost, node) in self.states.items():
            if cost > least + _HOPELESS:
                continue
            self._offer(states, state, cost + _COST[DELETE], node, DELETE, None)
            if must_go:
                continue
            for initial, to in _NEXT[state].items():
                if role[:1] == initial:
                    self._offer(states, to, cost + extra, node, KEEP, (role, text))
                elif initial in _ROLES:
                    self._offer(states, to, cost + extra + _COST[REROLE], node, REROLE, (_ROLES[initial], text))
        self.states = states
        self._insert()
        self.fed += 1
        return self._decided() if self.fed % _DECIDE_EVERY == 0 else []

    def _decided(self) -> list[Node]:
        nodes = [node for _, node in self.states.values()]
        depth = min(common_prefix(nodes[0], node) for node in nodes)
        while len({id(node.ancestor(depth)) for node in nodes}) > 1:
            depth -= 1
        done = _path(nodes[0].ancestor(depth))
        if done:
            # What is left grows anew from a root of its own, so the decided part can be freed.
            copies = {id(nodes[0].ancestor(depth)): Node(None)}
            for state, (cost, node) in self.states.items():
                for old in _path(node)[depth:]:
                    if id(old) not in copies:
                        copies[id(old)] = Node(copies[id(old.up[0])], old.edit, old.turn)
                self.states[state] = cost, copies[id(node)]
        return done

    def finish(self) -> tuple[int, list[Node]]:
        """The cost of the whole repair and the edits not returned so far."""
        ends = [self.states[s] for s in (_START, _ASSISTANT) if s in self.states]
        cost = min(cost for cost, _ in ends)
        best, *others = [node for c, node in ends if c == cost]
        for node in others:
            best = node if less(node, best) else best
        return cost, _path(best)


def _path(node: Node) -> list[Node]:
    path = []
    while node.up:
        path.append(node)
        node = node.up[0]
    return path[::-1]


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(rows: Iterator[tuple]) -> tuple:
    """What was wrong with one conversation and how it was repaired, from its rows in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    distinct = illegal = 0
    repair, audit, digest, written = Repair(), [], hashlib.sha256(), False

    def write(edits: list[Node]) -> None:
        nonlocal written
        audit.append("".join(node.edit for node in edits))
        for node in edits:
            if node.turn:
                digest.update((("\n" if written else "") + ":".join(node.turn)).encode())
                written = True

    for turn, role, text, fault in rows:
        if fault is None:
            continue
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        write(repair.feed(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits = repair.finish()
    write(edits)
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", present: str | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the least and the greatest.  ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no sentence end) count rows
    by their first fault; ``illegal`` counts neighbours whose roles don't follow each other.
    ``audit`` spells the edits, ``cost`` is their price, and ``repaired_sha256`` is the digest
    of the repaired ``role:text`` lines.

    Rows are taken by turn number, those without one first, then by role and text.  A NULL
    role or text counts as one space, and rows without a key form a conversation.  Rows whose
    ``present`` column is false only name their conversation; one of such rows alone has an
    empty repair.  An empty table gives no rows, and other columns are ignored.

    A conversation is read by one task, as its digest runs over all its turns in order, but it
    is sorted by Spark and streamed, so its length is not bounded by memory.
    """
    here = F.lit(True) if present is None else F.col(present)
    filled = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"), here.alias("here"))
    # One shuffle serves both orders: by content to find repeats, then by turn.
    repeats = Window.partitionBy("key", "here", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(~F.col("here"), F.lit(None).cast("string"))
        .when(last == "", "blank")
        .when(F.row_number().over(repeats) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    judged = rows.repartition("key").withColumn("fault", fault).select("key", "turn", "role", "text", "fault")
    ordered = judged.sortWithinPartitions("key", "turn", "role", "text")
    names = ["key", *(column.split()[0] for column in _REPORT.split(", "))]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            stream = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
            reports = ((name, *_report(row[1:] for row in rows)) for name, rows in groupby(stream, key=itemgetter(0)))
            for found in batched(reports, 1000):
                kinds = [first.column(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names)

    return ordered.mapInArrow(repair, f"key {turns.schema[key].dataType.simpleString()}, {_REPORT}").withColumnRenamed("key", key)
