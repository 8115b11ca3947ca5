"""Ranked search, vector search and conversation repair against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import heapq
import math
import random
import re

import numpy as np
import pytest

from keyedflow.llm import conversations
from keyedflow.llm.conversations import Node, Repair, common_prefix, repair_conversations
from keyedflow.llm.ranked_search import rank_documents
from keyedflow.llm.vector_search import top_products


# ----------------------------------------------------------------------------
# Vectors


def plain_products(vectors: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    found = []
    for q in sorted(queries):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return found


@pytest.mark.parametrize("dims,spread", [(2, 0.1), (3, 2.0), (16, 0.5)])
@pytest.mark.parametrize("cell_rows", [500, 65_536])
def test_largest_products(spark, dims, spread, cell_rows):
    rng = np.random.default_rng(dims)
    points = rng.normal(size=(3000, dims)) * np.exp(spread * rng.normal(size=(3000, 1)))
    points[1::7] = points[0]
    vectors = dict(enumerate(points.tolist()))
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = top_products(frame, frame.where("vec_id % 300 = 0"), k=5, cell_rows=cell_rows)
    assert sorted(map(tuple, got.collect())) == plain_products(vectors, list(range(0, 3000, 300)), 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "a"), (1, None, "b"), (2, [1.0, None], "c"), (3, [nan, 1.0], "d"), (4, [inf, 1.0], "e"), (5, [2.0], "f"), (6, [], "g"), (7, [-1.0, 5.0], "h"), (None, [9.0, 9.0], "i"), (8, [1e12, 1e12], "j"), (9, [1e12, 1e12], "k")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(frame, frame.where("vec_id in (0, 8)")).collect()}
    large = int(1024 * 1e12) * 1024
    assert [got[0, i] for i in range(1, 6)] == [(8, large), (9, large), (5, 2 * 1024**2), (6, 0), (7, -(1024**2))]
    assert (0, 6) not in got and got[8, 1] == (9, 2**63 - 1)
    assert top_products(frame.limit(0), frame).count() == top_products(frame, frame.limit(0)).count() == 0


# ----------------------------------------------------------------------------
# Documents


def plain_ranking(docs: dict[int, str | None], questions: dict[int, str | None], k: int) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = {d: collections.Counter(terms(text)) for d, text in docs.items()}
    n, words = sum(1 for c in held.values() if c), sum(sum(c.values()) for c in held.values())
    holders = collections.Counter(t for c in held.values() for t in c)
    found = []
    for q, text in sorted(questions.items()):
        scores = []
        for d, c in held.items():
            m = 25 + 75 * sum(c.values()) * n // max(words, 1)
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]]
            if sum(parts) > 0:
                scores.append((-sum(parts), d))
        found += [(q, rank + 1, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("questions_at_once", [3, 10_000])
def test_ranked_documents(spark, questions_at_once):
    pick = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "aeiouÄßñ漢" for b in "bcdfgh0123"]
    text = lambda size: " ".join(pick.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=size))
    docs = {i: text(pick.choice([1, 5, 40, 300])) for i in range(400)}
    docs |= {400: None, 401: "", 402: " .,!", 403: docs[7], 404: docs[7], 405: docs[7].upper(), 406: text(40_000)}
    questions = {i: text(pick.choice([1, 4, 30])) for i in range(12)} | {12: None, 13: "unknown", 14: docs[7]}
    asked = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id long, text string, score int").repartition(3)
    got = rank_documents(frame, asked.union(asked), questions_at_once=questions_at_once)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, questions, 10)
    assert rank_documents(frame.limit(0), asked).count() == rank_documents(frame, asked.limit(0)).count() == 0


# ----------------------------------------------------------------------------
# Conversations

NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits of the best repair of (initial, must go, truncated), by search over all edits."""
    waiting, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(waiting)
        if at == len(rows) and state in (0, 3):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(5, "I", at, to) for initial, to in NEXT[state].items() if initial in "ua"]
        if at < len(rows):
            initial, must_go, truncated = rows[at]
            steps.append((2, "D", at + 1, state))
            for wanted, to in {} if must_go else NEXT[state].items():
                if wanted == initial:
                    steps.append((5 * truncated, "K", at + 1, to))
                if wanted in "ua":
                    steps.append((1 + 5 * truncated, "R", at + 1, to))
        for price, edit, i, to in steps:
            heapq.heappush(waiting, (cost + price, edits + edit, i, to))


@pytest.mark.parametrize("every", [1, 7, 64])
def test_cheapest_repair(monkeypatch, every):
    monkeypatch.setattr(conversations, "_DECIDE_EVERY", every)
    pick = random.Random(every)
    for _ in range(500):
        rows = [(pick.choice("suaax"), *pick.choice([(False, False), (False, False), (True, False), (False, True)])) for _ in range(pick.randint(0, pick.choice([4, 30])))]
        repair, edits = Repair(), []
        for initial, must_go, truncated in rows:
            edits += repair.feed(initial, "", must_go, truncated)
        cost, rest = repair.finish()
        assert (cost, "".join(node.edit for node in edits + rest)) == cheapest(rows)


def test_long_conversations_are_decided_as_they_go():
    repair = Repair()
    decided = sum(len(repair.feed("ua"[i % 2], "", i % 10 == 3, False)) for i in range(10_000))
    assert decided > 9_900 and max(node.depth for _, node in repair.states.values()) < 200


def test_common_prefix_is_verified_where_hashes_collide(monkeypatch):
    monkeypatch.setattr(conversations, "_MODULUS", 1)
    root = Node(None)

    def spell(edits: str) -> Node:
        node = root
        for edit in edits:
            node = Node(node, edit)
        return node

    assert common_prefix(spell("KKDKR"), spell("KKDRRK")) == 3
    assert common_prefix(spell("K"), spell("D")) == 0
    assert common_prefix(spell("KDI"), spell("KD")) == 2


def test_reports(spark):
    # Made-up turns with the faults that the columns count.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", " \t"), (2, 4, "assistant", "Two, and"), (2, 6, "assistant", "Three."),
        (3, None, "user", "No number."), (4, 5, None, None), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    frame = spark.createDataFrame([(*r, r[0] != 4, 0) for r in rows], "conv_id long, turn long, role string, text string, present boolean, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(frame, present="present").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello. \n")),
        2: (3, 1, 1, 1, 3, 6, "KDDDK", digest("user:One?\nassistant:Three.")),
        3: (0, 0, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A.\nassistant:B.")),
    }
    assert {r.conv_id: r.blank for r in repair_conversations(frame).collect()}[4] == 1
    assert repair_conversations(frame.limit(0)).count() == 0
