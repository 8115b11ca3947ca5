"""Suffix arrays of byte strings by induced sorting, and the prefixes that neighbours share.

A suffix is smaller (S) or larger (L) than the one after it.  Once the leftmost smaller
suffixes of each run are sorted, two sweeps over the first bytes place all others: each
suffix is put down by the suffix that follows it in the text.  The sweeps handle all
suffixes with the same first byte at once.
"""

from __future__ import annotations

import numpy as np

from keyedflow.llm.shingles import polynomial_sums, range_hashes


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is."""
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    at = change[np.searchsorted(change, np.arange(len(text)))]
    return (at == len(text) - 1) | (text[at] < text[np.minimum(at + 1, len(text) - 1)])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones sorted within each first byte."""
    size = int(text.max()) + 1
    empty = [seeds[:0]]
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    sorted_seeds = seeds[np.argsort(text[seeds], kind="stable")]
    cuts = np.searchsorted(text[sorted_seeds], np.arange(size + 1))

    def place(suffixes: np.ndarray, into: list[list[np.ndarray]]) -> None:
        order = suffixes[np.argsort(text[suffixes], kind="stable")]
        first = text[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(order) else []
        for start, end in zip(starts, [*starts[1:], len(order)]):
            into[first[start]].append(order[start:end])

    def sweep(byte: int, waiting: list[np.ndarray], rest: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> np.ndarray:
        """Completes one byte's suffixes of a kind; they and ``rest`` place the ones before them."""
        done, front = [], np.concatenate(waiting or empty)
        while len(front):
            done.append(front)
            before = front[front > 0] - 1
            front = before[(text[before] == byte) & (smaller[before] == kind)]
        own = np.concatenate(done or empty)
        for suffixes in (own, rest):
            before = suffixes[suffixes > 0] - 1
            place(before[(text[before] != byte) & (smaller[before] == kind)], into)
        return own

    # The last suffix is followed by nothing, so nothing but a seed could put it down.
    for byte in range(size):
        larger[byte] = [sweep(byte, larger[byte], sorted_seeds[cuts[byte] : cuts[byte + 1]], False, larger)]
    placed: list[list[np.ndarray]] = [[] for _ in range(size)]
    last = len(text) - 1
    placed[text[last]].append(np.array([last]))
    for byte in reversed(range(size)):
        placed[byte] = [sweep(byte, placed[byte], larger[byte][0][::-1], True, placed)]
    return np.concatenate([part for byte in range(size) for part in (larger[byte][0], placed[byte][0][::-1])])


def _order_by_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a string of names in order of their first ``depth`` names at least."""
    ranks, length = names.astype(np.int64), 1
    while True:
        following = np.append(ranks[length:] + 1, np.zeros(min(length, len(ranks)), np.int64))
        keys = ranks * (len(ranks) + 2) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.append(0, np.cumsum(keys[order][1:] != keys[order][:-1]))
        length *= 2
        if length >= depth or fresh[-1] == len(ranks) - 1:
            return order
        ranks[order] = fresh


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of ``text`` (small unsigned numbers) in order of its first ``depth`` at least.

    The text must end with a number that is smaller than all others and occurs nowhere else.
    """
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Sort the pieces from one leftmost smaller suffix to the next, and name them in order.
        order = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        pieces = order[is_leftmost[order]]
        ends = np.append(leftmost[1:] + 1, len(text))
        end = np.zeros(len(text), np.int64)
        end[leftmost] = ends
        sums = polynomial_sums(text)
        hashes = range_hashes(sums, pieces, end[pieces])
        sizes = end[pieces] - pieces
        names = np.zeros(len(text), np.int64)
        names[pieces] = np.append(0, np.cumsum((hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1])))
        # Pieces overlap in one byte and span three at least.
        leftmost = leftmost[_order_by_names(names[leftmost], depth // 2 + 1)]
    return _induce(text, smaller, leftmost)


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """In text order, whether each suffix shares its first ``length`` numbers with a neighbour in ``order``."""
    sums = polynomial_sums(text)
    whole = order + length <= len(text)
    hashes = range_hashes(sums, order, np.minimum(order + length, len(text)))
    common = (hashes[1:] == hashes[:-1]) & whole[1:] & whole[:-1]
    shared = np.zeros(len(text), bool)
    shared[order[1:][common]] = True
    shared[order[:-1][common]] = True
    return shared
