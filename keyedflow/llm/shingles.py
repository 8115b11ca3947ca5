"""Hashed word shingles of texts, many texts at a time.

Words are what lies between white space (space and the control characters tab to
carriage return), with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 257, dtype=np.uint64)
_BASE, _BASE_INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 2**64)


# Tables and sums are built for so many bytes at a time, so a worker holds little between its tasks.
_BLOCK = 1 << 16


@lru_cache(maxsize=2)
def _first_powers(base: int) -> np.ndarray:
    powers = np.full(_BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, size: int) -> np.ndarray:
    """The powers 0 to ``size`` of ``base``, at least."""
    low = _first_powers(base)
    if size <= _BLOCK:
        return low
    high = np.full(size // _BLOCK + 1, low[_BLOCK], np.uint64)
    high[0] = 1
    return np.multiply.outer(np.multiply.accumulate(high), low[:_BLOCK]).ravel()


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def polynomial_sums(data: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Running sums from which ``range_hashes`` hashes any range of ``data`` (numbers up to 256)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_VALUES if values is None else values)[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the content of each range, wherever it lies."""
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums) - 1)[starts])


def _hashed_words(data: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` of ordered words, with sums over a block of the data at a time."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        after = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        sums = polynomial_sums(data[first : ends[after - 1]], values)
        hashes[at:after] = range_hashes(sums, starts[at:after] - first, ends[at:after] - first)
        at = after
    return hashes


def word_hashes(texts: list[bytes], ignore: bytes = b"") -> tuple[np.ndarray, ...]:
    """All words of the texts in a row: the joined bytes, each word's first byte and end in them,
    a 64-bit hash of each word in lower case, and each text's first word (with the total at the end).

    Bytes in ``ignore`` do not count at the ends of a word; words of nothing else are left out.
    """
    joined = b"\n" + b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    values = _BYTE_VALUES
    if ignore:
        counted = ~space
        values = values.copy()
        values[list(ignore)] = 0
        counted &= values[data] != 0
        places = np.append(np.flatnonzero(counted), len(data))
        starts = places[np.searchsorted(places, starts)]
        starts, ends = starts[starts < ends], ends[starts < ends]
    words = _hashed_words(np.frombuffer(joined.lower(), np.uint8), values, starts, ends)
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return data, starts, ends, words, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row."""
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(total)


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct hashed ``width``-word shingles, sorted; with fewer words, the whole
    sequence as one; without words, none."""
    *_, words, first = word_hashes(texts)
    shingles = sequence_hashes(words, width) if len(words) >= width else words[:0]
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        count = end - start
        if count >= width:
            sets.append(np.unique(shingles[start : end - width + 1]))
        elif count:
            sets.append(sequence_hashes(words[start:end], count))
        else:
            sets.append(words[:0])
    return sets


def in_parts(texts: list[str | None], rows: int = 2000, size: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts as UTF-8 (NULL as empty), in parts of few rows and, a long text aside, few bytes."""
    part, total = [], 0
    for text in texts:
        encoded = (text or "").encode()
        if part and (len(part) == rows or total + len(encoded) > size):
            yield part
            part, total = [], 0
        part.append(encoded)
        total += len(encoded)
    if part:
        yield part
