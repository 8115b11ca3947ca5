"""Token ids of many texts, encoded once per distinct word.

A byte-level BPE vocabulary splits text before each single space that a word
follows, so a text's ids are the ids of its space-separated words in order.  Words
repeat, so their ids are remembered; the vocabulary's own encoder handles new words,
a batch at a time, and whole texts with runs of white space, where words are not
independent, or with a token that was added to the vocabulary, such as an end mark.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DEPENDENT_SPACE = re.compile(r"\s (?:\s|$)")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering up to ``max_words`` words.

    ``added_tokens`` have one id each wherever they stand in a text.
    """

    def __init__(self, ranks_file: str, added_tokens: Mapping[str, int] | None = None, max_words: int = 300_000):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(added_tokens or {}))
        self._opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self._opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def forget(self) -> None:
        """Let go of the remembered words."""
        self._words.clear()

    def _learn(self, words: set[str]) -> None:
        plain = []
        for word in words:
            if word.split() == [word]:
                plain.append(word)
            else:
                self._words[word] = self._encode(" " + word)
        if plain:
            ids = np.array(self._bpe.encode_ordinary(" " + " ".join(plain)), "<u4")
            cuts = (4 * np.flatnonzero(self._opens_word[ids])).tolist()
            blob = ids.tobytes()
            self._words.update(zip(plain, map(blob.__getitem__, map(slice, cuts, [*cuts[1:], len(blob)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._words) > self._max_words:
            self._words.clear()
        whole = lambda text: _DEPENDENT_SPACE.search(text) or any(token in text for token in self._bpe.special_tokens_set)
        split = [None if whole(text) else text.split(" ") for text in texts]
        self._learn({word for words in split if words for word in words[1:]} - self._words.keys())
        return [
            self._encode(text) if words is None
            else self._encode(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))
            for text, words in zip(texts, split)
        ]


def read_added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as source:
        return {token["content"]: token["id"] for token in json.load(source)["added_tokens"]}


@lru_cache(maxsize=2)
def text_encoder(ranks_file: str, added_tokens: tuple[tuple[str, int], ...] = ()) -> TextEncoder:
    """The worker process's encoder for a file of BPE ranks."""
    return TextEncoder(ranks_file, dict(added_tokens))
