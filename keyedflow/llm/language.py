"""Identify the language of texts with a string kernel.

Two texts are alike when they hold the same character n-grams: the kernel counts the
n-grams of one to three letters present in both, over the geometric mean of how many
each holds.  A bounded sample of labelled texts trains one ridge regression per language
on the kernel values to a few landmark texts (Nyström features).  The kernel is a dot
product of presence vectors, so landmarks and regressions fold into one weight matrix,
and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
_GRAM_BITS = 14
_LONGEST_GRAM = 3
_SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """One column of ``weights`` and one entry of ``bias`` for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each whole text holds, and whether it has a letter at all.

    Letters are compared in lower case; everything between two words is one space.
    """
    joined = "\0".join(text.replace("\0", " ") for text in texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.cumsum(codes == 0, dtype=np.int32)
    letter = _letters()[codes]
    worded = np.zeros(len(texts), bool)
    worded[owner[letter]] = True

    keep = letter.copy()
    keep[1:] |= letter[:-1]  # a word and the one sign after it
    owner, codes = owner[keep], np.where(letter, codes, _SPACE)[keep]
    present = np.zeros((len(texts), 1 << _GRAM_BITS), bool)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, _LONGEST_GRAM + 1):
        if len(codes) < n:
            break
        grams = grams[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :].astype(np.uint32) + np.uint32(n)
        whole = owner[: len(grams)] == owner[n - 1 :]
        slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _GRAM_BITS)
        present[owner[: len(grams)][whole], slots[whole]] = True
    return present, worded


def _unit(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(present: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features of labelled texts."""
    languages = sorted(set(labels))
    rows = _unit(present)
    marks = rows[np.random.default_rng(0).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = values > 1e-6 * values.max(initial=0)
    to_features = vectors[:, sound] / np.sqrt(values[sound])
    features = np.hstack([(rows @ marks.T) @ to_features, np.ones((len(rows), 1))])
    targets = np.array([[1.0 if label == language else -1.0 for language in languages] for label in labels])
    # Every language weighs the same, however many texts it has.
    weight = np.array([1 / labels.count(label) for label in labels])[:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (targets * weight))
    return LanguageModel(languages, (marks.T @ (to_features @ solved[:-1])).astype(np.float32), solved[-1].astype(np.float32))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score (0 to 1) of each text; ``und`` and 0 without a letter or a model."""
    present, worded = gram_presence([text or "" for text in texts])
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    margins = _unit(present) @ model.weights + model.bias
    odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
    scores = np.where(worded, odds.max(axis=1) / odds.sum(axis=1), 0.0)
    best = margins.argmax(axis=1)
    return [model.languages[b] if w else UNKNOWN for b, w in zip(best, worded)], scores.astype(float).tolist()


def _batches(texts: list, rows: int = 256, chars: int = 2_000_000) -> Iterator[list]:
    """Cuts a list of texts so that each part holds few rows and, a long text aside, few characters."""
    part, size = [], 0
    for text in texts:
        if part and (len(part) == rows or size + len(text or "") > chars):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", per_language: int = 500, landmarks: int = 256) -> LanguageModel:
    """A model from about ``per_language`` texts of each label (at most twice as many in all).

    Rows are picked by a hash of their text, so the sample is the same on every run; only
    presence vectors of fixed size reach the driver.  Rows without text or label are ignored.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << _GRAM_BITS, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("label")) * (1 << 20))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _batches(batch.column(0).to_pylist()):
                bits = [x.tobytes() for x in np.packbits(gram_presence(texts)[0], axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column(1).slice(at, len(texts))], names=["bits", "label"])
                at += len(texts)

    sample = picked.mapInArrow(presence, "bits binary, label string").limit(2 * per_language * len(counts)).collect()
    sample.sort()
    present = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in sample), np.uint8).reshape(len(sample), -1), axis=1)
    return fit(present, [r["label"] for r in sample], landmarks)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    NULL, empty and letterless texts give ``und`` with score 0.  Columns of these two names
    in ``docs`` are replaced; all others are kept, repeated rows included.
    """
    kept = docs.drop("lang_pred", "score")
    names = [*kept.columns, "lang_pred", "score"]
    at = names.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(model, texts) for texts in _batches(batch.column(at).to_pylist())]
            languages = pa.array([x for found_names, _ in found for x in found_names], pa.string())
            scores = pa.array([x for _, values in found for x in values], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], names=names)

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema)


def held_out(key: Column) -> Column:
    """Whether a key belongs to the fifth of all rows that no model learns from; NULL keys do."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))
