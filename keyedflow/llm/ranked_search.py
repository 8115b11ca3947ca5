"""Exact ranked search for many questions, by sequential reads of impact-sorted lists.

A first pass over the documents stores, for each, its length and how often it holds the
questions' terms, and counts over them give every term's weight.  Then each task takes its
documents in blocks and sorts a block's occurrences by what they add to a score.

For a question, the lists of its terms are read from the greatest impact down.  What was
read is a document's lower bound; the last impact read from each list in which it has not
turned up is what it may still gain.  Documents that can't reach the k best leave, and
reading goes on until no unread document can enter and every document left has its final
score.  The best of earlier blocks count from the start, and the best of all tasks are
ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import new_run_folder

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_PIECE = 1_000_000
_BLOCK_DOCS = 8192
_FIRST_READ = 256


def _terms(text: str) -> Iterator[list[bytes]]:
    """The text's terms in order, A-Z in lower case, a piece of the text at a time."""
    data, at = text.encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _counted(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document its number of terms, the numbered ones among them, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes, terms, times = [], [0], [], []
            for value in batch.column(1):
                total, found = 0, Counter()
                for words in _terms(value.as_py() or ""):
                    total += len(words)
                    found.update(map(numbers.get, words, repeat(-1)))
                found.pop(-1, None)
                totals.append(total)
                terms.extend(found.keys())
                times.extend(found.values())
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(v, kind)) for v, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], names=["id", "n", "terms", "times"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


class _Lists:
    """A block's occurrences by term, greatest impact first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, docs: int, words: int):
        self.ids = ids
        norm = 25 + 75 * lengths * docs // max(words, 1)
        doc = np.repeat(np.arange(len(ids)), sizes)
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        order = np.lexsort((-impact, terms))
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best with at least ``floor``, and their final scores."""
        start, stop = self.start[terms], self.start[terms + 1]
        terms, repeats = terms[start < stop], repeats[start < stop]
        start, stop = start[start < stop], stop[start < stop]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(terms), len(self.ids)), bool)
        left = np.arange(len(self.ids))
        at, size = start.copy(), _FIRST_READ
        while True:
            for i in range(len(terms)):
                end = min(at[i] + size, stop[i])
                read = self.doc[at[i] : end]
                lower[read] += repeats[i] * self.impact[at[i] : end]
                seen[i, read] = True
                at[i] = end
            # Nothing further down a list adds more than its last impact read; a list at its end adds nothing.
            gain = np.where(at < stop, repeats * self.impact[at - 1], 0)
            upper = lower[left] + gain.sum() - gain @ seen[:, left]
            if len(left) > k:
                floor = max(floor, int(np.partition(lower[left], -k)[-k]))
            kept = (upper >= max(floor, 1))
            left, upper = left[kept], upper[kept]
            if (upper == lower[left]).all():
                return left, lower[left]
            size *= 2


def rank_documents(
    docs: DataFrame, questions: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", question_key: str = "item_id", question_text: str = "text", questions_at_once: int = 10_000
) -> DataFrame:
    """Per question its ``k`` highest-scoring documents: ``question_key``, ``rank`` (from 1),
    ``key`` and ``score``; equal scores rank by the smaller key.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    in lower case.  With N documents that have terms, L terms in all, n in the document, df
    documents holding a term and tf its occurrences there, the term adds
    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8m)) for each time the
    question has it, where m = 25 + 75nN div L.

    Documents that score 0 are left out.  NULL and empty texts have no terms.  Repeated rows
    rank once each; documents without a key count but are not returned.  Of questions that
    repeat a key, the one with the greatest text is asked.  Empty tables give no rows, and
    other columns are ignored.

    Questions are taken ``questions_at_once`` at a time, so their terms fit in every task.
    """
    asked = questions.where(F.col(question_key).isNotNull()).groupBy(F.col(question_key).cast("long").alias("question")).agg(F.max(question_text).alias("text"))
    parts = max(1, -(-asked.count() // questions_at_once))
    found = [_rank(docs, asked.where(F.pmod(F.xxhash64("question"), F.lit(parts)) == part), k, key, text) for part in range(parts)]
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("question").alias(question_key), "rank", F.col("id").alias(key), "score")


def _rank(docs: DataFrame, questions: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """The k best documents of every task for each of a bounded number of questions."""
    spark = docs.sparkSession
    asked = {row.question: Counter(word for words in _terms(row.text or "") for word in words) for row in questions.toLocalIterator()}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}

    folder = new_run_folder(spark, "term-counts")
    _counted(docs, numbers, key, text).write.parquet(folder)
    counted = spark.read.parquet(folder)
    total, words = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))
    lists = {q: (np.array([numbers[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for q, terms in asked.items() if terms}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Lists]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= _BLOCK_DOCS:
                yield block(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            yield block(pa.Table.from_batches(waiting))

    def block(table: pa.Table) -> _Lists:
        terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
        return _Lists(table.column("id").to_numpy(), table.column("n").to_numpy(), sizes, terms.flatten().to_numpy(), times.flatten().to_numpy(), weights, total, words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in lists}
        for part in blocks(batches):
            for q, (terms, repeats) in lists.items():
                ids, scores = best[q]
                rows, new = part.best(terms, repeats, k, int(scores[-1]) if len(scores) == k else 0)
                if len(rows):
                    ids, scores = np.append(ids, part.ids[rows]), np.append(scores, new)
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        for q, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], names=["question", "id", "score"])

    return counted.where("id is not null and size(terms) > 0").mapInArrow(search, "question long, id long, score long")
