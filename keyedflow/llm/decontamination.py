"""Find documents that hold benchmark questions, verbatim or with other numbers and names.

Both sides are reduced to templates: numbers, names (capitalised words inside a sentence)
and units of measure become typed placeholders.  Windows of template words are joined by
hash.  Where a document's windows line up with a question's, the values behind the
placeholders are compared: in a re-parameterised copy each original value turns into one
other value throughout, while chance matches mix them up.

Passages of plain words are joined by hash as well.  They find a part of a long question, and
questions that are short or made mostly of numbers and names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.shingles import in_parts, sequence_hashes, word_hashes
from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.session import new_run_folder

UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles mg g kg t gram grams kilogram
    kilograms ounce ounces pound pounds ml l litre litres liter liters gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros usd eur percent degree degrees
"""
# Words in a row that show a copy.
PASSAGE = 13
_NUMBER, _NAME, _UNIT = (np.uint64(code) for code in (1, 2, 3))
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[list(b"0123456789")] = True
_PUNCTUATION = b".,;:!?\"'()[]{}|*#$%&<>"


def template(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes and word values of all texts in a row, and each text's first word.

    Punctuation and case do not count; a value is the hash of the word that was replaced.
    """
    data, starts, ends, values, first = word_hashes(texts, ignore=_PUNCTUATION)
    codes = values.copy()
    if not len(codes):
        return codes, values, first
    sentence_start = np.ones(len(codes), bool)
    sentence_start[1:] = _SENTENCE_END[data[ends[:-1] - 1]]
    sentence_start[first[first < len(codes)]] = True
    # Capitals are A-Z, and in UTF-8 the Latin letters 0xC3 0x80 to 0xC3 0x9E.
    opening, following = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((opening >= 0x41) & (opening <= 0x5A)) | ((opening == 0xC3) & (following >= 0x80) & (following <= 0x9E))
    units = word_hashes([UNITS.encode()], ignore=_PUNCTUATION)[3]
    codes[capital & ~sentence_start] = _NAME
    codes[np.isin(values, units)] = _UNIT
    codes[np.logical_or.reduceat(_DIGIT[data], starts)] = _NUMBER
    return codes, values, first


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes


def template_windows(
    rows: DataFrame, key: str, text: str, width: int, wanted: np.ndarray | None = None, lengths: list[int] | None = None, shortest: int = 1
) -> DataFrame:
    """Per window of ``width`` template words: ``key``, ``place``, ``window`` (a hash) and ``slots``
    (the values behind its placeholders, 0 for plain words); ``length`` is 0.

    Windows with fewer plain words than placeholders say too little and are left out, and
    so are windows not in ``wanted``, if given.

    Passages of plain words follow, with their ``length`` and without ``slots``: of the given
    ``lengths``, or else of ``PASSAGE`` words, or of the whole text if that is shorter and has
    ``shortest`` words at least.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_parts(batch.column(1).to_pylist()):
                codes, values, first = template(part)
                keys = batch.column(0).slice(at, len(part))
                at += len(part)
                words = np.diff(first)
                owner = np.repeat(np.arange(len(part)), words)

                def found(places: np.ndarray, hashes: np.ndarray, slots: pa.Array, length: int) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(owner[places])),
                            pa.array(places - first[:-1][owner[places]], pa.int64()),
                            pa.array(hashes[places], pa.int64()),
                            slots,
                            pa.array(np.full(len(places), length), pa.int64()),
                        ],
                        names=["key", "place", "window", "slots", "length"],
                    )

                if len(codes) >= width:
                    hashes = sequence_hashes(codes, width).view(np.int64)
                    replaced = codes <= _UNIT
                    before = np.concatenate([[0], np.cumsum(replaced)])
                    good = (owner[: len(hashes)] == owner[width - 1 :]) & (2 * (before[width:] - before[:-width]) <= width)
                    if wanted is not None:
                        good &= _among(hashes, wanted)
                    places = np.flatnonzero(good)
                    slots = np.where(replaced, values, np.uint64(0)).view(np.int64)[places[:, None] + np.arange(width)]
                    listed = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * width, pa.int32()), pa.array(slots.ravel(), pa.int64()))
                    yield found(places, hashes, listed, 0)
                for length in range(shortest, PASSAGE + 1) if lengths is None else lengths:
                    if len(values) < length:
                        continue
                    # Inverted, so that they differ from windows without placeholders.
                    hashes = ~sequence_hashes(values, length).view(np.int64)
                    good = owner[: len(hashes)] == owner[length - 1 :]
                    good &= np.minimum(words, PASSAGE)[owner[: len(hashes)]] == length if wanted is None else _among(hashes, wanted)
                    places = np.flatnonzero(good)
                    yield found(places, hashes, pa.nulls(len(places), pa.list_(pa.int64())), length)

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(windows, f"key {kind}, place bigint, window bigint, slots array<bigint>, length bigint")


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_share: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block: int = 4_000_000,
    shortest: int = 3,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``key``, ``item_key``, ``share`` (of the item's template windows found) and
    ``verbatim`` (whether all placeholder values are the item's own).  Below ``min_share``, a
    document is listed if it holds ``PASSAGE`` words in a row of the item, or all words of a
    shorter one; ``share`` is then that of the item's passages.

    The documents are read once for every ``block`` windows of the benchmark, whose hashes
    go to all tasks.  NULL, empty and short texts hold nothing; items with fewer than
    ``shortest`` words match nothing, as by default one or two words stand in texts of any sort.
    Repeated documents give one row for each pair of keys, as
    do repeated items, and rows without a key are reported under NULL.  With either
    table empty there are no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "benchmark-windows")
    template_windows(benchmark, item_key, item_text, width, shortest=shortest).select(
        F.col("key").alias("item"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "length"
    ).write.parquet(folder)
    items = spark.read.parquet(folder)

    lengths = sorted(row[0] for row in items.where("length > 0").select("length").distinct().collect())
    found = None
    blocks = -(-items.count() // block) or 1
    for number in range(blocks):
        part = items.where(F.pmod("window", F.lit(blocks)) == number).select("window").distinct()
        wanted = np.sort(part.toArrow().column(0).to_numpy())
        if len(wanted) or found is None:
            matches = template_windows(docs if len(wanted) else docs.limit(0), key, text, width, wanted, lengths)
            found = matches if found is None else found.union(matches)

    aligned = found.drop("length").join(broadcast_if_small(items), "window").groupBy("key", "item", (F.col("place") - F.col("item_place")).alias("shift"))
    pairs = F.flatten(F.collect_list(F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)))
    template_place, passage_place = (F.when(F.col("length") == 0, F.col("item_place")), F.when(F.col("length") > 0, F.col("item_place")))
    runs = aligned.agg(F.collect_set(template_place).alias("places"), F.collect_set(passage_place).alias("passages"), F.array_distinct(pairs).alias("pairs"))
    # Each value of the item stands for one value of the document.
    consistent = (F.size("places") > 0) & (F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots"))))
    distinct = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    hits = runs.groupBy("key", "item").agg(
        distinct(F.when(consistent, F.col("places"))).alias("matched"),
        distinct(F.col("passages")).alias("copied"),
        F.min(F.when(consistent, ~F.exists("pairs", lambda x: x["item_slots"] != x["slots"]))).alias("same"),
    )
    totals = items.groupBy("item").agg(F.countDistinct(template_place).alias("windows"), F.countDistinct(passage_place).alias("all_passages"))
    alike = F.coalesce(F.try_divide("matched", "windows"), F.lit(0.0))
    enough = (F.col("matched") > 0) & (alike >= min_share)
    share = F.when(enough, alike).otherwise(F.try_divide("copied", "all_passages"))
    verbatim = F.when(enough, F.col("same")).otherwise(F.lit(True))
    return (
        hits.join(broadcast_if_small(totals.withColumnRenamed("item", "listed")), F.col("item").eqNullSafe(F.col("listed")))
        .where(enough | (F.col("copied") > 0))
        .select(F.col("key").alias(key), F.col("item").alias(item_key), share.alias("share"), verbatim.alias("verbatim"))
    )
