"""Remove long byte strings that occur more than once anywhere in a corpus, exactly.

1. Every string of ``length`` bytes is filed under its anchor, the piece of it with the
   smallest hash.  Equal strings have equal anchors at equal places.  Neighbouring strings
   mostly share their anchor, so a document becomes a short list of runs.
2. A run whose whole content occurs again is repeated throughout.  Anchors found once need
   no further look.
3. For anchors whose runs differ, one run of each content is cut from its text.  These are
   dealt out by anchor; each share gets a suffix array, in which strings that occur twice
   are neighbours with a long common prefix.  Anchors with too many contents for one
   share are settled by counting hashes of their strings instead.
4. The repeated strings of all runs are merged per document and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.shingles import in_parts, mix, polynomial_sums, range_hashes
from keyedflow.llm.suffixes import shared_prefixes, suffix_array
from keyedflow.session import new_run_folder

_PIECE = 24
_SHARE_BYTES = 2_000_000


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts whose ``length``-byte strings have one anchor: text, first start, number of
    starts, anchor hash and content hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    sums = polynomial_sums(data)
    places = np.arange(len(data) - _PIECE + 1)
    pieces = range_hashes(sums, places, places + _PIECE)
    # The smallest hash and, among equals, the leftmost place.
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    window, width = length - _PIECE + 1, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= ends[owner]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    if not len(first):
        return none, none, none, none, none
    # A run ends where the next starts, or its text has no more whole strings.
    stop = np.minimum(np.append(first[1:], len(anchors)), ends[owner[first]] - length + 1)
    content = range_hashes(sums, first, stop + length - 1) + (anchors[first] - first).astype(np.uint64)
    content = mix(content * np.uint64(1025) + (stop - first).astype(np.uint64))
    begins = np.append(0, ends)[owner[first]]
    return owner[first], first - begins, stop - first, pieces[anchors[first]].view(np.int64), content.view(np.int64)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_parts(batch.column(2).to_pylist()):
                owner, *columns = anchored_runs(part, length)
                rows = pa.array(owner + at)
                at += len(part)
                start, count, anchor, content = columns
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["key", "text_hash", "start", "count", "anchor", "content"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(runs, f"key {kind}, text_hash int, start int, count int, anchor bigint, content bigint")


def _with_repeated_anchor(runs: DataFrame, anchors: DataFrame) -> DataFrame:
    """The runs whose anchor is in ``anchors`` (with its number of runs, ``n``).

    An anchor with over a thousandth of all these runs is dealt to as many tasks as it has
    thousandths; there are under a thousand such anchors, so they are broadcast.
    """
    part = F.lit((anchors.agg(F.sum("n")).first()[0] or 0) / 1000 + 1)
    shares = F.ceil(F.col("n") / part)
    hot = anchors.where(F.col("n") > part).select("anchor", shares.alias("shares"))
    dealt = runs.join(F.broadcast(hot), "anchor", "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64("key", "start"), F.col("shares")), F.lit(0).cast("long")))
    listed = anchors.select("anchor", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"))
    return dealt.join(listed, ["anchor", "share"]).select(*runs.columns)


def _repeats_in(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, the starts of its strings that occur again in these segments."""
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8).astype(np.uint16) + 1
    # 0xFF is not part of UTF-8, so strings that count never reach past their segment.
    text = np.append(text, np.uint16(0))
    shared = shared_prefixes(text, suffix_array(text, length), length)
    found, at = [], 0
    for segment in segments:
        found.append(np.flatnonzero(shared[at : at + len(segment) - length + 1]))
        at += len(segment) + 1
    return found


def _ranges(starts: np.ndarray) -> list[dict[str, int]]:
    """Consecutive starts as ranges."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)])]


_RANGES = "array<struct<first:int,last:int>>"


def _differing(docs: DataFrame, runs: DataFrame, length: int, max_contents: int) -> DataFrame:
    """For anchors with several contents: ``anchor``, ``content`` and the ranges of repeated starts."""
    contents = runs.groupBy("anchor", "content").agg(F.min(F.struct("key", "text_hash", "start", "count")).alias("run"))
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    picked = contents.join(several, "anchor").select("anchor", "content", "contents", "run.*")
    by_text = picked.groupBy("key", "text_hash").agg(F.collect_list(F.struct("anchor", "content", "contents", "start", "count")).alias("runs"))
    wanted = docs.join(by_text.withColumnsRenamed({"key": "k", "text_hash": "h"}), F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left").select("text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs_of_text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if runs_of_text:
                    data = (text or "").encode()
                    table = pa.Table.from_pylist(runs_of_text).select(["anchor", "content", "contents"])
                    segments = [data[r["start"] : r["start"] + r["count"] + length - 1] for r in runs_of_text]
                    yield from table.append_column("segment", pa.array(segments, pa.binary())).to_batches()

    folder = new_run_folder(docs.sparkSession, "segments")
    wanted.mapInArrow(cut, "anchor bigint, content bigint, contents bigint, segment binary").write.parquet(folder)
    # Repeated rows of a document cut the same segments twice.
    segments = docs.sparkSession.read.parquet(folder).dropDuplicates(["anchor", "content"])
    shares = (segments.agg(F.sum(F.octet_length("segment"))).first()[0] or 0) // _SHARE_BYTES + 1

    def settle(table: pa.Table) -> pa.Table:
        found = [_ranges(starts) for starts in _repeats_in(table.column("segment").to_pylist(), length)]
        return pa.table({"anchor": table.column("anchor"), "content": table.column("content"), "ranges": pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))})

    few = segments.where(F.col("contents") <= max_contents).withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)))
    by_suffix = few.groupBy("share").applyInArrow(settle, f"anchor bigint, content bigint, ranges {_RANGES}")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, segment in zip(*(c.to_pylist() for c in batch.select(["anchor", "content", "segment"]).columns)):
                starts = np.arange(len(segment) - length + 1)
                hashes = range_hashes(polynomial_sums(np.frombuffer(segment, np.uint8)), starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([x] * len(starts), pa.int64()) for x in (anchor, content)] + [pa.array(starts, pa.int32()), pa.array(hashes)], names=["anchor", "content", "start", "string"])

    many = segments.where(F.col("contents") > max_contents).mapInArrow(strings, "anchor bigint, content bigint, start int, string bigint")
    again = many.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "string")
    by_count = many.join(again, ["anchor", "string"]).groupBy("anchor", "content").agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("ranges"))
    return by_suffix.union(by_count)


def remove_repeated_strings(docs: DataFrame, length: int = 200, max_contents: int = 5_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``kept`` (binary), and ``spans``, the removed
    byte ranges (first, end) in order.

    A byte goes if a string of ``length`` bytes around it also starts anywhere else, in the
    same document or another; strings never cross documents and are judged on the input, so
    every copy goes.  Anchors with up to ``max_contents`` contents are settled by suffix
    array, others by counting, with the same result.

    NULL texts are empty; they and texts under ``length`` bytes are kept whole.  Repeated rows
    are copies of each other, so they lose what is long enough.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.hash(text).alias("text_hash"), F.col(text).alias("text"))
    runs = _runs(texts, length)
    counts = new_run_folder(spark, "anchor-counts")
    runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(counts)
    folder = new_run_folder(spark, "repeated-anchors")
    _with_repeated_anchor(runs, spark.read.parquet(counts)).write.parquet(folder)
    repeated = spark.read.parquet(folder)

    whole = repeated.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.first("count").alias("count")).where("n > 1")
    throughout = whole.select("anchor", "content", F.array(F.struct(F.lit(0).alias("first"), (F.col("count") - 1).alias("last"))).cast(_RANGES).alias("ranges"))
    marks = throughout.union(_differing(texts, repeated, length, max_contents).where(F.size("ranges") > 0))
    spans = F.transform("ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"] + length).alias("end")))
    removed = repeated.join(marks, ["anchor", "content"]).groupBy(F.col("key").alias("k"), F.col("text_hash").alias("h")).agg(F.flatten(F.collect_list(spans)).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, merged = [], [], []
            for value, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (value or "").encode()
                parts, ranges, at = [], [], 0
                for span in sorted(found or (), key=lambda s: s["first"]):
                    if ranges and span["first"] <= at:
                        ranges[-1]["end"] = at = max(at, span["end"])
                    else:
                        parts.append(data[at : span["first"]])
                        ranges.append(span)
                        at = span["end"]
                sizes.append(len(data))
                merged.append(ranges)
                # Ranges grow after their part before is cut, so the parts need no change.
                kept.append(b"".join(parts) + data[at:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(merged, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
                names=[key, "n_bytes", "kept", "spans"],
            )

    joined = texts.join(removed, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")), "left").select("key", "text", "spans")
    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{key}` {kind}, n_bytes bigint, kept binary, spans array<struct<first:int,end:int>>")
