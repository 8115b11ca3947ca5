"""Drop lines that repeat across documents.

Lines are compared by a normalised key.  Every document lists its long keys once, with
the places of their lines; keys held by many documents are found by one count per hash,
and their lines go from all documents but the one with the largest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.session import new_run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(docs: DataFrame, min_chars: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and distinct line key of ``min_chars`` code points or more:
    the document's key and text hash, the line key's 128-bit hash and its lines' places.

    A line's key is the line without white space at its ends, A-Z in lower case.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, places = [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate((value or "").split("\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(line.encode().lower()), []).append(place)
                rows += [row] * len(found)
                hashes += found.keys()
                places += found.values()
            taken = batch.select(["key", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(hashes, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                names=["key", "text_hash", "line", "places"],
            )

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType),
        T.StructField("text_hash", T.LongType()),
        T.StructField("line", T.BinaryType()),
        T.StructField("places", T.ArrayType(T.IntegerType())),
    ])
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).mapInArrow(keys, schema)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from ``text``.

    Keys of at least ``min_chars`` code points found in at least ``min_docs`` documents
    lose all their lines except in the document with the largest id holding the key.
    Returns all columns of ``docs`` with the remaining text, and ``n_lines`` (before dropping)
    and ``n_dropped``, which replace columns of these names.

    A NULL or empty text is one empty line.  Each row counts as a document, so repeated
    rows count as often as they occur, and all rows with the largest id keep their lines.
    Rows without an id lose the lines of repeated keys unless no holder has an id.  An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "line-keys")
    line_keys(docs, min_chars, key, text).write.parquet(folder)
    held = spark.read.parquet(folder)

    repeated = (
        held.groupBy("line")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("key").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("line", "keeper")
    )
    dropped = (
        held.join(broadcast_if_small(repeated), "line")
        .where(~F.col("key").eqNullSafe(F.col("keeper")))
        # Repeated rows list the same places more than once.
        .groupBy("key", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    )

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    body = F.coalesce(F.col(text), F.lit(""))
    whole = docs.select(F.struct(*columns).alias("doc"), F.xxhash64(text).alias("hash"), F.split(body, "\n").alias("lines"))
    joined = whole.join(dropped, F.col(f"doc.{key}").eqNullSafe(F.col("key")) & (F.col("hash") == F.col("text_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    left = F.transform(kept, lambda i: F.get("lines", i))
    return joined.select(
        *[F.col(f"doc.{c}").alias(c) for c in columns if c != text],
        F.array_join(F.when(F.col("places").isNull(), F.col("lines")).otherwise(left), "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
