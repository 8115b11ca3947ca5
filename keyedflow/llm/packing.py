"""Pack documents into fixed-length token sequences: concatenate, then cut.

All documents, each followed by an end id, form one long run of ids that is cut every
``length`` ids, so only the last sequence is short.  Two passes find every document's
place in the run: the first encodes the texts and notes each document's place within
its partition, the second adds the running total of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.tokens import text_encoder
from keyedflow.session import new_run_folder

_ID_BYTES = 4
_DOCS_AT_A_TIME = 256


def encode_documents(
    docs: DataFrame, ranks_file: str, end_id: int = 1, key: str = "doc_id", text: str = "text", added_tokens: Mapping[str, int] | None = None
) -> DataFrame:
    """One row per document: its key, ids (little-endian unsigned 32-bit, with the end id),
    their number, the partition it was encoded in and its first id's place there.

    A NULL text counts as empty, so it holds the end id alone.
    """
    end = end_id.to_bytes(_ID_BYTES, "little")
    added = tuple((added_tokens or {}).items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        encoder = text_encoder(ranks_file, added)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_A_TIME):
                rows = batch.slice(at, _DOCS_AT_A_TIME)
                ids = [x + end for x in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                counts = [len(x) // _ID_BYTES for x in ids]
                places = []
                for n in counts:
                    places.append(place)
                    place += n
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64())],
                    names=["key", "ids", "n_ids", "part", "place"],
                )
        # The worker may go on to other work.
        encoder.forget()

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType),
        T.StructField("ids", T.BinaryType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("place", T.LongType()),
    ])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text", added_tokens: Mapping[str, int] | None = None
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids.

    Returns per piece the document's key, ``start`` (its ids before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every id of every document lies in
    one piece; NULL and empty texts give a piece holding the end id; repeated rows are
    packed once each; an empty table gives no rows.  Other columns are ignored.
    ``added_tokens`` are texts that have an id of their own beside the ranks.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    encode_documents(docs, ranks_file, end_id, key, text, added_tokens).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)

    totals = encoded.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    # One small row per input partition, so the broadcast stays far below a row count of the data.
    placed = encoded.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("place"))
    last = F.col("first") + F.col("n_ids") - 1

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("first"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("first"), F.col("n_ids")) - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (start * _ID_BYTES + 1).cast("int"), (size * _ID_BYTES).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("first") + start - sequence * length).alias("offset"),
        )

    sequences = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    pieces = placed.select("key", F.col("n_ids").alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("p"))
    return pieces.select(F.col("key").alias(key), "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")
