"""Turn raw documents into packed token sequences for training.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the raw tables.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.decontamination import find_contaminated
from keyedflow.llm.jobs import default_added_tokens, default_ranks_file
from keyedflow.llm.language import identify_language, train_language_model
from keyedflow.llm.line_dedup import drop_repeated_lines
from keyedflow.llm.packing import pack_documents
from keyedflow.llm.shingle_join import link_similar
from keyedflow.session import new_run_folder


def _beside(docs: DataFrame, taken: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A step that adds columns of the ``taken`` names, so that documents keep their own of these names."""
    aside = {name: f"{name} of the document" for name in taken if name in docs.columns}
    found = step(docs.withColumnsRenamed(aside)).drop(*taken)
    return found.withColumnsRenamed({new: old for old, new in aside.items()}).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, min_score: float = 0.5) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go, and so do
    those for which no language is likelier than all others together.

    Without any labelled document nothing can be told, and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    known = (F.col("lang_pred") != "und") & (F.col("score") >= min_score)
    return _beside(docs, ["lang_pred", "score"], lambda rows: identify_language(rows, model).where(known))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others hold too; none goes, and a NULL text becomes empty."""
    found = _beside(docs, ["n_lines", "n_dropped"], drop_repeated_lines)
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id stay."""
    first = link_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    # A repeated row has the id of its twin.
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, those without an id or text included."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.join(find_contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids, in sequences of 2048; an empty text is an end id alone."""
    return pack_documents(docs, default_ranks_file(), length=2048, added_tokens=default_added_tokens())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table taken through all stages, each written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
