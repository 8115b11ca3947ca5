"""The operators applied to the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.decontamination import find_contaminated
from keyedflow.llm.host_quality import judge_by_host
from keyedflow.llm.html_text import extract_main_text
from keyedflow.llm.language import held_out, identify_language, train_language_model
from keyedflow.llm.line_dedup import drop_repeated_lines
from keyedflow.llm.packing import pack_documents
from keyedflow.llm.personal_data import KINDS, find_personal_data, spans_as_text
from keyedflow.llm.ranked_search import rank_documents
from keyedflow.llm.shingle_join import link_similar
from keyedflow.llm.substrings import remove_repeated_strings
from keyedflow.llm.tokens import read_added_tokens
from keyedflow.llm.url_filter import judge_urls
from keyedflow.llm.vector_search import top_products


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_ranks_file() -> str:
    """BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def default_added_tokens() -> dict[str, int]:
    """The tokens that the same vocabulary holds beside its ranks."""
    return read_added_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), default_ranks_file(), length=2048, end_id=1, added_tokens=default_added_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that is left."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that fits it and whether to fetch it."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule failures and the verdict for every document, its source being its host."""
    return judge_by_host(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct shingles and the smallest id it is linked to."""
    return link_similar(_table(spark, folder, "documents"), percent=75, width=5)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, verbatim or re-parameterised."""
    return find_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its personal data by kind, a digest of the certain spans, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_as_text(F.col("base")), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in strings of 200 bytes that occur again, and a digest of the rest."""
    found = remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
