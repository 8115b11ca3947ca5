"""The stages that take raw documents to packed sequences, on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P
from keyedflow.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, n_lines int"
SPOKEN = {"en": "the house and garden were with them under old trees", "de": "das haus und der garten waren bei ihnen unter alten"}
QUESTION = "how many trees did the old gardener plant with them that year before the house was sold"


def prose(seed: int, lang: str, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(SPOKEN[lang].split(), k=words))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    common = "this very line stands in many documents of this small corpus"
    found = {i: prose(i, "en" if i % 2 else "de") + (f"\n{common}" if i < 8 else "") for i in range(60)}
    return found | {60: found[59], 61: None, 62: "", 63: "12 + 3", 64: f"{prose(64, 'en')} {QUESTION}"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en" if k % 2 else "de", -1, "own", 7) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = new_run_folder(spark, "pipeline-test")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(frame) -> set:
    return {r.doc_id for r in frame.collect()}


def test_languages(spark, docs, texts, folder):
    found = P.keep_known_languages(spark, docs, folder)
    assert found.schema == docs.schema and kept(found) == texts.keys() - {61, 62, 63}
    assert {(r.score, r.n_lines) for r in found.collect()} == {("own", 7)}


def test_without_labels_all_documents_stay(spark, docs, texts, folder):
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert kept(P.keep_known_languages(spark, unlabelled, folder)) == texts.keys()


def test_lines(spark, docs, texts, folder):
    found = P.drop_common_lines(spark, docs, folder)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == docs.columns and rows.keys() == texts.keys()
    assert sum("\n" in r.text for r in rows.values()) == 1
    assert all(r.n_chars == len(r.text) and r.n_lines == 7 for r in rows.values())


def test_near_copies(spark, docs, texts, folder):
    twice = docs.union(docs.where("doc_id = 3")).union(docs.selectExpr("cast(null as long)", *docs.columns[1:]).limit(1))
    found = P.keep_one_of_each_group(spark, twice, folder)
    ids = sorted((r.doc_id for r in found.collect()), key=lambda i: (i is None, i))
    assert ids == sorted(texts.keys() - {60}) + [None]


def test_benchmark(spark, docs, texts, folder):
    assert kept(P.drop_benchmark_leaks(spark, docs, folder)) == texts.keys() - {64}


def test_empty_tables(spark, docs, folder):
    for _, stage in P.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
