"""Each stage from raw documents to a training mix, on generated documents and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from crease.llm import mixing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def documents(spark, *rows):
    """Rows of an id and a text, which are in English and from one source."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


def pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def prose(name, n):
    return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


def test_documents_in_an_untaught_language_go(spark):
    docs = spark.read.parquet(f"{folder()}/documents.parquet").withColumn("source", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("lang") != "fr", F.col("lang")))
    kept = {r["source"]: r["count"] for r in pipeline.known_language(spark, docs, folder()).groupBy("source").count().collect()}
    every = {r["source"]: r["count"] for r in docs.where("text RLIKE '[a-zA-Z]'").groupBy("source").count().collect()}
    assert kept.pop("fr", 0) < 0.1 * every.pop("fr")
    assert kept == every


def test_language_stage_on_odd_rows(spark):
    a = prose("w", 30)
    docs = documents(spark, (1, a), (1, a), (None, a), (2, None), (3, ""), (4, "12 !"))
    got = pipeline.known_language(spark, docs, folder())
    assert got.columns == docs.columns
    assert pairs(got) == [(1, a), (1, a), (None, a)]


def test_line_stage_on_odd_rows(spark):
    a, b = prose("a", 9), prose("b", 9)
    docs = documents(spark, (1, f"{a}\n{b}"), (2, a), (2, a), (3, None), (4, ""))
    got = pipeline.unrepeated_lines(spark, docs, folder())
    assert got.columns == docs.columns
    assert pairs(got) == [(1, f"{a}\n{b}"), (2, ""), (2, ""), (3, None), (4, "")]
    assert {r["n_chars"] for r in got.where("doc_id = 2").collect()} == {0}


def test_near_duplicate_stage_on_odd_rows(spark):
    a, b = prose("a", 200), prose("b", 200)
    docs = documents(spark, (5, a), (5, a), (6, a), (None, a), (7, b), (8, None), (9, ""))
    got = pipeline.one_of_each_group(spark, docs, folder())
    assert got.columns == docs.columns
    assert pairs(got) == [(5, a), (7, b), (8, None)]  # texts without a word are alike


def test_benchmark_stage_on_odd_rows(spark):
    item = spark.read.parquet(f"{folder()}/benchmark.parquet").where("size(split(text, ' ')) > 12").orderBy("item_id").first()["text"]
    a = prose("a", 30)
    docs = documents(spark, (1, f"{a} {item} {a}"), (2, a), (2, a), (3, None), (4, ""))
    got = pipeline.without_benchmark_passages(spark, docs, folder())
    assert got.columns == docs.columns
    assert pairs(got) == [(2, a), (2, a), (3, None), (4, "")]


def test_mixing_stage_on_odd_rows(spark):
    docs = documents(spark, *[(i, prose("a", 10)) for i in range(20)], (20, None), (21, ""))
    got = pipeline.mixed_sources(spark, docs, folder()).collect()
    assert sum(r["words"] for r in got) == pytest.approx(300, abs=mixing.BLOCK_WORDS / 2)
    assert {r["doc_id"] for r in got} <= set(range(20))


def test_stages_take_an_empty_table(spark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], DOCS), folder()).count() == 0
