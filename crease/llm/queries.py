"""The operators of this package over the tables of a folder, with production parameters."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    decontaminate, fertility, interactions, language, lines, mixing, passages, simhash, tokenfiles, toxicity, vectorcodes,
)
from crease.storage import job_dir, materialize

#: Relative weights of the sources in the mix, in turn by their order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(remainder: int, of: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == remainder, F.lit(False))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources, half as large again as the corpus, takes of each document."""
    docs = table(spark, root, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    planned = mixing.plan_mix(sizes, mixing.repeating_weights(sizes, SOURCE_WEIGHTS))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "parts")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out(2, 4).alias("held_out"))
    model = language.train(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of ten words or more from benchmark items, and how many of their words."""
    hits = decontaminate.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one exactly or but for one word."""
    return lines.without_repeated_lines(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokenizer measures and the verdict of the quality rules for every document."""
    return fertility.quality(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by the nearest of the labelled documents outside the held-out fifth."""
    docs, out = table(spark, root, "documents"), held_out(0, 5)
    index = toxicity.fit(docs, table(spark, root, "labels").where(~out))
    found = docs.select("doc_id", out.alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("found"))
    found = found.select("doc_id", "held_out", "found.score", "found.evidence")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def passages_across_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a passage that several documents hold, with the document that keeps it."""
    return passages.repeated_passages(table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in files of all documents' token ids, and the checksum of its ids there."""
    path = job_dir(spark, "tokens", uuid.uuid4().hex)
    tokenfiles.write_tokens(table(spark, root, "documents"), path)
    return tokenfiles.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code, and what is lost by it."""
    return vectorcodes.vector_codes(table(spark, root, "embeddings"))


def overlapping_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    return interactions.filter_interactions(table(spark, root, "documents"), table(spark, root, "labels"))
