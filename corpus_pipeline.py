"""From raw documents to a training mix: five stages, each written as Parquet and read by the next.

``run(spark, folder)`` applies them to the folder's ``documents``. Stages
return the columns of ``documents``; the last returns the texts of the mix.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontaminate, language, lines, mixing, queries, simhash
from crease.storage import job_dir

#: A document stays if its language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.5
#: And if training saw at least this share of its words in that language; texts in others have about a quarter.
LEAST_FAMILIAR_WORDS = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and put it into ``lang``.

    NULL texts and those without a letter go; repeated rows stay.
    """
    found = docs.withColumn("_found", language.identify(F.col("text"), language.train(docs)))
    sure = (F.col("_found.score") >= LEAST_LANGUAGE_SCORE) & (F.col("_found.familiar") >= LEAST_FAMILIAR_WORDS)
    found = found.where((F.col("_found.lang") != "und") & sure)
    return found.withColumn("lang", F.col("_found.lang")).drop("_found")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and count the characters left."""
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_first(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, queries.table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of a mix of all sources to their target weights."""
    weights = mixing.repeating_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mixed_texts(docs, weights)


STAGES = [
    ("language identification", known_language),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each stage's result is in the shared folder."""
    docs, out = queries.table(spark, folder, "documents"), job_dir(spark, "pipeline", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
