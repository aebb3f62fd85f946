"""Nearest examples against all cosines, and scores on held-out documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from crease.llm import toxicity


def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))


def test_held_out_documents_and_exact_neighbours(spark):
    docs, labels = tables(spark)
    index = toxicity.fit(docs, labels.where("doc_id % 5 != 0"))
    rows = docs.join(labels, "doc_id").where("doc_id % 5 = 0").select("toxic", toxicity.toxicity(F.col("text"), index).alias("s")).collect()
    assert any(r["toxic"] for r in rows)
    assert sum((r["s"]["score"] >= 0.5) == bool(r["toxic"]) for r in rows) >= 0.93 * len(rows)

    rng = np.random.default_rng(0)
    for _ in range(50):
        terms = rng.choice(len(index.idf), size=3, replace=False)
        query = rng.random(3)
        every = query @ index.weights[terms]
        want = np.sort(every[every > 0])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose([c for c, _ in index.nearest(query, terms)], want)


def test_odd_texts_and_no_labels(spark):
    docs, labels = tables(spark)
    texts = spark.createDataFrame([(None,), ("",), ("!",), ("the " * 200_000,)], "text string")
    for given in (labels, labels.limit(0)):
        index = toxicity.fit(docs, given)
        assert all(0 <= r["s"]["score"] < 0.5 for r in texts.select(toxicity.toxicity(F.col("text"), index).alias("s")).collect())
