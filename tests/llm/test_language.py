"""Language identification by held-out accuracy and on odd texts."""

import os

from pyspark.sql import functions as F

from crease.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    model = language.train(docs.where(~held_out))
    rows = docs.where(held_out).select("lang", language.identify(F.col("text"), model).alias("p")).collect()
    assert all(0 <= r["p"]["score"] <= 1 for r in rows)
    assert sum(r["lang"] == r["p"]["lang"] for r in rows) > 0.98 * len(rows)


def test_odd_texts(spark):
    rows = [("de", "und der die das"), ("en", "and the of it"), ("en", None), (None, "and der")]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 ?! _", "THE", "und", "thes", "字", "der " * 200_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r["p"]["lang"] for r in table.select("i", language.identify(F.col("text"), model).alias("p")).orderBy("i").collect()]
    assert got[:6] + got[7:] == ["und", "und", "und", "en", "de", "en", "de"]
    assert got[6] in model.languages


def test_no_training_rows(spark):
    model = language.train(spark.createDataFrame([], "lang string, text string"))
    assert model.languages == []
    assert spark.range(1).select(language.identify(F.lit("text"), model)["lang"]).first()[0] == "und"


def test_copies_of_a_text_take_one_place_in_training(spark):
    texts = ["copied"] * 30 + [f"other{chr(97 + i)}" for i in range(10)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    for seed in range(4):
        assert len(language.train(docs, docs_per_language=10, seed=seed).words) == 10
