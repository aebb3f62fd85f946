"""Counts against their definitions, and bands on prose and on symbol-ridden text."""

import os
import random

from pyspark.sql import functions as F

from crease.llm import fertility


def brute_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_repeated_windows():
    rng = random.Random(0)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        assert fertility.repeated_window_words(words) == brute_repeats(words)


def test_counts_on_odd_texts(spark):
    texts = [None, "", "a#b |\n\na#b |\n \n \nc", "é\u00a0è 字", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id int, text string, lang string, kept string")
    rows = {r["doc_id"]: r for r in fertility.quality(docs).collect()}
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept"]
    assert [tuple(rows[i][c] for c in counts) for i in range(5)] == [
        (0, 0, 0, 0, 0, False), (0, 0, 0, 0, 0, False), (5, 9, 4, 1, 0, False), (2, 4, 0, 0, 0, False), (200_000, 800_000, 0, 0, 200_000, False)]
    assert rows[3]["byte_share"] >= 0 and rows[0]["n_tokens"] == 0
    assert fertility.quality(docs.limit(0)).count() == 0
    runs = spark.createDataFrame([(1, " " * 10**6, "en"), (2, "\u00a0" * 10**6, "en"), (3, "a" * 10**6, "en")], "doc_id int, text string, lang string")
    assert fertility.quality(runs).count() == 3


def test_bands_keep_prose_and_reject_symbols(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = fertility.quality(docs).join(docs.select("doc_id", "text"), "doc_id").where("NOT base_failed")
    symbols = F.length(F.regexp_replace("text", r"[^%*$#&]", "")) > 0.1 * F.length("text")
    by_kind = {r["symbols"]: r["share"] for r in rows.groupBy(symbols.alias("symbols")).agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert by_kind[False] > 0.95 and by_kind[True] < 0.3
