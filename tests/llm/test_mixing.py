"""Mixes against targets and seats worked out one by one."""

import random

import pytest
from pyspark.sql import functions as F

from crease.llm import mixing

DOCS = "doc_id bigint, source string, text string, target string"


def brute_seats(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = min(votes, key=lambda k: (-votes[k] / (2 * won[k] + 1), k))
        won[best] += 1
    return won


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    for seats in (0, 1, 7, 100, 1001):
        votes = {k: rng.choice([0, 5, 5, 100, 7000, 12345]) + k % 2 for k in range(30)}
        rows = spark.createDataFrame([("g", k, v) for k, v in votes.items()], "g string, k bigint, v bigint")
        got = mixing.apportion(rows, "v", F.lit(seats), ["g"], "k").collect()
        assert {r["k"]: r["quota"] for r in got} == brute_seats(votes, seats)


@pytest.fixture
def docs(spark):
    rng = random.Random(3)
    text = lambda: " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 1, 30, 30, 400, 9000])))
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "É", None]), text(), "clash") for i in range(300)]
    return spark.createDataFrame([*rows, (900, "z", None, None), (901, "y", "  ", None)], DOCS)


def test_each_source_comes_near_its_target(spark, docs):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    weights = mixing.repeating_weights(sizes, [5.0, 2.0, 1.0])
    assert [(r["source"], r["weight"]) for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == [
        ("a", 5), ("b", 2), ("c", 1), ("y", 5), ("z", 2), ("É", 1), (None, 5)]
    rows = mixing.plan_mix(sizes, weights).collect()
    assert len(rows) == 302
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(own[0]["target"] for own in by_source.values()) - 1.5 * total) < 1e-6 * total
    for own in by_source.values():
        size, target = sum(r["size"] for r in own), own[0]["target"]
        assert own[0]["source_size"] == size and target <= 2 * size
        assert abs(sum(r["taken"] for r in own) - target) <= mixing.BLOCK_WORDS
    again = mixing.plan_mix(sizes.repartition(5), weights).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in rows}


def test_texts_hold_the_words_taken(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 2.0)], "source string, weight double")
    sizes = docs.select("doc_id", "source", "text", mixing.word_count(F.col("text")).alias("size"))
    planned = {r["doc_id"]: r for r in mixing.plan_mix(sizes, weights, share=0.4, seed=8).collect()}
    taken = {}
    for r in mixing.mixed_texts(docs, weights, share=0.4, seed=8).collect():
        assert len(r["text"].split()) == r["words"] and r["text"] in planned[r["doc_id"]]["text"]
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["words"]
    assert taken == {i: r["taken"] for i, r in planned.items() if r["taken"]}
    assert {r["source"] for i, r in planned.items() if r["taken"]} == {"a", "b", None}


def test_empty_table(spark, docs):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mixed_texts(docs.limit(0), weights).count() == 0


def test_many_small_shards_lose_no_words(spark, monkeypatch):
    """Shards of a few words, where blocks ask for more than some can give; the input also has a column named like a result."""
    monkeypatch.setattr(mixing, "SHARD_WORDS", 40)
    rows = [(i, "ab"[i % 3 == 0], 10 if i % 2 else 7, "clash") for i in range(1200)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target string")
    weights = spark.createDataFrame([("a", 5.0), ("b", 1.0)], "source string, weight double")
    planned = mixing.plan_mix(sizes, weights)
    assert planned.columns == ["doc_id", "source", "size", "source_size", "target", "copies", "parts", "taken"]
    found = planned.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    assert len(found) == 2
    assert all(abs(r["taken"] - r["target"]) <= mixing.BLOCK_WORDS and r["over"] <= 0 for r in found)
