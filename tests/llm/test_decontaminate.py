"""Benchmark windows found in documents, against a scan of every position."""

import random
import re

import pytest

from crease.llm import decontaminate

DOCS = "doc_id bigint, text string, items string"
ITEMS = "item_id bigint, text string"


def words_of(text):
    return [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        for i in range(max(1, len(own) - size + 1)):
            window = own[i : i + size]
            for at in range(len(words) - len(window) + 1) if window else []:
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [3, 50_000])
def test_hits_match_brute_force(spark, block):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["a", "b", "c", "Été", "d-e"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 14]))) for i in range(3, 12)] + [(1, None), (2, " .. "), (None, "q r s t"), (9, "a b"), (20, text(40))]
    docs = [None, "", "!?", "x q R s, t y", "a", text(3000)] + [text(rng.randrange(60)) for _ in range(30)]
    docs += [f"new {content} words" for _, content in items]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)] + [(None, "q r s t", None)], DOCS)
    bench = spark.createDataFrame(items, ITEMS)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_hits(table, bench, block_windows=block).collect()}
    want = {i: brute(t, items) for i, t in enumerate(docs)}
    assert got == want | {None: (4, 4, brute("q r s t", items)[2])}
    kept = decontaminate.without_benchmark(table, bench, block_windows=block)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, (_, hit, _) in want.items() if not hit]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", None)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontaminate.benchmark_hits(docs, none).collect()] == [(1, 2, 0, [])]
    assert decontaminate.benchmark_hits(docs.limit(0), spark.createDataFrame([(1, "a")], ITEMS)).count() == 0
