"""Passages planted into random text, exactly and with a word changed."""

import random

import numpy as np

from crease.llm import membership, passages
from crease.llm.components import connected_components
from crease.llm.passages import repeated_passages

DOCS = "doc_id bigint, text string, words string"


def test_finds_planted_passages_only(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"w{rng.randrange(10**6)}" + ("." if i % 15 == 14 else "") for i in range(n))

    passage = prose(60)
    long = " ".join(f"v{i}" for i in range(80)) + "."
    changed = long.replace("v40 ", "other ")
    texts = [prose(200) for _ in range(20)] + [None, "", "short. text.", prose(30_000)]
    texts += [f"{prose(33)} {passage} {prose(50)}" for _ in range(4)] + [f"{prose(15)} {long}", f"{changed} {prose(40)}"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = repeated_passages(spark.createDataFrame([*rows, (None, passage, ""), rows[0]], DOCS)).collect()
    assert {r["doc_id"]: r["removed"] for r in got} == {24: False, 25: True, 26: True, 27: True, 28: False, 29: True}
    assert all(r["n_words"] >= 40 for r in got)
    assert repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_no_link_between_similar_paragraphs_is_lost(spark):
    """Chains of changes, where the ends are unlike each other, against a comparison of all pairs."""
    rng, texts = random.Random(4), []
    for chain in range(6):
        words = [f"c{chain}w{i}" for i in range(60)]
        for _ in range(25):
            words[rng.randrange(60)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(words) + ".")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = passages.paragraphs_and_runs(docs).where("bands IS NOT NULL").cache()
    rows = {r["hash"]: set(r["bands"]) for r in found.collect()}
    every = np.full(membership.BITS // 8, 255, dtype=np.uint8)
    shingles = passages.shingles_and_runs(docs, every, every).where("shingles IS NOT NULL").selectExpr("hash AS content", "shingles")
    shingles = shingles.dropDuplicates(["content"]).cache()
    sets = {r["content"]: set(r["shingles"]) for r in shingles.collect()}
    pairs = [
        (a, b) for a in rows for b in rows if a < b and rows[a] & rows[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
    want = {(r["node"], r["component"]) for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert len(want) > 50
    for cell_words in (200, passages.CELL_WORDS):  # bands in many parts, and in one
        links = passages.similar_contents(passages.band_members(found), shingles, cell_words)
        assert {(r["node"], r["component"]) for r in connected_components(links).collect()} == want


def test_each_part_is_kept_by_its_first_document(spark):
    """One shared sentence beside text that first occurs in a later document, before and after it."""
    shared, new, own = (" ".join(f"{c}{i}" for i in range(n)) + "." for c, n in (("s", 12), ("n", 40), ("o", 40)))
    texts = [f"{shared} {own}", f"{shared} {new}", f"{shared} {new}", f"{new} {shared}"]
    got = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    parts = {(r["doc_id"], r["first_word"], r["n_words"], r["first_doc_id"], r["removed"]) for r in got}
    assert parts == {(1, 0, 12, 0, True), (1, 12, 40, 1, False), (2, 0, 12, 0, True), (2, 12, 40, 1, True), (3, 0, 40, 1, True), (3, 40, 12, 0, True)}


def test_finds_passages_to_the_word_wherever_they_are_cut(spark):
    """Copies without long sentences, or from the middle of one, each in two documents with other text around."""
    rng, texts, want = random.Random(5), [], set()

    def prose(n, sentence):
        return [f"w{rng.randrange(10**9)}" + ("." if i % sentence == sentence - 1 else "") for i in range(n)]

    for i in range(120):
        sentence = (6, 10**9)[i % 2]
        passage = prose(25 + i % 40, sentence)
        for doc in (2 * i, 2 * i + 1):
            before = prose(rng.randrange(40, 90), sentence)
            texts.append(" ".join(before + passage + prose(rng.randrange(40, 90), sentence)))
            want.add((doc, len(before), len(passage), 2 * i, doc > 2 * i))
    got = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["first_word"], r["n_words"], r["first_doc_id"], r["removed"]) for r in got} == want


def test_paragraphs_just_similar_enough_share_a_band(spark):
    """One word of 49 changed leaves 40 of 50 shingles in common."""
    texts = []
    for i in range(1000):
        words = [f"p{i}w{j}" for j in range(49)]
        texts += [" ".join(words), " ".join([*words[:24], "other", *words[25:]])]
    found = passages.paragraphs_and_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = found.where("bands IS NOT NULL").collect()
    bands = {r["doc_id"]: set(r["bands"]) for r in found}
    assert sum(not bands[i] & bands[i + 1] for i in range(0, 2000, 2)) <= 10
