"""Token files: exact round trips, and the same ids as the tokenizer gives a whole text."""

import os
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crease.llm import tokenfiles

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARKS = [" ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", " ", "　", "​", "a", "Word", "'s", "'", "é", "ª", "×", "ж", "中", "́", "1", "²", "!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def model():
    whole = Tokenizer.from_file(MODEL)
    whole.encode_special_tokens = True
    return lambda text: [*whole.encode(text or "", add_special_tokens=False).ids, tokenfiles.END]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, encoding="utf-8") as f:
        return tokenfiles.Encoder(f.read())


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(MARKS)).map("".join)))
def test_pieces_give_the_ids_of_the_whole_text(model, encoder, text):
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == model(text)


def ids(row):
    return np.frombuffer(row.tokens, dtype="<u4").tolist()


def test_round_trip(spark, model, monkeypatch):
    monkeypatch.setattr(tokenfiles, "BLOCK_BYTES", 1000)
    words = "the quick brown fox jumps over a lazy dog and runs home again".split()
    rows = [(i, " ".join(words[(i * k) % 13] for k in range(i % 40))) for i in range(300, 0, -1)]
    rows += [(7, "a repeated id"), (7, "a repeated id"), (-5, None), (400, ""), (401, "long text, " * 20_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    path = tempfile.mkdtemp() + "/tokens"
    tokenfiles.write_tokens(docs, path)
    got = tokenfiles.read_tokens(spark, path).collect()
    assert sorted((str(r.doc_id), ids(r)) for r in got) == sorted((str(i), model(t)) for i, t in rows)
    before, last = 0, float("-inf")
    for r in sorted(got, key=lambda r: r.start):
        here = float("inf") if r.doc_id is None else r.doc_id
        assert (r.start, r.n_tokens) == (before, len(ids(r))) and here >= last
        before, last = before + r.n_tokens, here
    assert spark.read.parquet(f"{path}/dictionary").first().dictionary  # there was enough to learn from

    texts = dict(rows)
    for doc_id in (-5, 12, 300, 401):
        found = tokenfiles.read_tokens(spark, path, doc_id).collect()
        assert [(r.doc_id, ids(r)) for r in found] == [(doc_id, model(texts[doc_id]))]
        assert found[0].start == next(r.start for r in got if r.doc_id == doc_id)
    assert tokenfiles.read_tokens(spark, path, 7).count() == 3
    assert tokenfiles.read_tokens(spark, path, 1000).count() == 0


def test_no_documents(spark):
    path = tempfile.mkdtemp() + "/tokens"
    tokenfiles.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)
    assert tokenfiles.read_tokens(spark, path).count() == 0
