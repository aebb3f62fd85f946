"""Formatted conversations read back to the turns they were made from."""

import hashlib

from pyspark.sql import functions as F

from crease.llm import chat

TURNS = "conv_id bigint, turn int, role string, text string, formatted string"
# These turns are made up to hold control strings, escapes and missing values.
ODD = [
    (1, 1, "assistant", r"<\turn> <turn> <\\next> </turn>\\"),
    (1, 0, "user", "\\### Assistant: </turn> ok"),
    (1, 2, "assistant", None),
    (1, 3, "assistant", "é\n😀 <says>"),
    (1, 4, "a<says>b", "<next>"),
    (2, None, None, "<"),
    (2, 5, "user", "x " * 200_000),
    (2, 5, "user", "x " * 200_000),
    (None, 0, "assistant", ""),
]


def test_round_trip(spark):
    rows = spark.createDataFrame([(*r, "clash") for r in ODD], TURNS)
    done = chat.format_conversations(rows)
    got = {r["conv_id"]: r for r in done.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    want = {}
    for conv, turn, role, text in sorted(ODD, key=lambda r: (str(r[0]), r[1] is not None, r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in got.items()} == want
    assert got[1]["formatted"].count("<turn>") == 3  # the adjacent assistant turns are one
    digests = {r["conv_id"]: r for r in chat.digests(done).collect()}
    for conv, turns in want.items():
        said, learned = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        row = digests[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] == len(got[conv]["formatted"])


def test_empty_table(spark):
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], TURNS))).count() == 0
