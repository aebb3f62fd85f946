"""Line removal against a comparison of every line with every earlier one."""

import random

from crease.llm.lines import without_repeated_lines

DOCS = "doc_id bigint, text string, doc string, line_nos int"


def near(a, b):
    """One word inserted, deleted or replaced, tried out."""
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(docs):
    seen, out = [], []
    for i, text in sorted({(i, t) for i, t in docs}, key=lambda d: (d[0] is not None, d[0])):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            if not words or not any(near(words, other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out.append((i, None if text is None else "\n".join(kept)))
    return out


def test_kept_lines_match_brute_force(spark):
    rng = random.Random(6)
    pool = [[rng.choice("abcdefg") for _ in range(rng.choice([1, 4, 5, 6, 7, 8, 15, 16, 40]))] for _ in range(40)]

    def line():
        words = list(rng.choice(pool))
        for _ in range(rng.randrange(3)):
            at, kind = rng.randrange(len(words)), rng.randrange(3)
            words[at : at + (kind > 0)] = ["new"] * (kind < 2)
            words = words or ["x"]
        return rng.choice([" ", "  ", "\t"]).join(words)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n \n"), (103, "é è ê ë ç\né è ê ë à"), (104, " ".join(map(str, range(30_000)))),
             (105, "x " + " ".join(map(str, range(30_000)))), (None, "a line without an id")]
    table = spark.createDataFrame([(i, t, "clash", 7) for i, t in docs], DOCS)
    got = without_repeated_lines(table)
    assert got.columns == table.columns
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(brute(docs), key=str)


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "one two\nthree", "", 0)] * 2 + [(None, "p q", "", 0), (None, "r s\np q", "", 0)], DOCS)
    got = [r["text"] for r in without_repeated_lines(table).collect()]
    assert got.count("one two\nthree") == 2 and len(got) == 4 and "\n".join(got).count("p q") == 1
    assert without_repeated_lines(table.limit(0)).count() == 0
