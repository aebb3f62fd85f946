"""Filter interactions against a plain count over rows built here."""

import re
from itertools import permutations

from crease.llm.interactions import filter_interactions

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, LONG, "a"),
    (2, LONG, "a"),  # a copy
    (3, LONG, "b"),
    (3, LONG, "b"),  # the row repeats
    (4, "short TEXT # with | symbols", "a"),
    (5, "so so " * 40, "b"),
    (6, "so so " * 40, None),
    (7, None, None),
    (8, "", ""),  # equals the missing text
    (9, " \t\n", "a"),
    (10, LONG.upper() + " $", "b"),
    (11, LONG + " é" * 3000, "b"),
    (None, LONG, "a"),  # no id, so never a copy
    (None, None, "c"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (4, 1, 0), (10, 1, None), (None, 1, 1)]


def expected(rows, labels):
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    failed = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        marks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }
        failed.append((i, source or "", {f for f in marks if marks[f]}))
    out, shapley = {}, {}
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in failed if p == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in gone)
                gone, left = gone + removed, [x for x in left if letter not in x[1]]
                unique = sum(f == {letter} for _, p, f in failed if p == part)
                lost = [sum(i in marked for i, _ in removed) for marked in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(removed), redundant, unique, *lost]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_of_the_filters(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, source string, hash string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(docs, labels).collect()}
    assert got == expected(ROWS, LABELS)


def test_a_text_that_most_rows_share(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}", "a") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_interactions(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    copies = sum(text == "the same text" for _, text, _ in rows) - 1
    assert (first.kept, first.removed) == (5000 - copies, copies)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).count() == 0
