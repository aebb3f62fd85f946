"""Vector codes against plain integer arithmetic over every entry."""

import hashlib
import math
import random

import numpy as np

from crease.llm import vectorcodes
from crease.llm.vectorcodes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def expected(rows):
    kept = [(i, v, k) for i, v, k in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept = sorted(((i, [math.floor(4096 * float(np.float32(x))) for x in v], k) for i, v, k in kept), key=lambda r: r[0])
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(8)]
    books = [[cut(v)[p] for _, v, _ in kept[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(cut(v))] for _, v, _ in kept]
    for _ in range(6):
        codes = assign()
        for p in range(8):
            for k in range(len(books[p])):
                own = [cut(v)[p] for (_, v, _), c in zip(kept, codes) if c[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    out = [(i, k, "".join(f"{c[1]:02x}" for c in code), sum(c[0] for c in code)) for (i, _, k), code in zip(kept, assign())]
    sums = {}
    for _, k, _, e in out:
        sums[k] = sums.get(k, 0) + e
    name = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((*o, sums[o[1]], name) for o in out)


def made(n, seed, width=16):
    rng = random.Random(seed)
    centre = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    return [(i, [c + rng.gauss(0, 0.1) for c in centre[rng.randrange(6)]], rng.choice([0, 1])) for i in range(n)]


def codes(spark, rows):
    return sorted(tuple(r) for r in vector_codes(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)).collect())


def test_same_codes_as_trying_every_entry(spark):
    rows = made(200, 1)
    rows += [(900 + i, rows[3][1], 2) for i in range(50)]  # copies
    rows += [(-3, None, 0), (-2, [None] * 16, 0), (-1, [float("nan")] + [0.0] * 15, 1), (-4, [float("inf")] * 16, 1), (-5, [], 1)]
    assert codes(spark, rows) == expected(rows)


def test_ties_and_few_vectors(spark):
    rows = [(i, [float(i % 2)] * 8, 1) for i in range(5)]  # equal entries: the first counts
    assert codes(spark, rows) == expected(rows)


def test_missing_values_and_other_lengths(spark):
    rows = made(40, 2)
    odd = rows + [(None, rows[5][1], None), (None, rows[5][1], None), (50, [1.0] * 8, 3), (51, [1e30] * 16, 4)]
    got = vector_codes(spark.createDataFrame([(*r, "x") for r in odd], SCHEMA)).collect()
    assert len(got) == 43 and 50 not in {r.vec_id for r in got}
    missing = [r for r in got if r.label is None]
    assert len(missing) == 2 and {r.label_error for r in missing} == {sum(r.error for r in missing)}


def test_no_vectors(spark):
    assert codes(spark, []) == []


def test_bounds_spare_distances():
    parts = np.array([r[1][:8] for r in made(2000, 3)])
    parts = np.floor(parts * 4096).astype(np.int64)
    entries = parts[:16]
    fixed = vectorcodes.pivots(entries)
    code, best, taken = vectorcodes.nearest(parts, vectorcodes.distances(parts, fixed), entries, vectorcodes.distances(entries, fixed))
    squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (code == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
    assert taken < 0.5 * squares.size
