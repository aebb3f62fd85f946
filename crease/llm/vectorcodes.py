"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted over all vectors. To find a part's nearest entry without
measuring its distance to each one, distances to a few fixed pivots are taken
once and kept beside the vectors: how far a part and an entry lie from the
same pivot can't differ by more than their own distance. The entries are
tried in the order of these lower bounds, until none left can be as near as
the best so far. All distances that decide are exact integers.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.storage import materialize

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
#: Steps in one unit of a component.
SCALE = 4096
#: Scaled components are held within this, so that squared distances stay exact.
LARGEST = 1 << 26


def scaled(vector: Column) -> Column:
    """A vector's components as integers, rounded down."""
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda x: whole(x).cast("int"))


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def pivots(entries: np.ndarray) -> np.ndarray:
    """Some of the entries (entry, position) that lie far apart."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of every part to every point."""
    return np.stack([np.sqrt(((parts - p) ** 2).sum(axis=1)) for p in points], axis=1)


def nearest(parts: np.ndarray, away: np.ndarray, entries: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each part, its squared distance, and how many distances that took.

    ``away`` has the parts' distances to the pivots and ``apart`` the entries'. Of equally near entries the first counts.
    """
    bounds = np.zeros((len(parts), len(entries)))
    for one, other in zip(away.T, apart.T):
        # The slack covers rounding, as distances to pivots are kept with single precision.
        np.maximum(bounds, np.abs(one[:, None] - other) - 1e-6 * (one[:, None] + other), out=bounds)
    order = np.argsort(bounds, axis=1)
    rows, taken = np.arange(len(parts)), 0
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    for entry in order.T:
        rows = rows[bounds[rows, entry[rows]] ** 2 <= best[rows]]
        if not len(rows):
            break
        tried, taken = entry[rows], taken + len(rows)
        squares = ((parts[rows] - entries[tried]) ** 2).sum(axis=1)
        nearer = (squares < best[rows]) | ((squares == best[rows]) & (tried < code[rows]))
        best[rows[nearer]], code[rows[nearer]] = squares[nearer], tried[nearer]
    return code, best, taken


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    """A list column of equally long rows as (row, part, position)."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), PARTS, -1)


def _assigned(batch: pa.RecordBatch, books: np.ndarray, fixed: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's vectors as (row, part, position), their codes and squared distances as (row, part)."""
    vectors, away = _matrix(batch["vector"], np.int64), _matrix(batch["away"], np.float64)
    found = [nearest(vectors[:, p], away[:, p], books[p], distances(books[p], fixed[p])) for p in range(PARTS)]
    return vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def fit(vectors: DataFrame, books: np.ndarray, fixed: list[np.ndarray], rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks (part, entry, position) after ``rounds`` of means over all ``vectors``."""

    def sums(batches):
        total, count = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            parts, codes, _ = _assigned(batch, books, fixed)
            for p in range(PARTS):
                np.add.at(total[p], codes[:, p], parts[:, p])
                np.add.at(count[p], codes[:, p], 1)
        places = np.indices(books.shape).reshape(3, -1)
        counts = np.repeat(count.reshape(-1), books.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*places, total.reshape(-1), counts)], ["part", "entry", "position", "total", "n"])

    for _ in range(rounds):
        means = vectors.select("vector", "away").mapInArrow(sums, "part bigint, entry bigint, position bigint, total bigint, n bigint")
        means = means.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        books = books.copy()
        for m in means.where("n > 0").collect():  # one row for each number in the codebooks
            books[m.part, m.entry, m.position] = m.total // m.n
    return books


def vector_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The code of every vector in ``column``, by codebooks fitted over all of them.

    Reads ``vec_id``, ``label`` and ``column``. Vectors that are NULL, empty
    or hold NULL or non-finite components are left out, and so are those
    whose length is not that of the vector with the smallest id. That length must be a multiple of
    8. The codebooks start as the vectors with the 16 smallest ids (fewer if
    there are fewer); repeated ids count one by one, and a NULL id is the largest.

    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits for each
    of 8 parts), ``error`` (squared distance between the vector in steps of 1/4096 and what
    its code stands for), ``label_error`` (the sum over equal labels, NULL
    being one) and ``codebooks_sha256``, which names the codebooks.
    """
    kept = vectors.where(is_finite(F.col(column))).select("vec_id", "label", scaled(F.col(column)).alias("vector"))
    kept = materialize(kept)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    length = len(first[0].vector) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    kept = kept.where(F.size("vector") == length)
    seeds = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    books = np.array([s.vector for s in seeds], dtype=np.int64).reshape(len(seeds), PARTS, length // PARTS).transpose(1, 0, 2)
    fixed = [pivots(book) for book in books] if seeds else []

    def measured(batches):
        for batch in batches:
            parts = _matrix(batch["vector"], np.int64)
            away = np.concatenate([distances(parts[:, p], fixed[p]) for p in range(PARTS)], axis=1)
            yield batch.append_column("away", pa.array(list(away.astype(np.float32)), pa.list_(pa.float32())))

    kept = materialize(kept.mapInArrow(measured, "vec_id bigint, label int, vector array<int>, away array<float>"))
    books = fit(kept, books, fixed) if seeds else books
    name = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()

    def coded(batches):
        for batch in batches:
            _, codes, squares = _assigned(batch, books, fixed)
            code = pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], code, pa.array(squares.sum(axis=1))], ["vec_id", "label", "code", "error"])

    found = materialize(kept.mapInArrow(coded, "vec_id bigint, label int, code string, error bigint"))
    sums = materialize(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    found = found.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
    return found.withColumn("codebooks_sha256", F.lit(name))
