"""Finding benchmark items inside documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A window is a set
of shingles, and a document can only contain the window if it contains every
one of them, so one shingle is enough to find all candidates: the prefix of
the window when its shingles are ordered by rarity in the documents. Where
that shingle occurs, the window must fit between the document's ends (the
length and positional bounds), and its words are then compared one by one.

Windows are joined in blocks of bounded size, each broadcast to all tasks, so
the documents are never shuffled and a benchmark of any size fits.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.storage import materialize

#: Words in a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Windows in one broadcast block (about 10 MB).
BLOCK_WINDOWS = 50_000
#: Bits of a word's number in a shingle code; a block has fewer distinct words than this can count.
WORD_BITS = 21
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


def item_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``words`` (space-joined) and the ``items`` of every distinct window of the benchmark.

    An item with fewer words than a window is one window; one without words has none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (item, b" ".join(words[i : i + window]).decode())
                for item, words in zip(rows["item_id"], map(folded_words, rows["text"]))
                for i in range(max(1, len(words) - window + 1))
                if words
            ]
            yield pd.DataFrame(found, columns=["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInPandas(cut, "item_id string, words string").groupBy("words").agg(F.collect_set("item_id").alias("items"))


def shingle_codes(ids: np.ndarray, k: int) -> np.ndarray:
    """One number for each run of ``k`` word numbers."""
    codes = ids[: max(0, len(ids) - k + 1)].copy()
    for i in range(1, k):
        codes = codes << WORD_BITS | ids[i : i + len(codes)]
    return codes


class Block(NamedTuple):
    """A block of windows: ``prefixes`` are sorted codes, ``below`` has each one's (offset, words, items)."""

    numbers: dict[bytes, int]
    lengths: list[int]
    prefixes: np.ndarray
    below: list[list[tuple[int, np.ndarray, list[str]]]]

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Word numbers, with 0 for words that no window has."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))

    def found(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the prefixes occur in a text: positions, and indexes into ``below``."""
        at, which = [], []
        for k in self.lengths:
            codes = shingle_codes(ids, k)
            index = np.minimum(np.searchsorted(self.prefixes, codes), len(self.prefixes) - 1)
            hit = np.flatnonzero(self.prefixes[index] == codes)
            at.append(hit)
            which.append(index[hit])
        return np.concatenate(at), np.concatenate(which)


def _numbered(windows: list) -> tuple[dict[bytes, int], list[int], list[np.ndarray]]:
    """Numbers for the windows' words, the shingle lengths in use, and each window as numbers."""
    numbers: dict[bytes, int] = {}
    ids = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in r["words"].encode().split()]) for r in windows]
    return numbers, sorted({min(SHINGLE, len(x)) for x in ids}), ids


def rarity_ordered(docs: DataFrame, windows: list) -> Block:
    """Index a block of windows by the shingle of each that is rarest in all documents."""
    numbers, lengths, ids = _numbered(windows)
    codes = [shingle_codes(x, min(SHINGLE, len(x))) for x in ids]
    every = np.unique(np.concatenate(codes))
    shared = docs.sparkSession.sparkContext.broadcast(Block(numbers, lengths, every, []))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        totals = np.zeros(len(block.prefixes), dtype=np.int64)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(totals, block.found(block.ids(folded_words(text)))[1], 1)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"code": seen, "n": totals[seen]})

    counted = docs.select("text").mapInPandas(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n"))
    times = dict(map(tuple, counted.collect()))  # at most one row for each shingle of the block
    below = defaultdict(list)
    for row, own, words in zip(windows, codes, ids):
        offset = min(range(len(own)), key=lambda i: (times.get(int(np.searchsorted(every, own[i])), 0), own[i]))
        below[int(own[offset])].append((offset, words, row["items"]))
    prefixes = sorted(below)
    return Block(numbers, lengths, np.array(prefixes), [below[p] for p in prefixes])


def contained(block: Block, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
    """The disjoint spans (first word, last word) of a text that windows cover, and those windows' items."""
    ids = block.ids(words)
    spans, items = set(), set()
    for at, which in zip(*map(np.ndarray.tolist, block.found(ids))):
        for offset, window, names in block.below[which]:
            start = at - offset
            end = start + len(window)
            if start >= 0 and end <= len(ids) and np.array_equal(ids[start:end], window):
                spans.add((start, end - 1))
                items.update(names)
    merged: list[tuple[int, int]] = []
    for start, last in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((start, last))
    return merged, sorted(items)


def _search(docs: DataFrame, block: Block) -> Column:
    """What ``contained`` finds in each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("spans array<array<bigint>>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [contained(shared.value, folded_words(t)) for t in texts]
        return pd.DataFrame({"spans": [[list(s) for s in spans] for spans, _ in found], "items": [i for _, i in found]})

    return search("text")


def _searches(docs: DataFrame, benchmark: DataFrame, window: int, block_windows: int) -> list[Column]:
    """One search column for each block of the benchmark's windows."""
    windows = materialize(item_windows(benchmark, window))
    blocks = -(-windows.count() // block_windows)
    of_block = F.pmod(F.xxhash64("words"), F.lit(max(1, blocks)))
    parts = (windows.where(of_block == i).collect() for i in range(blocks))  # each bounded by the block's size
    return [_search(docs, rarity_ordered(docs, rows)) for rows in parts if rows]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``. Returns one row for each row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any window) and ``items`` (sorted
    ids, as strings, of the items whose windows occur). NULL and empty texts
    have no words. A NULL ``item_id`` counts towards ``n_hit`` but isn't
    listed. An empty benchmark hits nothing.
    """

    @F.pandas_udf("bigint")
    def n_words(texts: pd.Series) -> pd.Series:
        return pd.Series([len(folded_words(t)) for t in texts], dtype="int64")

    found = _searches(docs, benchmark, window, block_windows)
    rows = docs.select("doc_id", n_words("text").alias("n_words"), F.array(*found).alias("found"))
    if not found:
        return rows.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    inside = F.transform(F.flatten("found.spans"), lambda s: F.sequence(s[0], s[1]))
    return rows.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(inside))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` without the rows whose text contains a window of a benchmark item; see ``benchmark_hits``."""
    for found in _searches(docs, benchmark, window, block_windows):
        docs = docs.where(F.size(found["spans"]) == 0)
    return docs
