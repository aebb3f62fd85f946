"""Near-duplicate documents by SimHash over a Gray-order hierarchical index.

A fingerprint has 64 bits, one majority vote each over the hashes of a text's
word shingles. Fingerprints that differ in at most ``max_bits`` bits are
linked, and documents joined by links form one group.

The index has two parts. Its upper nodes are masked bit patterns: the bits are
cut into ``max_bits + 1`` pieces, and of two linked fingerprints at least one
piece is equal, so every fingerprint goes below one node per piece and no link
is lost. A node with too many fingerprints is cut again by the bits it leaves
open. Below a node, fingerprints are sorted by Gray rank, which puts those
with few differing bits side by side, and packed into leaves that keep the
bits all members share. A search adds up the differences between the query
and those shared bits and skips a leaf once they exceed the bound.
"""

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.storage import materialize

#: Fingerprints in one leaf of the index.
LEAF = 64
#: An upper node with more fingerprints than this is cut by further bits.
NODE_SIZE = 50_000
#: Shingles whose bits are counted at once, which bounds memory for long texts.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, lower() and split() know ASCII only
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, CHUNK):
        octets = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit integer (its sign bit is bit 63)."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def cut_mask(mask: int, pieces: int) -> list[int]:
    """``mask`` widened by each of ``pieces`` equal cuts of the bits it leaves open."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, pieces)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _below(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Put each fingerprint of a node below the nodes of that node's wider masks."""
    wider = F.create_map(*[
        x for m, cuts in masks.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(c)) for c in cuts]))
    ])
    rows = rows.select(F.explode(wider[F.col("mask")]).alias("mask"), "fp")
    return rows.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask")))


def upper_nodes(prints: DataFrame, max_bits: int, node_size: int = NODE_SIZE) -> DataFrame:
    """``mask``, ``pattern``, ``fp``: each distinct fingerprint below its upper nodes.

    Nodes over ``node_size`` are cut until 20 bits or fewer are open, so a
    node never holds more than 2**20 fingerprints, however many there are.
    """
    masks = {0: cut_mask(0, max_bits + 1)}
    rows = _below(prints.select(F.lit(0).cast("bigint").alias("mask"), "fp"), masks)
    done = []
    while True:
        masks = {m: cut_mask(m, max_bits + 1) for cuts in masks.values() for m in cuts}
        if min(64 - m.bit_count() for m in masks) <= 20:
            break
        crowded = rows.groupBy("mask", "pattern").count().where(F.col("count") > node_size).drop("count")
        crowded = materialize(crowded)
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, ["mask", "pattern"], "left_anti"))
        rows = materialize(_below(rows.join(crowded, ["mask", "pattern"], "left_semi"), masks))
    for part in done:
        rows = rows.unionByName(part)
    return rows


def gray_rank(fps: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray code's order."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (as indexes) that join all distinct fingerprints of one node within ``max_bits``.

    Walks from one fingerprint to all unvisited ones near it, so a dense group
    gives one link a member and never all its pairs.
    """
    n = len(fps)
    order = np.argsort(gray_rank(fps))
    fps = fps[order]
    starts = np.arange(0, n, LEAF)
    ones, some = np.bitwise_and.reduceat(fps, starts), np.bitwise_or.reduceat(fps, starts)
    shared = ~(ones ^ some)
    fresh, links = np.ones(n, dtype=bool), []
    for seed in range(n):
        if not fresh[seed]:
            continue
        fresh[seed], todo = False, [seed]
        while todo:
            at = todo.pop()
            if n <= LEAF:
                rows = np.flatnonzero(fresh)
            else:
                leaves = starts[np.bitwise_count((ones ^ fps[at]) & shared) <= max_bits]
                rows = (leaves[:, None] + np.arange(LEAF)).ravel()
                rows = rows[rows < n]
                rows = rows[fresh[rows]]
            near = rows[np.bitwise_count(fps[rows] ^ fps[at]) <= max_bits]
            if len(near):
                fresh[near] = False
                todo += near.tolist()
                links += [(order[at], order[x]) for x in near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 3, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    nodes = upper_nodes(prints, max_bits, node_size)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mask", "pattern"], ignore_index=True)
        fps = rows["fp"].to_numpy().view(np.uint64)
        node = rows[["mask", "pattern"]].to_numpy()
        edges = np.flatnonzero((node[1:] != node[:-1]).any(axis=1)) + 1
        edges = np.concatenate([[0], edges, [len(rows)]])
        found = [
            (lo + a, lo + b)
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist())
            if hi - lo > 1
            for a, b in spanning_links(fps[lo:hi], max_bits)
        ]
        at = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": fps[at[:, 0]].view(np.int64), "b": fps[at[:, 1]].view(np.int64)})

    packs = max(1, prints.count() * (max_bits + 1) // node_size)
    pack = F.pmod(F.xxhash64("mask", "pattern"), F.lit(packs))
    return nodes.groupBy(pack.alias("pack")).applyInPandas(search, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Rows that repeat
    a ``doc_id`` are kept as rows. NULL and empty texts have fingerprint zero
    and are linked like any other; a NULL ``doc_id`` names a group only if
    the group has no other id. An empty table gives an empty result.
    """
    rows = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(fingerprint_links(prints.select("fp"), max_bits))
    root = F.coalesce("component", "fp")
    prints = prints.join(found.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first_id", root.alias("root"))
    groups = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = prints.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by ``doc_id`` and text, so different texts that share
    an id, or have none, are judged each by its own group. A row without an id
    stays only if its group has no row with one.
    """
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("content"))
    first = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = first.select(F.col("component_id").alias("_row_key")).distinct()
    kept = docs.withColumn("_row_key", key).join(first, "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).drop("_row_key")
