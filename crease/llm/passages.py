"""Passages repeated across documents, by MinHash over paragraphs and over short windows of words.

Passages are often copied into the middle of other text, so the paragraphs
compared here are sentences of some length, wherever they stand. The MinHash
signature of a paragraph is cut into bands tuned for high recall at the wanted
similarity. Paragraphs that share a band are joined, verified by the exact
Jaccard similarity of their word shingles, and clustered.

Sentences miss what is copied from the middle of one, or in short ones. So each
window of ``2 * RUN - 1`` words also names the least hash of its runs of ``RUN``
words, whatever the punctuation or the text around it: equal windows name the
same run. From the runs that several documents name, a copy is followed word by
word to both its ends. Repeated paragraphs and runs that follow each other in a
document make up a passage.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.membership import among, bitmap, thinned
from crease.storage import materialize

SHINGLE, SIMILARITY = 5, 0.8
#: Bands of two hashes: of pairs just similar enough 1 - (1 - 0.8 ** 2) ** 6 = 99.8 % share one, of equal ones all.
BANDS, ROWS = 6, 2
#: Least words of a paragraph and of a passage, and most words between two paragraphs of a passage.
PARAGRAPH_WORDS, PASSAGE_WORDS, GAP_WORDS = 10, 25, 20
#: Characters whose hashes a task has at hand at a time.
PIECE_CHARS = 1 << 19
#: Words of the paragraphs in one part of a band; a task compares two parts at a time.
CELL_WORDS = 250_000
#: Repeated stretches that a task joins at a time.
PACK_ROWS = 100_000
PASSAGES = "doc_id bigint, first_word int, n_words int, component_id bigint, first_doc_id bigint, removed boolean"
#: Words of a run. Copies of ``2 * RUN - 1`` words or more are found wherever they are cut; shorter ones only as paragraphs.
RUN = 12
STOPS, CLOSERS, WHITE = (np.isin(np.arange(256), list(x)) for x in (b".!?", b"\"')]", b" \t\n\r\v\f"))
RANDOM = np.random.default_rng(7)
FACTORS = RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once, a random number for every byte, and the powers of an odd base that weigh a word's bytes.
BLOCK = 1 << 16
BYTES = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64))


WEIGHTS, INVERSES = _powers(BASE, BLOCK), _powers(pow(BASE, -1, 1 << 64), BLOCK)


def _after_last(other: np.ndarray) -> np.ndarray:
    """For each place, the one after the last place so far that isn't ``other``."""
    return np.maximum.accumulate(np.where(other, 0, np.arange(1, len(other) + 1)))


def block_words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the white-space words of some bytes begin, their hashes, and whether a sentence ends with them.

    The stops that end a sentence, and what closes after them, don't count for a hash.
    """
    edges = np.flatnonzero(np.diff(WHITE[block], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2].copy()
    closes = (STOPS | CLOSERS)[block[ends - 1]]
    if closes.any():
        at = np.flatnonzero(closes)
        open_end = np.maximum(_after_last(CLOSERS[block])[ends[at] - 1], starts[at])
        stopped = (open_end > starts[at]) & STOPS[block[open_end - 1]]
        closes[at] = stopped
        at = at[stopped]
        ends[at] = np.maximum(_after_last(STOPS[block])[open_end[stopped] - 1], starts[at])
    fits = len(block) <= BLOCK  # always, unless one word is longer
    weights, inverses = (WEIGHTS, INVERSES) if fits else (_powers(BASE, len(block)), _powers(pow(BASE, -1, 1 << 64), len(block)))
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(BYTES[block] * weights[: len(block)], out=sums[1:])
    return starts, _mixed((sums[ends] - sums[starts]) * inverses[starts]), closes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * FACTORS[1]
    return x ^ x >> np.uint64(29)


def _followed(x: np.ndarray, y: np.ndarray, apart: int) -> np.ndarray:
    """The hashes of the words from each place on, where ``y`` has those that come ``apart`` words after ``x``."""
    n = max(0, min(len(x), len(y) - apart))
    x = x[:n]
    return (x ^ x >> np.uint64(29)) * FACTORS[0] + y[apart : apart + n]


class Piece(NamedTuple):
    """Some texts after each other: hashes of the shingles and the runs from each word on, and where things stand."""

    ids: np.ndarray
    texts: np.ndarray  # the first word of each text, and the end of the last
    firsts: np.ndarray  # of paragraphs
    lengths: np.ndarray
    shingles: np.ndarray
    runs: np.ndarray

    def runs_by_text(self) -> list[np.ndarray]:
        return [self.runs[a : max(a, b - RUN + 1)] for a, b in zip(self.texts[:-1], self.texts[1:])]

    def paragraphs(self) -> list[np.ndarray]:
        """The shingles of every paragraph."""
        return [self.shingles[a : a + n - SHINGLE + 1] for a, n in zip(self.firsts.tolist(), self.lengths.tolist())]


def piece_of(ids: np.ndarray, texts: Iterable[str | None]) -> Piece:
    """Hash the words of all ``texts``, and find their paragraphs: sentences or lines of ``PARAGRAPH_WORDS`` or more."""
    encoded = [(text or "").lower().encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            white = np.flatnonzero(WHITE[data[at:end]])
            end = at + int(white[-1]) + 1 if len(white) else _next_white(data, end)
        starts, hashes, closes = block_words(data[at:end])
        found.append((starts + at, hashes, closes))
        at = end
    starts, words, closes = (np.concatenate(x) for x in zip(*found))
    before = np.searchsorted(starts, np.flatnonzero(data == 10))  # words before each line's end
    closes[before[before > 0] - 1] = True
    ends = np.flatnonzero(closes) + 1
    firsts = np.append(0, ends)[: len(ends)]
    long = ends - firsts >= PARAGRAPH_WORDS
    two = _followed(words, words, 1)
    four = _followed(two, two, 2)
    runs = _mixed(_followed(_followed(four, four, 4), four, 8))
    begin = np.cumsum([0] + [len(x) + 1 for x in encoded])
    return Piece(ids, np.searchsorted(starts, begin), firsts[long], (ends - firsts)[long], _followed(four, words, 4), runs)


def _next_white(data: np.ndarray, at: int) -> int:
    """The place after the next white space, looked for block by block."""
    while not (white := WHITE[data[at : at + BLOCK]]).any():
        at += BLOCK
    return at + int(white.argmax()) + 1


def named_runs(runs: np.ndarray) -> np.ndarray:
    """Where the runs stand that are the least of ``RUN`` neighbours."""
    if len(runs) < RUN:
        return np.zeros(0, dtype=np.int64)
    outside = np.zeros(RUN - 1, dtype=np.uint64)
    least = _over_windows(runs, np.minimum)
    return np.flatnonzero(_over_windows(np.concatenate([outside, least, outside]), np.maximum) == runs)


def _over_windows(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``RUN`` neighbours of ``x``, by windows that double in width."""
    width = 1
    while width < RUN:
        step = min(width, RUN - width)
        x, width = pick(x[:-step], x[step:]), width + step
    return x


def _spread(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    return x


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[Piece]:
    """The rows, some ``PIECE_CHARS`` characters at a time."""
    for rows in batches:
        piece = rows["text"].str.len().fillna(0).astype("int64").cumsum() // PIECE_CHARS
        for at in rows.groupby(piece.to_numpy()).indices.values():
            yield piece_of(rows["doc_id"].to_numpy()[at], rows["text"].iloc[at])


def _content(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _run_rows(ids: np.ndarray, runs: list[np.ndarray], firsts: list[np.ndarray]) -> pd.DataFrame:
    """The runs at ``firsts`` of each text."""
    found = np.concatenate([r[f] for r, f in zip(runs, firsts)])
    return pd.DataFrame({"doc_id": np.repeat(ids, [len(f) for f in firsts]), "first": np.concatenate(firsts), "hash": _signed(found)})


def paragraphs_and_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``hash`` of every paragraph, with its ``words`` and ``bands``, and of every named run, without."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _pieces(batches):
            found = piece.paragraphs()
            if found:
                every = np.concatenate(found)
                starts = np.cumsum([0] + [len(x) for x in found[:-1]])
                every ^= every >> np.uint64(31)
                least = [np.minimum.reduceat(_spread(every * factor), starts) for factor in FACTORS]
                bands = np.stack([least[i] * FACTORS[1] + least[i + 1] * FACTORS[2] + np.uint64(i) for i in range(0, BANDS * ROWS, ROWS)], axis=1)
                text = np.searchsorted(piece.texts, piece.firsts, side="right") - 1
                yield pd.DataFrame({
                    "doc_id": piece.ids[text],
                    "first": piece.firsts - piece.texts[text],
                    "hash": [_content(x) for x in found],
                    "words": piece.lengths,
                    "bands": list(_signed(bands)),
                })
            runs = piece.runs_by_text()
            yield _run_rows(piece.ids, runs, [named_runs(r) for r in runs]).assign(words=None, bands=None)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, first int, hash bigint, words int, bands array<bigint>")


def shingles_and_runs(docs: DataFrame, contents: np.ndarray, last: np.ndarray) -> DataFrame:
    """The ``shingles`` of wanted paragraphs by their ``hash``, and all runs around wanted ones with ``doc_id`` and ``first``.

    ``contents`` and ``last`` are bitmaps of the wanted hashes; a few others come along.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _pieces(batches):
            found = piece.paragraphs()
            hashes = np.array([_content(x) for x in found], dtype=np.int64)
            at = np.flatnonzero(among(hashes, contents))
            yield pd.DataFrame({"doc_id": None, "first": None, "hash": hashes[at], "shingles": pd.Series([_signed(found[i]) for i in at], dtype=object)})
            runs = piece.runs_by_text()
            named = [(r, named_runs(r)) for r in runs]
            firsts = [_runs_around(r, n[among(r[n], last)]) for r, n in named]
            yield _run_rows(piece.ids, runs, firsts).assign(shingles=None)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, first int, hash bigint, shingles array<bigint>")


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (as indexes) that join all shingle sets of a group that are similar enough.

    Walks from one set to all unvisited ones near it, so a group of near copies
    gives one link a member and never all its pairs.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    rest, left = np.arange(len(sets)), numbers  # ``left`` has the shingles of the unvisited ``rest``
    shared, todo, links = np.zeros(len(numbers), dtype=bool), [], []
    while len(rest):
        at = todo.pop() if todo else int(rest[0])
        mine = numbers[ends[at] - sizes[at] : ends[at]]
        shared[mine] = True
        common = np.add.reduceat(shared[left], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        shared[mine] = False
        near = common / (sizes[at] + sizes[rest] - common) >= SIMILARITY
        if near.any():
            found = [x for x in rest[near].tolist() if x != at]
            links += [(at, x) for x in found]
            todo += found
            left, rest = left[np.repeat(~near, sizes[rest])], rest[~near]
    return links


def _in_cells(members: DataFrame, cell_words: int) -> DataFrame:
    """``content``, ``words`` and ``cell``: the members of each band, dealt so that any two share a cell of bounded size."""
    parts = F.least(F.count("*"), 1 + F.floor(F.sum("words") / cell_words)).cast("int")
    crowded = materialize(members.groupBy("band").agg(parts.alias("parts")).where("parts > 1"))
    rows = members.join(crowded, "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    rows = rows.select("content", "words", "band", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return rows.select("content", "words", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))


def band_members(found: DataFrame) -> DataFrame:
    """``band``, ``content`` and ``words`` of the paragraphs that share a band with different ones."""
    keys = found.select(F.col("hash").alias("content"), "words", F.explode("bands").alias("band"))
    shared = materialize(keys.groupBy("band").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least < most").select("band"))
    keys = thinned(keys, "band", shared).join(shared, "band", "left_semi")
    return materialize(keys.groupBy("band", "content").agg(F.max("words").alias("words")))


def similar_contents(members: DataFrame, sets: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Links ``a``, ``b`` that join all different contents that share a band and are similar enough.

    ``members`` come from ``band_members`` and ``sets`` has the ``shingles`` of each ``content``.
    """
    cells = materialize(_in_cells(members, cell_words))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, links = rows["content"].to_numpy(), []
        for at in rows.groupby("cell").indices.values():
            links += [(ids[at[a]], ids[at[b]]) for a, b in spanning_links([rows["shingles"].iat[i] for i in at])]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    packs = 1 + (cells.agg(F.sum("words")).first()[0] or 0) // cell_words
    pack = F.pmod(F.xxhash64("cell"), F.lit(packs)).alias("pack")
    return cells.join(sets, "content").select("cell", "content", "shingles").groupBy(pack).applyInPandas(search, "a bigint, b bigint")


def _runs_around(runs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """All places up to the next one that a copy would have to name."""
    near = np.unique(np.asarray(places, dtype=np.int64)[:, None] + np.arange(1 - RUN, RUN))
    return near[(near >= 0) & (near < len(runs))]


def _in_several(runs: DataFrame) -> DataFrame:
    """The runs that several documents hold, with the first of these."""
    origins = runs.groupBy("hash").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
    origins = materialize(origins.where("first_doc_id < _last").drop("_last"))
    return thinned(runs, "hash", origins.select("hash")).join(origins, "hash")


def last_runs(named: DataFrame) -> DataFrame:
    """The named runs after or before which a copy must end.

    Named runs stand at most ``RUN`` words apart, so a copy is covered between
    its first and last one. Where no other follows, its end is near: there
    every run is compared, in all documents that hold the last one. So copies of
    ``2 * RUN - 1`` words or more are covered whole.
    """
    in_order = Window.partitionBy("doc_id").orderBy("first")
    apart = [F.col("first") - F.lag("first").over(in_order), F.lead("first").over(in_order) - F.col("first")]
    return named.select("hash", F.greatest(*[F.coalesce(x, F.lit(RUN + 1)) for x in apart]).alias("apart")).where(F.col("apart") > RUN).select("hash").distinct()


def _long_enough(covers: pd.DataFrame) -> pd.DataFrame:
    """``covers`` (in order) without the runs that don't add up to ``2 * RUN - 1`` words."""
    runs = covers[~covers["paragraph"]]
    doc, first = runs["doc_id"].to_numpy(), runs["first"].to_numpy()
    opens = np.append(True, (doc[1:] != doc[:-1]) | (first[1:] - first[:-1] > RUN))[: len(runs)]
    begin = np.flatnonzero(opens)
    span = first[np.append(begin[1:], len(runs))[: len(begin)] - 1] - first[begin] + RUN
    return covers.drop(index=runs.index[(span < 2 * RUN - 1)[np.cumsum(opens) - 1]]).reset_index(drop=True)


def joined(covers: pd.DataFrame) -> pd.DataFrame:
    """The passages that repeated stretches of words make up.

    Reads ``doc_id``, ``first``, ``words``, ``component_id``, ``first_doc_id``
    and ``paragraph``, false for a run.

    Stretches with few words between them are joined, and what is joined must
    have ``PASSAGE_WORDS``. It is then split where the first document changes,
    so that a copy is never kept, or a first occurrence removed, for its
    neighbour's sake. A word in several stretches goes with the one known from
    the smallest document.
    """
    covers = covers.sort_values(["doc_id", "first", "words", "component_id"], ignore_index=True)
    covers = _long_enough(covers)
    if covers.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in PASSAGES.split(", ")])
    paragraph, component = covers["paragraph"].to_numpy(), covers["component_id"].to_numpy()
    doc, first, words, origin = (covers[c].to_numpy() for c in ("doc_id", "first", "words", "first_doc_id"))
    start = (np.cumsum(np.append(False, doc[1:] != doc[:-1])) << 40) + first  # documents far from each other on one line
    reach = np.maximum.accumulate(start + words)
    opens = np.append(True, start[1:] - reach[:-1] > GAP_WORDS)
    run, begin = np.cumsum(opens) - 1, np.flatnonzero(opens)
    length = reach[np.append(begin[1:], len(covers)) - 1] - start[begin]
    length[length < PASSAGE_WORDS] = 0
    place = (np.cumsum(length) - length)[run] + start - start[begin][run]  # of a stretch among the words of all runs
    order = np.lexsort((-np.arange(len(covers)), paragraph, -origin))
    order = order[length[run[order]] > 0]
    n = words[order].astype(np.int64)
    of = np.full(length.sum(), -1)
    of[np.repeat(place[order] - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(order, n)  # the last one stays
    at = np.flatnonzero(of >= 0)
    of = of[at]
    starts = np.flatnonzero(np.append(True, (run[of[1:]] != run[of[:-1]]) | (origin[of[1:]] != origin[of[:-1]]))[: len(of)])
    ends = np.append(starts[1:], len(of))[: len(starts)] - 1
    lead = of[starts]
    whole = np.append(np.flatnonzero(paragraph[of]), len(of))
    whole = whole[np.searchsorted(whole, starts)]  # the first word of a paragraph from each start on
    named = np.where(whole <= ends, np.append(of, 0)[whole], lead)
    return pd.DataFrame({
        "doc_id": doc[lead],
        "first_word": first[lead] + at[starts] - place[lead],
        "n_words": at[ends] - at[starts] + 1,
        "component_id": component[named],
        "first_doc_id": origin[lead],
        "removed": doc[lead] != origin[lead],
    })


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that occur in several documents.

    Reads ``doc_id`` and ``text``. Returns a row for each occurrence, or for
    each part of it that first occurs in another document: ``doc_id``,
    ``first_word`` and ``n_words`` (white-space words, counted from 0),
    ``component_id`` of its first paragraph's cluster (of its first words where
    it holds no paragraph), ``first_doc_id`` (the smallest id that has it) and
    ``removed``, false where the document is that first one. NULL and empty
    texts give nothing, and neither do rows without a ``doc_id`` or repeats
    inside one document alone.
    """
    docs = docs.where("doc_id IS NOT NULL")
    marks = materialize(paragraphs_and_runs(docs))
    found, runs = marks.where("bands IS NOT NULL"), marks.where("bands IS NULL").select("doc_id", "first", "hash")
    members, named = band_members(found), materialize(_in_several(runs))
    wanted, last = members.select("content").distinct(), materialize(last_runs(named))
    involved = thinned(found, "hash", wanted).select("doc_id").unionByName(thinned(named, "hash", last).select("doc_id"))
    texts = thinned(docs.withColumn("_id", F.xxhash64("doc_id")), "_id", involved.select(F.xxhash64("doc_id")))
    more = materialize(shingles_and_runs(texts, bitmap(wanted), bitmap(last)))
    sets = more.where("shingles IS NOT NULL").select(F.col("hash").alias("content"), F.array_distinct("shingles").alias("shingles"))
    near = connected_components(similar_contents(members, materialize(sets.join(wanted, "content", "left_semi").dropDuplicates(["content"]))))
    named = named.unionByName(_in_several(more.where("shingles IS NULL").select("doc_id", "first", "hash")))
    found = found.withColumnRenamed("hash", "content")
    exact = found.groupBy("content").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("content")
    roots = near.select(F.col("node").alias("content"), "component").unionByName(near.select(F.col("component").alias("content"), "component"))
    known = exact.unionByName(roots.select("content")).distinct().join(roots.distinct(), "content", "left")
    known = materialize(known.select("content", F.coalesce("component", "content").alias("component_id")))
    copies = materialize(found.drop("bands").join(known, "content"))
    clusters = copies.groupBy("component_id").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
    copies = copies.join(clusters.where("first_doc_id < _last"), "component_id")
    copies = copies.select("doc_id", "first", "words", "component_id", "first_doc_id", F.lit(True).alias("paragraph"))
    runs = named.select("doc_id", "first", F.lit(RUN).alias("words"), F.col("hash").alias("component_id"), "first_doc_id", F.lit(False).alias("paragraph"))
    covers = materialize(copies.unionByName(runs))
    pack = F.pmod(F.xxhash64("doc_id"), F.lit(1 + covers.count() // PACK_ROWS)).alias("pack")
    return covers.groupBy(pack).applyInPandas(joined, PASSAGES)
