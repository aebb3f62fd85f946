"""Toxicity by the nearest labelled examples, found exactly in a block-max inverted index.

A text is a TF-IDF vector over the words and word stems that tell toxic from
other examples.
The index has each term's weights by example and, for every block of examples,
the highest of them. A query adds up the block maxima of its terms, which
bounds every cosine in the block, and looks into blocks from the highest bound
down until none can hold a nearer example than those found. The nearest vote
by similarity, next to a fixed weight for the share of toxic examples.
"""

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.decontaminate import folded_words

#: Letters in the stems of a word, which hold its inflected forms together.
STEMS = (4, 5, 6)
#: Words that a task keeps at hand.
KEPT_WORDS = 1 << 18
BLOCK = 64
NEIGHBOURS = 16
#: Votes that the share of toxic examples has against those of the neighbours.
PRIOR_VOTES = 1.0
#: A term counts if its chi-square association with the label is at least this.
ASSOCIATION = 15.0


def terms_of(word: str) -> list[str]:
    """The word and its stems, marked as such."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def words_of(text: str | None) -> list[bytes]:
    return folded_words((text or "").lower())


class WordTerms(dict):
    """The numbers of each word's terms in an index."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = [self.terms[t] for t in terms_of(word.decode()) if t in self.terms]
        return found


class ToxicityIndex(NamedTuple):
    """``weights`` has a row a term and a column an example, ``highest`` a column a block of examples.

    An example votes for all labelled rows that it stands for, as labels are sampled at different rates.
    """

    terms: dict[str, int]
    idf: np.ndarray
    weights: np.ndarray
    highest: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    ids: list[int]
    prior: float

    def nearest(self, query: np.ndarray, terms: np.ndarray) -> list[tuple[float, int]]:
        """Cosine and number of the nearest examples, exactly; ties go to the smaller number."""
        bounds = query @ self.highest[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds):
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < -best[-1][0]:
                break
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            cosines = query @ self.weights[terms, at]
            best = sorted(best + [(-c, i) for i, c in enumerate(cosines.tolist(), at.start) if c > 0])[:NEIGHBOURS]
        return [(-c, i) for c, i in best]

    def score(self, found: list[list[int]]) -> tuple[float, list[int]]:
        """The likelihood that a text with these terms, by word, is toxic, and the ids of the examples that say so."""
        counts = Counter(chain.from_iterable(found))
        if not counts:
            return self.prior, []
        terms = np.fromiter(counts, dtype=np.int64)
        near = self.nearest(_unit((1 + np.log(np.fromiter(counts.values(), dtype=float))) * self.idf[terms]), terms)
        at = np.array([i for _, i in near], dtype=np.int64)
        votes = np.array([c for c, _ in near]) * self.stands_for[at]
        score = (votes @ self.toxic[at] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES)
        return float(score), [self.ids[i] for i in at]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / (np.linalg.norm(x) or 1.0)


def sample_examples(docs: DataFrame, labels: DataFrame, per_label: int, seed: int = 0) -> DataFrame:
    """At most ``per_label`` rows (``doc_id``, ``text``, ``toxic``) of each label, drawn by a seeded hash."""
    labels = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sizes = labels.groupBy("toxic").count()
    draw = F.xxhash64(F.lit(seed), "doc_id")
    few = F.pmod(draw, F.lit(1_000_000)) * F.col("count") < 2_000_000 * per_label  # about twice as many as wanted
    order = Window.partitionBy("toxic").orderBy(draw, "doc_id")
    drawn = labels.join(F.broadcast(sizes), "toxic").where(few).withColumn("_place", F.row_number().over(order))
    drawn = drawn.where(F.col("_place") <= per_label).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_terms: int = 2000) -> ToxicityIndex:
    """Index labelled examples: ``doc_id`` and ``text`` of ``docs`` with ``doc_id`` and ``toxic`` of ``labels``.

    The index has a fixed size: at most ``per_label`` examples of each label
    and the ``max_terms`` terms most associated with being toxic.
    """

    def terms(batches):
        for rows in batches:
            texts = [Counter(t for w in words_of(x) for t in terms_of(w.decode())) for x in rows["text"]]
            found = [(i, toxic, t, n) for i, toxic, text in zip(rows["doc_id"], rows["toxic"], texts) for t, n in text.items()]
            yield pd.DataFrame(found, columns=["doc_id", "toxic", "term", "n"])

    examples = sample_examples(docs, labels, per_label).persist()
    per_class = lambda rows: {r["toxic"]: r["count"] for r in rows.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    sizes, every = per_class(examples), per_class(labels)
    good, bad = sizes.get(0, 0), sizes.get(1, 0)
    counted = examples.mapInPandas(terms, "doc_id bigint, toxic int, term string, n bigint").persist()
    in_bad, in_all = F.sum("toxic").cast("double"), F.count("*").cast("double")
    seen = counted.groupBy("term").agg(in_bad.alias("a"), in_all.alias("df"))
    cells = (F.lit(float(good + bad)) * F.pow(F.col("a") * good - (F.col("df") - F.col("a")) * bad, F.lit(2))) / (
        F.col("df") * (good + bad - F.col("df") + 1e-9) * max(1, good) * max(1, bad)
    )
    told = seen.withColumn("chi", cells).where((F.col("chi") >= ASSOCIATION) & (F.col("a") * good > (F.col("df") - F.col("a")) * bad))
    told = told.orderBy(F.desc("chi"), "term").limit(max_terms).select("term", "df")
    known = told.collect()
    rows = counted.join(F.broadcast(told), "term").select("doc_id", "toxic", "term", "n").collect()  # bounded by both limits
    counted.unpersist()
    examples.unpersist()
    number = {r["term"]: i for i, r in enumerate(known)}
    idf = np.log((good + bad + 1) / (np.array([r["df"] for r in known], dtype=float) + 0.5))
    toxic = dict(sorted((r["doc_id"], r["toxic"]) for r in rows))
    column = {doc: i for i, doc in enumerate(toxic)}
    blocks = -(-len(column) // BLOCK)
    weights = np.zeros((len(known), blocks * BLOCK))
    for r in rows:
        t = number[r["term"]]
        weights[t, column[r["doc_id"]]] = (1 + np.log(r["n"])) * idf[t]
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-12)
    highest = weights.reshape(len(known), blocks, BLOCK).max(axis=2, initial=0)
    is_toxic = np.array(list(toxic.values()), dtype=np.int64)
    rate = np.array([every.get(label, 0) / max(1, sizes.get(label, 0)) for label in (0, 1)])
    prior = every.get(1, 0) / max(1, sum(every.values()))
    return ToxicityIndex(number, idf, weights, highest, is_toxic, rate[is_toxic] / rate.min(initial=1e9, where=rate > 0), list(toxic), prior)


def toxicity(text: Column, index: ToxicityIndex) -> Column:
    """``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of a text column.

    A text without telling terms, as NULL and empty ones are, scores the share
    of toxic examples, held below one half.
    """
    shared = SparkSession.active().sparkContext.broadcast(index._replace(prior=min(index.prior, 0.4)))

    terms: list[WordTerms] = []

    @F.pandas_udf("score double, evidence array<bigint>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        if not terms:
            terms.append(WordTerms(shared.value.terms))
        found = ([t for t in map(terms[0].__getitem__, words_of(text)) if t] for text in texts)
        return pd.DataFrame([shared.value.score(f) for f in found], columns=["score", "evidence"])

    return scored(text)
