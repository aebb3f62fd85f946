"""Language identification by known words, with shorter and shorter character runs for the rest.

A word seen in training scores each language by its log frequency there. An
unseen word is cut into known character n-grams, each the longest that is known
at its place, down to single characters.
"""

import re
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\W\d_]+"
LONGEST = 4
#: Unseen words that a task keeps at hand, and the words of a text scored at once.
KEPT_WORDS, CHUNK = 1 << 17, 1 << 16

#: Familiar words that every text has on credit, so that a few unseen ones don't decide.
CREDIT = 2


class LanguageModel(NamedTuple):
    """Log frequencies by language: rows of ``table`` for ``words`` and ``grams`` (with ``^`` and ``$`` at a word's ends).

    The last row is for a character never seen. ``unseen`` has the log frequency
    that a language gives to words which only others have.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    unseen: np.ndarray

    def cut(self, word: str) -> tuple[list[int], list[float]]:
        """The rows of an unseen word's n-grams, and their equal shares of the word."""
        marked, find, found, start = f"^{word}$", self.grams.get, [], 0
        while start < len(marked):
            end = min(start + LONGEST, len(marked))
            while (gram := find(marked[start:end])) is None and end > start + 1:
                end -= 1
            found.append(-1 if gram is None else gram)
            start = end
        return found, [1 / len(found)] * len(found)


def _log_frequencies(counts: DataFrame, languages: list[str], size: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The ``size`` most frequent terms, their smoothed log frequencies by language, and those of a count of zero."""
    total = F.sum("n").alias("total")
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_language")
    top = counts.groupBy("term").agg(total, by_language).orderBy(F.desc("total"), "term").limit(size).collect()
    table = np.array([[r["by_language"].get(lang, 0) for lang in languages] for r in top], dtype=float).reshape(len(top), len(languages))
    every = table.sum(axis=0) + 0.5 * len(table) + 1
    return [r["term"] for r in top], np.log((table + 0.5) / every), np.log(0.5 / every)


def train(docs: DataFrame, docs_per_language: int = 2000, size: int = 50_000, seed: int = 0) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is NULL are left out.

    Fits on a seeded sample of at most ``docs_per_language`` different texts for
    each language, and keeps the ``size`` most frequent words and n-grams of it, so
    the model has a fixed size. Without usable rows it knows no language.
    """
    docs = docs.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("draw")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = docs.select("lang", "draw").distinct().groupBy("lang").count()
    part = F.pmod("draw", F.lit(1_000_000)) * F.col("count") < 2_000_000 * docs_per_language  # about twice as many as wanted
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = docs.join(F.broadcast(shares), "lang").where(part).dropDuplicates(["lang", "draw"]).withColumn("place", F.row_number().over(order))
    words = drawn.where(F.col("place") <= docs_per_language).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term")
    )
    words = words.groupBy("lang", "term").agg(F.count("*").alias("n")).persist()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    marked = F.concat(F.lit("^"), "term", F.lit("$"))
    runs = [F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i, n=n: F.substr(marked, i, F.lit(n))) for n in range(1, LONGEST + 1)]
    runs = F.flatten(F.array(*[F.when(F.length(marked) >= n, r).otherwise(F.array().cast("array<string>")) for n, r in enumerate(runs, 1)]))
    grams = words.select("lang", F.explode(runs).alias("term"), "n").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    (known, of_words, unseen), (runs, of_grams, _) = (_log_frequencies(counts, languages, size) for counts in (words, grams))
    words.unpersist()
    table = np.vstack([of_words, of_grams, np.full((1, len(languages)), -20.0)])
    return LanguageModel(languages, {w: i for i, w in enumerate(known)}, {g: i for i, g in enumerate(runs, len(known))}, table, unseen)


class Scorer:
    """Scores texts by a model, with the n-grams of recent unseen words at hand."""

    def __init__(self, model: LanguageModel):
        self.model, self.cut = model, lru_cache(KEPT_WORDS)(model.cut)

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the words' log frequencies in each language."""
        table, total = self.model.table, np.zeros(len(self.model.languages))
        for i in range(0, len(words), CHUNK):
            part = words[i : i + CHUNK]
            rows = np.fromiter(map(self.model.words.get, part, repeat(-1)), dtype=np.int64, count=len(part))
            total += table[rows[rows >= 0]].sum(axis=0)
            grams, shares = [], []
            for at in np.flatnonzero(rows < 0).tolist():
                found, share = self.cut(part[at])
                grams += found
                shares += share
            if grams:
                total += np.array(shares) @ table[grams]
        return total

    def familiar(self, words: list[str], language: int) -> float:
        """The share of the words that training saw in a language, with ``CREDIT`` such words more."""
        seen, log_frequency = CREDIT, self.model.table[:, language]
        for i in range(0, len(words), CHUNK):
            part = words[i : i + CHUNK]
            rows = np.fromiter(map(self.model.words.get, part, repeat(-1)), dtype=np.int64, count=len(part))
            seen += np.count_nonzero(log_frequency[rows[rows >= 0]] > self.model.unseen[language] + 1e-9)
        return float(seen / (len(words) + CREDIT))


def identify(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (its probability, 0 to 1) and ``familiar`` of a text column.

    The score compares the known languages with each other. ``familiar``, the share
    of words that training saw in ``lang``, is low where the text is in none of them.

    A NULL text or one without a letter is ``und`` with both 0, and so is
    every text if the model knows no language. Equal scores go to the language
    first in order. Whole texts are scored, however long.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    find = re.compile(WORD).findall
    scorers: list[Scorer] = []

    def of(scorer: Scorer, text: str | None) -> tuple[str, float, float]:
        words = find((text or "").lower())
        if not scorer.model.languages or not any(c.isalpha() for word in words for c in word):
            return "und", 0.0, 0.0
        total = scorer.total(words)
        best = int(np.argmax(total))
        return scorer.model.languages[best], float(1 / np.exp(total - total[best]).sum()), scorer.familiar(words, best)

    @F.pandas_udf("lang string, score double, familiar double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(Scorer(shared.value))
        return pd.DataFrame([of(scorers[0], t) for t in texts], columns=["lang", "score", "familiar"])

    return predict.asNondeterministic()(text)  # so that a filter on it doesn't make Spark score texts twice
