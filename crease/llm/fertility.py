"""Quality rules on how a public tokenizer splits a text.

Prose of a language gives a tokenizer about the same characters per token,
share of tokens that are single bytes, and token entropy. Each language's
medians over all its documents set the bands, and documents outside them are
rejected, as are very short and very repetitive ones.
"""

import base64
import os

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.storage import materialize

SPACE = " \t\n\r\f\v"
#: How the vocabulary's tokenizer cuts text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 8
#: A document may depart from its language's median characters per token by this share, plus
#: this much over the root of its tokens, which short texts need.
WIDTH, SHORT_WIDTH = 0.1, 0.6
#: A document may have this many more single-byte tokens in a hundred than its language's median.
MORE_BYTES = 0.1
#: The least entropy, as a share of the median or of the most that so few tokens can have.
LEAST_ENTROPY = 0.8

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, entropy double"
)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    length, top = 1, len(numbers)
    while length < WINDOW:  # join runs of one word to runs of two, four and eight
        if top >= 1 << 31:
            runs = np.unique(runs, return_inverse=True)[1]
            top = int(runs.max()) + 1
            if top == len(runs):
                return 0
        runs = runs[:-length] * top + runs[length:]
        length, top = 2 * length, top * top
    found, runs, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(found) == len(runs):
        return 0
    starts = np.flatnonzero(counts[runs] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


class Tokens:
    """Measures of a text's tokens, by a file of byte-level BPE ranks."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})
        self.is_byte = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
        self.is_byte[[rank for token, rank in self.ranks.items() if len(token) == 1 and token[0] > 127]] = True

    def measure(self, text: str) -> tuple[int, float, float, float]:
        """Tokens, characters per token, share of single bytes of a longer character and entropy in bits."""
        text = " ".join(text.split())  # the tokenizer can't take very long runs of white space
        counts = np.bincount(np.array(self.tokenizer.encode_ordinary(text), dtype=np.int64), minlength=len(self.is_byte))
        n = int(counts.sum())
        if not n:
            return 0, 0.0, 0.0, 0.0
        share = counts[counts > 0] / n
        return n, len(text) / n, float(counts[self.is_byte].sum() / n), float(-(share * np.log2(share)).sum())


def measures(text: Column, model: bytes) -> Column:
    """The counts of ``MEASURES`` for a text column; all 0 for NULL and empty texts."""
    tokens: list[Tokens] = []

    def of(text: str) -> tuple:
        words = text.encode().split()  # on bytes, split() knows ASCII white space only
        chars = len(text) - sum(map(text.count, SPACE))
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        base = len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(words)
        return *base, *tokens[0].measure(text)

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        if not tokens:
            tokens.append(Tokens(model))
        return pd.DataFrame([of(t or "") for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measured(text)


def quality(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Counts, tokenizer measures and the verdict ``kept`` for every row of ``docs``.

    Reads ``doc_id``, ``text`` and ``lang``; a NULL ``lang`` has bands of its
    own. ``tokenizer`` is a file of BPE ranks, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names; the driver
    reads it and sends it along. ``base_failed`` marks texts under 20 words
    and those with over 30 % of words in repeated windows; they are never kept.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        model = f.read()
    rows = materialize(docs.select("doc_id", "lang", measures(F.col("text"), model).alias("m")).select("doc_id", "lang", "m.*"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    middle = lambda c: F.percentile_approx(F.when(~F.col("base_failed"), F.col(c)), 0.5, 10_000).alias(f"usual_{c}")
    bands = rows.groupBy(F.col("lang").alias("_lang")).agg(*map(middle, ["chars_per_token", "byte_share", "entropy"]))
    rows = rows.join(F.broadcast(bands) if bands.count() <= 10_000 else bands, F.col("lang").eqNullSafe(F.col("_lang")))
    width = WIDTH + SHORT_WIDTH / F.sqrt("n_tokens")
    inside = (
        (F.abs(F.col("chars_per_token") / F.col("usual_chars_per_token") - 1) <= width)
        & (F.col("byte_share") <= F.col("usual_byte_share") + MORE_BYTES)
        & (F.col("entropy") >= LEAST_ENTROPY * F.least("usual_entropy", F.log2("n_tokens")))
    )
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return rows.withColumn("kept", kept).drop("_lang")
