"""How text filters overlap: what each one removes in every order they can be applied in.

A document's failures are bits of one number. Filters on the text alone set
theirs while the texts are read; the last one, for texts that a smaller id
already has, comes from a join. Counting documents by their bits then answers
for all orders at once, without another look at the documents.
"""

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.membership import thinned
from crease.storage import materialize

#: Words are runs of other characters than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
#: A text held by more than one row in this many is dealt to several tasks.
HOT_SHARE = 1000
#: The letter of the filter for copies, after those of ``text_filters``.
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter: too short, repetitive, loud, or with symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose exact ``text`` a smaller ``doc_id`` has too, without the text.

    ``hash`` is that of the text. Rows without an id are never copies, nor do
    they make others copies; rows that repeat an id and its text are judged alike.
    """
    docs = docs.where("doc_id IS NOT NULL")
    counts = materialize(docs.groupBy("hash").agg(F.count("*").alias("n")))
    share = (counts.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE + 1
    texts = materialize(thinned(docs, "hash", counts.where("n > 1")))  # texts without a copy stay where they are
    # Fewer than HOT_SHARE hashes can have so many rows each, so these are few.
    hot = counts.where(F.col("n") > share).select("hash", F.ceil(F.col("n") / share).cast("int").alias("deals"))
    texts = texts.join(F.broadcast(hot), "hash", "left").withColumn("deals", F.coalesce("deals", F.lit(1)))
    texts = texts.withColumn("deal", F.pmod(F.xxhash64("doc_id"), "deals").cast("int"))
    firsts = texts.groupBy("hash", "text", "deals").agg(F.min("doc_id").alias("first"))
    firsts = firsts.withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)))
    same = [texts[c].eqNullSafe(firsts[c]) for c in ("hash", "deal", "text")]
    found = texts.join(firsts, [*same, firsts["first"] < texts["doc_id"]], "left_semi")
    return found.drop("text", "deals", "deal")


def failures(docs: DataFrame, part: Column) -> tuple[DataFrame, str]:
    """How many rows of each ``part``, ``doc_id`` and text fail which filters, and the filters' letters.

    ``failed`` has a bit for each letter and ``n`` counts the rows. NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", part.alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    alone = docs.select("doc_id", "part", "hash", bits.alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(docs).withColumns({"failed": F.lit(1 << len(filters)), "n": F.lit(0)})
    rows = alone.unionByName(copies).groupBy("doc_id", "part", "hash")
    return rows.agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")), "".join(filters) + COPY


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, for each source.

    Reads ``doc_id``, ``text`` and ``source`` of ``docs`` and ``doc_id``,
    ``quality`` and ``toxic`` of ``labels``; of several labels for one id, any
    1 counts. One row per ``part`` (the source, NULL as empty), ``filter_order``
    and ``step``: rows ``kept`` after it, ``removed`` by it, ``redundant``
    (they fail its filter, but an earlier one removed them), ``unique_fails``
    (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed
    here though labelled good, or toxic), and ``shapley``, the rows its filter
    removes summed over all orders. No documents give no rows.
    """
    rows, letters = failures(docs, F.coalesce("source", F.lit("")))
    marks = [F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")]
    rows = rows.join(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*marks), "doc_id", "left")
    sums = {"n": F.col("n"), "good": F.col("n") * F.col("quality"), "toxic": F.col("n") * F.col("toxic")}
    counts = rows.groupBy("part", "failed").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in sums.items()])

    # What a filter removes depends on which filters came before it, not on their order.
    one_of = {letter: 1 << i for i, letter in enumerate(letters)}
    orders = ["".join(order) for order in permutations(letters)]
    steps = [(o, i + 1, one_of[o[i]], sum(one_of[x] for x in o[:i])) for o in orders for i in range(len(o))]
    sets = sorted({(own, before) for _, _, own, before in steps})
    ways = {s: factorial(s[1].bit_count()) * factorial(len(letters) - 1 - s[1].bit_count()) for s in sets}
    each = F.explode(F.array(*[F.struct(*[F.lit(x).alias(k) for k, x in zip(("own", "before", "ways"), (*s, ways[s]))]) for s in sets]))
    counts = counts.withColumn("_s", each).select("*", "_s.*")
    fails, gone = F.expr("failed & own > 0"), F.expr("failed & before > 0")
    count = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    found = counts.groupBy("part", "own", "before", "ways").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"),
        count(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    found = materialize(found)
    shapley = found.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("ways")).alias("shapley"))
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    found = found.join(shapley, ["part", "own"]).join(F.broadcast(steps), ["own", "before"])
    counted = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return found.select("part", "filter_order", "step", *counted)
