"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target in words. A house of equal word blocks is
apportioned to the sources by highest quotients, and each source's blocks are
apportioned the same way to its shards, which gives every shard an integer
quota. Inside a shard, documents are laid end to end in a seeded order and a
seeded run of as many blocks as the quota asks is taken, going round again
when the quota is more than the shard holds. So only the documents at the ends
of a run are cut; all others are taken whole, once or more often.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.storage import materialize

#: Words in a block.
BLOCK_WORDS = 64
#: A shard holds about this many words, and this many documents, at most.
SHARD_WORDS, SHARD_DOCS = 1 << 22, 1 << 17
#: Characters that part words, and a word with the space after it.
SPACE = r"\x20\x09-\x0D"
PIECE = rf"[{SPACE}]*[^{SPACE}]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def numbered(rows: DataFrame, order: Column) -> DataFrame:
    """``rows`` with ``place``, each row's 0-based place in ``order``, found without one task seeing all rows."""
    rows = materialize(rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))  # a row a partition
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("_part", part).join(sizes, "_part").withColumn("place", place).drop("_at", "_part", "_before")


def capped_targets(sources: DataFrame, share: float, limit: float) -> DataFrame:
    """Split ``share`` of all words over ``sources`` by ``weight``, none above ``limit`` times its ``source_size``.

    What a capped source can't take goes to the others by weight, until none
    is above its limit. Only totals reach the driver. Adds ``target``.
    """
    cap = F.col("source_size") * limit
    left = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # words for one unit of weight
    while True:
        capped = cap <= F.col("weight") * level
        full, weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight or (left - (full or 0)) / weight <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))
        level = (left - (full or 0)) / weight


def apportion(rows: DataFrame, votes: str, seats: Column, within: list[str], key: str) -> DataFrame:
    """Award ``seats`` to ``rows`` by the highest quotients votes / (2 n + 1), apart for each value of ``within``.

    Adds a row's seats as ``quota``. Two divisors bracket the one that gives
    the house its size, so only the quotients between them, about three a row,
    are ranked one by one. Ties go to the smaller ``key``.
    """
    group = Window.partitionBy(*within)

    def won(house: Column) -> Column:
        return F.when((house > 0) & (F.col("_votes") > 0), F.floor(F.col(votes) * house / F.col("_votes") + 0.5)).otherwise(0)

    half = F.count("*").over(group) / 2
    tries = rows.withColumns({"_votes": F.sum(votes).over(group), "_half": half, "_seats": seats.cast("bigint")})
    tries = tries.withColumns({"_sure": won(F.col("_seats") - F.col("_half")), "_most": won(F.col("_seats") + F.col("_half"))})
    tries = tries.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    tries = tries.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
    rank = F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), key, "_seat"))
    quota = F.max("_sure") + F.count_if(F.col("_rank") <= F.col("_open"))
    return tries.withColumn("_rank", rank).groupBy(*rows.columns).agg(quota.cast("bigint").alias("quota"))


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``source`` and ``weight`` of every source: ``weights`` in turn by the sources' order, NULL last."""
    sources = numbered(sizes.select("source").distinct(), F.col("source").asc_nulls_last())
    turn = (F.col("place") % len(weights) + 1).cast("int")
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"))


def filled(cells: DataFrame, limit: float) -> DataFrame:
    """``cells`` with ``_run``, the words each one gives.

    Blocks can ask for more of a small cell than ``limit`` times its words.
    What it can't give, the next cells of its source with room give instead.
    """
    most, asked = F.floor(F.col("_size") * limit), F.col("quota") * BLOCK_WORDS
    cells = cells.withColumn("_run", F.least(asked, most)).withColumn("_room", most - F.col("_run"))
    source = Window.partitionBy("source")
    missing = F.sum(asked - F.col("_run")).over(source)
    before = F.sum("_room").over(source.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1))
    more = F.greatest(F.least("_room", missing - F.coalesce(before, F.lit(0))), F.lit(0))
    return cells.withColumn("_run", F.col("_run") + more).drop("_room")


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words; it is read
    three times, so pass a written table or a cheap expression. Its other
    columns are kept, save those named like an added one. ``weights`` has ``source`` and ``weight``; a source it
    leaves out gets nothing. Targets share ``share`` times all words by
    weight, none above ``limit`` times its source's size.

    Adds ``source_size``, ``target`` (both the source's), ``copies`` (times
    the whole document is taken), ``parts`` (word ranges taken once more, from
    the first word to before the last) and ``taken`` (words in all). No
    document is taken more than ``limit`` times, rounded up. Documents without
    words are kept and give none. NULL is a source like any other. The same
    input and ``seed`` give the same mix.
    """
    docs = docs.drop("source_size", "target", "copies", "parts", "taken")
    words, rows = docs.agg(F.sum("size"), F.count("*")).first()
    shards = 1 + max((words or 0) // SHARD_WORDS, rows // SHARD_DOCS)
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards))
    docs = docs.withColumn("_shard", shard)
    cells = materialize(docs.groupBy("source", "_shard").agg(F.sum("size").alias("_size")))
    sources = cells.groupBy("source").agg(F.sum("_size").alias("source_size")).withColumnRenamed("source", "_source")
    sources = sources.join(weights, F.col("_source").eqNullSafe(F.col("source")), "left")
    sources = sources.select(F.col("_source"), "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sources = capped_targets(materialize(sources), share, limit)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    sources = apportion(sources, "target", blocks, [], "_source").withColumnRenamed("quota", "_blocks")
    cells = cells.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    cells = materialize(filled(apportion(cells, "_size", F.col("_blocks"), ["source"], "_shard"), limit))

    cells = cells.select(F.struct("source", "_shard").alias("_cell"), "_size", "source_size", "target", "_run")
    docs = docs.withColumn("_cell", F.struct("source", "_shard")).drop("_shard").join(cells, "_cell")
    run = F.col("_run")
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit(seed), F.lit("order"), "doc_id"), "doc_id", "size")
    docs = docs.withColumns({
        "_end": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "copies": F.when(F.col("_size") > 0, F.floor(run / F.col("_size"))).otherwise(0).cast("bigint"),
        "_from": F.when(F.col("_size") > 0, F.pmod(F.xxhash64(F.lit(seed), "_cell"), "_size")).otherwise(0),
    })
    start, to = F.col("_end") - F.col("size"), F.col("_from") + run - F.col("copies") * F.col("_size")

    def part(first: Column, last: Column) -> Column:
        return F.struct(F.greatest(first - start, F.lit(0)).alias("first"), F.least(last - start, F.col("size")).alias("last"))

    parts = F.filter(F.array(part(F.lit(0), to - F.col("_size")), part(F.col("_from"), to)), lambda p: p["last"] > p["first"])
    docs = docs.withColumn("parts", parts)
    cut = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"])
    docs = docs.withColumn("taken", F.col("copies") * F.col("size") + cut)
    return docs.drop("_cell", "_size", "_end", "_from", "_run")


def mixed_texts(docs: DataFrame, weights: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """The texts of a mix, one row for each time a document or a part of it is taken; see ``plan_mix``.

    Reads ``doc_id``, ``source`` and ``text`` of ``docs``. Returns these with
    ``copy``, which numbers a document's rows from 0, and ``words``.
    """
    docs = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    planned = plan_mix(docs, weights, share, limit, seed).where("taken > 0")

    def piece(p: Column) -> Column:
        whole = (p["first"] == 0) & (p["last"] == F.col("size"))
        words = F.slice(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)), (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int"))
        return F.struct(F.when(whole, F.col("text")).otherwise(F.array_join(words, "")).alias("text"), (p["last"] - p["first"]).alias("words"))

    once = F.struct("text", F.col("size").alias("words"))
    texts = F.concat(F.array_repeat(once, F.col("copies").cast("int")), F.transform("parts", piece))
    return planned.select("doc_id", "source", F.posexplode(texts).alias("copy", "_taken")).select("doc_id", "source", "copy", "_taken.*")
