"""Removing lines that repeat an earlier line exactly or but for one word.

Two lines are near when inserting, deleting or replacing one word makes them
equal. Near lines are found by a deletion-neighbourhood join: a line stands
for itself and for every variant with one word left out, each as a hashed key,
and near lines share a key. A variant's hash is put together from the hashes
of the words before and after the gap, so a line gives as many keys as it has
words however long it is.

Before that, lines that can't be near any other are set aside: of two near
lines either the first quarter or the last is equal, so a line that shares
neither with another line needs no variants.

Everything here is a DataFrame or SQL function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.storage import materialize

#: Lines with fewer words are removed only as exact repeats.
NEAR_WORDS = 5
#: Up to so many line numbers (50 MB at most) go to the documents; beyond, the documents are shuffled to them.
BROADCAST_LINES = 2_000_000
SPACE = " \t\n\r\f\v"


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(SPACE)), "[\\x20\\x09-\\x0D]+")


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with ``doc`` naming the row by both, so that NULL ids stay apart."""
    return docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"))


def _lines(docs: DataFrame) -> DataFrame:
    """``at`` (document and line number) and ``words`` of every line that has a word."""
    rows = _keyed(docs).select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    rows = rows.where(F.btrim("line", F.lit(SPACE)) != "")  # on the words, this filter would make Spark split lines twice
    return rows.select(F.struct("doc.*", "line_no").alias("at"), _words(F.col("line")).alias("words"))


def _ends() -> Column:
    """Hashes of the first and the last quarter to half of a line's words, as long as in every near line."""
    n = F.size("words")
    part = F.pow(F.lit(2), F.floor(F.log2(n / 2))).cast("int")

    def both(k: Column) -> Column:
        first, last = F.slice("words", 1, k), F.slice("words", n - k + 1, k)
        return F.array(F.xxhash64(F.lit("first"), k, first), F.xxhash64(F.lit("last"), k, last))

    shorter = F.when(part * 2 == n, both((part / 2).cast("int"))).otherwise(F.array().cast("array<bigint>"))
    return F.when(n >= NEAR_WORDS, F.concat(both(part), shorter)).otherwise(F.array().cast("array<bigint>"))


def _may_be_near(lines: DataFrame) -> DataFrame:
    """Ids of the distinct lines that share an end with another distinct line."""
    ends = lines.select("line", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("end")
    return ends.join(shared, "end", "left_semi").select("line").distinct()


def _variants(lines: DataFrame) -> DataFrame:
    """The hashed keys of each line in ``lines`` (``id``, ``words``): itself and every one-word deletion.

    ``gap`` is the place of the missing word for lines that differ by a
    replaced word, and -1 where a whole line meets one with a word more.
    """
    words = lines.select("id", F.posexplode("words").alias("pos", "word"))
    here, moved = F.xxhash64("word", "pos"), F.xxhash64("word", F.col("pos") - 1)
    line = Window.partitionBy("id")
    upto = line.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = words.select(
        "id",
        "pos",
        F.bit_xor(here).over(upto).bitwiseXOR(here).alias("before"),
        F.bit_xor(moved).over(upto).alias("passed"),
        F.bit_xor(moved).over(line).alias("moved"),
        F.bit_xor(here).over(line).alias("all"),
    )
    key = F.col("before").bitwiseXOR(F.col("passed")).bitwiseXOR(F.col("moved"))
    variant = lambda key, gap, whole: F.struct(key.alias("key"), gap.alias("gap"), F.lit(whole).alias("whole"))
    cut = F.array(variant(key, F.col("pos"), False), variant(key, F.lit(-1), False))
    whole = F.array(variant(F.col("all"), F.lit(-1), True))
    return words.select("id", F.inline(F.when(F.col("pos") == 0, F.concat(cut, whole)).otherwise(cut)))


def _one_word_apart(a: str, b: str) -> Column:
    """Whether one inserted, deleted or replaced word makes two word arrays equal."""

    def equal_start(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)), F.size(same) + 1) - 1

    longest = F.greatest(F.size(a), F.size(b))
    return equal_start(F.col(a), F.col(b)) + equal_start(F.reverse(a), F.reverse(b)) >= longest - 1


def _near_an_earlier(lines: DataFrame) -> DataFrame:
    """``at`` of the lines in ``lines`` (distinct, with ``at`` and ``words``) that are near an earlier one.

    Lines under one key and gap are all near each other, so each is held
    against the earliest of them only.
    """
    lines = lines.repartitionByRange("at").sortWithinPartitions("at")
    lines = materialize(lines.withColumn("id", F.monotonically_increasing_id()))  # ids in the lines' order
    variants = materialize(_variants(lines))
    first = variants.groupBy("key", "gap").agg(
        F.count("*").alias("n"),
        F.min(F.when(~F.col("whole"), F.col("id"))).alias("first_cut"),
        F.min(F.when(F.col("whole"), F.col("id"))).alias("first_whole"),
    )
    earlier = F.when((F.col("gap") >= 0) | F.col("whole"), F.col("first_cut")).otherwise(F.col("first_whole"))
    pairs = variants.join(first.where("n > 1"), ["key", "gap"]).select("id", earlier.alias("earlier")).where("earlier < id").distinct()
    pairs = pairs.join(lines, "id").join(lines.select(F.col("id").alias("earlier"), F.col("words").alias("other")), "earlier")
    return pairs.where(_one_word_apart("words", "other")).select("at").distinct()


def _by_document(at: DataFrame) -> DataFrame:
    """``doc`` and the ``line_nos`` that ``at`` has of it, ready to join to the documents."""
    at = materialize(at)
    found = at.groupBy(F.struct("at.doc_id", "at.text_hash").alias("doc")).agg(F.collect_set("at.line_no").alias("line_nos"))
    return F.broadcast(found) if at.count() <= BROADCAST_LINES else found


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` and ``line_nos`` of the lines that repeat an earlier line of the same or another document."""
    line = F.struct(F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g"))  # 128 bits name a line
    lines = materialize(_lines(docs).select("at", line.alias("line"), _ends().alias("ends")))
    distinct = materialize(lines.groupBy("line").agg(F.min("at").alias("first"), F.first("ends").alias("ends")))
    wanted = _by_document(distinct.join(_may_be_near(distinct), "line", "left_semi").select(F.col("first").alias("at")))
    texts = _keyed(docs).join(wanted, "doc").withColumn("all", F.split("text", "\n"))
    texts = texts.select("doc", "all", F.explode("line_nos").alias("line_no"))
    texts = texts.select(F.struct("doc.*", "line_no").alias("at"), _words(F.col("all")[F.col("line_no")]).alias("words"))
    texts = texts.dropDuplicates(["at"])
    near = _near_an_earlier(texts).withColumnRenamed("at", "first").withColumn("near", F.lit(True))
    gone = distinct.join(near, "first", "left").select("line", "first", "near")
    return _by_document(lines.join(gone, "line").where("near OR at > first").select("at"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier line, exactly or but for one word.

    Lines are parted by newlines and compared as words, whatever white space
    lies between them; earlier means a smaller ``doc_id`` (NULL first), then a
    smaller line number. Near lines count from five words on. Lines without a
    word stay. Every row and column is kept, also where all of a text's lines
    go and leave it empty; a NULL text stays NULL. Rows that repeat both
    ``doc_id`` and ``text`` are one document.
    """
    gone = repeated_lines(docs).select(F.col("doc").alias("_doc"), F.col("line_nos").alias("_gone"))
    rows = docs.withColumn("_doc", F.struct("doc_id", F.xxhash64("text"))).join(gone, "_doc", "left")
    rows = rows.withColumn("_lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    return rows.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text)).select(docs.columns)
