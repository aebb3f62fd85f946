"""Formatting conversations as training text with a loss mask, in Spark expressions only.

A turn is written ``<turn>role<says>text</turn>``; texts of adjacent turns of
one role share the turn and are parted by ``<next>``. A control string inside
a role or text gets a backslash after its ``<`` (and one more if it has some
already), which reading takes away again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?turn|says|next)>"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)" + CONTROL, r"<\\$1$2>")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)" + CONTROL, "<$1$2>")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``,
    ties by role and text; repeated rows are repeated turns. A NULL role or
    text is empty, and NULL is a conversation id like any other. Returns
    ``conv_id``, ``formatted`` and ``segments``: the pieces whose texts make up
    ``formatted``, with ``loss`` true for exactly the texts of role ``learn``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column, i: Column) -> Column:
        opened = F.concat(F.lit("<turn>"), escape(t["role"]), F.lit("<says>"))
        before = F.when(i == 0, opened)
        before = before.when(F.get("turns", i - 1)["role"] == t["role"], F.lit("<next>")).otherwise(F.concat(F.lit("</turn>"), opened))
        return F.array(segment(before, F.lit(False)), segment(escape(t["text"]), t["role"] == learn))

    pieces = F.concat(F.flatten(F.transform("turns", written)), F.array(segment(F.lit("</turn>"), F.lit(False))))
    rows = rows.select("conv_id", F.when(F.size("turns") >= 0, pieces).alias("segments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made from."""
    blocks = F.split(F.substr(formatted, F.lit(1), F.length(formatted) - len("</turn>")), "</turn>")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "<says>", 1)
        texts = F.split(F.substr(block, F.length(role) + len("<says>") + 1), "<next>")
        name = unescape(F.substr(role, F.lit(len("<turn>") + 1)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations say when read back, to hold against their source."""
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    rows = formatted.select("conv_id", "formatted", said.alias("said"), F.array_join(learned, "").alias("learned"))
    return rows.select(
        "conv_id",
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
