"""Card feeds: loading delivered files, validating them, and merging them into the cards.

The merge rule: for every match found in the delivered files the newest file
carrying it (latest received_at, then larger file_id) replaces all of the
match's rows; matches not delivered pass unchanged. The winner per match is
an aggregate (partial on every mapper), and the table side of the merge is a
left anti join against the delivered match ids, which adaptive execution
broadcasts at run time only when their measured size is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.schemas import CARD_FIELDS
from crease.sources.card_files import parse_card_files


def delivered_records(files: DataFrame, card: str) -> DataFrame:
    """Parsed records of the card's files that carry a match_id, with file_id and received_at."""
    return parse_card_files(files, card, keep_received=True).where(F.col("match_id").isNotNull())


def newest_file_per_match(records: DataFrame) -> DataFrame:
    """Per match_id: the winning file (latest received_at, then larger file_id) and file count."""
    per_file = records.select("match_id", "file_id", "received_at").distinct()
    return per_file.groupBy("match_id").agg(
        F.max(F.struct("received_at", "file_id")).alias("_win"),
        F.count(F.lit(1)).alias("files"),
    ).select("match_id", F.col("_win.file_id").alias("file_id"), F.col("_win.received_at").alias("received_at"), "files")


def newer_than(won: DataFrame, applied: DataFrame) -> DataFrame:
    """The winners in ``won`` that are newer than what ``applied`` (match_id, file_id, received_at) has of the match."""
    before = applied.select("match_id", F.struct("received_at", "file_id").alias("_applied"))
    newer = F.col("_applied").isNull() | (F.struct("received_at", "file_id") > F.col("_applied"))
    return won.join(before, "match_id", "left").where(newer).drop("_applied")


def merge_deliveries(table: DataFrame, records: DataFrame, won: DataFrame, card: str) -> DataFrame:
    """The card table with every match in ``won`` replaced whole by the records of its winning file.

    Rows with a NULL match_id and rows of other matches pass unchanged,
    repeats included; the former never enter the join.
    """
    cols = [n for n, _ in CARD_FIELDS[card]]
    fresh = records.join(won.select("match_id", "file_id"), ["match_id", "file_id"], "left_semi").select(*cols)
    table = table.select(*cols)
    kept = table.where("match_id IS NOT NULL").join(won.select("match_id"), "match_id", "left_anti").select(*cols)
    return kept.unionByName(table.where("match_id IS NULL")).unionByName(fresh)


def upsert_card(table: DataFrame, files: DataFrame, card: str) -> DataFrame:
    """The card table with every delivered match replaced whole by its newest delivery.

    Output columns are the card's columns. Applying the same files to the
    result again changes nothing.
    """
    records = delivered_records(files, card)
    return merge_deliveries(table, records, newest_file_per_match(records), card)
