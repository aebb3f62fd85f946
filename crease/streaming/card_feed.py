"""Streaming jobs over delivered card files.

The feed is read with ``readStream``; each micro-batch is a set of files in
arrival order, which may be late and out of order. Three jobs:

* ``stream_card_upsert`` stores each micro-batch's parsed records, keyed by
  the batch id; ``ledger`` and ``card_table`` read the newest delivery of
  every match and either card merged with it (merge on read). A replayed
  batch republishes the same rows, so a restart neither loses nor
  double-applies a file, and an older file arriving late never wins.
* ``stream_innings_totals`` publishes each micro-batch's per-file innings
  totals and reports, for every match, the totals of its newest file.
* ``stream_delivery_volume`` counts files, bytes and late files per card and
  hour sent, as a stateful streaming aggregate.

All three checkpoint under a folder the caller names, which must be shared
by every executor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import or_zero
from crease.plans import feeds
from crease.schemas import CARD_FIELDS, CARD_FILES_SCHEMA, struct_of
from crease.sinks import children, read_result, resolve, write_result
from crease.sources.card_files import parse_card_files


def records_schema(card: str) -> T.StructType:
    """Schema of a batch's stored records: file_id, received_at, record_no, then the card."""
    lead = [("file_id", T.LongType()), ("received_at", T.TimestampType()), ("record_no", T.IntegerType())]
    return struct_of(lead + CARD_FIELDS[card])


def read_feed(spark: SparkSession, folder: str, table: str = "card_files", files_per_trigger: int | None = None) -> DataFrame:
    """The card files under ``folder`` as a stream: Parquet files, or folders of them, named ``<table>*``."""
    r = spark.readStream.schema(CARD_FILES_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(f"{folder}/{table}*")


def _record_batches(spark: SparkSession, state_root: str, card: str) -> list:
    root = f"{state_root}/records/{card}"
    found = [resolve(spark, full) for name, full in children(spark, root) if name.startswith("batch=")]
    return [f for f in found if f is not None]


def stored_records(spark: SparkSession, state_root: str, card: str) -> DataFrame:
    """Every delivered record of the card stored so far (file_id, received_at, record_no, card columns)."""
    batches = _record_batches(spark, state_root, card)
    if not batches:
        return spark.createDataFrame([], records_schema(card))
    return spark.read.schema(records_schema(card)).parquet(*batches)


def apply_batch(spark: SparkSession, files: DataFrame, batch_id: int, state_root: str) -> None:
    """Store one micro-batch: its parsed records with a match_id, per card.

    Records go to ``records/<card>/batch=<id>``; a replayed batch publishes
    the same rows again as a newer attempt, which readers take instead of
    the first, so nothing is applied twice. The work per batch grows with
    the batch only.
    """
    for card in CARD_FIELDS:
        write_result(feeds.delivered_records(files, card), f"{state_root}/records/{card}/batch={batch_id}")


def ledger(spark: SparkSession, state_root: str) -> DataFrame:
    """The delivery ledger: per card and match_id, the newest file and the number of files.

    An aggregate over all stored deliveries, so arrival order does not
    matter and an older file arriving late never wins.
    """
    parts = None
    for card in CARD_FIELDS:
        d = stored_records(spark, state_root, card).select(
            F.lit(card).alias("card"), "match_id", "file_id", "received_at"
        ).distinct()
        parts = d if parts is None else parts.unionByName(d)
    return parts.groupBy("card", "match_id").agg(
        F.max(F.struct("received_at", "file_id")).alias("w"), F.count(F.lit(1)).alias("files")
    ).select("card", "match_id", "w.file_id", "w.received_at", "files")


def card_table(spark: SparkSession, state_root: str, card: str, base: DataFrame) -> DataFrame:
    """The current card table: ``base`` with every delivered match replaced by its newest file.

    Merge on read: rows of delivered matches leave the base through a left
    anti join on the ledger, and the winning files' records join in through
    a left semi join on (match_id, file_id). Equal to ``upsert_card`` over
    the same files.
    """
    cols = [n for n, _ in CARD_FIELDS[card]]
    won = ledger(spark, state_root).where(F.col("card") == card)
    kept = base.select(*cols).join(won.select("match_id"), "match_id", "left_anti").select(*cols)
    fresh = stored_records(spark, state_root, card).join(
        won.select("match_id", "file_id"), ["match_id", "file_id"], "left_semi"
    ).select(*cols)
    return kept.unionByName(fresh)


def compact_card_table(spark: SparkSession, state_root: str, card: str, base: DataFrame, out: str) -> str:
    """Write the current card table as one table at ``out`` (a periodic maintenance step)."""
    from crease.jobs import write_card_table

    return write_card_table(card_table(spark, state_root, card, base), out)


def stream_card_upsert(
    spark: SparkSession,
    feed: DataFrame,
    state_root: str,
    checkpoint: str,
) -> DataFrame:
    """Apply the feed until it is drained; return the delivery ledger.

    The card tables are read with ``card_table`` over their base tables.
    """
    q = (
        feed.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, state_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return ledger(spark, state_root)


def innings_totals_per_file(feed: DataFrame) -> DataFrame:
    """Innings totals of every batting file, one row per (match, innings, file)."""
    r = parse_card_files(feed, "batting", keep_received=True)
    r = r.where(F.col("match_id").isNotNull() & F.col("innings_id").isNotNull())
    return r.groupBy("match_id", F.col("innings_id").try_cast("int").alias("innings_id"), "file_id", "received_at").agg(
        F.min("current_innings").alias("team"),
        F.sum(F.coalesce(F.col("runs").try_cast("int"), F.lit(0))).cast("long").alias("runs"),
        F.sum(or_zero("ballsFaced")).cast("long").alias("balls"),
        F.count(F.when(F.col("isNotOut") == F.lit(False), 1)).alias("wickets"),
    )


def newest_innings_totals(per_file: DataFrame) -> DataFrame:
    """Totals of each match's newest file (latest received_at, then larger file_id)."""
    win = per_file.groupBy("match_id").agg(F.max(F.struct("received_at", "file_id")).alias("w"))
    return per_file.join(
        win.select("match_id", F.col("w.file_id").alias("file_id")), ["match_id", "file_id"], "left_semi"
    ).select("match_id", "innings_id", "team", "runs", "balls", "wickets")


def stream_innings_totals(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep live innings totals from the newest delivery of each match; return them when drained.

    A delivered file is one row, so its innings totals are complete within
    the micro-batch that brings it: each batch publishes its files' totals
    under ``out``/batch=<id> (a replay publishes the same rows again as a
    newer attempt) and keeps no state between batches. ``innings_totals_now``
    reads the current totals: per match, the newest file among all batches.
    """

    def publish_batch(df: DataFrame, batch_id: int) -> None:
        write_result(innings_totals_per_file(df), f"{out}/batch={batch_id}")

    q = (
        feed.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return innings_totals_now(spark, out)


PER_FILE_TOTALS_SCHEMA = (
    "match_id bigint, innings_id int, file_id bigint, received_at timestamp, "
    "team string, runs bigint, balls bigint, wickets bigint"
)


def innings_totals_now(spark: SparkSession, out: str) -> DataFrame:
    """Current innings totals: each match's newest file over every published batch."""
    batches = [resolve(spark, full) for name, full in children(spark, out) if name.startswith("batch=")]
    batches = [b for b in batches if b is not None]
    if not batches:
        return spark.createDataFrame([], PER_FILE_TOTALS_SCHEMA).select(
            "match_id", "innings_id", "team", "runs", "balls", "wickets"
        )
    return newest_innings_totals(spark.read.schema(PER_FILE_TOTALS_SCHEMA).parquet(*batches))


def delivery_volume(feed: DataFrame) -> DataFrame:
    """Files, bytes and late files (received over 24 hours after sending) per card and hour."""
    rows = feed.where(F.col("sent_at").isNotNull())
    late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 24 HOURS")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)  # in UTC, whatever the session's zone
    return rows.groupBy("card", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.octet_length(F.coalesce(F.col("body"), F.lit("")))).cast("long").alias("bytes"),
        F.count(F.when(late, 1)).alias("late_files"),
    )


def stream_delivery_volume(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep hourly delivery counts current as files arrive; return them when drained."""
    q = (
        delivery_volume(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _bid: write_result(df, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_result(spark, out).select("card", "hour", "files", "bytes", "late_files")


__all__ = [
    "apply_batch",
    "card_table",
    "compact_card_table",
    "ledger",
    "stored_records",
    "delivery_volume",
    "innings_totals_per_file",
    "innings_totals_now",
    "newest_innings_totals",
    "read_feed",
    "stream_card_upsert",
    "stream_delivery_volume",
    "stream_innings_totals",
]
