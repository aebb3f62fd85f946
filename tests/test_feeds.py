"""Merging deliveries into the cards, in batch and as a stream, against brute force."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease import tables
from crease.jobs import upsert_card_table
from crease.plans.feeds import upsert_card
from crease.schemas import BATTING_COLUMNS, BOWLING_COLUMNS, CARD_FILES_SCHEMA
from crease.sinks import snapshots
from crease.sources.card_files import parse_card_files
from crease.streaming.card_feed import (
    card_table,
    read_feed,
    stream_card_upsert,
    stream_delivery_volume,
    stream_innings_totals,
)
from tests.conftest import data_dir


def multiset(df, cols):
    return sorted((tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in df.select(*cols).collect()), key=repr)


def brute_force_upsert(spark, table, files, card, cols):
    recs = parse_card_files(files, card, keep_received=True).where(F.col("match_id").isNotNull()).toPandas()
    win = (
        recs[["match_id", "file_id", "received_at"]]
        .drop_duplicates()
        .sort_values(["match_id", "received_at", "file_id"])
        .groupby("match_id")
        .tail(1)[["match_id", "file_id"]]
    )
    fresh = recs.merge(win, on=["match_id", "file_id"])[cols]
    t = table.select(*cols).toPandas()
    kept = t[~t["match_id"].isin(set(win["match_id"]))]
    return canon(pd.concat([kept, fresh]))


def canon(pdf):
    """Rows as sorted tuples of text, missing values as None, so frames of any dtype compare."""
    def cell(v):
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            return None
        return str(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v)

    return sorted((tuple(cell(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("card,cols", [("batting", BATTING_COLUMNS), ("bowling", BOWLING_COLUMNS)])
def test_upsert_matches_brute_force(spark, card, cols):
    root = data_dir("sf0.01")
    table = tables.read_table(spark, root, f"{card}_card")
    files = tables.card_files(spark, root)
    got = canon(upsert_card(table, files, card).toPandas())
    want = brute_force_upsert(spark, table, files, card, cols)
    assert got == want


def test_upsert_is_idempotent(spark):
    root = data_dir("sf0.01")
    table = tables.batting(spark, root)
    files = tables.card_files(spark, root)
    once = upsert_card(table, files, "batting")
    twice = upsert_card(once, files, "batting")
    assert multiset(once, BATTING_COLUMNS) == multiset(twice, BATTING_COLUMNS)


def test_upsert_table_snapshots_rerun(spark):
    root = data_dir("sf0.01")
    files = tables.card_files(spark, root)
    table_root = tempfile.mkdtemp(prefix="crease-upsert-")
    first = upsert_card_table(spark, table_root, files, "batting", seed=tables.batting(spark, root))
    again = upsert_card_table(spark, table_root, files, "batting")
    assert first == again
    assert len(snapshots(spark, table_root)) == 1


def _feed_folder(spark, parts):
    folder = tempfile.mkdtemp(prefix="crease-feed-")
    for i, df in enumerate(parts):
        df.coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _late_parts(spark, root):
    files = tables.card_files(spark, root)
    newest = files.groupBy("card").agg(F.max("file_id").alias("file_id"))
    late = files.join(newest, ["card", "file_id"], "left_semi")
    # deliver the newest file of each card first, everything else afterwards
    return [late, files.join(newest, ["card", "file_id"], "left_anti")]


def test_stream_upsert_equals_batch_and_restarts(spark):
    root = data_dir("sf0.01")
    parts = _late_parts(spark, root)
    folder = _feed_folder(spark, parts)
    state = tempfile.mkdtemp(prefix="crease-state-")
    ckpt = tempfile.mkdtemp(prefix="crease-ckpt-")
    bat, bowl = tables.batting(spark, root), tables.bowling(spark, root)
    feed = spark.readStream.schema(CARD_FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")
    ledger = multiset(stream_card_upsert(spark, feed, state, ckpt), ["card", "match_id", "file_id", "files"])
    files = tables.card_files(spark, root)
    for card, cols, base in (("batting", BATTING_COLUMNS, bat), ("bowling", BOWLING_COLUMNS, bowl)):
        assert multiset(card_table(spark, state, card, base), cols) == multiset(upsert_card(base, files, card), cols)
    # a restart over the same checkpoint applies nothing twice
    again = stream_card_upsert(spark, feed, state, ckpt)
    assert multiset(again, ["card", "match_id", "file_id", "files"]) == ledger
    want = []
    for card in ("batting", "bowling"):
        recs = parse_card_files(files, card, keep_received=True).where(F.col("match_id").isNotNull()).toPandas()
        pairs = recs[["match_id", "file_id", "received_at"]].drop_duplicates()
        for m, g in pairs.groupby("match_id"):
            top = g.sort_values(["received_at", "file_id"]).iloc[-1]
            want.append((card, int(m), int(top.file_id), len(g)))
    assert ledger == sorted(want, key=repr)


def test_innings_totals_stream_uses_newest_file(spark):
    root = data_dir("sf0.01")
    folder = _feed_folder(spark, _late_parts(spark, root))
    feed = spark.readStream.schema(CARD_FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")
    out = tempfile.mkdtemp(prefix="crease-out-") + "/totals"
    ckpt = tempfile.mkdtemp(prefix="crease-ckpt-")
    got = stream_innings_totals(spark, feed, out, ckpt)
    # a restart over the same checkpoint finds nothing new and reports the same totals
    again = stream_innings_totals(spark, feed, out, ckpt)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    files = tables.card_files(spark, root)
    recs = parse_card_files(files, "batting", keep_received=True).toPandas()
    recs = recs[recs.match_id.notna() & recs.innings_id.notna()]
    win = recs.sort_values(["received_at", "file_id"]).groupby("match_id").tail(1)[["match_id", "file_id"]].drop_duplicates()
    r = recs.merge(win, on=["match_id", "file_id"])
    r["runs0"] = r.runs.fillna(0).astype(int)
    want = sorted(
        (int(m), int(i), g.current_innings.dropna().min(), int(g.runs0.sum()), int(g.ballsFaced.fillna(0).sum()), int(g.isNotOut.eq(False).sum()))
        for (m, i), g in r.groupby(["match_id", "innings_id"])
    )
    assert sorted(tuple(x) for x in got.select("match_id", "innings_id", "team", "runs", "balls", "wickets").collect()) == want


def test_delivery_volume_stream(spark):
    root = data_dir("sf0.01")
    folder = _feed_folder(spark, _late_parts(spark, root))
    feed = spark.readStream.schema(CARD_FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")
    out = tempfile.mkdtemp(prefix="crease-out-") + "/volume"
    ckpt = tempfile.mkdtemp(prefix="crease-ckpt-")
    got = {(r.card, r.hour): (r.files, r.bytes, r.late_files) for r in stream_delivery_volume(spark, feed, out, ckpt).collect()}
    # a restart over the same checkpoint counts nothing twice
    again = {(r.card, r.hour): (r.files, r.bytes, r.late_files) for r in stream_delivery_volume(spark, feed, out, ckpt).collect()}
    assert again == got
    pdf = tables.card_files(spark, root).toPandas()
    pdf = pdf[pdf.sent_at.notna()]
    want = {}
    for r in pdf.itertuples():
        k = (r.card, r.sent_at.to_pydatetime().replace(minute=0, second=0, microsecond=0, tzinfo=None))
        f, b, l = want.get(k, (0, 0, 0))
        want[k] = (f + 1, b + len(r.body.encode("utf-8")), l + int(r.received_at - r.sent_at > dt.timedelta(hours=24)))
    assert {(c, h.replace(tzinfo=None)): v for (c, h), v in got.items()} == want


def test_card_table_before_and_after_compaction(spark):
    from crease.sinks import read_result
    from crease.streaming.card_feed import compact_card_table

    root = data_dir("sf0.01")
    bat = tables.batting(spark, root)
    state = tempfile.mkdtemp(prefix="crease-state-")
    empty = _feed_folder(spark, [tables.card_files(spark, root).where("false")])
    feed = spark.readStream.schema(CARD_FILES_SCHEMA).parquet(f"{empty}/part*")
    assert stream_card_upsert(spark, feed, state, tempfile.mkdtemp(prefix="crease-ckpt-")).count() == 0
    assert multiset(card_table(spark, state, "batting", bat), BATTING_COLUMNS) == multiset(bat, BATTING_COLUMNS)
    out = tempfile.mkdtemp(prefix="crease-compact-") + "/batting_card"
    compact_card_table(spark, state, "batting", bat, out)
    assert multiset(read_result(spark, out, bat.schema), BATTING_COLUMNS) == multiset(bat, BATTING_COLUMNS)


def test_upsert_job_applies_a_late_file_with_a_small_id(spark):
    root = data_dir("sf0.01")
    files = tables.card_files(spark, root).where("card = 'batting'")
    base = tables.batting(spark, root)
    smallest = files.agg(F.min("file_id")).first()[0]
    table_root = tempfile.mkdtemp(prefix="crease-upsert-")
    # first run without the earliest-numbered file, which then arrives late
    upsert_card_table(spark, table_root, files.where(F.col("file_id") != smallest), "batting", seed=base)
    final = upsert_card_table(spark, table_root, files, "batting", seed=base)
    assert len(snapshots(spark, table_root)) == 2
    from crease.jobs import read_card_table
    from crease.schemas import BATTING_SCHEMA

    got = read_card_table(spark, final, BATTING_SCHEMA)
    assert got.columns == BATTING_COLUMNS
    assert multiset(got, BATTING_COLUMNS) == multiset(upsert_card(base, files, "batting"), BATTING_COLUMNS)


def test_streams_resume_with_new_deliveries(spark):
    root = data_dir("sf0.01")
    first, rest = _late_parts(spark, root)
    folder = tempfile.mkdtemp(prefix="crease-feed-")
    first.coalesce(1).write.parquet(f"{folder}/part0")
    state, ckpt = tempfile.mkdtemp(prefix="crease-state-"), tempfile.mkdtemp(prefix="crease-ckpt-")
    vol_out, vol_ckpt = tempfile.mkdtemp(prefix="crease-out-") + "/volume", tempfile.mkdtemp(prefix="crease-ckpt-")

    def feed():
        return spark.readStream.schema(CARD_FILES_SCHEMA).parquet(f"{folder}/part*")

    stream_card_upsert(spark, feed(), state, ckpt)
    stream_delivery_volume(spark, feed(), vol_out, vol_ckpt)
    # the remaining files are delivered after the stop
    rest.coalesce(1).write.parquet(f"{folder}/part1")
    stream_card_upsert(spark, feed(), state, ckpt)
    volume = stream_delivery_volume(spark, feed(), vol_out, vol_ckpt)
    files = tables.card_files(spark, root)
    for card, cols, base in (("batting", BATTING_COLUMNS, tables.batting(spark, root)), ("bowling", BOWLING_COLUMNS, tables.bowling(spark, root))):
        assert multiset(card_table(spark, state, card, base), cols) == multiset(upsert_card(base, files, card), cols)
    from crease.streaming.card_feed import delivery_volume

    assert multiset(volume, volume.columns) == multiset(delivery_volume(files), volume.columns)


def test_feed_table_stored_as_a_folder_streams_every_row(spark):
    import tempfile

    from crease.streaming.card_feed import delivery_volume, read_feed, stream_delivery_volume

    root = tempfile.mkdtemp(prefix="crease-feed-")
    files = spark.read.parquet(f"{data_dir('sf0.001')}/card_files.parquet")
    files.repartition(3).write.parquet(f"{root}/card_files.parquet")
    got = stream_delivery_volume(spark, read_feed(spark, root), f"{root}/out", f"{root}/progress")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, delivery_volume(files).collect())) != []


def test_upsert_job_keeps_newer_deliveries_when_old_files_come_alone(spark):
    root = data_dir("sf0.01")
    files, base = tables.card_files(spark, root).where("card = 'batting'"), tables.batting(spark, root)
    # made-up earlier deliveries of the same matches, with other letters in their names
    old = files.withColumns({"file_id": -F.col("file_id") - 1, "received_at": F.expr("received_at - INTERVAL 90 DAYS"), "body": F.replace("body", F.lit("a"), F.lit("o"))})
    table_root = tempfile.mkdtemp(prefix="crease-upsert-")
    want = multiset(upsert_card(base, files, "batting"), BATTING_COLUMNS)
    assert multiset(upsert_card(base, old, "batting"), BATTING_COLUMNS) != want
    first = upsert_card_table(spark, table_root, files, "batting", seed=base)
    late = upsert_card_table(spark, table_root, old, "batting")
    assert upsert_card_table(spark, table_root, files, "batting") == late != first  # what is applied already changes nothing
    assert multiset(spark.read.schema(base.schema).parquet(late), BATTING_COLUMNS) == want
