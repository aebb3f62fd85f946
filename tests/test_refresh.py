"""The nightly refresh: what it reports, what it republishes, and that a repeated run changes nothing."""

import tempfile

from pyspark.sql import functions as F

from crease import tables
from crease.jobs import refresh_cards
from crease.plans import  standings
from crease.schemas import CARD_FILES_SCHEMA, CARD_SCHEMAS
from crease.sinks import read_folder, resolve, snapshot_data, snapshots
from tests.conftest import data_dir


def current(spark, root, card):
    table = f"{root}/{card}_card"
    return read_folder(spark, snapshot_data(spark, table, snapshots(spark, table)[-1]), CARD_SCHEMAS[card])


def test_other_seasons_keep_their_results(spark):
    """A made-up delivery of one match of 2009 leaves the results of 2010 alone."""
    data, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="crease-refresh-")
    bat, bowl = tables.batting(spark, data), tables.bowling(spark, data)
    one = {s: bat.where((F.col("season") == s) & F.col("match_id").isNotNull()).agg(F.min("match_id")).first()[0] for s in (2009, 2010)}
    header = ",".join(CARD_SCHEMAS["batting"].names)

    def delivery(file_id, season):
        row = {"season": season, "match_id": one[season], "innings_id": 1, "current_innings": "AA", "runs": 7, "fullName": "X"}
        body = header + "\n" + ",".join(str(row.get(c, "")) for c in CARD_SCHEMAS["batting"].names) + "\n"
        rows = [(file_id, f"{file_id}.csv", "batting", None, "2031-01-01 00:00:00", body)]
        files = spark.createDataFrame(rows, "file_id long, file_name string, card string, sent_at string, received_at string, body string")
        return files.select(*[F.col(f.name).cast(f.dataType) for f in CARD_FILES_SCHEMA])

    refresh_cards(spark, root, delivery(1, 2010), bat, bowl)
    before = resolve(spark, f"{root}/player_season_batting/season-2010")
    refresh_cards(spark, root, delivery(2, 2009))
    assert resolve(spark, f"{root}/player_season_batting/season-2010") == before
    assert resolve(spark, f"{root}/player_season_batting/season-2009")
