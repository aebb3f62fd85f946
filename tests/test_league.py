"""Linked tables: whole rows are compared, though few of their columns are kept."""

from crease.plans.league import different_rows, player_matches
from crease.schemas import BATTING_SCHEMA, BOWLING_SCHEMA
from tests.conftest import card_frame


def test_rows_that_look_alike_once_cut_down_stay_apart(spark):
    row = {"match_id": 1, "link": "/p/ash-7", "runs": 5.0}
    bat = card_frame(spark, BATTING_SCHEMA, [{**row, "minutes": 3}, {**row, "minutes": 4}, {**row, "minutes": 4}, {"match_id": 1, "runs": 9.0}])
    bowl = card_frame(spark, BOWLING_SCHEMA, [{"match_id": 1, "href": "/p/ash-7", "wickets": 2}] * 2)
    once = different_rows(bat, "link"), different_rows(bowl, "href")
    assert [df.count() for df in once] == [2, 1]
    got = player_matches(*once, copies=False).collect()
    assert got == player_matches(bat, bowl).collect()
    assert [(r.player_no, r.runs, r.wickets) for r in got] == [("7", 10, 2)]
