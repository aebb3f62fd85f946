"""Repairing the batting card, on small rows with answers worked out by hand."""

from crease.plans.cleaning import balls_for_gaps, repair_batting_card
from crease.schemas import BALL_BY_BALL_SCHEMA, BATTING_SCHEMA
from tests.conftest import card_frame

NAN = float("nan")


def test_fills_and_corrects_from_match_venue_and_balls(spark):
    match = {"match_id": 1, "season": 2020.0, "venue": "Oval", "city": "Kent", "innings_id": 1.0}
    bat = card_frame(spark, BATTING_SCHEMA, [
        {**match, "fullName": " Ann  Lee ", "runs": None, "ballsFaced": NAN, "fours": 9.0},
        {**match, "fullName": "Bo Ray", "runs": 1.0, "ballsFaced": 32.0, "strikeRate": 99.0, "season": NAN, "city": "kent"},
        {**match, "fullName": "Bo Ray", "runs": 1.0, "ballsFaced": 32.0, "strikeRate": 98.0},
        {"match_id": 2, "venue": "Oval", "fullName": "Cy Poe", "runs": NAN, "strikeRate": 5.0},
        {"match_id": 3, "fullName": None},
        {"fullName": "No Match"},
    ])
    ball = {"match_id": 1, "innings_id": 1, "over_no": 0, "batter": "Ann Lee", "extras": 0}
    balls = card_frame(spark, BALL_BY_BALL_SCHEMA, [{**ball, "ball_no": 1, "runs": 4}, {**ball, "ball_no": 2, "runs": 1}, {**ball, "ball_no": 2, "runs": 1}])
    got = repair_batting_card(bat, balls)
    columns = ["match_id", "season", "city", "fullName", "runs", "ballsFaced", "fours", "sixes", "strikeRate"]
    rows = {tuple("NaN" if v != v else v for v in r) for r in got.select(columns).collect()}
    assert got.count() == 4
    assert rows == {
        (1, 2020.0, "Kent", "Ann Lee", 5.0, 2.0, 9.0, 0.0, 250.0),
        (1, 2020.0, "Kent", "Bo Ray", 1.0, 32.0, None, None, 3.13),
        (2, None, "Kent", "Cy Poe", "NaN", None, None, None, 5.0),
        (3, None, None, None, None, None, None, None, None),
    }
    again = repair_batting_card(got, balls)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_whole_rows_are_shuffled_by_match_alone(spark):
    plan = repair_batting_card(card_frame(spark, BATTING_SCHEMA, []), card_frame(spark, BALL_BY_BALL_SCHEMA, []))
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [line for line in lines if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "fullName" in line or "innings_id" in line]


def test_only_balls_of_innings_with_gaps_are_looked_up(spark):
    # made up: Ann Lee lacks sixes in one innings only, and is spaced out on the card
    figures = {"match_id": 1, "runs": 1.0, "ballsFaced": 1.0, "fours": 0.0}
    bat = card_frame(spark, BATTING_SCHEMA, [
        {**figures, "innings_id": 1.0, "fullName": "Ann  Lee ", "sixes": NAN},
        {**figures, "innings_id": 3.0, "fullName": "Ann Lee", "sixes": 0.0},
        {**figures, "innings_id": 1.0, "fullName": "Bo Ray", "sixes": 0.0},
    ])
    played = [(1, "Ann Lee", 1), (1, "Ann Lee", 2), (1, "Bo Ray", 3), (3, "Ann Lee", 1)]
    balls = card_frame(spark, BALL_BY_BALL_SCHEMA, [{"match_id": 1, "innings_id": i, "over_no": 0, "ball_no": n, "batter": b} for i, b, n in played])
    found = balls_for_gaps(bat, balls)
    assert found.columns == balls.columns
    assert sorted((r.innings_id, r.batter, r.ball_no) for r in found.collect()) == [(1, "Ann Lee", 1), (1, "Ann Lee", 2)]
