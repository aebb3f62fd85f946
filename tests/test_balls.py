"""Analyses of balls: each ball counts once, and a match's balls are shuffled once."""

import pytest

from crease.plans import balls as plans
from crease.plans import rankings
from crease.plans.models import chase_states
from crease.schemas import BALL_BY_BALL_SCHEMA, BATTING_SCHEMA
from tests.conftest import card_frame


@pytest.fixture(scope="module")
def balls(spark):
    # Made up: one over each way, every ball of the first innings loaded twice.
    first = [(1, 1, 0, n, "Ash", "Gil", 4, 0, None, None) for n in range(1, 7)]
    second = [(1, 2, 0, n, "Fay" if n < 3 else "Io", "Bo", 6, 0, None, "bowled" if n == 2 else None) for n in range(1, 7)]
    return spark.createDataFrame(first * 2 + second, BALL_BY_BALL_SCHEMA)


def shuffles(df) -> int:
    """Of a result that has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_scorecards_take_one_shuffle(balls):
    card, bowlers = plans.batting_scorecard(balls), plans.bowling_scorecard(balls)
    assert shuffles(card) == shuffles(bowlers) == 1
    assert {(r.batter, r.position, r.runs, r.balls, r.how_out) for r in card.collect()} == {
        ("Ash", 1, 24, 6, None), ("Fay", 1, 12, 2, "bowled"), ("Io", 2, 24, 4, None)
    }
    assert {(r.bowler, r.balls, r.conceded, r.wickets) for r in bowlers.collect()} == {("Gil", 6, 24, 0), ("Bo", 6, 36, 1)}


def test_matchups_are_shuffled_by_match_and_by_pair(balls):
    found = plans.batter_bowler_matchups(balls)
    assert shuffles(found) == 2
    assert {(r.batter, r.bowler, r.matches, r.balls, r.runs, r.dismissals) for r in found.collect()} == {
        ("Ash", "Gil", 1, 6, 24, 0), ("Fay", "Bo", 1, 2, 12, 1), ("Io", "Bo", 1, 4, 24, 0)
    }


def test_ranking_shuffles_no_unused_columns(balls, monkeypatch):
    steps = []
    monkeypatch.setattr(rankings, "materialize", lambda df: steps.append(df) or df)
    rankings.duels(balls)
    plan, _, scan = steps[0]._jdf.queryExecution().executedPlan().toString().strip().rpartition("\n")
    assert "extra_kind" in scan and "wicket" in plan and "extra_kind" not in plan


def test_venues_take_one_shuffle_of_balls(spark, balls):
    found = plans.venue_powerplay_profile(balls, card_frame(spark, BATTING_SCHEMA, [{"match_id": 1, "venue": "Oval"}] * 2))
    assert shuffles(found) <= 3  # balls by match, venues by match, and the sums
    assert [(r.venue, r.phase, r.innings, r.runs, r.wickets) for r in found.collect()] == [("Oval", "powerplay", 2, 60, 1)]


def test_chases_take_one_shuffle(balls):
    chases = plans.chase_progress(balls)
    assert shuffles(chases) == 1
    assert [(r.match_id, r.over_no, r.target, r.score, r.needed, r.balls_left) for r in chases.collect()] == [(1, 0, 25, 36, 0, 114)]


def test_states_to_learn_from_take_one_shuffle(balls):
    assert shuffles(chase_states(balls)) == 1
