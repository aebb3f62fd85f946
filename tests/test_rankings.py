"""Streaks, form and the dismissal ranking on small histories made up here."""

import numpy as np

from crease import tables
from crease.plans.league import player_form
from crease.plans.rankings import dismissal_rank
from crease.plans.teams import team_streaks
from crease.schemas import BALL_BY_BALL_SCHEMA, BATTING_SCHEMA, BOWLING_SCHEMA
from tests.conftest import card_frame, data_dir, rows_of


def match(match_id, season, first, second):
    """Two innings of one batter each: ``first`` and ``second`` are (team, runs)."""
    sides = [(1.0, first), (2.0, second)]
    return [dict(match_id=match_id, season=season, innings_id=i, current_innings=t, runs=float(r)) for i, (t, r) in sides]


def test_streaks_run_on_across_seasons(spark):
    rows = (
        match(9, 2019.0, ("A", 9), ("B", 1)) + match(2, 2020.0, ("B", 1), ("A", 9)) + match(3, 2020.0, ("A", 9), ("B", 1))
        + match(4, 2020.0, ("A", 5), ("B", 5))  # a tie breaks both
        + match(5, 2021.0, ("A", 1), ("B", 2)) + match(6, 2021.0, ("A", 1), ("B", 2))
        + match(7, 2021.0, ("C", 3), ("C", 4)) + match(8, None, ("A", 9), ("B", 1))  # neither counts
    )
    got = {r.team: tuple(r)[1:] for r in team_streaks(card_frame(spark, BATTING_SCHEMA, rows)).collect()}
    assert got == {"A": (3, 9, 3, 2, -2), "B": (2, 5, 6, 3, 2)}


def test_form_never_sees_later_matches(spark):
    root = data_dir("sf0.001")
    bat, bowl = tables.batting(spark, root), tables.bowling(spark, root)
    early = "season IS NULL OR season < 2015"
    got = player_form(bat.where(early), bowl.where(early)).collect()
    kept = {r.match_id for r in got}
    whole = [r for r in player_form(bat, bowl).collect() if r.match_id in kept]
    assert got and rows_of(got) == rows_of(whole)


def test_form_by_hand(spark):
    runs = {1: 10.0, 2: None, 3: 20.0, 4: 30.0, 5: 0.0, 6: 5.0, 7: 70.0, 8: 1.0}
    bat = [dict(match_id=m, season=2020.0, link="/p/x-1", runs=r) for m, r in runs.items() if m != 2]
    bowl = [dict(match_id=m, season=2020.0, href="/p/x-1", wickets=w) for m, w in ((2, 3), (4, 0))]
    got = player_form(card_frame(spark, BATTING_SCHEMA, bat), card_frame(spark, BOWLING_SCHEMA, bowl)).orderBy("match_id").collect()
    assert [r.bat_form for r in got] == [None, 10, 10, 15, 20, 15, 13, 25]
    assert [r.bowl_form for r in got] == [None, None, 3, 3, 1.5, 1.5, 1.5, 1.5]
    assert [r.last_match_id for r in got] == [None, 1, 2, 3, 4, 5, 6, 7]


def test_rank_solves_its_equation(spark):
    balls = tables.balls(spark, data_dir("sf0.001"))
    extra = [dict(match_id=1, innings_id=1, over_no=0, ball_no=i, batter=f"Never Out {i}", bowler="Scored Off By Nobody", runs=0) for i in (1, 2)]
    balls = balls.unionByName(card_frame(spark, BALL_BY_BALL_SCHEMA, extra))
    rows = {tuple(r) for r in balls.collect() if r.batter is not None and r.bowler is not None}
    nodes = sorted({("batter", r[4]) for r in rows} | {("bowler", r[5]) for r in rows})
    at = {k: i for i, k in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for r in rows:
        b, o = at["batter", r[4]], at["bowler", r[5]]
        links[b, o] += r[9] not in (None, "run out")
        links[o, b] += r[6] or 0
    total = links.sum(axis=1, keepdims=True)
    links = np.where(total > 0, links / np.where(total > 0, total, 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links.T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {(r.role, r.player): r.score for r in dismissal_rank(balls).collect()}
    assert set(got) == set(nodes) and abs(sum(got.values()) - 1) < 1e-6
    assert sum(abs(got[k] - want[i]) for k, i in at.items()) < 1e-6


def test_rank_of_nobody(spark):
    assert dismissal_rank(card_frame(spark, BALL_BY_BALL_SCHEMA, [])).count() == 0
