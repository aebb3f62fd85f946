"""Standings rules on published figures, and the league table rebuilt from cards."""

from pyspark.sql import functions as F

from crease.plans import standings
from crease.schemas import BATTING_SCHEMA, STANDINGS_SCHEMA
from tests.conftest import card_frame

# Four rows of a published 2015 table: (team, won, lost, no result, for, against),
# with their published points, net run rate and rank. They exercise all three
# ranking keys: points, then wins, then net run rate.
PUBLISHED_2015 = [
    ("CSK", 9, 5, 0, "2262/273.3", "2073/274.1", 18, 0.709, 1),
    ("MI", 8, 6, 0, "2345/272.4", "2371/274.2", 16, -0.043, 2),
    ("RCB", 7, 5, 2, "1790/191.1", "1693/203.2", 16, 1.037, 3),
    ("RR", 7, 5, 2, "2028/237.3", "2002/236.1", 16, 0.062, 4),
]


def test_published_points_nrr_and_rank(spark):
    rows = [dict(season=2015, name=t, short_name=t, matcheswon=w, matcheslost=l, noresult=n, **{"for": f, "against": a}) for t, w, l, n, f, a, *_ in PUBLISHED_2015]
    st = card_frame(spark, STANDINGS_SCHEMA, rows + rows[:1])
    got = {r.short_name: (r.points, r.nrr, r.rank, r.played) for r in standings.standings_ranked(st).collect()}
    assert got == {t: (p, nrr, rank, w + l + n) for t, w, l, n, _, _, p, nrr, rank in PUBLISHED_2015}


def test_runs_overs_parsing_and_dirty_figures(spark):
    rows = [
        dict(season=2020, short_name="A", matcheswon=1, matcheslost=0, noresult=0, name="A", **{"for": " 2450 / 268.1 ", "against": "2050/313"}),
        dict(season=2020, short_name="B", matcheswon=1, matcheslost=0, noresult=0, name="B", **{"for": "-", "against": "100/20.0"}),
        dict(season=2020, short_name="C", matcheswon=1, matcheslost=0, noresult=0, name="C", **{"for": None, "against": "100/20.7"}),
    ]
    got = {r.short_name: r for r in standings.standings_net_run_rate(card_frame(spark, STANDINGS_SCHEMA, rows)).collect()}
    assert (got["A"].runs_for, got["A"].balls_for, got["A"].balls_against) == (2450, 1609, 1878)
    assert got["A"].nrr == round(6 * 2450 / 1609 - 6 * 2050 / 1878, 3)
    assert got["B"].runs_for is None and got["B"].balls_against == 120 and got["B"].nrr is None
    assert got["C"].runs_against is None and got["C"].nrr is None


def test_nrr_rounds_half_away_from_zero(spark):
    # 6 x 1 / 8 - 0 = 0.75 exactly; 6 x 1 / 16 = 0.375 rounds to 0.375; 6 x 1 / 3200 = 0.001875 -> 0.002
    rows = [
        dict(season=2021, short_name="H", matcheswon=0, matcheslost=0, noresult=0, name="H", **{"for": "1/0.2", "against": "0/0.1"}),
        dict(season=2021, short_name="N", matcheswon=0, matcheslost=0, noresult=0, name="N", **{"for": "1/533.2", "against": "0/1"}),
    ]
    got = {r.short_name: r.nrr for r in standings.standings_net_run_rate(card_frame(spark, STANDINGS_SCHEMA, rows)).collect()}
    assert got["H"] == 3.0
    assert got["N"] == 0.002


def test_standings_from_cards(spark):
    rows = []
    # match 1: AA 30 beats BB 20; match 2: BB 25 ties CC 25; match 3: AA bats alone
    for m, inn, team, runs, balls in [(1, 1.0, "AA", 30.0, 12.0), (1, 2.0, "BB", 20.0, 18.0), (2, 1.0, "BB", 25.0, 6.0), (2, 2.0, "CC", 25.0, 6.0), (3, 1.0, "AA", 10.0, 6.0)]:
        rows.append(dict(season=2023.0, match_id=m, innings_id=inn, current_innings=team, runs=runs, ballsFaced=balls))
    got = {r.team: r for r in standings.standings_from_cards(card_frame(spark, BATTING_SCHEMA, rows)).collect()}
    assert (got["AA"].won, got["AA"].lost, got["AA"].noresult, got["AA"].points, got["AA"].rank) == (1, 0, 1, 3, 1)
    assert got["AA"].nrr == round(6 * 30 / 12 - 6 * 20 / 18, 3)
    assert (got["BB"].won, got["BB"].lost, got["BB"].noresult, got["BB"].points) == (0, 1, 1, 1)
    assert (got["CC"].noresult, got["CC"].points, got["CC"].nrr) == (1, 1, None)
    assert got["BB"].nrr == round(6 * 20 / 18 - 6 * 30 / 12, 3)
    assert (got["BB"].rank, got["CC"].rank) == (2, 3)
