"""The notebook analyses on hand-made cards covering ties, NULLs, NaN and unmatched keys."""

from decimal import Decimal

import pytest

from crease.plans import notebook
from crease.schemas import BATTING_SCHEMA, BOWLING_SCHEMA
from tests.conftest import card_frame

BAT = [
    # season, match, city, team, innings, name, runs, rate
    (2023.0, 1, "Alder", "AA", 1.0, "Ash", 30.0, 150.0),
    (2023.0, 1, "Alder", "AA", 1.0, "Bo", 1.0, 33.33),
    (2023.0, 1, "Alder", "BB", 2.0, "Cy", 15.0, 150.0),
    (2023.0, 1, "Alder", "BB", 2.0, "Di", 0.0, None),
    (2023.0, 2, "Alder", "AA", 1.0, "Ash", 50.0, 200.0),
    (2023.0, 2, "Alder", "CC", 2.0, "Ed", None, None),
    (2023.0, 3, None, "BB", 1.0, "Cy", 12.0, 120.0),
    (2022.0, 4, "Birch", "CC", 1.0, "Ed", 6.0, 600.0),
    (None, 5, "Birch", "AA", 1.0, "Bo", 9.0, 100.0),
]
BOWL = [
    # match, innings, team, name, economy
    (1, 1, "BB", "Fay", 6.0),
    (1, 2, "AA", "Gil", 6.0),
    (2, 1, "CC", "Hal", None),
    (2, 1, "CC", "Io", 7.5),
    (3, 1, "CC", "Io", 9.0),
    (5, 1, "BB", "Fay", 4.0),
]


@pytest.fixture(scope="module")
def cards(spark):
    bat = card_frame(
        spark,
        BATTING_SCHEMA,
        [
            dict(season=s, match_id=m, match_name=f"M{m}", city=c, current_innings=t, innings_id=i, fullName=n, runs=r, strikeRate=sr)
            for s, m, c, t, i, n, r, sr in BAT
        ],
    )
    bowl = card_frame(
        spark,
        BOWLING_SCHEMA,
        [dict(match_id=m, innings_id=i, bowling_team=t, fullName=n, economyRate=e) for m, i, t, n, e in BOWL],
    )
    return bat, bowl


def test_team_match_city_stats(cards):
    got = {tuple(r) for r in notebook.team_match_city_stats(cards[0], 2023).collect()}
    assert got == {
        ("Alder", 1, "AA", 31, Decimal("91.67")),
        ("Alder", 1, "BB", 15, Decimal("150.00")),
        ("Alder", 2, "AA", 50, Decimal("200.00")),
        ("Alder", 2, "CC", None, None),
        (None, 3, "BB", 12, Decimal("120.00")),
    }


def test_innings_and_match_runs_order(cards):
    rows = [(r.match_id, r.innings_id, r.innings_runs, r.total_runs_per_match) for r in notebook.innings_and_match_runs(cards[0]).collect()]
    assert [r[0] for r in rows] == [5, 4, 3, 2, 2, 1, 1]
    assert sorted(rows) == sorted(
        [(5, 1.0, 9.0, 9.0), (4, 1.0, 6.0, 6.0), (3, 1.0, 12.0, 12.0), (2, 1.0, 50.0, 50.0), (2, 2.0, None, 50.0), (1, 1.0, 31.0, 46.0), (1, 2.0, 15.0, 46.0)]
    )


def test_top_batter_and_bowler(cards):
    bat, bowl = cards
    assert {(r.match_id, r.fullName) for r in notebook.top_batter_per_match(bat).collect()} == {(1, "Ash"), (2, "Ash"), (3, "Cy"), (4, "Ed")}
    assert {(r.match_id, r.fullName) for r in notebook.top_bowler_per_match(bowl).collect()} == {(1, "Fay"), (2, "Hal"), (3, "Io"), (5, "Fay")}
    assert {(r.match_id, r.fullName) for r in notebook.top_bowler_per_match(bowl, nulls_first=False).collect()} == {(1, "Fay"), (2, "Io"), (3, "Io"), (5, "Fay")}


def test_match_leaders_and_city_views(cards):
    bat, bowl = cards
    assert {(r.batter, r.bowler) for r in notebook.match_leaders(bat, bowl).collect()} == {("Ash", "Fay"), ("Ash", "Hal"), ("Cy", "Io")}
    assert {tuple(r) for r in notebook.city_max_strike_rate(bat, bowl).collect()} == {("Alder", 200.0), (None, 120.0)}
    assert {tuple(r) for r in notebook.city_top_batter_stats(bat).collect()} == {("Alder", 1, 175.0), ("Birch", 1, 600.0), (None, 1, 120.0)}
    holders = {r.city: (r.batter, r.strike_rate) for r in notebook.city_record_holder(bat, bowl).collect()}
    assert holders == {"Alder": ("Ash", 200.0), None: ("Cy", 120.0)}


def test_innings_leaders(cards):
    got = {(r.match_id, r.innings_id, r.batter, r.bowler) for r in notebook.innings_leaders(*cards).collect()}
    assert got == {(1, 1, "Ash", "Fay"), (1, 2, "Cy", "Gil"), (2, 1, "Ash", "Io"), (3, 1, "Cy", "Io")}


def test_nan_rate_wins_top_batter(spark):
    bat = card_frame(
        spark,
        BATTING_SCHEMA,
        [
            dict(season=2023.0, match_id=9, fullName="Num", strikeRate=500.0),
            dict(season=2023.0, match_id=9, fullName="Nan", strikeRate=float("nan")),
            dict(season=2023.0, match_id=9, fullName="Null", strikeRate=None),
        ],
    )
    assert [r.fullName for r in notebook.top_batter_per_match(bat).collect()] == ["Nan"]


def test_results_survive_repartitioning(cards):
    bat, bowl = cards
    a = sorted(map(tuple, notebook.match_leaders(bat, bowl).collect()), key=repr)
    b = sorted(map(tuple, notebook.match_leaders(bat.repartition(7), bowl.repartition(3)).collect()), key=repr)
    assert a == b


def test_rolling_form_across_buckets(spark):
    from crease.plans.players import batter_rolling_form

    # made-up career: one batter over 23 innings with gaps, plus a repeated innings
    rows = []
    runs = [5, 40, 0, 12, 77, 3, 19, 50, 8, 1, 66, 23, 9, 31, 0, 45, 2, 14, 90, 6, 11, 28, 4]
    mids = [1, 2, 3, 7, 8, 9, 10, 20, 21, 22, 23, 40, 41, 55, 56, 57, 80, 81, 82, 83, 100, 101, 150]
    for m, r in zip(mids, runs):
        rows.append(dict(fullName="Kay", match_id=m, innings_id=1.0, runs=float(r)))
    rows.append(dict(fullName="Kay", match_id=8, innings_id=1.0, runs=10.0))
    rows.append(dict(fullName="Lu", match_id=3, innings_id=2.0, runs=7.0))
    bat = card_frame(spark, BATTING_SCHEMA, rows)
    want = []
    eff = [max(r, 10) if m == 8 else r for m, r in zip(mids, runs)]
    for i, (m, r) in enumerate(zip(mids, eff)):
        window = eff[max(0, i - 4): i + 1]
        want.append(("Kay", m, 1, r, i + 1, sum(window) / len(window)))
    want.append(("Lu", 3, 2, 7, 1, 7.0))
    for width in (1, 3, 10, 10_000):
        got = sorted(tuple(r) for r in batter_rolling_form(bat, bucket_width=width).collect())
        assert [g[:5] for g in got] == sorted(w[:5] for w in want)
        assert all(abs(g[5] - w[5]) < 1e-9 for g, w in zip(got, sorted(want)))
