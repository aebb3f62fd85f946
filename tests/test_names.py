"""Linking bare names to players: by hand, and against a comparison of all names."""

import random

from crease.plans.names import EDITS, nearest_names, player_name_links
from crease.schemas import BALL_BY_BALL_SCHEMA, BATTING_SCHEMA, BOWLING_SCHEMA
from tests.conftest import card_frame


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(1, 9)))
    names, known = ({word() for _ in range(150)} for _ in range(2))
    names |= {"x" * 3000 + "abc", ""}
    known |= {"x" * 2999 + "bc"}
    want = set()
    for a in names:
        far = {b: edits(a, b) for b in known if abs(len(a) - len(b)) <= EDITS and len(a) < 100}
        if len(a) > 100:
            far = {b: 2 for b in known if len(b) > 100}  # an x and the a are missing
        least = min(far.values(), default=EDITS + 1)
        want |= {(a, b, d) for b, d in far.items() if d == least <= EDITS}
    frames = [spark.createDataFrame([(x,) for x in sorted(s)], f"{c} string") for s, c in ((names, "key"), (known, "known"))]
    got = [(r["key"], r["known"], r["distance"]) for r in nearest_names(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_players_of_the_match_come_first(spark):
    """Two players share a name, one of them in match 1; both are known for match 3 only by the league."""
    bat = card_frame(spark, BATTING_SCHEMA, [
        {"match_id": 1, "fullName": "Ann  Lee", "link": "/p/ann-lee-7"},
        {"match_id": 2, "fullName": "Ann Lee ", "link": "/p/ann-lee-8"},
        {"match_id": 2, "fullName": "ann lee", "link": None},
        {"match_id": None, "fullName": "Bo Ray", "link": "/p/bo-ray-9"},
        {"match_id": None, "fullName": "Ann Lee", "link": None},
    ])
    bowl = card_frame(spark, BOWLING_SCHEMA, [{"match_id": 3, "fullName": "Bo Rai", "href": "/p/"}, {"match_id": 3, "fullName": " ", "href": None}])
    balls = card_frame(spark, BALL_BY_BALL_SCHEMA, [
        {"match_id": 1, "batter": "An Lee", "bowler": "Someone Else"},
        {"match_id": 1, "batter": "An Lee", "bowler": None},
        {"match_id": 3, "batter": "Ann Lee", "bowler": ""},
    ])
    got = player_name_links(bat, bowl, balls).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "An Lee", "7", 1, 1),
        (1, "Someone Else", None, None, 0),
        (2, "ann lee", "8", 0, 1),
        (3, "Ann Lee", None, 0, 2),
        (3, "Bo Rai", "9", 1, 1),
    ]
    assert player_name_links(bat.limit(0), bowl.limit(0), balls.limit(0)).count() == 0
