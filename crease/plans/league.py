"""Both cards as linked tables, with one row for each player and match, and what is built on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import balls_from_overs, to_int
from crease.operators.relational import gathered
from crease.plans.registry import player_no


def team_code(team: str) -> Column:
    """The code that the match's name gives the side called ``team``; NULL if both sides or neither are called so."""
    sides = r"\A(\S+) v (\S+)\z"
    home, away = (F.coalesce(F.col(side) == F.col(team), F.lit(False)) for side in ("home_team", "away_team"))
    code = F.when(home & ~away, F.regexp_extract("match_name", sides, 1)).when(away & ~home, F.regexp_extract("match_name", sides, 2))
    return F.nullif(code, F.lit(""))


#: What the linked tables take from each card.
LINKED = {
    "link": ["season", "match_id", "match_name", "home_team", "away_team", "current_innings", "fullName", "runs", "ballsFaced", "link"],
    "href": ["season", "match_id", "match_name", "home_team", "away_team", "bowling_team", "fullName", "overs", "conceded", "wickets", "href"],
}


def different_rows(card: DataFrame, path: str) -> DataFrame:
    """The ``LINKED`` columns of every different row of ``card`` that has a player; they can look alike."""
    return gathered(card.where(player_no(path) != ""), "match_id").distinct().select(*LINKED[path])


def card_rows(bat: DataFrame, bowl: DataFrame, copies: bool = True) -> DataFrame:
    """The different rows of both cards with a match and a player, under common columns; figures of the other card are NULL.

    Without ``copies`` the cards' rows are ``different_rows`` already.
    """
    figures = {
        "runs": to_int("runs"),
        "balls_faced": to_int("ballsFaced"),
        "conceded": F.col("conceded"),
        "wickets": F.col("wickets"),
        "balls_bowled": balls_from_overs("overs"),
    }
    cards = []
    for card, path, team, own in ((bat, "link", "current_innings", list(figures)[:2]), (bowl, "href", "bowling_team", list(figures)[2:])):
        columns = [F.coalesce(v, F.lit(0)).cast("bigint") if k in own else F.lit(None).cast("bigint") for k, v in figures.items()]
        keys = ["match_id", player_no(path).alias("player_no"), F.col(team).alias("team"), team_code(team).alias("team_code"), to_int("season").alias("season")]
        cards.append((card.distinct() if copies else card).select(*keys, *[c.alias(k) for c, k in zip(columns, figures)]))
    return cards[0].unionByName(cards[1]).where("match_id IS NOT NULL AND player_no != ''")


def player_matches(bat: DataFrame, bowl: DataFrame, copies: bool = True) -> DataFrame:
    """What every player did in every match: figures from both cards, and the side's lasting code.

    Batting figures are NULL for players without a batting row, bowling
    figures for those without a bowling row; super overs are included.
    """
    figures = ["runs", "balls_faced", "conceded", "wickets", "balls_bowled"]
    sums = [F.sum(c).alias(c) for c in figures]
    return card_rows(bat, bowl, copies).groupBy("match_id", "player_no").agg(F.min("team_code").alias("team_code"), *sums)


PLAYER_MATCHES_SQL = r"""
WITH c AS (
    SELECT match_id, regexp_extract(link, '-([0-9]+)$', 1) AS player_no, match_name, home_team, away_team, current_innings AS team,
           COALESCE(TRY_CAST(trunc(runs) AS INT), 0) AS runs, COALESCE(TRY_CAST(trunc(ballsFaced) AS INT), 0) AS balls_faced,
           NULL AS conceded, NULL AS wickets, NULL AS balls_bowled
    FROM (SELECT DISTINCT * FROM batting_card)
    UNION ALL
    SELECT match_id, regexp_extract(href, '-([0-9]+)$', 1), match_name, home_team, away_team, bowling_team, NULL, NULL,
           COALESCE(conceded, 0), COALESCE(wickets, 0),
           CASE WHEN overs IS NULL OR isnan(overs) THEN 0 ELSE floor(round(overs * 10) / 10) * 6 + round(overs * 10) % 10 END
    FROM (SELECT DISTINCT * FROM bowling_card)
),
k AS (
    SELECT *, NULLIF(CASE WHEN team = home_team THEN regexp_extract(match_name, '^(\S+) v (\S+)$', 1)
                          ELSE regexp_extract(match_name, '^(\S+) v (\S+)$', 2) END, '') AS code,
           COALESCE(team = home_team, FALSE) <> COALESCE(team = away_team, FALSE) AS one_side
    FROM c WHERE match_id IS NOT NULL AND player_no <> ''
)
SELECT match_id, player_no, MIN(code) FILTER (one_side) AS team_code, SUM(runs)::BIGINT AS runs, SUM(balls_faced)::BIGINT AS balls_faced,
       SUM(conceded)::BIGINT AS conceded, SUM(wickets)::BIGINT AS wickets, SUM(balls_bowled)::BIGINT AS balls_bowled
FROM k GROUP BY match_id, player_no
"""


def match_seasons(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Every match on either card, with the smallest season on its rows."""
    rows = [card.select("match_id", to_int("season").alias("season")) for card in (bat, bowl)]
    return rows[0].unionByName(rows[1]).where("match_id IS NOT NULL").groupBy("match_id").agg(F.min("season").alias("season"))


def team_codes(bat: DataFrame, bowl: DataFrame, copies: bool = True) -> DataFrame:
    """The names that each team code stood for, season by season."""
    return card_rows(bat, bowl, copies).where("team_code IS NOT NULL").select("team_code", "season", "team").distinct()


def player_form(bat: DataFrame, bowl: DataFrame, matches: int = 5) -> DataFrame:
    """Every player's form as it was known before each of their matches.

    ``bat_form`` is the mean runs over the latest ``matches`` earlier matches they batted
    in and ``bowl_form`` the mean wickets over those they bowled in. Matches
    follow one another by season, then by id, as some were loaded late;
    those without a season are left out. ``last_match_id`` is the match before, of either kind.
    """
    rows = player_matches(bat, bowl).join(match_seasons(bat, bowl).where("season IS NOT NULL"), "match_id")
    career = Window.partitionBy("player_no").orderBy("season", "match_id")
    before = career.rowsBetween(Window.unboundedPreceding, -1)

    def form(figure: str) -> Column:
        # The mean after each match that counts, carried on to the next match of any kind.
        counting = Window.partitionBy("player_no", F.col(figure).isNull()).orderBy("season", "match_id").rowsBetween(1 - matches, 0)
        return F.when(F.col(figure).isNotNull(), F.avg(figure).over(counting))

    rows = rows.withColumns({"_bat": form("runs"), "_bowl": form("wickets")})
    return rows.select(
        "match_id",
        "player_no",
        F.last("_bat", ignorenulls=True).over(before).alias("bat_form"),
        F.last("_bowl", ignorenulls=True).over(before).alias("bowl_form"),
        F.lag("match_id").over(career).alias("last_match_id"),
    )


PLAYER_FORM_SQL = f"""
WITH f AS ({PLAYER_MATCHES_SQL}),
s AS (
    SELECT match_id, MIN(TRY_CAST(trunc(season) AS INT)) AS season
    FROM (SELECT match_id, season FROM batting_card UNION ALL SELECT match_id, season FROM bowling_card) GROUP BY match_id
),
r AS (SELECT f.*, (season, match_id) AS place FROM f JOIN s USING (match_id) WHERE season IS NOT NULL),
b AS (
    SELECT r.match_id, r.player_no, list(e.runs ORDER BY e.place DESC) FILTER (e.runs IS NOT NULL) AS runs,
           list(e.wickets ORDER BY e.place DESC) FILTER (e.wickets IS NOT NULL) AS wickets, arg_max(e.match_id, e.place) AS last_match_id
    FROM r LEFT JOIN r e ON e.player_no = r.player_no AND e.place < r.place GROUP BY ALL
)
SELECT match_id, player_no, list_avg(runs[:5]) AS bat_form, list_avg(wickets[:5]) AS bowl_form, last_match_id FROM b
"""
