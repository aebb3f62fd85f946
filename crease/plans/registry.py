"""One record per player, told apart by the number in the player paths of both cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import to_int


def player_no(path: str) -> Column:
    """The digits that end a player's path after its last hyphen; empty if there are none, NULL without a path."""
    return F.regexp_extract(path, r"-([0-9]+)\z", 1)


def _appearances(card: DataFrame, path: str, team: str, runs: Column, wickets: Column, copies: bool) -> DataFrame:
    """A row for each different row of ``card`` whose path ends in a player number."""
    rows = (card.distinct() if copies else card).select(
        player_no(path).alias("player_no"),
        F.nullif(F.btrim(F.regexp_replace("fullName", r"[ \t\r\n\f\x0B]+", " ")), F.lit("")).alias("name"),
        F.col(team).alias("team"),
        to_int("season").alias("season"),
        F.coalesce(runs, F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(wickets, F.lit(0)).cast("bigint").alias("wickets"),
    )
    return rows.where("player_no != ''")


def player_registry(bat: DataFrame, bowl: DataFrame, copies: bool = True) -> DataFrame:
    """Names, teams, seasons, runs and wickets of every player number.

    ``full_name`` is the name on most appearances, the smallest of equals.
    Sums are taken by player, name and team first, so a player's rows never
    meet in one task. Without ``copies`` the cards hold no row twice.
    """
    rows = _appearances(bat, "link", "current_innings", to_int("runs"), F.lit(0), copies).unionByName(
        _appearances(bowl, "href", "bowling_team", F.lit(0), F.col("wickets"), copies)
    )
    spells = rows.groupBy("player_no", "name", "team").agg(
        F.count("*").alias("n"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )
    names = spells.groupBy("player_no", "name").agg(
        F.sum("n").alias("n"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
        F.collect_set("team").alias("teams"),
    )
    most = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return names.groupBy("player_no").agg(
        most["name"].alias("full_name"),
        F.count("name").alias("names"),
        F.size(F.array_distinct(F.flatten(F.collect_list("teams")))).cast("bigint").alias("teams"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )


PLAYER_REGISTRY_SQL = r"""
WITH a AS (
    SELECT regexp_extract(link, '-([0-9]+)$', 1) AS player_no, fullName, current_innings AS team, season,
           CASE WHEN isnan(runs) THEN 0 ELSE COALESCE(trunc(runs), 0) END AS runs, 0 AS wickets
    FROM (SELECT DISTINCT * FROM batting_card)
    UNION ALL
    SELECT regexp_extract(href, '-([0-9]+)$', 1), fullName, bowling_team, season, 0, COALESCE(wickets, 0)
    FROM (SELECT DISTINCT * FROM bowling_card)
),
b AS (
    SELECT * REPLACE (CASE WHEN isnan(season) THEN NULL ELSE trunc(season) END AS season),
           NULLIF(trim(regexp_replace(fullName, '\s+', ' ', 'g')), '') AS name
    FROM a WHERE player_no <> ''
),
n AS (SELECT player_no, name, COUNT(*) AS n FROM b WHERE name IS NOT NULL GROUP BY ALL),
f AS (SELECT player_no, name FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY player_no ORDER BY n DESC, name) = 1)
SELECT player_no, ANY_VALUE(f.name) AS full_name, COUNT(DISTINCT b.name) AS names, COUNT(DISTINCT team) AS teams,
       MIN(season)::INT AS first_season, MAX(season)::INT AS last_season, SUM(runs)::BIGINT AS runs, SUM(wickets)::BIGINT AS wickets
FROM b LEFT JOIN f USING (player_no) GROUP BY player_no
"""
