"""Team figures: batting per season, captains' share, boundary share and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import or_zero
from crease.functions.columns import to_int
from crease.plans.matches import MATCH_SUMMARY_CTE, match_results


def _team_rows(bat: DataFrame) -> DataFrame:
    return bat.withColumn("season_i", to_int("season")).where(
        F.col("season_i").isNotNull() & F.col("current_innings").isNotNull()
    )


def _runs0():
    return F.coalesce(to_int("runs"), F.lit(0))


def team_season_batting(bat: DataFrame) -> DataFrame:
    """Matches batted, runs, balls faced and run rate per team and season."""
    g = _team_rows(bat).groupBy(F.col("season_i").alias("season"), F.col("current_innings").alias("team")).agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum(_runs0()).cast("long").alias("runs"),
        F.sum(or_zero("ballsFaced")).cast("long").alias("balls"),
    )
    return g.withColumn("run_rate", F.when(F.col("balls") != 0, F.col("runs") * 6.0 / F.col("balls")))


def captain_batting(bat: DataFrame) -> DataFrame:
    """Captains' innings and runs per team and season, against the rest of the side."""
    cap = F.coalesce(F.col("captain"), F.lit(False))
    g = _team_rows(bat).groupBy(F.col("season_i").alias("season"), F.col("current_innings").alias("team")).agg(
        F.count(F.when(cap, 1)).alias("captain_innings"),
        F.sum(F.when(cap, _runs0()).otherwise(0)).cast("long").alias("captain_runs"),
        F.sum(F.when(~cap, _runs0()).otherwise(0)).cast("long").alias("other_runs"),
    )
    total = F.col("captain_runs") + F.col("other_runs")
    return g.withColumn("captain_share", F.when(total != 0, F.col("captain_runs") / total))


def boundary_share(bat: DataFrame) -> DataFrame:
    """Share of each team's runs per season that came from fours and sixes."""
    b = or_zero("fours") * 4 + or_zero("sixes") * 6
    g = _team_rows(bat).groupBy(F.col("season_i").alias("season"), F.col("current_innings").alias("team")).agg(
        F.sum(_runs0()).cast("long").alias("runs"),
        F.sum(b).cast("long").alias("boundary_runs"),
    )
    return g.withColumn("share", F.when(F.col("runs") != 0, F.col("boundary_runs") / F.col("runs")))


# DuckDB SQL stating what each analysis returns.

_TEAM_ROWS = """FROM batting_card
WHERE TRY_CAST(trunc(season) AS INTEGER) IS NOT NULL AND current_innings IS NOT NULL
GROUP BY TRY_CAST(trunc(season) AS INTEGER), current_innings"""
_R0 = "COALESCE(TRY_CAST(trunc(runs) AS INTEGER), 0)"

TEAM_SEASON_BATTING_SQL = f"""
SELECT *, 6.0 * runs / NULLIF(balls, 0) AS run_rate FROM (
  SELECT TRY_CAST(trunc(season) AS INTEGER) AS season, current_innings AS team, COUNT(DISTINCT match_id) AS matches,
         CAST(SUM({_R0}) AS BIGINT) AS runs, CAST(SUM(COALESCE(ballsFaced, 0)) AS BIGINT) AS balls
  {_TEAM_ROWS})
"""

CAPTAIN_BATTING_SQL = f"""
SELECT *, captain_runs / NULLIF(captain_runs + other_runs, 0) AS captain_share FROM (
  SELECT TRY_CAST(trunc(season) AS INTEGER) AS season, current_innings AS team,
         COUNT(CASE WHEN captain THEN 1 END) AS captain_innings,
         CAST(SUM(CASE WHEN captain THEN {_R0} ELSE 0 END) AS BIGINT) AS captain_runs,
         CAST(SUM(CASE WHEN captain THEN 0 ELSE {_R0} END) AS BIGINT) AS other_runs
  {_TEAM_ROWS})
"""

BOUNDARY_SHARE_SQL = f"""
SELECT *, boundary_runs / NULLIF(runs, 0) AS share FROM (
  SELECT TRY_CAST(trunc(season) AS INTEGER) AS season, current_innings AS team,
         CAST(SUM({_R0}) AS BIGINT) AS runs,
         CAST(SUM(4 * COALESCE(fours, 0) + 6 * COALESCE(sixes, 0)) AS BIGINT) AS boundary_runs
  {_TEAM_ROWS})
"""


def joined_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows with the same ``result``, in order of ``at`` within ``keys``.

    ``n`` adds up and ``start`` and ``end`` are the ends of the joined run.
    Runs can be joined again over fewer keys, so a long history is taken piece by piece.
    """
    order = Window.partitionBy(*keys).orderBy("at")
    changed = F.when(F.lag("result").over(order) == F.col("result"), 0).otherwise(1)
    rows = rows.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(order))
    return rows.groupBy(*keys, "_run", "result").agg(
        F.sum("n").alias("n"), F.min("at").alias("at"), F.min_by("start", "at").alias("start"), F.max_by("end", "at").alias("end")
    ).drop("_run")


def team_streaks(bat: DataFrame) -> DataFrame:
    """Each team's longest winning and losing streaks over all seasons, and its current one.

    A match without a winner breaks both. ``wins_from`` and ``wins_to`` are
    the ends of the longest winning streak, the earliest of equals;
    ``current`` is negative for losses and 0 after a match without a winner.
    Streaks are found within each season first and then joined across seasons.
    """
    results = match_results(bat).where("season IS NOT NULL AND NOT first_team <=> second_team")
    team = F.explode(F.array("first_team", "second_team"))
    sides = results.select("season", "match_id", "winner", team.alias("team")).where("team IS NOT NULL")
    result = F.when(F.col("winner").isNull(), 0).when(F.col("winner") == F.col("team"), 1).otherwise(-1)
    sides = sides.select(
        "team", "season", F.struct("season", "match_id").alias("at"), result.alias("result"), F.lit(1).alias("n"),
        F.col("match_id").alias("start"), F.col("match_id").alias("end"),
    )
    streaks = joined_runs(joined_runs(sides, ["team", "season"]), ["team"])
    longest = F.min(F.when(F.col("result") == 1, F.struct((-F.col("n")).alias("n"), "at", "start", "end")))
    found = streaks.groupBy("team").agg(
        longest.alias("best"),
        F.max(F.when(F.col("result") == -1, F.col("n"))).alias("losses"),
        F.max_by(F.col("n") * F.col("result"), "at").alias("current"),
    )
    return found.select(
        "team", F.coalesce(-F.col("best.n"), F.lit(0)).alias("longest_wins"), F.col("best.start").alias("wins_from"),
        F.col("best.end").alias("wins_to"), F.coalesce("losses", F.lit(0)).alias("longest_losses"), "current",
    )


TEAM_STREAKS_SQL = f"""
WITH {MATCH_SUMMARY_CTE},
t AS (
    SELECT team, (season, match_id) AS place, match_id, CASE WHEN winner IS NULL THEN 0 WHEN winner = team THEN 1 ELSE -1 END AS result
    FROM (SELECT *, unnest([first_team, second_team]) AS team FROM ms WHERE season IS NOT NULL AND first_team IS DISTINCT FROM second_team)
    WHERE team IS NOT NULL
),
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY place) - ROW_NUMBER() OVER (PARTITION BY team, result ORDER BY place) AS run FROM t),
s AS (SELECT team, result, COUNT(*) AS n, MIN(place) AS first, arg_min(match_id, place) AS start, arg_max(match_id, place) AS finish, MAX(place) AS last
      FROM g GROUP BY team, result, run)
SELECT team, COALESCE(MAX(n) FILTER (result = 1), 0) AS longest_wins,
       (list((start, finish) ORDER BY n DESC, first) FILTER (result = 1))[1][1] AS wins_from,
       (list((start, finish) ORDER BY n DESC, first) FILTER (result = 1))[1][2] AS wins_to,
       COALESCE(MAX(n) FILTER (result = -1), 0) AS longest_losses, arg_max(n * result, last) AS current
FROM s GROUP BY team
"""
