"""League tables: published standings and standings rebuilt from the cards.

Published figures give runs and overs as "R/O.B", where B counts balls.
Points are two per win and one per no result; teams are ranked by points,
then wins, then net run rate, which is how the published tables order them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import or_zero
from crease.functions.columns import rounded_ratio_half_away, to_int
from crease.functions.cricket import parse_runs_balls


def standings_load(st: DataFrame) -> DataFrame:
    """The union of overlapping published files, identical rows collapsed."""
    return st.distinct()


def net_run_rate(runs_for, balls_for, runs_against, balls_against):
    """6 runs_for / balls_for - 6 runs_against / balls_against, to three places.

    Rounded half away from zero on the exact fraction; NULL when a part is
    NULL or a ball count is 0.
    """
    rf, bf, ra, ba = (F.col(c) if isinstance(c, str) else c for c in (runs_for, balls_for, runs_against, balls_against))
    rf, bf, ra, ba = (c.cast("decimal(38,0)") for c in (rf, bf, ra, ba))
    num = rf * ba * 6 - ra * bf * 6
    den = bf * ba
    return F.when((bf != 0) & (ba != 0), rounded_ratio_half_away(num, den, 3))


def standings_net_run_rate(st: DataFrame) -> DataFrame:
    """Runs and balls for and against, and the net run rate, per team and season."""
    rf, bf = parse_runs_balls("for")
    ra, ba = parse_runs_balls("against")
    return (
        standings_load(st)
        .select("season", "short_name", rf.alias("runs_for"), bf.alias("balls_for"), ra.alias("runs_against"), ba.alias("balls_against"))
        .withColumn("nrr", net_run_rate("runs_for", "balls_for", "runs_against", "balls_against"))
    )


def standings_points(st: DataFrame) -> DataFrame:
    """League points and matches played from the published results."""
    return standings_load(st).select(
        "season",
        "short_name",
        (F.col("matcheswon") + F.col("matcheslost") + F.col("noresult")).alias("played"),
        (F.col("matcheswon") * 2 + F.col("noresult")).alias("points"),
    )


def rank_in_season(df: DataFrame, season: str = "season") -> DataFrame:
    """Add ``rank``: points, then won, then nrr, all descending; NULL nrr last.

    Teams equal on all three share a rank and the next one skips. The window
    is partitioned by season; a season's table has one row per team.
    """
    w = Window.partitionBy(season).orderBy(
        F.col("points").desc(), F.col("won").desc(), F.col("nrr").desc_nulls_last()
    )
    return df.withColumn("rank", F.rank().over(w))


def standings_ranked(st: DataFrame) -> DataFrame:
    """Each season's league table: points, wins, net run rate and rank per team."""
    rf, bf = parse_runs_balls("for")
    ra, ba = parse_runs_balls("against")
    table = standings_load(st).select(
        "season",
        "short_name",
        "name",
        (F.col("matcheswon") + F.col("matcheslost") + F.col("noresult")).alias("played"),
        F.col("matcheswon").alias("won"),
        F.col("matcheslost").alias("lost"),
        "noresult",
        (F.col("matcheswon") * 2 + F.col("noresult")).alias("points"),
        net_run_rate(rf, bf, ra, ba).alias("nrr"),
    )
    return rank_in_season(table)


def contradictions(published: DataFrame) -> DataFrame:
    """Published rows whose own figures don't give their matches, points or net run rate.

    ``reasons`` names what differs and ``right_matchesplayed``,
    ``right_matchpoints`` and ``right_nrr`` are what follows from the row's
    results, runs and overs. What can't be worked out contradicts nothing.
    """
    rf, bf = parse_runs_balls("for")
    ra, ba = parse_runs_balls("against")
    right = {
        "matchesplayed": F.col("matcheswon") + F.col("matcheslost") + F.col("noresult"),
        "matchpoints": F.col("matcheswon") * 2 + F.col("noresult"),
        "nrr": net_run_rate(rf, bf, ra, ba),
    }
    rows = published.withColumns({f"right_{c}": value for c, value in right.items()})
    differs = lambda c: F.coalesce(F.abs(F.coalesce(c, F.lit(float("inf"))) - F.col(f"right_{c}")) >= 0.0005, F.lit(False))
    reasons = F.array_compact(F.array(*[F.when(differs(c), c) for c in right]))
    return rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def standings_from_cards(bat: DataFrame) -> DataFrame:
    """Each season's league table rebuilt from the batting cards.

    Each innings is summed (team, runs, balls, season) and meets the other
    innings of its match through an equi-join on (match_id, other innings):
    more runs is a win, fewer a loss, equal runs or no opponent no result.
    Runs and balls for and against count decided matches only.
    """
    rows = bat.where(
        F.col("season").isNotNull()
        & F.col("match_id").isNotNull()
        & F.col("current_innings").isNotNull()
        & F.col("innings_id").isin(1.0, 2.0)
    )
    inn = rows.groupBy("match_id", F.col("innings_id").cast("int").alias("inn")).agg(
        F.min("current_innings").alias("team"),
        F.sum(or_zero("runs")).alias("runs"),
        F.sum(or_zero("ballsFaced")).alias("balls"),
        F.min(to_int("season")).alias("season"),
    )
    opp = inn.select(
        "match_id",
        (3 - F.col("inn")).alias("inn"),
        F.col("runs").alias("o_runs"),
        F.col("balls").alias("o_balls"),
    )
    met = inn.join(opp, ["match_id", "inn"], "left")
    won = F.col("o_runs").isNotNull() & (F.col("runs") > F.col("o_runs"))
    lost = F.col("o_runs").isNotNull() & (F.col("runs") < F.col("o_runs"))
    decided = won | lost
    table = met.groupBy("season", "team").agg(
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(lost, 1)).alias("lost"),
        F.count(F.when(~decided, 1)).alias("noresult"),
        F.sum(F.when(decided, F.col("runs")).otherwise(0.0)).alias("rf"),
        F.sum(F.when(decided, F.col("balls")).otherwise(0.0)).alias("bf"),
        F.sum(F.when(decided, F.col("o_runs")).otherwise(0.0)).alias("ra"),
        F.sum(F.when(decided, F.col("o_balls")).otherwise(0.0)).alias("ba"),
    )
    table = table.select(
        "season",
        "team",
        "won",
        "lost",
        "noresult",
        (F.col("won") * 2 + F.col("noresult")).alias("points"),
        net_run_rate("rf", "bf", "ra", "ba").alias("nrr"),
    )
    return rank_in_season(table)


def team_rename_history(st: DataFrame) -> DataFrame:
    """Every (short_name, name) pair of a team code published under two or more names."""
    pairs = st.groupBy("short_name", "name").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )
    renamed = pairs.groupBy("short_name").agg(F.count("name").alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(renamed.select("short_name"), "short_name", "left_semi")


# DuckDB SQL stating what each analysis returns.

_RO = r"'^([0-9]+)/([0-9]+)(\.([0-5]))?$'"


def _parts(col: str) -> str:
    s = f"""regexp_replace("{col}", '\\s', '', 'g')"""
    ok = f"regexp_full_match({s}, {_RO})"
    runs = f"CASE WHEN {ok} THEN CAST(regexp_extract({s}, {_RO}, 1) AS HUGEINT) END"
    balls = (
        f"CASE WHEN {ok} THEN 6 * CAST(regexp_extract({s}, {_RO}, 2) AS HUGEINT)"
        f" + COALESCE(TRY_CAST(regexp_extract({s}, {_RO}, 4) AS HUGEINT), 0) END"
    )
    return runs, balls


def _nrr(rf: str, bf: str, ra: str, ba: str) -> str:
    p = f"(6 * ({rf}) * ({ba}) - 6 * ({ra}) * ({bf}))"
    q = f"(({bf}) * ({ba}))"
    return (
        f"CASE WHEN ({bf}) <> 0 AND ({ba}) <> 0 THEN "
        f"sign({p}) * ((abs({p}) * 2000 + {q}) // (2 * {q})) / 1000.0 END"
    )


_RF, _BF = _parts("for")
_RA, _BA = _parts("against")

STANDINGS_LOAD_SQL = "SELECT DISTINCT * FROM standings"

STANDINGS_NET_RUN_RATE_SQL = f"""
SELECT season, short_name, CAST({_RF} AS BIGINT) AS runs_for, CAST({_BF} AS BIGINT) AS balls_for,
       CAST({_RA} AS BIGINT) AS runs_against, CAST({_BA} AS BIGINT) AS balls_against,
       CAST({_nrr(_RF, _BF, _RA, _BA)} AS DOUBLE) AS nrr
FROM (SELECT DISTINCT * FROM standings)
"""

STANDINGS_POINTS_SQL = """
SELECT season, short_name, matcheswon + matcheslost + noresult AS played, 2 * matcheswon + noresult AS points
FROM (SELECT DISTINCT * FROM standings)
"""

STANDINGS_RANKED_SQL = f"""
WITH t AS (
  SELECT season, short_name, name, matcheswon + matcheslost + noresult AS played, matcheswon AS won,
         matcheslost AS lost, noresult, 2 * matcheswon + noresult AS points,
         CAST({_nrr(_RF, _BF, _RA, _BA)} AS DOUBLE) AS nrr
  FROM (SELECT DISTINCT * FROM standings))
SELECT *, CAST(RANK() OVER (PARTITION BY season ORDER BY points DESC, won DESC, nrr DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

STANDINGS_FROM_CARDS_SQL = f"""
WITH inn AS (
  SELECT match_id, CAST(innings_id AS INTEGER) AS inn, MIN(current_innings) AS team,
         COALESCE(SUM(runs), 0) AS runs, SUM(COALESCE(ballsFaced, 0)) AS balls,
         MIN(TRY_CAST(trunc(season) AS INTEGER)) AS season
  FROM batting_card
  WHERE season IS NOT NULL AND match_id IS NOT NULL AND current_innings IS NOT NULL AND innings_id IN (1, 2)
  GROUP BY match_id, CAST(innings_id AS INTEGER)),
met AS (
  SELECT i.*, o.runs AS o_runs, o.balls AS o_balls FROM inn i
  LEFT JOIN inn o ON i.match_id = o.match_id AND o.inn = 3 - i.inn),
t AS (
  SELECT season, team,
         COUNT(CASE WHEN runs > o_runs THEN 1 END) AS won,
         COUNT(CASE WHEN runs < o_runs THEN 1 END) AS lost,
         COUNT(CASE WHEN o_runs IS NULL OR runs = o_runs THEN 1 END) AS noresult,
         CAST(SUM(CASE WHEN runs <> o_runs THEN runs ELSE 0 END) AS HUGEINT) AS rf,
         CAST(SUM(CASE WHEN runs <> o_runs THEN balls ELSE 0 END) AS HUGEINT) AS bf,
         CAST(SUM(CASE WHEN runs <> o_runs THEN o_runs ELSE 0 END) AS HUGEINT) AS ra,
         CAST(SUM(CASE WHEN runs <> o_runs THEN o_balls ELSE 0 END) AS HUGEINT) AS ba
  FROM met GROUP BY season, team)
SELECT season, team, won, lost, noresult, 2 * won + noresult AS points,
       CAST({_nrr('rf', 'bf', 'ra', 'ba')} AS DOUBLE) AS nrr,
       CAST(RANK() OVER (PARTITION BY season ORDER BY 2 * won + noresult DESC, won DESC,
            {_nrr('rf', 'bf', 'ra', 'ba')} DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

TEAM_RENAME_HISTORY_SQL = """
SELECT short_name, name, MIN(season) AS first_season, MAX(season) AS last_season
FROM standings
WHERE short_name IN (SELECT short_name FROM standings GROUP BY short_name HAVING COUNT(DISTINCT name) >= 2)
GROUP BY short_name, name
"""
