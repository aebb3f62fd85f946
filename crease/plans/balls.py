"""Analyses of the ball-by-ball record: phases, matchups, chases and scorecards.

A ball loaded twice counts once. Everything else is grouped sums, first by
match and then by whatever is reported, so windows only ever see the overs or
batters of one match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.relational import gathered

#: A ball's place in its match.
BALL_KEY = ["match_id", "innings_id", "over_no", "ball_no"]


def bowled(balls: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every ball beside its place, each ball once; all balls of a match lie in one partition.

    Rows with the same place are copies of one ball, so nothing but what is asked for is shuffled.
    """
    return gathered(balls.select(*BALL_KEY, *columns), "match_id").distinct()


def is_legal() -> Column:
    """Whether a ball counts towards the over: wides and no-balls don't."""
    return ~F.coalesce(F.col("extra_kind").isin("wide", "noball"), F.lit(False))


def scored() -> Column:
    """All runs of a ball, extras included."""
    return F.coalesce("runs", F.lit(0)) + F.coalesce("extras", F.lit(0))


def _run_rate(runs: str, balls: str, per: int) -> Column:
    return F.when(F.col(balls) > 0, F.col(runs) * float(per) / F.col(balls))


def venue_powerplay_profile(balls: DataFrame, bat: DataFrame) -> DataFrame:
    """Scoring at each venue in the powerplay (6 overs), the middle overs and the last five.

    A match's venue is the smallest on its batting card; matches without one are left out.
    """
    phase = F.when(F.col("over_no") < 6, "powerplay").when(F.col("over_no") < 15, "middle").otherwise("death")
    rows = bowled(balls, "runs", "extras", "extra_kind", "wicket").where(F.col("innings_id").isin(1, 2))
    innings = rows.groupBy("match_id", "innings_id", phase.alias("phase")).agg(
        F.sum(scored()).alias("runs"),
        F.count_if(is_legal()).alias("balls"),
        F.count("wicket").alias("wickets"),
        F.count_if(F.col("runs").isin(4, 6)).alias("boundaries"),
    )
    venues = bat.where("match_id IS NOT NULL AND venue IS NOT NULL").groupBy("match_id").agg(F.min("venue").alias("venue"))
    sums = [F.sum(c).alias(c) for c in ("runs", "balls", "wickets", "boundaries")]
    found = innings.join(venues, "match_id").groupBy("venue", "phase").agg(F.count("*").alias("innings"), *sums)
    return found.withColumn("run_rate", _run_rate("runs", "balls", 6))


VENUE_POWERPLAY_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT * FROM ball_by_ball WHERE innings_id IN (1, 2)),
v AS (SELECT match_id, MIN(venue) AS venue FROM batting_card WHERE venue IS NOT NULL GROUP BY match_id)
SELECT venue, CASE WHEN over_no < 6 THEN 'powerplay' WHEN over_no < 15 THEN 'middle' ELSE 'death' END AS phase,
       COUNT(DISTINCT (match_id, innings_id)) AS innings,
       SUM(COALESCE(runs, 0) + COALESCE(extras, 0))::BIGINT AS runs,
       COUNT(*) FILTER (COALESCE(extra_kind, '') NOT IN ('wide', 'noball')) AS balls,
       COUNT(wicket) AS wickets,
       COUNT(*) FILTER (b.runs IN (4, 6)) AS boundaries,
       6.0 * SUM(COALESCE(runs, 0) + COALESCE(extras, 0))
           / NULLIF(COUNT(*) FILTER (COALESCE(extra_kind, '') NOT IN ('wide', 'noball')), 0) AS run_rate
FROM b JOIN v USING (match_id) GROUP BY ALL
"""


def batter_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Every batter's record against every bowler they faced; run outs aren't the bowler's."""
    rows = bowled(balls, "batter", "bowler", "runs", "extra_kind", "wicket").where("batter IS NOT NULL AND bowler IS NOT NULL")
    in_match = rows.groupBy("batter", "bowler", "match_id").agg(
        F.count_if(is_legal()).alias("balls"),
        F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
        F.count_if(is_legal() & (F.col("runs") == 0)).alias("dots"),
        F.count_if(F.col("wicket") != "run out").alias("dismissals"),
    )
    sums = [F.sum(c).alias(c) for c in ("balls", "runs", "dots", "dismissals")]
    found = in_match.groupBy("batter", "bowler").agg(F.count("*").alias("matches"), *sums)
    return found.withColumn("strike_rate", _run_rate("runs", "balls", 100))


BATTER_BOWLER_MATCHUPS_SQL = """
WITH b AS (
    SELECT *, COALESCE(extra_kind, '') NOT IN ('wide', 'noball') AS legal
    FROM (SELECT DISTINCT * FROM ball_by_ball) WHERE batter IS NOT NULL AND bowler IS NOT NULL
)
SELECT batter, bowler, COUNT(DISTINCT match_id) AS matches, COUNT(*) FILTER (legal) AS balls,
       COALESCE(SUM(runs), 0)::BIGINT AS runs, COUNT(*) FILTER (legal AND b.runs = 0) AS dots,
       COUNT(*) FILTER (wicket <> 'run out') AS dismissals,
       100.0 * COALESCE(SUM(runs), 0) / NULLIF(COUNT(*) FILTER (legal), 0) AS strike_rate
FROM b GROUP BY batter, bowler
"""


def chase_progress(balls: DataFrame) -> DataFrame:
    """The state of every chase at the end of each of its overs, for matches with both innings."""
    rows = bowled(balls, "runs", "extras", "extra_kind", "wicket").where(F.col("innings_id").isin(1, 2))
    overs = rows.groupBy("match_id", "innings_id", "over_no").agg(
        F.sum(scored()).alias("runs"), F.count_if(is_legal()).alias("balls"), F.count("wicket").alias("wickets")
    )
    match = Window.partitionBy("match_id")
    so_far = Window.partitionBy("match_id", "innings_id").orderBy("over_no")
    first = F.sum(F.when(F.col("innings_id") == 1, F.col("runs"))).over(match)
    overs = overs.select(
        "match_id",
        "innings_id",
        "over_no",
        (first + 1).alias("target"),
        F.sum("runs").over(so_far).alias("score"),
        F.sum("wickets").over(so_far).alias("wickets"),
        F.greatest(120 - F.sum("balls").over(so_far), F.lit(0)).alias("balls_left"),
    )
    overs = overs.where("innings_id = 2 AND target IS NOT NULL")
    overs = overs.withColumn("needed", F.greatest(F.col("target") - F.col("score"), F.lit(0)))
    return overs.select(
        "match_id", "over_no", "target", "score", "wickets", "needed", "balls_left",
        _run_rate("needed", "balls_left", 6).alias("required_rate"),
    )


CHASE_PROGRESS_SQL = """
WITH b AS (SELECT DISTINCT * FROM ball_by_ball),
t AS (SELECT match_id, SUM(COALESCE(runs, 0) + COALESCE(extras, 0)) + 1 AS target FROM b WHERE innings_id = 1 GROUP BY match_id),
o AS (SELECT DISTINCT match_id, over_no FROM b WHERE innings_id = 2),
s AS (
    SELECT o.match_id, o.over_no, SUM(COALESCE(runs, 0) + COALESCE(extras, 0)) AS score, COUNT(wicket) AS wickets,
           GREATEST(120 - COUNT(*) FILTER (COALESCE(extra_kind, '') NOT IN ('wide', 'noball')), 0) AS balls_left
    FROM o JOIN b ON b.match_id = o.match_id AND b.innings_id = 2 AND b.over_no <= o.over_no GROUP BY ALL
)
SELECT match_id, over_no, target::BIGINT, score::BIGINT, wickets, GREATEST(target - score, 0)::BIGINT AS needed, balls_left,
       6.0 * GREATEST(target - score, 0) / NULLIF(balls_left, 0) AS required_rate
FROM s JOIN t USING (match_id)
"""


def batting_scorecard(balls: DataFrame) -> DataFrame:
    """The batting card of every innings, with batters numbered as they came in."""
    at = F.col("over_no").cast("bigint") * (1 << 32) + F.col("ball_no")
    rows = bowled(balls, "batter", "runs", "extra_kind", "wicket").where("batter IS NOT NULL")
    cards = rows.groupBy("match_id", "innings_id", "batter").agg(
        F.min(at).alias("came_in"),
        F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
        F.count_if(is_legal()).alias("balls"),
        F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"),
        F.max_by("wicket", F.when(F.col("wicket").isNotNull(), at)).alias("how_out"),
    )
    order = Window.partitionBy("match_id", "innings_id").orderBy("came_in")
    return cards.select(
        "match_id", "innings_id", "batter", F.row_number().over(order).alias("position"),
        "runs", "balls", "fours", "sixes", _run_rate("runs", "balls", 100).alias("strike_rate"), "how_out",
    )


BATTING_SCORECARD_SQL = """
WITH b AS (SELECT DISTINCT *, over_no * 1000 + ball_no AS place FROM ball_by_ball WHERE batter IS NOT NULL),
c AS (
    SELECT match_id, innings_id, batter, MIN(place) AS came_in, COALESCE(SUM(runs), 0)::BIGINT AS runs,
           COUNT(*) FILTER (COALESCE(extra_kind, '') NOT IN ('wide', 'noball')) AS balls,
           COUNT(*) FILTER (b.runs = 4) AS fours, COUNT(*) FILTER (b.runs = 6) AS sixes,
           ARG_MAX(wicket, place) FILTER (wicket IS NOT NULL) AS how_out
    FROM b GROUP BY match_id, innings_id, batter
)
SELECT match_id, innings_id, batter, ROW_NUMBER() OVER (PARTITION BY match_id, innings_id ORDER BY came_in) AS position,
       runs, balls, fours, sixes, 100.0 * runs / NULLIF(balls, 0) AS strike_rate, how_out
FROM c
"""


def bowling_scorecard(balls: DataFrame) -> DataFrame:
    """Balls, runs conceded (byes aside) and wickets (run outs aside) of every bowler in an innings."""
    byes = F.coalesce(F.col("extra_kind").isin("bye", "legbye"), F.lit(False))
    rows = bowled(balls, "bowler", "runs", "extras", "extra_kind", "wicket").where("bowler IS NOT NULL")
    return rows.groupBy("match_id", "innings_id", "bowler").agg(
        F.count_if(is_legal()).alias("balls"),
        F.sum(F.when(byes, F.coalesce("runs", F.lit(0))).otherwise(scored())).alias("conceded"),
        F.count_if(F.col("wicket") != "run out").alias("wickets"),
    )
