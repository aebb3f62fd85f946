"""Player figures: season and career batting and bowling, leaders and identities.

The cards carry no player id, so a player is their full name, compared
exactly. Every figure is a grouped aggregate (partial before the shuffle);
per-player bests are taken with a struct minimum inside the same aggregate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import or_zero
from crease.functions.columns import balls_from_overs, finite, to_int
from crease.functions.cricket import player_number
from crease.operators.ordering import asc, asc_nulls_last, best_row_per_key, desc_nulls_last


def _runs0():
    return F.coalesce(to_int("runs"), F.lit(0))


def player_season_batting(bat: DataFrame) -> DataFrame:
    """Innings, runs, balls, not-outs, highest score, boundaries, average and strike rate."""
    rows = bat.withColumn("season_i", to_int("season")).where(
        F.col("season_i").isNotNull() & F.col("fullName").isNotNull()
    )
    g = rows.groupBy(F.col("season_i").alias("season"), "fullName").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum(_runs0()).cast("long").alias("runs"),
        F.sum(or_zero("ballsFaced")).cast("long").alias("balls"),
        F.count(F.when(F.col("isNotOut"), 1)).alias("not_outs"),
        F.max(to_int("runs")).alias("highest"),
        F.sum(or_zero("fours")).cast("long").alias("fours"),
        F.sum(or_zero("sixes")).cast("long").alias("sixes"),
    )
    outs = F.col("innings") - F.col("not_outs")
    return g.withColumn("average", F.when(outs != 0, F.col("runs") / outs)).withColumn(
        "strike_rate", F.when(F.col("balls") != 0, F.col("runs") * 100.0 / F.col("balls"))
    )


def player_season_bowling(bowl: DataFrame) -> DataFrame:
    """Balls, runs conceded, wickets, maidens, economy, average and best innings."""
    rows = bowl.withColumn("season_i", to_int("season")).where(
        F.col("season_i").isNotNull() & F.col("fullName").isNotNull()
    )
    wk = F.coalesce(F.col("wickets"), F.lit(0))
    cd = F.coalesce(F.col("conceded"), F.lit(0))
    g = rows.groupBy(F.col("season_i").alias("season"), "fullName").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum(F.coalesce(balls_from_overs("overs"), F.lit(0))).cast("long").alias("balls"),
        F.sum(cd).cast("long").alias("conceded"),
        F.sum(wk).cast("long").alias("wickets"),
        F.sum(F.coalesce(F.col("maidens"), F.lit(0))).cast("long").alias("maidens"),
        F.min(F.struct((-wk).alias("w"), cd.alias("c"))).alias("_best"),
    )
    return g.select(
        "season",
        "fullName",
        "innings",
        "balls",
        "conceded",
        "wickets",
        "maidens",
        F.when(F.col("balls") != 0, F.col("conceded") * 6.0 / F.col("balls")).alias("economy"),
        F.when(F.col("wickets") != 0, F.col("conceded") / F.col("wickets")).alias("average"),
        (-F.col("_best.w")).cast("int").alias("best_wickets"),
        F.col("_best.c").cast("int").alias("best_conceded"),
    )


def batter_career_totals(bat: DataFrame) -> DataFrame:
    """Career record: matches, innings, runs, balls, highest, fifties, hundreds, seasons."""
    rows = bat.where(F.col("fullName").isNotNull())
    r = to_int("runs")
    return rows.groupBy("fullName").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum(_runs0()).cast("long").alias("runs"),
        F.sum(or_zero("ballsFaced")).cast("long").alias("balls"),
        F.max(r).alias("highest"),
        F.count(F.when((r >= 50) & (r < 100), 1)).alias("fifties"),
        F.count(F.when(r >= 100, 1)).alias("hundreds"),
        F.min(to_int("season")).alias("first_season"),
        F.max(to_int("season")).alias("last_season"),
    )


def bowler_best_figures(bowl: DataFrame) -> DataFrame:
    """Each bowler's best innings: most wickets, then fewest runs conceded."""
    rows = bowl.where(F.col("fullName").isNotNull() & F.col("wickets").isNotNull())
    order = desc_nulls_last("wickets") + asc_nulls_last("conceded") + asc_nulls_last("match_id") + asc_nulls_last("innings_id")
    best = best_row_per_key(
        rows, ["fullName"], order, ["wickets", "conceded", "match_id", "innings_id", to_int("season").alias("season")]
    )
    return best.select("fullName", "wickets", "conceded", "match_id", "innings_id", "season")


def season_leading_players(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Each season's leading run scorer and leading wicket taker.

    Runs are summed per (season, player) first; the leader is then a top-1 per
    season taken as a partial aggregate, so a season holding a large share of
    the rows is still reduced on every mapper.
    """
    runs = (
        bat.withColumn("season_i", to_int("season"))
        .where(F.col("season_i").isNotNull() & F.col("fullName").isNotNull())
        .groupBy("season_i", "fullName")
        .agg(F.sum(to_int("runs")).cast("long").alias("runs"))
    )
    top_bat = best_row_per_key(
        runs, ["season_i"], desc_nulls_last("runs") + asc("fullName"),
        [F.col("fullName").alias("top_batter"), "runs"],
    )
    wk = (
        bowl.withColumn("season_i", to_int("season"))
        .where(F.col("season_i").isNotNull() & F.col("fullName").isNotNull())
        .groupBy("season_i", "fullName")
        .agg(
            F.sum(F.coalesce(F.col("wickets"), F.lit(0))).cast("long").alias("wickets"),
            F.sum(F.coalesce(F.col("conceded"), F.lit(0))).cast("long").alias("conceded"),
        )
    )
    top_bowl = best_row_per_key(
        wk, ["season_i"], desc_nulls_last("wickets") + asc("conceded") + asc("fullName"),
        [F.col("fullName").alias("top_bowler"), "wickets"],
    )
    return top_bat.join(top_bowl, "season_i", "full_outer").select(
        F.col("season_i").alias("season"), "top_batter", "runs", "top_bowler", "wickets"
    )


def player_team_moves(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Players who appeared for two or more teams, with the seasons they span."""
    apps = bat.select("fullName", F.col("current_innings").alias("team"), to_int("season").alias("season")).unionByName(
        bowl.select("fullName", F.col("bowling_team").alias("team"), to_int("season").alias("season"))
    )
    apps = apps.where(F.col("fullName").isNotNull() & F.col("team").isNotNull())
    return (
        apps.groupBy("fullName")
        .agg(
            F.count_distinct("team").alias("teams"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
        .where(F.col("teams") >= 2)
    )


def player_identity_conflicts(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Full names that stand for more than one player, told apart by profile number."""
    apps = bat.select("fullName", F.col("link").alias("path")).unionByName(
        bowl.select("fullName", F.col("href").alias("path"))
    )
    apps = apps.where(F.col("fullName").isNotNull() & F.col("path").isNotNull()).select(
        "fullName", player_number("path").alias("num")
    )
    return (
        apps.where(F.col("num").isNotNull())
        .groupBy("fullName")
        .agg(F.count_distinct("num").alias("players"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("players") >= 2)
    )


def batter_rolling_form(bat: DataFrame, span: int = 5, bucket_width: int = 10_000) -> DataFrame:
    """Mean runs over each batter's last ``span`` innings, at every innings of a career.

    An innings is (fullName, match_id, innings_id); repeats collapse to the
    largest runs. Innings are ordered by match_id then innings_id.

    A name shared by many players can hold a large share of all rows, so the
    batter is not a window partition. Innings are cut into buckets of
    ``bucket_width`` consecutive match ids; a bucket holds at most a few
    innings per match id, so every window partition is bounded. Each bucket
    receives, as context rows, the batter's last ``span - 1`` innings before
    it (taken from the tails of its preceding buckets, one summary row per
    bucket) and the count of the batter's earlier innings, which offsets
    ``innings_no``.
    """
    rows = bat.select(
        "fullName", "match_id", to_int("innings_id").alias("innings_id"), to_int("runs").alias("runs")
    ).where(
        F.col("fullName").isNotNull()
        & F.col("match_id").isNotNull()
        & F.col("innings_id").isNotNull()
        & F.col("runs").isNotNull()
    )
    inns = rows.groupBy("fullName", "match_id", "innings_id").agg(F.max("runs").alias("runs"))
    inns = inns.withColumn("_bk", F.floor(F.col("match_id") / F.lit(bucket_width)))
    per_bucket = Window.partitionBy("fullName", "_bk")
    newest_first = per_bucket.orderBy(F.col("match_id").desc(), F.col("innings_id").desc())
    tails = (
        inns.withColumn("_r", F.row_number().over(newest_first))
        .where(F.col("_r") < span)
        .groupBy("fullName", "_bk")
        .agg(F.collect_list(F.struct("match_id", "innings_id", "runs")).alias("_tail"))
    )
    counts = inns.groupBy("fullName", "_bk").agg(F.count(F.lit(1)).alias("_c"))
    buckets = Window.partitionBy("fullName").orderBy("_bk")
    summary = counts.join(tails, ["fullName", "_bk"]).select(
        "fullName",
        "_bk",
        F.coalesce(F.sum("_c").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.flatten(F.collect_list("_tail").over(buckets.rowsBetween(-(span - 1), -1))).alias("_before"),
    )
    before = F.reverse(F.slice(F.reverse(F.array_sort("_before")), 1, span - 1))
    context = summary.select("fullName", "_bk", F.explode(before).alias("c")).select(
        "fullName", "_bk", "c.match_id", "c.innings_id", "c.runs", F.lit(True).alias("_ctx")
    )
    both = inns.withColumn("_ctx", F.lit(False)).unionByName(context)
    ordered = per_bucket.orderBy("match_id", "innings_id")
    scored = both.select(
        "*",
        F.avg("runs").over(ordered.rowsBetween(-(span - 1), 0)).alias("form"),
        F.sum(F.when(F.col("_ctx"), 0).otherwise(1)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
    ).where(~F.col("_ctx"))
    return scored.join(summary.select("fullName", "_bk", "_offset"), ["fullName", "_bk"]).select(
        "fullName",
        "match_id",
        "innings_id",
        "runs",
        (F.col("_offset") + F.col("_n")).cast("long").alias("innings_no"),
        "form",
    )


def strike_rate_leaderboard(bat: DataFrame, k: int = 10, min_balls: float = 10) -> DataFrame:
    """The k fastest-scoring innings by published strike rate, in a total order.

    The sort feeds a limit, so Spark plans a distributed top-k
    (TakeOrderedAndProject): each task keeps k rows and only those meet.
    Positions come from sorting those k rows once more as an array, ordered
    by the same keys, and exploding it with its index.
    """
    rows = bat.where(finite("strikeRate") & (F.col("ballsFaced") >= F.lit(min_balls)))
    order = [
        F.col("strikeRate").desc_nulls_last(),
        F.col("ballsFaced").desc_nulls_last(),
        F.col("runs").desc_nulls_last(),
        F.col("fullName").asc_nulls_last(),
        F.col("match_id").asc_nulls_last(),
        F.col("innings_id").asc_nulls_last(),
    ]
    parts = (
        desc_nulls_last("strikeRate")
        + desc_nulls_last("ballsFaced")
        + desc_nulls_last("runs")
        + asc_nulls_last("fullName")
        + asc_nulls_last("match_id")
        + asc_nulls_last("innings_id")
    )
    cols = ["strikeRate", "ballsFaced", "runs", "fullName", "current_innings", "match_id", "innings_id", "season"]
    top = rows.orderBy(*order).limit(k)
    keyed = top.select(F.struct(*[p.alias(f"_o{i}") for i, p in enumerate(parts)], F.struct(*cols).alias("row")).alias("e"))
    ranked = keyed.agg(F.array_sort(F.collect_list("e")).alias("a"))
    return ranked.select(F.posexplode("a").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("position"), *[F.col(f"e.row.{c}").alias(c) for c in cols]
    )


# DuckDB SQL stating what each analysis returns.

_SI = "TRY_CAST(trunc(season) AS INTEGER)"
_RI = "TRY_CAST(trunc(runs) AS INTEGER)"
_BALLS = "(floor(round(overs * 10) / 10) * 6 + round(overs * 10) % 10)"

PLAYER_SEASON_BATTING_SQL = f"""
SELECT *, runs / NULLIF(innings - not_outs, 0) AS average, 100.0 * runs / NULLIF(balls, 0) AS strike_rate FROM (
  SELECT {_SI} AS season, fullName, COUNT(*) AS innings,
         CAST(SUM(COALESCE({_RI}, 0)) AS BIGINT) AS runs, CAST(SUM(COALESCE(ballsFaced, 0)) AS BIGINT) AS balls,
         COUNT(CASE WHEN isNotOut THEN 1 END) AS not_outs, MAX({_RI}) AS highest,
         CAST(SUM(COALESCE(fours, 0)) AS BIGINT) AS fours, CAST(SUM(COALESCE(sixes, 0)) AS BIGINT) AS sixes
  FROM batting_card WHERE {_SI} IS NOT NULL AND fullName IS NOT NULL GROUP BY 1, 2)
"""

PLAYER_SEASON_BOWLING_SQL = f"""
WITH r AS (
  SELECT {_SI} AS season, fullName, CAST({_BALLS} AS BIGINT) AS balls, COALESCE(conceded, 0) AS c,
         COALESCE(wickets, 0) AS w, COALESCE(maidens, 0) AS m
  FROM bowling_card WHERE {_SI} IS NOT NULL AND fullName IS NOT NULL),
g AS (
  SELECT season, fullName, COUNT(*) AS innings, CAST(SUM(COALESCE(balls, 0)) AS BIGINT) AS balls,
         CAST(SUM(c) AS BIGINT) AS conceded, CAST(SUM(w) AS BIGINT) AS wickets, CAST(SUM(m) AS BIGINT) AS maidens,
         arg_min(w, (-w, c)) AS best_wickets, arg_min(c, (-w, c)) AS best_conceded
  FROM r GROUP BY season, fullName)
SELECT season, fullName, innings, balls, conceded, wickets, maidens,
       6.0 * conceded / NULLIF(balls, 0) AS economy, conceded / NULLIF(wickets, 0) AS average,
       best_wickets, best_conceded
FROM g
"""

BATTER_CAREER_TOTALS_SQL = f"""
SELECT fullName, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS innings,
       CAST(SUM(COALESCE({_RI}, 0)) AS BIGINT) AS runs, CAST(SUM(COALESCE(ballsFaced, 0)) AS BIGINT) AS balls,
       MAX({_RI}) AS highest, COUNT(CASE WHEN {_RI} >= 50 AND {_RI} < 100 THEN 1 END) AS fifties,
       COUNT(CASE WHEN {_RI} >= 100 THEN 1 END) AS hundreds, MIN({_SI}) AS first_season, MAX({_SI}) AS last_season
FROM batting_card WHERE fullName IS NOT NULL GROUP BY fullName
"""

BOWLER_BEST_FIGURES_SQL = f"""
SELECT fullName, wickets, conceded, match_id, innings_id, season FROM (
  SELECT fullName, wickets, conceded, match_id, innings_id, {_SI} AS season,
         ROW_NUMBER() OVER (PARTITION BY fullName ORDER BY wickets DESC, conceded ASC NULLS LAST,
                            match_id ASC NULLS LAST, innings_id ASC NULLS LAST, {_SI} ASC NULLS FIRST) AS rn
  FROM bowling_card WHERE fullName IS NOT NULL AND wickets IS NOT NULL) WHERE rn = 1
"""

SEASON_LEADING_PLAYERS_SQL = f"""
WITH r AS (SELECT {_SI} AS season, fullName, CAST(SUM({_RI}) AS BIGINT) AS runs FROM batting_card
           WHERE {_SI} IS NOT NULL AND fullName IS NOT NULL GROUP BY 1, 2),
tb AS (SELECT season, fullName AS top_batter, runs FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY season ORDER BY runs DESC NULLS LAST, fullName) AS rn FROM r)
       WHERE rn = 1),
w AS (SELECT {_SI} AS season, fullName, CAST(SUM(COALESCE(wickets, 0)) AS BIGINT) AS wickets,
             CAST(SUM(COALESCE(conceded, 0)) AS BIGINT) AS conceded
      FROM bowling_card WHERE {_SI} IS NOT NULL AND fullName IS NOT NULL GROUP BY 1, 2),
tw AS (SELECT season, fullName AS top_bowler, wickets FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY season ORDER BY wickets DESC, conceded, fullName) AS rn FROM w)
       WHERE rn = 1)
SELECT COALESCE(tb.season, tw.season) AS season, top_batter, runs, top_bowler, wickets
FROM tb FULL OUTER JOIN tw ON tb.season = tw.season
"""

PLAYER_TEAM_MOVES_SQL = f"""
WITH a AS (SELECT fullName, current_innings AS team, {_SI} AS season FROM batting_card
           UNION ALL SELECT fullName, bowling_team, {_SI} FROM bowling_card)
SELECT fullName, COUNT(DISTINCT team) AS teams, MIN(season) AS first_season, MAX(season) AS last_season
FROM a WHERE fullName IS NOT NULL AND team IS NOT NULL GROUP BY fullName HAVING COUNT(DISTINCT team) >= 2
"""

PLAYER_IDENTITY_CONFLICTS_SQL = """
WITH a AS (SELECT fullName, link AS path FROM batting_card UNION ALL SELECT fullName, href FROM bowling_card),
n AS (SELECT fullName, TRY_CAST(regexp_extract(split_part(path, '-', -1), '^([0-9]+)', 1) AS DECIMAL(38,0)) AS num
      FROM a WHERE fullName IS NOT NULL AND path IS NOT NULL AND contains(path, '-'))
SELECT fullName, COUNT(DISTINCT num) AS players, COUNT(*) AS rows
FROM n WHERE num IS NOT NULL GROUP BY fullName HAVING COUNT(DISTINCT num) >= 2
"""

BATTER_ROLLING_FORM_SQL = """
WITH r AS (
  SELECT fullName, match_id, TRY_CAST(trunc(innings_id) AS INTEGER) AS innings_id,
         MAX(TRY_CAST(trunc(runs) AS INTEGER)) AS runs
  FROM batting_card
  WHERE fullName IS NOT NULL AND match_id IS NOT NULL AND TRY_CAST(trunc(innings_id) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trunc(runs) AS INTEGER) IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT fullName, match_id, innings_id, runs,
       ROW_NUMBER() OVER (PARTITION BY fullName ORDER BY match_id, innings_id) AS innings_no,
       AVG(runs) OVER (PARTITION BY fullName ORDER BY match_id, innings_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form
FROM r
"""

STRIKE_RATE_LEADERBOARD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY strikeRate DESC NULLS LAST, ballsFaced DESC NULLS LAST, runs DESC NULLS LAST,
                               fullName ASC NULLS LAST, match_id ASC NULLS LAST, innings_id ASC NULLS LAST) AS INTEGER) AS position,
       strikeRate, ballsFaced, runs, fullName, current_innings, match_id, innings_id, season
FROM batting_card WHERE isfinite(strikeRate) AND ballsFaced >= 10
ORDER BY position LIMIT 10
"""


def bowler_venue_economy(bowl: DataFrame) -> DataFrame:
    """Where bowlers are most economical: balls, runs conceded, wickets and economy per venue.

    One row per (fullName, venue), both present; balls from the overs figure,
    counts with NULL as 0; economy per six balls, NULL without balls.
    """
    rows = bowl.where(F.col("fullName").isNotNull() & F.col("venue").isNotNull())
    g = rows.groupBy("fullName", "venue").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum(F.coalesce(balls_from_overs("overs"), F.lit(0))).cast("long").alias("balls"),
        F.sum(F.coalesce(F.col("conceded"), F.lit(0))).cast("long").alias("conceded"),
        F.sum(F.coalesce(F.col("wickets"), F.lit(0))).cast("long").alias("wickets"),
    )
    return g.withColumn("economy", F.when(F.col("balls") != 0, F.col("conceded") * 6.0 / F.col("balls")))


BOWLER_VENUE_ECONOMY_SQL = f"""
SELECT *, 6.0 * conceded / NULLIF(balls, 0) AS economy FROM (
  SELECT fullName, venue, COUNT(*) AS innings, CAST(SUM(COALESCE({_BALLS}, 0)) AS BIGINT) AS balls,
         CAST(SUM(COALESCE(conceded, 0)) AS BIGINT) AS conceded, CAST(SUM(COALESCE(wickets, 0)) AS BIGINT) AS wickets
  FROM bowling_card WHERE fullName IS NOT NULL AND venue IS NOT NULL GROUP BY fullName, venue)
"""
