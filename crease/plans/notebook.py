"""The season notebook's analyses, as parameterised DataFrame functions.

The notebook computes team and city scoring for one season, each match's
leading batter and bowler, and city summaries over those leaders. Every
function here takes card DataFrames and returns a lazy DataFrame; nothing is
collected, so a caller can chain, persist or write the result.

Rules kept from the notebook: the mean strike rate is a plain mean of
published rates (not runs over balls), a NULL economy rate wins the lowest
economy unless ``nulls_first=False``, and NaN rates sort above every number.
Where the notebook left ties open, ties are broken on the output columns so
every result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import half_up_rate_mean, mean_of_rounded_rates, to_int
from crease.operators.ordering import asc, best_row_per_key, desc_nan_high_null_low, smallest_rate

DEFAULT_SEASON = 2023


def team_match_city_stats(bat: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Runs and mean strike rate per city, match and batting team in one season.

    ``season`` is compared with the stored double, so the filter reaches the
    Parquet scan. Runs are truncated to integers before summing; the mean
    strike rate is rounded half up to two places in exact hundredths.
    """
    return (
        bat.where(F.col("season") == F.lit(season))
        .groupBy("city", "match_id", "current_innings")
        .agg(
            F.sum(to_int("runs")).cast("long").alias("total_runs"),
            half_up_rate_mean("strikeRate").alias("avg_strike_rate"),
        )
    )


def innings_and_match_runs(bat: DataFrame) -> DataFrame:
    """Runs per innings of every match beside the match's total, newest match first.

    Innings totals and match totals are both partial aggregates; each
    innings meets its match total through a null-safe equi-join on match_id
    (rows without a match_id, junk split from quoted line breaks, are one
    set). A hot key there is split by adaptive execution's skew handling
    instead of gathering in one window partition. The sort adds match_name
    and innings_id after match_id so the range partitioner can split equal
    match ids too.
    """
    per_innings = bat.groupBy("match_id", "match_name", "innings_id").agg(F.sum("runs").alias("innings_runs"))
    totals = per_innings.groupBy("match_id").agg(F.sum("innings_runs").alias("total_runs_per_match"))
    joined = per_innings.alias("i").join(
        totals.alias("t"), F.col("i.match_id").eqNullSafe(F.col("t.match_id")), "inner"
    )
    return joined.select("i.match_id", "i.match_name", "i.innings_id", "i.innings_runs", "t.total_runs_per_match").orderBy(
        F.col("match_id").desc_nulls_last(), F.col("match_name").asc_nulls_first(), F.col("innings_id").asc_nulls_first()
    )


def top_batter_per_match(bat: DataFrame) -> DataFrame:
    """The batter with the highest published strike rate in each match.

    Only rows whose season truncates to an integer take part. NaN ranks above
    every number and NULL below; ties go to the smallest season, fullName,
    current_innings, match_name and city, NULL first.
    """
    rows = bat.withColumn("season_i", to_int("season")).where(F.col("season_i").isNotNull())
    order = (
        desc_nan_high_null_low("strikeRate")
        + asc("season_i")
        + asc("fullName")
        + asc("current_innings")
        + asc("match_name")
        + asc("city")
    )
    best = best_row_per_key(
        rows,
        ["match_id"],
        order,
        [F.col("season_i").alias("season"), "match_name", "city", "fullName", "current_innings", "strikeRate"],
    )
    return best.select("season", "match_id", "match_name", "city", "fullName", "current_innings", "strikeRate")


def top_bowler_per_match(bowl: DataFrame, nulls_first: bool = True) -> DataFrame:
    """The bowler with the lowest economy rate in each match.

    With ``nulls_first`` (the notebook's behaviour) a bowler without an
    economy rate wins; otherwise NULL ranks after every number. NaN ranks
    after every number. Ties go to the smallest fullName, then bowling_team.
    """
    order = smallest_rate("economyRate", nulls_first) + asc("fullName") + asc("bowling_team")
    return best_row_per_key(bowl, ["match_id"], order, ["fullName", "bowling_team", "economyRate"])


def match_leaders(bat: DataFrame, bowl: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Each match's top batter beside its top bowler, for matches on both cards.

    Both sides come out of their aggregates hash-partitioned by match_id, so
    the inner join needs no further shuffle of either side.
    """
    return leaders_from(top_batter_per_match(bat), top_bowler_per_match(bowl, nulls_first))


def leaders_from(b: DataFrame, w: DataFrame) -> DataFrame:
    """``match_leaders`` from already computed top batters ``b`` and top bowlers ``w``."""
    return b.join(w, "match_id", "inner").select(
        F.col("season").alias("year"),
        F.col("match_name").alias("match"),
        "city",
        b["fullName"].alias("batter"),
        F.col("current_innings").alias("batting_team"),
        F.col("strikeRate").alias("strike_rate"),
        w["fullName"].alias("bowler"),
        "bowling_team",
        F.col("economyRate").alias("economy_rate"),
    )


def city_max_strike_rate(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """The highest match-leading strike rate per city, over matches with both cards."""
    return city_max_from(match_leaders(bat, bowl))


def city_max_from(leaders: DataFrame) -> DataFrame:
    """``city_max_strike_rate`` from ``match_leaders`` rows."""
    return leaders.groupBy("city").agg(F.max("strike_rate").alias("max_strike_rate"))


def city_top_batter_stats(bat: DataFrame) -> DataFrame:
    """Per city: distinct match-leading batters and their mean leading strike rate."""
    return city_stats_from(top_batter_per_match(bat))


def city_stats_from(top_batters: DataFrame) -> DataFrame:
    """``city_top_batter_stats`` from ``top_batter_per_match`` rows."""
    return top_batters.groupBy("city").agg(
        F.count_distinct("fullName").alias("num_batters"),
        mean_of_rounded_rates("strikeRate").alias("avg_strike_rate"),
    )


def team_city_means(bat: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean match runs and mean strike rate per batting team and city in a season.

    These are the bar heights of the notebook's team-by-city charts: plain
    means over the complete rows of ``team_match_city_stats``.
    """
    return team_city_means_from(team_match_city_stats(bat, season))


def team_city_means_from(stats: DataFrame) -> DataFrame:
    """``team_city_means`` from ``team_match_city_stats`` rows."""
    return (
        stats.na.drop("any")
        .groupBy(F.col("current_innings").alias("team"), "city")
        .agg(
            F.avg("total_runs").alias("mean_runs"),
            F.avg(F.col("avg_strike_rate").cast("double")).alias("mean_strike_rate"),
        )
    )


def team_city_totals(bat: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """True run totals, matches played and mean strike rate per team and city."""
    return (
        bat.where((F.col("season") == F.lit(season)) & F.col("city").isNotNull())
        .groupBy(F.col("current_innings").alias("team"), "city")
        .agg(
            F.sum(to_int("runs")).cast("long").alias("total_runs"),
            F.count_distinct("match_id").alias("matches"),
            half_up_rate_mean("strikeRate").alias("avg_strike_rate"),
        )
    )


def team_runs_in_fixture(bat: DataFrame, season: int, match_name: str, team: str) -> DataFrame:
    """One team's runs in a named fixture of a season, one row per match of it."""
    return (
        bat.where(
            (F.col("season") == F.lit(season))
            & (F.col("match_name") == F.lit(match_name))
            & (F.col("current_innings") == F.lit(team))
        )
        .groupBy("match_id")
        .agg(F.sum(to_int("runs")).cast("long").alias("total_runs"))
    )


def busiest_fixture(bat: DataFrame, season: int = DEFAULT_SEASON):
    """The season's most-played (match_name, batting team): most matches, then rows, then names.

    Returns a pair of strings, or None when the season has no such rows. Only
    the one chosen pair reaches the driver.
    """
    row = (
        bat.where(
            (F.col("season") == F.lit(season)) & F.col("match_name").isNotNull() & F.col("current_innings").isNotNull()
        )
        .groupBy("match_name", "current_innings")
        .agg(F.count_distinct("match_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("n").desc(), F.col("rows").desc(), "match_name", "current_innings")
        .select("match_name", "current_innings")
        .first()
    )
    return None if row is None else (row.match_name, row.current_innings)


def innings_leaders(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Best batter and best bowler of every innings.

    Batting rows need a season and an innings; the best batter has the
    greatest strike rate (NaN above numbers, NULL below). The best bowler has
    the smallest economy rate with NULL and NaN after every number. The two
    are joined on (match_id, innings_id), both sides already partitioned by
    those keys out of their aggregates.
    """
    rows = (
        bat.withColumn("season_i", to_int("season"))
        .withColumn("innings_i", to_int("innings_id"))
        .where(F.col("season_i").isNotNull() & F.col("innings_i").isNotNull())
    )
    order = desc_nan_high_null_low("strikeRate") + asc("season_i") + asc("fullName") + asc("current_innings")
    b = best_row_per_key(
        rows.withColumnRenamed("innings_i", "inn"),
        ["match_id", "inn"],
        order,
        ["match_name", "venue", "city", "fullName", "current_innings", "strikeRate"],
    )
    w = best_row_per_key(
        bowl.where(F.col("innings_id").isNotNull()).withColumnRenamed("innings_id", "inn"),
        ["match_id", "inn"],
        smallest_rate("economyRate", nulls_first=False) + asc("fullName") + asc("bowling_team"),
        ["fullName", "bowling_team", "economyRate"],
    )
    return b.join(w, ["match_id", "inn"], "inner").select(
        "match_id",
        "match_name",
        "venue",
        "city",
        F.col("inn").alias("innings_id"),
        b["fullName"].alias("batter"),
        F.col("current_innings").alias("batting_team"),
        F.col("strikeRate").alias("strike_rate"),
        w["fullName"].alias("bowler"),
        "bowling_team",
        F.col("economyRate").alias("economy_rate"),
    )


def city_record_holder(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """The player and team behind each city's highest match-leading strike rate.

    Works over the matches of ``match_leaders``; ties go to the lowest match_id,
    so the rate always equals ``city_max_strike_rate``'s value for the city.
    """
    leaders = top_batter_per_match(bat).join(
        top_bowler_per_match(bowl).select("match_id"), "match_id", "left_semi"
    )
    best = best_row_per_key(
        leaders,
        ["city"],
        desc_nan_high_null_low("strikeRate") + asc("match_id"),
        [
            F.col("fullName").alias("batter"),
            F.col("current_innings").alias("batting_team"),
            F.col("strikeRate").alias("strike_rate"),
        ],
    )
    return best.select("city", "batter", "batting_team", "strike_rate")


def team_city_mean_ci(
    bat: DataFrame, season: int = DEFAULT_SEASON, replicates: int = 10_000, seed: int = 0
) -> DataFrame:
    """Mean match runs per batting team and city with a 95% bootstrap interval.

    These are the error bars of the notebook's team-by-city chart, drawn over
    the same complete rows as ``team_city_means``. Columns: team, city, n,
    mean_runs, lower, upper.
    """
    from crease.operators.resampling import bootstrap_mean_interval

    rows = team_match_city_stats(bat, season).na.drop("any").withColumnRenamed("current_innings", "team")
    ci = bootstrap_mean_interval(rows, ["team", "city"], "total_runs", replicates, seed)
    return ci.select("team", "city", "n", F.col("mean").alias("mean_runs"), "lower", "upper")


# DuckDB SQL stating what each analysis returns, over tables
# registered under their names; the tests compare the analyses with it.

_SEASON_I = "TRY_CAST(trunc(season) AS INTEGER)"
_FINITE_SR = "isfinite(strikeRate)"
_HALF_UP_SR = f"""CASE WHEN COUNT(CASE WHEN {_FINITE_SR} THEN 1 END) > 0 THEN CAST(
    ((2 * SUM(CASE WHEN {_FINITE_SR} THEN CAST(round(strikeRate * 100) AS BIGINT) END)
      + COUNT(CASE WHEN {_FINITE_SR} THEN 1 END))
     // (2 * COUNT(CASE WHEN {_FINITE_SR} THEN 1 END))) / 100.0 AS DECIMAL(10,2)) END"""

TEAM_MATCH_CITY_STATS_SQL = f"""
SELECT city, match_id, current_innings,
       CAST(SUM(TRY_CAST(trunc(runs) AS INTEGER)) AS BIGINT) AS total_runs,
       {_HALF_UP_SR} AS avg_strike_rate
FROM batting_card WHERE season = 2023
GROUP BY city, match_id, current_innings
"""

INNINGS_AND_MATCH_RUNS_SQL = """
SELECT match_id, match_name, innings_id, SUM(runs) AS innings_runs,
       SUM(SUM(runs)) OVER (PARTITION BY match_id) AS total_runs_per_match
FROM batting_card GROUP BY match_id, match_name, innings_id
ORDER BY match_id DESC NULLS LAST
"""

_TOP_BATTER_CTE = f"""
top_batter AS (
  SELECT season, match_id, match_name, city, fullName, current_innings, strikeRate FROM (
    SELECT {_SEASON_I} AS season, match_id, match_name, city, fullName, current_innings, strikeRate,
           ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY
             CASE WHEN isnan(strikeRate) THEN 0 WHEN strikeRate IS NULL THEN 2 ELSE 1 END,
             strikeRate DESC, {_SEASON_I} ASC NULLS FIRST, fullName ASC NULLS FIRST,
             current_innings ASC NULLS FIRST, match_name ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
    FROM batting_card WHERE {_SEASON_I} IS NOT NULL) WHERE rn = 1)"""

_TOP_BOWLER_CTE = """
top_bowler AS (
  SELECT match_id, fullName, bowling_team, economyRate FROM (
    SELECT match_id, fullName, bowling_team, economyRate,
           ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY
             CASE WHEN economyRate IS NULL THEN 0 WHEN isnan(economyRate) THEN 2 ELSE 1 END,
             economyRate ASC, fullName ASC NULLS FIRST, bowling_team ASC NULLS FIRST) AS rn
    FROM bowling_card) WHERE rn = 1)"""

_LEADERS_CTE = """
leaders AS (
  SELECT b.season AS year, b.match_name AS match, b.city, b.fullName AS batter,
         b.current_innings AS batting_team, b.strikeRate AS strike_rate, w.fullName AS bowler,
         w.bowling_team, w.economyRate AS economy_rate
  FROM top_batter b JOIN top_bowler w ON b.match_id = w.match_id)"""

TOP_BATTER_PER_MATCH_SQL = f"WITH {_TOP_BATTER_CTE} SELECT * FROM top_batter"

TOP_BOWLER_PER_MATCH_SQL = f"WITH {_TOP_BOWLER_CTE} SELECT * FROM top_bowler"

MATCH_LEADERS_SQL = f"WITH {_TOP_BATTER_CTE}, {_TOP_BOWLER_CTE}, {_LEADERS_CTE} SELECT * FROM leaders"

CITY_MAX_STRIKE_RATE_SQL = f"""
WITH {_TOP_BATTER_CTE}, {_TOP_BOWLER_CTE}, {_LEADERS_CTE}
SELECT city, MAX(strike_rate) AS max_strike_rate FROM leaders GROUP BY city
"""

CITY_TOP_BATTER_STATS_SQL = f"""
WITH {_TOP_BATTER_CTE}
SELECT city, COUNT(DISTINCT fullName) AS num_batters,
       SUM(CASE WHEN {_FINITE_SR} THEN round(strikeRate * 100) END)
         / (100.0 * NULLIF(COUNT(CASE WHEN {_FINITE_SR} THEN 1 END), 0)) AS avg_strike_rate
FROM top_batter GROUP BY city
"""

TEAM_CITY_MEANS_SQL = f"""
WITH q AS ({TEAM_MATCH_CITY_STATS_SQL})
SELECT current_innings AS team, city, AVG(total_runs) AS mean_runs,
       AVG(CAST(avg_strike_rate AS DOUBLE)) AS mean_strike_rate
FROM q WHERE city IS NOT NULL AND match_id IS NOT NULL AND current_innings IS NOT NULL
         AND total_runs IS NOT NULL AND avg_strike_rate IS NOT NULL
GROUP BY current_innings, city
"""

TEAM_CITY_TOTALS_SQL = f"""
SELECT current_innings AS team, city,
       CAST(SUM(TRY_CAST(trunc(runs) AS INTEGER)) AS BIGINT) AS total_runs,
       COUNT(DISTINCT match_id) AS matches, {_HALF_UP_SR} AS avg_strike_rate
FROM batting_card WHERE season = 2023 AND city IS NOT NULL
GROUP BY current_innings, city
"""

TEAM_RUNS_IN_FIXTURE_SQL = """
WITH f AS (
  SELECT match_name, current_innings FROM batting_card
  WHERE season = 2023 AND match_name IS NOT NULL AND current_innings IS NOT NULL
  GROUP BY match_name, current_innings
  ORDER BY COUNT(DISTINCT match_id) DESC, COUNT(*) DESC, match_name, current_innings
  LIMIT 1)
SELECT match_id, CAST(SUM(TRY_CAST(trunc(runs) AS INTEGER)) AS BIGINT) AS total_runs
FROM batting_card b JOIN f ON b.match_name = f.match_name AND b.current_innings = f.current_innings
WHERE season = 2023
GROUP BY match_id
"""

INNINGS_LEADERS_SQL = f"""
WITH b AS (
  SELECT * FROM (
    SELECT match_id, TRY_CAST(trunc(innings_id) AS INTEGER) AS inn, match_name, venue, city, fullName,
           current_innings, strikeRate,
           ROW_NUMBER() OVER (PARTITION BY match_id, TRY_CAST(trunc(innings_id) AS INTEGER) ORDER BY
             CASE WHEN isnan(strikeRate) THEN 0 WHEN strikeRate IS NULL THEN 2 ELSE 1 END,
             strikeRate DESC, {_SEASON_I} ASC NULLS FIRST, fullName ASC NULLS FIRST,
             current_innings ASC NULLS FIRST) AS rn
    FROM batting_card
    WHERE {_SEASON_I} IS NOT NULL AND TRY_CAST(trunc(innings_id) AS INTEGER) IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT * FROM (
    SELECT match_id, innings_id AS inn, fullName, bowling_team, economyRate,
           ROW_NUMBER() OVER (PARTITION BY match_id, innings_id ORDER BY
             CASE WHEN isnan(economyRate) THEN 2 WHEN economyRate IS NULL THEN 3 ELSE 1 END,
             economyRate ASC, fullName ASC NULLS FIRST, bowling_team ASC NULLS FIRST) AS rn
    FROM bowling_card WHERE innings_id IS NOT NULL) WHERE rn = 1)
SELECT b.match_id, b.match_name, b.venue, b.city, b.inn AS innings_id, b.fullName AS batter,
       b.current_innings AS batting_team, b.strikeRate AS strike_rate, w.fullName AS bowler,
       w.bowling_team, w.economyRate AS economy_rate
FROM b JOIN w ON b.match_id = w.match_id AND b.inn = w.inn
"""

CITY_RECORD_HOLDER_SQL = f"""
WITH {_TOP_BATTER_CTE}, {_TOP_BOWLER_CTE},
l AS (SELECT * FROM top_batter WHERE match_id IN (SELECT match_id FROM top_bowler))
SELECT city, batter, batting_team, strike_rate FROM (
  SELECT city, fullName AS batter, current_innings AS batting_team, strikeRate AS strike_rate,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY
           CASE WHEN isnan(strikeRate) THEN 0 WHEN strikeRate IS NULL THEN 2 ELSE 1 END,
           strikeRate DESC, match_id ASC NULLS FIRST) AS rn
  FROM l) WHERE rn = 1
"""
