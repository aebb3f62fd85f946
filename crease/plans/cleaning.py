"""Cleaning the cards: the notebook's cleaned table, exact dedup, defaults, corrections, repair."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import finite, missing, one_spaced, rounded_ratio_half_away, to_int
from crease.operators.relational import distinct_rows, gathered
from crease.plans.balls import batting_scorecard

UNUSED_BATTING_TEXT = ["runningScore", "country", "commentary", "link"]


def batting_card_clean(bat: DataFrame) -> DataFrame:
    """Drop unused text columns, truncate runs and season to int, drop rows without a season."""
    return (
        bat.drop(*UNUSED_BATTING_TEXT)
        .withColumn("season", to_int("season"))
        .withColumn("runs", to_int("runs"))
        .where(F.col("season").isNotNull())
    )


def card_dedup(card: DataFrame) -> DataFrame:
    """Remove rows that repeat another row exactly (NULL equals NULL, NaN equals NaN)."""
    return distinct_rows(card)


def fill_card_nulls(card: DataFrame, defaults: dict) -> DataFrame:
    """Replace missing values of the mapped columns by the caller's defaults.

    In a double column NaN counts as missing too; empty or blank text does not.
    Unmapped columns and present values are unchanged.
    """
    types = {f.name: f.dataType for f in card.schema.fields}
    unknown = set(defaults) - set(types)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    out = []
    for name in card.columns:
        c = F.col(name)
        if name in defaults:
            dt = types[name]
            gone = c.isNull() | F.isnan(c) if isinstance(dt, (T.DoubleType, T.FloatType)) else c.isNull()
            c = F.when(gone, F.lit(defaults[name]).cast(dt)).otherwise(c)
        out.append(c.alias(name))
    return card.select(*out)


def correct_card_values(card: DataFrame, column: str, corrections: dict) -> DataFrame:
    """Replace values of one column equal to a key of ``corrections`` by its value.

    Matching is exact (case and white space count) and applied once.
    """
    c = F.col(column)
    fixed = None
    for wrong, right in corrections.items():
        fixed = (F.when(c == F.lit(wrong), F.lit(right)) if fixed is None else fixed.when(c == F.lit(wrong), F.lit(right)))
    if fixed is None:
        return card
    dt = card.schema[column].dataType
    return card.withColumn(column, fixed.otherwise(c).cast(dt))


# DuckDB SQL stating what each job returns.

BATTING_CARD_CLEAN_SQL = """
SELECT TRY_CAST(trunc(season) AS INTEGER) AS season, match_id, match_name, home_team, away_team, venue, city,
       current_innings, innings_id, name, fullName, TRY_CAST(trunc(runs) AS INTEGER) AS runs, ballsFaced, minutes,
       fours, sixes, strikeRate, captain, isNotOut, runningOver, shortText
FROM batting_card WHERE TRY_CAST(trunc(season) AS INTEGER) IS NOT NULL
"""

BATTING_CARD_DEDUP_SQL = "SELECT DISTINCT * FROM batting_card"

BOWLING_CARD_DEDUP_SQL = "SELECT DISTINCT * FROM bowling_card"

FILL_CARD_NULLS_SQL = """
SELECT season, match_id, match_name, home_team, away_team, venue,
       COALESCE(city, 'Unknown') AS city, country, current_innings, innings_id, name, fullName,
       CASE WHEN runs IS NULL OR isnan(runs) THEN 0.0 ELSE runs END AS runs, ballsFaced, minutes, fours, sixes,
       CASE WHEN strikeRate IS NULL OR isnan(strikeRate) THEN 0.0 ELSE strikeRate END AS strikeRate,
       captain, isNotOut, runningScore, runningOver, shortText, commentary, link
FROM batting_card
"""

CORRECT_CARD_VALUES_SQL = """
SELECT season, match_id, match_name, home_team, away_team, venue,
       CASE city WHEN 'port halden' THEN 'Port Halden' WHEN 'Port Halden ' THEN 'Port Halden' ELSE city END AS city,
       country, current_innings, innings_id, name, fullName, runs, ballsFaced, minutes, fours, sixes, strikeRate,
       captain, isNotOut, runningScore, runningOver, shortText, commentary, link
FROM batting_card
"""


#: What all rows of a match have in common.
MATCH_FACTS = ["season", "match_name", "home_team", "away_team", "venue", "city", "country"]
#: Batting figures by their names on a scorecard built from balls.
FIGURES = {"runs": "runs", "ballsFaced": "balls", "fours": "fours", "sixes": "sixes"}
#: Groups that batters' innings are dealt into when looking for gaps, so that what is broadcast has a bound.
GAP_GROUPS = 1 << 20


def _match_facts(rows: DataFrame) -> DataFrame:
    """Each match's most frequent facts, the smallest of equals; a missing city is its venue's most frequent one."""
    season = F.when(finite("season"), F.col("season"))
    facts = rows.groupBy("match_id").agg(
        F.count("*").alias("n"),
        *[F.mode(season if c == "season" else c, True).alias(f"match_{c}") for c in MATCH_FACTS],
    )
    cities = facts.where("match_venue IS NOT NULL AND match_city IS NOT NULL").groupBy("match_venue", "match_city").agg(F.sum("n").alias("n"))
    usual = cities.groupBy("match_venue").agg(F.min(F.struct(-F.col("n"), "match_city"))["match_city"].alias("usual_city"))
    return facts.join(usual, "match_venue", "left").withColumn("match_city", F.coalesce("match_city", "usual_city")).drop("n", "usual_city")


def balls_for_gaps(bat: DataFrame, balls: DataFrame) -> DataFrame:
    """All balls of every batter's innings that lacks a figure on the card, and those of few others.

    Few rows have gaps, so most balls are never shuffled. A group is kept whole, so no ball of a gap is lost.
    """
    group = lambda innings, batter: F.pmod(F.xxhash64("match_id", innings, batter), F.lit(GAP_GROUPS)).alias("gap_group")
    gaps = bat.where(reduce(or_, [missing(c, True) for c in FIGURES])).select(group(F.col("innings_id"), one_spaced("fullName"))).distinct()
    found = balls.select("*", group(F.col("innings_id").cast("double"), F.col("batter")))
    return found.join(F.broadcast(gaps), "gap_group", "left_semi").drop("gap_group")


def _faced(balls: DataFrame) -> DataFrame:
    """Each match's figures from its balls, as one map from innings and batter."""
    key = F.struct(F.col("innings_id").cast("double").alias("innings_id"), F.col("batter").alias("fullName"))
    figures = F.struct(*[F.col(c).cast("double").alias(c) for c in FIGURES.values()])
    return batting_scorecard(balls).groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct(key, figures))).alias("faced"))


def repair_batting_card(bat: DataFrame, balls: DataFrame) -> DataFrame:
    """Fill gaps and correct values of the batting card from the rest of each match and from its balls.

    All rows of a match get its most frequent season, name, teams and place.
    Missing runs, balls and boundaries come from the balls that the batter
    faced in that innings, and the strike rate follows from runs and balls.
    What neither knows stays as it is. Rows without a match are left out, and
    repeated rows count once. Repairing a repaired card changes nothing.
    """
    # By match from the start, and joined by match alone: the long rows are shuffled once.
    rows = gathered(bat.where("match_id IS NOT NULL"), "match_id").distinct().withColumn("fullName", one_spaced("fullName"))
    rows = rows.join(_match_facts(rows).join(_faced(balls_for_gaps(bat, balls)), "match_id", "left"), "match_id", "left")
    rows = rows.withColumns({c: F.coalesce(f"match_{c}", c) for c in MATCH_FACTS})
    rows = rows.withColumn("own", F.element_at("faced", F.struct("innings_id", "fullName")))
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    rows = rows.withColumns({c: F.coalesce(known(c), f"own.{ball}", c) for c, ball in FIGURES.items()})
    runs, faced_balls = (F.when(finite(c), F.col(c)) for c in ("runs", "ballsFaced"))
    rate = F.when(faced_balls > 0, rounded_ratio_half_away(runs * 100, faced_balls, 2))
    return rows.withColumn("strikeRate", F.coalesce(rate, "strikeRate")).select(*bat.columns).distinct()


REPAIR_BATTING_CARD_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM batting_card WHERE match_id IS NOT NULL),
v AS (
    SELECT match_id, UNNEST(['season', 'match_name', 'home_team', 'away_team', 'venue', 'city', 'country']) AS k,
           UNNEST([CASE WHEN NOT isnan(season) THEN season::VARCHAR END, match_name, home_team, away_team, venue, city, country]) AS val
    FROM d
),
c AS (SELECT match_id, k, val, COUNT(*) AS n FROM v WHERE val IS NOT NULL GROUP BY ALL),
m AS (SELECT match_id, k, FIRST(val ORDER BY n DESC, val) AS val FROM c GROUP BY ALL),
f AS (
    SELECT d.match_id, COUNT(*) AS n, (SELECT MAX(val) FROM m WHERE m.match_id = d.match_id AND k = 'venue') AS venue,
           (SELECT MAX(val) FROM m WHERE m.match_id = d.match_id AND k = 'city') AS city
    FROM d GROUP BY d.match_id
),
u AS (SELECT venue, city, SUM(n) AS n FROM f WHERE venue IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
p AS (SELECT venue, FIRST(city ORDER BY n DESC, city) AS city FROM u GROUP BY venue),
w AS (
    SELECT match_id, MAX(val) FILTER (k = 'season')::DOUBLE AS season, MAX(val) FILTER (k = 'match_name') AS match_name,
           MAX(val) FILTER (k = 'home_team') AS home_team, MAX(val) FILTER (k = 'away_team') AS away_team,
           MAX(val) FILTER (k = 'venue') AS venue, MAX(val) FILTER (k = 'city') AS city, MAX(val) FILTER (k = 'country') AS country
    FROM m GROUP BY match_id
),
b AS (
    SELECT match_id, innings_id, batter, COALESCE(SUM(runs), 0) AS runs, COUNT(*) FILTER (runs = 4) AS fours, COUNT(*) FILTER (runs = 6) AS sixes,
           COUNT(*) FILTER (COALESCE(extra_kind, '') NOT IN ('wide', 'noball')) AS balls
    FROM (SELECT DISTINCT * FROM ball_by_ball) GROUP BY ALL
),
r AS (
    SELECT d.* REPLACE (
        COALESCE(w.season, d.season) AS season, COALESCE(w.match_name, d.match_name) AS match_name,
        COALESCE(w.home_team, d.home_team) AS home_team, COALESCE(w.away_team, d.away_team) AS away_team,
        COALESCE(w.venue, d.venue) AS venue, COALESCE(w.city, p.city) AS city, COALESCE(w.country, d.country) AS country,
        trim(regexp_replace(fullName, '\s+', ' ', 'g')) AS fullName,
        CASE WHEN isnan(d.runs) OR d.runs IS NULL THEN COALESCE(b.runs, d.runs) ELSE d.runs END AS runs,
        CASE WHEN isnan(ballsFaced) OR ballsFaced IS NULL THEN COALESCE(b.balls, ballsFaced) ELSE ballsFaced END AS ballsFaced,
        CASE WHEN isnan(d.fours) OR d.fours IS NULL THEN COALESCE(b.fours, d.fours) ELSE d.fours END AS fours,
        CASE WHEN isnan(d.sixes) OR d.sixes IS NULL THEN COALESCE(b.sixes, d.sixes) ELSE d.sixes END AS sixes
    )
    FROM d LEFT JOIN w USING (match_id) LEFT JOIN p ON p.venue = w.venue
    LEFT JOIN b ON b.match_id = d.match_id AND b.innings_id = d.innings_id AND b.batter = trim(regexp_replace(fullName, '\s+', ' ', 'g'))
)
SELECT DISTINCT * REPLACE (
    CASE WHEN ballsFaced > 0 AND NOT isnan(ballsFaced) AND NOT isnan(runs) THEN round(100 * runs / ballsFaced, 2) ELSE strikeRate END AS strikeRate
)
FROM r
"""
