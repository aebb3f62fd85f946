"""Data-quality analyses: profiles, dismissal kinds, rate checks, card reconciliation.

Checks flag rows rather than fix them: the cards are published figures, and
a disagreement is information for whoever maintains them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import balls_from_overs, to_int
from crease.functions.cricket import dismissal_kind
from crease.operators.profiling import describe_columns, null_counts


def card_null_counts(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Missing values per column of both cards, beside each card's row count."""
    return null_counts(bat, "batting").unionByName(null_counts(bowl, "bowling"))


def card_describe(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every numeric card column."""
    return describe_columns(bat, "batting", exclude=("match_id",)).unionByName(
        describe_columns(bowl, "bowling", exclude=("match_id",))
    )


def dismissal_kinds(bat: DataFrame) -> DataFrame:
    """How batters got out per season, read from the dismissal text."""
    rows = bat.withColumn("season_i", to_int("season")).where(F.col("season_i").isNotNull())
    return rows.groupBy(F.col("season_i").alias("season"), dismissal_kind("shortText").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def extras_per_innings(bowl: DataFrame) -> DataFrame:
    """Wides and no-balls bowled in each innings, with the number of bowlers used."""
    rows = bowl.where(F.col("match_id").isNotNull() & F.col("innings_id").isNotNull())
    g = rows.groupBy("match_id", "innings_id").agg(
        F.min("bowling_team").alias("bowling_team"),
        F.count_distinct("fullName").alias("bowlers"),
        F.sum("wides").cast("long").alias("wides"),
        F.sum("noballs").cast("long").alias("noballs"),
    )
    return g.withColumn(
        "extras", F.coalesce(F.col("wides"), F.lit(0)) + F.coalesce(F.col("noballs"), F.lit(0))
    )


def card_reconciliation(bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Runs off the bat plus wides and no-balls against runs conceded, per innings.

    Both sides are aggregated to one row per innings before the full outer
    join, so the join moves one small row per innings and side.
    """
    b = (
        bat.select("match_id", to_int("innings_id").alias("innings_id"), "runs")
        .where(F.col("match_id").isNotNull() & F.col("innings_id").isNotNull())
        .groupBy("match_id", "innings_id")
        .agg(F.sum(F.coalesce(to_int("runs"), F.lit(0))).cast("long").alias("bat_runs"))
    )
    w = (
        bowl.where(F.col("match_id").isNotNull() & F.col("innings_id").isNotNull())
        .groupBy("match_id", "innings_id")
        .agg(
            F.sum(F.coalesce(F.col("conceded"), F.lit(0))).cast("long").alias("conceded"),
            F.sum(F.coalesce(F.col("wides"), F.lit(0))).cast("long").alias("wides"),
            F.sum(F.coalesce(F.col("noballs"), F.lit(0))).cast("long").alias("noballs"),
            F.lit(True).alias("_bowl"),
        )
    )
    b = b.withColumn("_bat", F.lit(True))
    j = b.join(w, ["match_id", "innings_id"], "full_outer")
    diff = F.col("conceded") - F.col("bat_runs") - F.col("wides") - F.col("noballs")
    status = (
        F.when(F.col("_bat").isNull(), "missing_batting")
        .when(F.col("_bowl").isNull(), "missing_bowling")
        .when(diff == 0, "ok")
        .otherwise("mismatch")
    )
    return j.select(
        "match_id", "innings_id", "bat_runs", "conceded", "wides", "noballs", diff.alias("diff"), status.alias("status")
    )


def strike_rate_check(bat: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Batting rows whose published strike rate disagrees with runs and balls."""
    rows = bat.where(F.col("runs").isNotNull() & F.col("strikeRate").isNotNull() & (F.col("ballsFaced") > 0))
    expected = F.col("runs") * 100.0 / F.col("ballsFaced")
    flagged = rows.withColumn("expected", expected).where(
        F.isnan("strikeRate") | (F.abs(F.col("strikeRate") - F.col("expected")) > tolerance)
    )
    return flagged.select("match_id", "innings_id", "fullName", "runs", "ballsFaced", "strikeRate", "expected")


def economy_rate_check(bowl: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Bowling rows whose published economy disagrees with runs conceded and overs."""
    rows = bowl.where(
        F.col("conceded").isNotNull() & F.col("overs").isNotNull() & F.col("economyRate").isNotNull()
    ).withColumn("_balls", balls_from_overs("overs"))
    rows = rows.where(F.col("_balls") > 0).withColumn("expected", F.col("conceded") * 6.0 / F.col("_balls"))
    flagged = rows.where(F.isnan("economyRate") | (F.abs(F.col("economyRate") - F.col("expected")) > tolerance))
    return flagged.select("match_id", "innings_id", "fullName", "overs", "conceded", "economyRate", "expected")


def fall_of_wickets(bat: DataFrame) -> DataFrame:
    """The fall of wickets of every innings, from the dismissal score "R/W" and over."""
    score = F.btrim("runningScore", F.lit(" \t\n\r\f\v"))
    rows = bat.where(
        F.col("match_id").isNotNull() & to_int("innings_id").isNotNull() & score.rlike(r"^[0-9]+/[0-9]+$")
    )
    return rows.select(
        "match_id",
        to_int("innings_id").alias("innings_id"),
        F.split(score, "/")[1].try_cast("int").alias("wicket"),
        F.split(score, "/")[0].try_cast("int").alias("score"),
        F.col("runningOver").alias("over"),
        F.col("fullName").alias("batter"),
    )


def approx_distinct_batters_per_city(bat: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct batters per city from mergeable HLL sketches.

    Each mapper builds a sketch per city and only sketches are shuffled. The
    sketches count small sets exactly (their coupon list) and keep a relative
    error near 1% with ``lg_config_k`` = 14.
    """
    rows = bat.where(F.col("fullName").isNotNull())
    return rows.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "fullName"), lg_config_k)).alias("batters")
    )


def strike_rate_quantiles(bat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of published strike rates per season.

    ``percentile_approx`` keeps a mergeable quantile summary per season, with
    rank error at most n / ``accuracy``; the count n is exact.
    """
    from crease.functions.columns import finite

    rows = bat.withColumn("season_i", to_int("season")).where(F.col("season_i").isNotNull() & finite("strikeRate"))
    q = F.percentile_approx("strikeRate", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = rows.groupBy(F.col("season_i").alias("season")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("season", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


# DuckDB SQL stating what each analysis returns.

DISMISSAL_KINDS_SQL = """
WITH t AS (SELECT TRY_CAST(trunc(season) AS INTEGER) AS season, lower(trim(shortText)) AS s FROM batting_card
           WHERE TRY_CAST(trunc(season) AS INTEGER) IS NOT NULL)
SELECT season, CASE WHEN s IS NULL OR s = '' THEN 'unknown'
                    WHEN s = 'not out' OR starts_with(s, 'retired') THEN 'not_out'
                    WHEN starts_with(s, 'c & b ') OR starts_with(s, 'c ') THEN 'caught'
                    WHEN starts_with(s, 'st ') THEN 'stumped'
                    WHEN starts_with(s, 'lbw') THEN 'lbw'
                    WHEN starts_with(s, 'run out') THEN 'run_out'
                    WHEN starts_with(s, 'hit wicket') THEN 'hit_wicket'
                    WHEN starts_with(s, 'b ') THEN 'bowled'
                    ELSE 'other' END AS kind, COUNT(*) AS rows
FROM t GROUP BY 1, 2
"""

EXTRAS_PER_INNINGS_SQL = """
SELECT match_id, innings_id, MIN(bowling_team) AS bowling_team, COUNT(DISTINCT fullName) AS bowlers,
       CAST(SUM(wides) AS BIGINT) AS wides, CAST(SUM(noballs) AS BIGINT) AS noballs,
       CAST(COALESCE(SUM(wides), 0) + COALESCE(SUM(noballs), 0) AS BIGINT) AS extras
FROM bowling_card WHERE match_id IS NOT NULL AND innings_id IS NOT NULL GROUP BY match_id, innings_id
"""

CARD_RECONCILIATION_SQL = """
WITH b AS (SELECT match_id, TRY_CAST(trunc(innings_id) AS INTEGER) AS innings_id,
                  CAST(SUM(COALESCE(TRY_CAST(trunc(runs) AS INTEGER), 0)) AS BIGINT) AS bat_runs
           FROM batting_card WHERE match_id IS NOT NULL AND TRY_CAST(trunc(innings_id) AS INTEGER) IS NOT NULL
           GROUP BY 1, 2),
w AS (SELECT match_id, innings_id, CAST(SUM(COALESCE(conceded, 0)) AS BIGINT) AS conceded,
             CAST(SUM(COALESCE(wides, 0)) AS BIGINT) AS wides, CAST(SUM(COALESCE(noballs, 0)) AS BIGINT) AS noballs
      FROM bowling_card WHERE match_id IS NOT NULL AND innings_id IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(b.match_id, w.match_id) AS match_id, COALESCE(b.innings_id, w.innings_id) AS innings_id,
       bat_runs, conceded, wides, noballs, conceded - bat_runs - wides - noballs AS diff,
       CASE WHEN b.match_id IS NULL THEN 'missing_batting' WHEN w.match_id IS NULL THEN 'missing_bowling'
            WHEN conceded - bat_runs - wides - noballs = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM b FULL OUTER JOIN w ON b.match_id = w.match_id AND b.innings_id = w.innings_id
"""

STRIKE_RATE_CHECK_SQL = """
SELECT match_id, innings_id, fullName, runs, ballsFaced, strikeRate, 100.0 * runs / ballsFaced AS expected
FROM batting_card
WHERE runs IS NOT NULL AND strikeRate IS NOT NULL AND ballsFaced > 0
  AND (isnan(strikeRate) OR abs(strikeRate - 100.0 * runs / ballsFaced) > 0.01)
"""

ECONOMY_RATE_CHECK_SQL = """
WITH r AS (SELECT *, CAST(floor(round(overs * 10) / 10) * 6 + round(overs * 10) % 10 AS BIGINT) AS balls
           FROM bowling_card WHERE conceded IS NOT NULL AND overs IS NOT NULL AND economyRate IS NOT NULL)
SELECT match_id, innings_id, fullName, overs, conceded, economyRate, 6.0 * conceded / balls AS expected
FROM r WHERE balls > 0 AND (isnan(economyRate) OR abs(economyRate - 6.0 * conceded / balls) > 0.01)
"""

FALL_OF_WICKETS_SQL = """
SELECT match_id, TRY_CAST(trunc(innings_id) AS INTEGER) AS innings_id,
       TRY_CAST(split_part(trim(runningScore), '/', 2) AS INTEGER) AS wicket,
       TRY_CAST(split_part(trim(runningScore), '/', 1) AS INTEGER) AS score,
       runningOver AS over, fullName AS batter
FROM batting_card
WHERE match_id IS NOT NULL AND TRY_CAST(trunc(innings_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(runningScore), '[0-9]+/[0-9]+')
"""


def _profile_sql(per_column) -> str:
    from pyspark.sql import types as T

    from crease.schemas import BATTING_FIELDS, BOWLING_FIELDS

    parts = []
    for card, table, fields in (("batting", "batting_card", BATTING_FIELDS), ("bowling", "bowling_card", BOWLING_FIELDS)):
        for name, dtype in fields:
            sql = per_column(card, table, name, dtype, T)
            if sql:
                parts.append(sql)
    return "\nUNION ALL\n".join(parts)


def _null_count_sql(card, table, name, dtype, T):
    test = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if isinstance(dtype, T.DoubleType) else "")
    return f"SELECT '{card}' AS card, '{name}' AS \"column\", COUNT(*) FILTER (WHERE {test}) AS nulls, COUNT(*) AS rows FROM {table}"


def _describe_sql(card, table, name, dtype, T):
    if name == "match_id" or not isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType)):
        return None
    v = f'CAST("{name}" AS DOUBLE)'
    ok = f'"{name}" IS NOT NULL' + (f' AND NOT isnan("{name}")' if isinstance(dtype, T.DoubleType) else "")
    return (
        f"SELECT '{card}' AS card, '{name}' AS \"column\", COUNT(*) FILTER (WHERE {ok}) AS count, "
        f"AVG({v}) FILTER (WHERE {ok}) AS mean, "
        f"CASE WHEN COUNT(*) FILTER (WHERE {ok}) >= 2 THEN STDDEV_SAMP({v}) FILTER (WHERE {ok}) END AS stddev, "
        f"MIN({v}) FILTER (WHERE {ok}) AS min, MAX({v}) FILTER (WHERE {ok}) AS max FROM {table}"
    )


CARD_NULL_COUNTS_SQL = _profile_sql(_null_count_sql)

CARD_DESCRIBE_SQL = _profile_sql(_describe_sql)
