"""Runnable analyses: each reads the league's tables from a folder and returns a result.

Every function takes ``(spark, root, ...)``, where ``root`` holds
``batting_card.parquet``, ``bowling_card.parquet``, ``standings.parquet`` and
``card_files.parquet``, and returns a lazy DataFrame. Parameters beyond the
folder have defaults; results are computed over whole tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import tables
from crease.operators.relational import sql_over_tables as run_sql
from crease.plans import balls, cleaning, league, matches, names, notebook, players, quality, rankings, registry, standings, teams

DEFAULT_SEASON = notebook.DEFAULT_SEASON

# The example corrections and defaults of the cleaning jobs: the league's
# neutral venue city as sometimes published in lower case or with a trailing space.
CITY_CORRECTIONS = {"port halden": "Port Halden", "Port Halden ": "Port Halden"}
FILL_DEFAULTS = {"runs": 0.0, "strikeRate": 0.0, "city": "Unknown"}



def _bat(spark, root):
    return tables.batting(spark, root)


def _bowl(spark, root):
    return tables.bowling(spark, root)


def team_match_city_stats(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return notebook.team_match_city_stats(_bat(spark, root), season)


def innings_and_match_runs(spark: SparkSession, root: str) -> DataFrame:
    return notebook.innings_and_match_runs(_bat(spark, root))


def top_batter_per_match(spark: SparkSession, root: str) -> DataFrame:
    return notebook.top_batter_per_match(_bat(spark, root))


def top_bowler_per_match(spark: SparkSession, root: str, nulls_first: bool = True) -> DataFrame:
    return notebook.top_bowler_per_match(_bowl(spark, root), nulls_first)


def match_leaders(spark: SparkSession, root: str) -> DataFrame:
    return notebook.match_leaders(_bat(spark, root), _bowl(spark, root))


def city_max_strike_rate(spark: SparkSession, root: str) -> DataFrame:
    return notebook.city_max_strike_rate(_bat(spark, root), _bowl(spark, root))


def city_top_batter_stats(spark: SparkSession, root: str) -> DataFrame:
    return notebook.city_top_batter_stats(_bat(spark, root))


def team_city_means(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return notebook.team_city_means(_bat(spark, root), season)


def team_city_totals(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return notebook.team_city_totals(_bat(spark, root), season)


def team_runs_in_fixture(
    spark: SparkSession,
    root: str,
    season: int = DEFAULT_SEASON,
    match_name: str | None = None,
    team: str | None = None,
) -> DataFrame:
    """One team's runs in a fixture; without a fixture, the season's most-played one."""
    if (match_name is None) != (team is None):
        raise ValueError("give both match_name and team, or neither")
    bat = _bat(spark, root)
    if match_name is None:
        fixture = notebook.busiest_fixture(bat, season)
        if fixture is None:
            return notebook.team_runs_in_fixture(bat, season, "", "").where(F.lit(False))
        match_name, team = fixture
    return notebook.team_runs_in_fixture(bat, season, match_name, team)


def innings_leaders(spark: SparkSession, root: str) -> DataFrame:
    return notebook.innings_leaders(_bat(spark, root), _bowl(spark, root))


def city_record_holder(spark: SparkSession, root: str) -> DataFrame:
    return notebook.city_record_holder(_bat(spark, root), _bowl(spark, root))


def team_city_mean_ci(spark: SparkSession, root: str, season: int = DEFAULT_SEASON, replicates: int = 10_000) -> DataFrame:
    return notebook.team_city_mean_ci(_bat(spark, root), season, replicates)


def standings_load(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import write_standings

    return spark.read.parquet(write_standings(tables.standings(spark, root), _work(spark, root, "standings")))


def standings_net_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return standings.standings_net_run_rate(tables.standings(spark, root))


def standings_points(spark: SparkSession, root: str) -> DataFrame:
    return standings.standings_points(tables.standings(spark, root))


def standings_ranked(spark: SparkSession, root: str) -> DataFrame:
    return standings.standings_ranked(tables.standings(spark, root))


def standings_from_cards(spark: SparkSession, root: str) -> DataFrame:
    return standings.standings_from_cards(_bat(spark, root))


def team_rename_history(spark: SparkSession, root: str) -> DataFrame:
    return standings.team_rename_history(tables.standings(spark, root))


def card_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.card_null_counts(_bat(spark, root), _bowl(spark, root))


def card_describe(spark: SparkSession, root: str) -> DataFrame:
    return quality.card_describe(_bat(spark, root), _bowl(spark, root))


def batting_card_clean(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import read_card_table, write_clean_batting

    bat = _bat(spark, root)
    schema = cleaning.batting_card_clean(bat).schema
    return read_card_table(spark, write_clean_batting(bat, _work(spark, root, "batting_card_clean")), schema)


def batting_card_repair(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import read_card_table, write_repaired_batting

    bat = _bat(spark, root)
    out = write_repaired_batting(bat, tables.balls(spark, root), _work(spark, root, "batting_card_repair"))
    return read_card_table(spark, out, bat.schema)


def batting_card_dedup(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.card_dedup(_bat(spark, root))


def bowling_card_dedup(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.card_dedup(_bowl(spark, root))


def fill_card_nulls(spark: SparkSession, root: str, defaults: dict | None = None) -> DataFrame:
    return cleaning.fill_card_nulls(_bat(spark, root), defaults or FILL_DEFAULTS)


def correct_card_values(
    spark: SparkSession, root: str, column: str = "city", corrections: dict | None = None
) -> DataFrame:
    return cleaning.correct_card_values(_bat(spark, root), column, corrections or CITY_CORRECTIONS)


def strike_rate_leaderboard(spark: SparkSession, root: str, k: int = 10, min_balls: float = 10) -> DataFrame:
    return players.strike_rate_leaderboard(_bat(spark, root), k, min_balls)


def match_results(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_results(_bat(spark, root))


def player_season_batting(spark: SparkSession, root: str) -> DataFrame:
    return players.player_season_batting(_bat(spark, root))


def player_season_bowling(spark: SparkSession, root: str) -> DataFrame:
    return players.player_season_bowling(_bowl(spark, root))


def batter_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return players.batter_career_totals(_bat(spark, root))


def bowler_best_figures(spark: SparkSession, root: str) -> DataFrame:
    return players.bowler_best_figures(_bowl(spark, root))


def team_season_batting(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_season_batting(_bat(spark, root))


def venue_innings_profile(spark: SparkSession, root: str) -> DataFrame:
    return matches.venue_innings_profile(_bat(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return matches.head_to_head(_bat(spark, root))


def captain_batting(spark: SparkSession, root: str) -> DataFrame:
    return teams.captain_batting(_bat(spark, root))


def dismissal_kinds(spark: SparkSession, root: str) -> DataFrame:
    return quality.dismissal_kinds(_bat(spark, root))


def extras_per_innings(spark: SparkSession, root: str) -> DataFrame:
    return quality.extras_per_innings(_bowl(spark, root))


def card_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import write_reconciliation_review

    out = _work(spark, root, "card_reconciliation")
    return spark.read.parquet(write_reconciliation_review(_bat(spark, root), _bowl(spark, root), out))


def strike_rate_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.strike_rate_check(_bat(spark, root))


def economy_rate_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.economy_rate_check(_bowl(spark, root))


def player_team_moves(spark: SparkSession, root: str) -> DataFrame:
    return players.player_team_moves(_bat(spark, root), _bowl(spark, root))


def season_leading_players(spark: SparkSession, root: str) -> DataFrame:
    return players.season_leading_players(_bat(spark, root), _bowl(spark, root))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    return matches.season_summary(_bat(spark, root))


def home_away_record(spark: SparkSession, root: str) -> DataFrame:
    return matches.home_away_record(_bat(spark, root))


def boundary_share(spark: SparkSession, root: str) -> DataFrame:
    return teams.boundary_share(_bat(spark, root))


def player_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return players.player_identity_conflicts(_bat(spark, root), _bowl(spark, root))


def batter_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return players.batter_rolling_form(_bat(spark, root))


def fall_of_wickets(spark: SparkSession, root: str) -> DataFrame:
    return quality.fall_of_wickets(_bat(spark, root))


def approx_distinct_batters_per_city(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_batters_per_city(_bat(spark, root))


def strike_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.strike_rate_quantiles(_bat(spark, root))


# Jobs that write. Their folders live under the session's shared checkpoint
# directory, one set per input folder, so that runs over different inputs
# never share state.


def _work(spark: SparkSession, root: str, *parts: str) -> str:
    import hashlib

    from crease.storage import job_dir

    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, key, *parts)


def batting_card_load(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import load_cards, loaded_schema, read_card_table

    out = load_cards(tables.card_files(spark, root), "batting", _work(spark, root, "batting_card_load"))
    return read_card_table(spark, out, loaded_schema("batting"))


def bowling_card_load(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import load_cards, loaded_schema, read_card_table

    out = load_cards(tables.card_files(spark, root), "bowling", _work(spark, root, "bowling_card_load"))
    return read_card_table(spark, out, loaded_schema("bowling"))


def card_file_validation(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import validate_files

    return validate_files(tables.card_files(spark, root), _work(spark, root, "card_file_validation"))


def _upsert(spark: SparkSession, root: str, card: str) -> DataFrame:
    import uuid

    from crease.jobs import upsert_card_table

    seed = tables.read_table(spark, root, f"{card}_card")
    table_root = _work(spark, root, "upsert", uuid.uuid4().hex, f"{card}_card")
    from crease.jobs import read_card_table
    from crease.schemas import CARD_SCHEMAS

    out = upsert_card_table(spark, table_root, tables.card_files(spark, root), card, seed)
    return read_card_table(spark, out, CARD_SCHEMAS[card])


def batting_card_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _upsert(spark, root, "batting")


def bowling_card_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _upsert(spark, root, "bowling")


def season_analysis_run(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    from crease.jobs import run_season_analysis

    return run_season_analysis(_bat(spark, root), _bowl(spark, root), season, _work(spark, root, "season_analysis"))


def _stream_dirs(spark: SparkSession, root: str, name: str):
    import uuid

    base = _work(spark, root, name, uuid.uuid4().hex)
    return base, f"{base}/checkpoint"


def card_feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    from crease.streaming.card_feed import read_feed, stream_card_upsert

    base, ckpt = _stream_dirs(spark, root, "card_feed")
    return stream_card_upsert(spark, read_feed(spark, root), f"{base}/state", ckpt)


def live_innings_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    from crease.streaming.card_feed import read_feed, stream_innings_totals

    base, ckpt = _stream_dirs(spark, root, "live_innings")
    return stream_innings_totals(spark, read_feed(spark, root), f"{base}/totals", ckpt)


def feed_delivery_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    from crease.streaming.card_feed import read_feed, stream_delivery_volume

    base, ckpt = _stream_dirs(spark, root, "delivery_volume")
    return stream_delivery_volume(spark, read_feed(spark, root), f"{base}/volume", ckpt)


def chase_win_model(spark: SparkSession, root: str, test_season: int = DEFAULT_SEASON) -> DataFrame:
    from crease.plans.models import chase_win_model as fit_and_score

    return fit_and_score(_bat(spark, root), test_season)


def innings_totals(spark: SparkSession, root: str) -> DataFrame:
    return matches.innings_totals(_bat(spark, root))


def innings_share(spark: SparkSession, root: str) -> DataFrame:
    return matches.innings_share(_bat(spark, root))


def batter_vs_opponent(spark: SparkSession, root: str) -> DataFrame:
    return matches.batter_vs_opponent(_bat(spark, root))


def bowler_venue_economy(spark: SparkSession, root: str) -> DataFrame:
    return players.bowler_venue_economy(_bowl(spark, root))


def team_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    from crease.plans.models import team_strength_ratings as fit

    return fit(_bat(spark, root))


def venue_powerplay_profile(spark: SparkSession, root: str) -> DataFrame:
    return balls.venue_powerplay_profile(tables.balls(spark, root), _bat(spark, root))


def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    return balls.batter_bowler_matchups(tables.balls(spark, root))


def chase_progress(spark: SparkSession, root: str) -> DataFrame:
    return balls.chase_progress(tables.balls(spark, root))


def scorecard_from_balls(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import write_scorecards

    return spark.read.parquet(write_scorecards(tables.balls(spark, root), _work(spark, root, "scorecards")))


def player_registry(spark: SparkSession, root: str) -> DataFrame:
    from crease.sinks import write_result

    found = registry.player_registry(_bat(spark, root), _bowl(spark, root))
    return spark.read.parquet(write_result(found, _work(spark, root, "player_registry")))


def player_name_links(spark: SparkSession, root: str) -> DataFrame:
    return names.player_name_links(_bat(spark, root), _bowl(spark, root), tables.balls(spark, root))


#: How often the side of the match's fastest scorer wins, by season.
FASTEST_SCORER_WINS = """
SELECT leaders.season, COUNT(*) AS matches, COUNT_IF(current_innings = winner) AS leader_wins,
       COUNT_IF(current_innings = winner) / COUNT(*) AS share
FROM leaders JOIN results ON leaders.match_id = results.match_id
WHERE winner IS NOT NULL AND current_innings IS NOT NULL
GROUP BY leaders.season
"""


def sql_over_tables(spark: SparkSession, root: str, sql: str = FASTEST_SCORER_WINS) -> DataFrame:
    """Answer an SQL question over the cards, ``results`` (of matches) and ``leaders`` (on strike rate)."""
    bat = _bat(spark, root)
    derived = {"results": matches.match_results(bat), "leaders": notebook.top_batter_per_match(bat)}
    return run_sql(spark, sql, batting_card=bat, bowling_card=_bowl(spark, root), **derived)


def in_play_win_model(spark: SparkSession, root: str, test_season: int = DEFAULT_SEASON) -> DataFrame:
    """Chances after every over of a season's chases; the fitted model stays in the shared folder."""
    import uuid

    from crease.plans.models import in_play_win_model as fit_and_score

    path = _work(spark, root, "in_play_win_model", uuid.uuid4().hex)
    return fit_and_score(tables.balls(spark, root), _bat(spark, root), path, test_season)


def live_chase_state(spark: SparkSession, root: str) -> DataFrame:
    from crease.streaming.chases import read_balls, stream_chase_board

    base, ckpt = _stream_dirs(spark, root, "live_chases")
    return stream_chase_board(spark, read_balls(spark, root), f"{base}/board", ckpt)


def card_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new copy of both cards with all delivered files."""
    import uuid

    from crease.jobs import refresh_cards

    work = _work(spark, root, "refresh", uuid.uuid4().hex)
    return refresh_cards(spark, work, tables.card_files(spark, root), _bat(spark, root), _bowl(spark, root))


def league_model_build(spark: SparkSession, root: str) -> DataFrame:
    from crease.jobs import build_league_tables

    return build_league_tables(_bat(spark, root), _bowl(spark, root), _work(spark, root, "league"))


def player_form_as_of(spark: SparkSession, root: str) -> DataFrame:
    return league.player_form(_bat(spark, root), _bowl(spark, root))


def team_streaks(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_streaks(_bat(spark, root))


def dismissal_rank(spark: SparkSession, root: str) -> DataFrame:
    return rankings.dismissal_rank(tables.balls(spark, root))
