"""Physical plans: filters reach the scan, top-1 is a partial aggregate, no Python in the hot path."""

from crease import runners
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_is_pushed_to_the_scan(spark):
    p = plan(runners.team_match_city_stats(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2023.0)]" in p
    assert "ReadSchema: struct<season:double,match_id:bigint,city:string,current_innings:string,runs:double" in p
    assert "commentary" not in p


def test_top_one_is_a_partial_aggregate_without_a_window(spark):
    p = plan(runners.top_batter_per_match(spark, data_dir("sf0.01")))
    assert "partial_min" in p
    assert "Window" not in p


def test_no_python_udfs_in_analyses(spark):
    root = data_dir("sf0.01")
    for name in ["match_leaders", "innings_leaders", "standings_from_cards", "card_reconciliation", "player_season_bowling", "season_leading_players"]:
        p = plan(getattr(runners, name)(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_card_parsing_stays_in_the_jvm(spark):
    from crease import tables
    from crease.sources.card_files import parse_card_files

    p = plan(parse_card_files(tables.card_files(spark, data_dir("sf0.01")), "batting"))
    assert "Python" not in p


def test_no_pairwise_joins_in_any_analysis(spark):
    import inspect

    writers = {
        "batting_card_load", "bowling_card_load", "card_file_validation", "batting_card_upsert",
        "bowling_card_upsert", "season_analysis_run", "card_feed_stream_upsert", "live_innings_totals_stream",
        "feed_delivery_volume_stream", "chase_win_model", "team_strength_ratings", "standings_load",
        "batting_card_clean", "card_reconciliation",
    }
    root = data_dir("sf0.01")
    names = [n for n, f in vars(runners).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == runners.__name__]
    for name in sorted(set(names) - writers):
        p = plan(getattr(runners, name)(spark, root))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_validation_splits_each_body_once(spark):
    from crease import tables
    from crease.sources.card_files import validate_card_files

    p = plan(validate_card_files(tables.card_files(spark, data_dir("sf0.01"))))
    assert p.count("Generate ") == 1
    assert "Join" not in p
