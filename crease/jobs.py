"""Jobs that write: card loads, validation with quarantine, card upserts, the season run.

Each job takes its input DataFrames or folders and an output location, and
can be rerun after a stop: every result is published whole by one Spark job
as a new attempt folder (see ``crease.sinks``), readers take the newest
complete attempt, nothing is appended or deleted, and table snapshots are
skipped once complete.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import to_int
from crease.plans import feeds, league, matches, notebook, players, quality, registry, standings
from crease.schemas import CARD_FIELDS, CARD_SCHEMAS, struct_of
from crease.sinks import new_attempt, read_folder, read_result, snapshot_data, snapshots, write_result, write_snapshot
from crease.sources.card_files import parse_card_files, validate_card_files
from crease.sources.csv_cards import (
    AS_WRITTEN, PUBLISHED_STANDINGS_FIELDS, published_standings, scan_any_standings, standings_files_by_layout,
)
from crease.sources.csv_records import read_csv_records
from crease.storage import materialize


def load_cards(files: DataFrame, card: str, out: str, valid: DataFrame | None = None) -> str:
    """Write the typed rows of the card's delivered files to ``out``, partitioned by season.

    With ``valid`` (the output of ``validate_card_files``), only records
    marked 'ok' are loaded. A rerun publishes a new complete attempt that
    readers take instead of the earlier one, so rows are never
    duplicated.
    """
    rows = parse_card_files(files, card)
    if valid is not None:
        ok = valid.where((F.col("card") == card) & (F.col("status") == "ok")).select("file_id", "record_no")
        rows = rows.join(ok, ["file_id", "record_no"], "left_semi")
    return write_card_table(rows, out)


CARD_PARTITION = ("season",)


def clustered(card: DataFrame) -> DataFrame:
    """Sort each partition by season and match before writing a card table.

    The table is partitioned by season, so a season filter reads one folder;
    within it Parquet keeps min and max per row group, so a match filter
    skips the row groups outside it. The sort is local to each task; nothing
    is shuffled.
    """
    return card.sortWithinPartitions("season", "match_id")


def write_card_table(card: DataFrame, path: str) -> str:
    """Publish a card table partitioned by season and clustered by match."""
    return write_result(clustered(card), path, CARD_PARTITION)


def loaded_schema(card: str) -> T.StructType:
    """Schema of a loaded card table: file_id, record_no, then the card's columns."""
    return struct_of([("file_id", T.LongType()), ("record_no", T.IntegerType())] + CARD_FIELDS[card])


def read_card_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A written card table in its schema's types and column order."""
    return read_folder(spark, folder, schema)


def validate_files(files: DataFrame, out: str) -> DataFrame:
    """Validate every file and record; write bad ones with their reason to ``out``/quarantine.

    Returns the full validation result, read back from ``out``/validation,
    so that loading can pass on only the good records.
    """
    spark = files.sparkSession
    v = validate_card_files(files)
    write_result(v, f"{out}/validation")
    done = read_result(spark, f"{out}/validation")
    write_result(done.where(F.col("status") == "bad"), f"{out}/quarantine")
    return done


def files_fingerprint(files: DataFrame) -> str | None:
    """An id for a set of delivered files: their count and a sum of 32-bit file_id hashes.

    Equal sets give equal ids whatever their order; a late file with a small
    file_id still changes the id. One aggregate row reaches the driver.
    """
    row = files.agg(
        F.count_distinct("file_id").alias("n"),
        F.sum(F.xxhash64("file_id").bitwiseAND(F.lit(0xFFFFFFFF))).alias("h"),
    ).first()
    return None if not row.n else f"{row.n}-{row.h}"


def upsert_card_table(spark: SparkSession, table_root: str, files: DataFrame, card: str, seed: DataFrame | None = None) -> str:
    """Merge delivered files into the card table kept as snapshots under ``table_root``.

    The most recently completed snapshot is the current table; before the
    first snapshot, ``seed`` is. Beside each snapshot lies the record of the
    file that every delivered match came from, so a run may pass new files
    alone or all files so far: an older file that arrives late never replaces
    a newer one, and files applied before change nothing. A run whose files
    were all applied by an earlier one writes no snapshot. Returns the current
    snapshot's data folder.
    """
    done = snapshots(spark, table_root)
    if not done and seed is None:
        raise ValueError(f"no table at {table_root} and no seed given")
    current = snapshot_data(spark, table_root, done[-1]) if done else None
    card_files = files.where(F.col("card") == card)
    fingerprint = files_fingerprint(card_files) or "empty"
    if current and (fingerprint == "empty" or fingerprint in done):
        return current
    records = materialize(feeds.delivered_records(card_files, card))  # so that bodies are parsed once
    won = feeds.newest_file_per_match(records).drop("files")
    table, winners = seed, won
    if current:
        applied = read_result(spark, f"{table_root}/winners/{done[-1]}")
        table = read_card_table(spark, current, CARD_SCHEMAS[card])
        won = materialize(feeds.newer_than(won, applied))
        winners = applied.join(won, "match_id", "left_anti").unionByName(won)
    write_result(winners, f"{table_root}/winners/{fingerprint}")
    merged = feeds.merge_deliveries(table, records, won, card)
    return write_snapshot(clustered(merged), table_root, fingerprint, CARD_PARTITION)


#: What a refresh republishes, for each season that its deliveries touch.
REFRESHED = {
    "player_season_batting": lambda bat, bowl: players.player_season_batting(bat),
    "player_season_bowling": lambda bat, bowl: players.player_season_bowling(bowl),
    "standings_from_cards": lambda bat, bowl: standings.standings_from_cards(bat),
}


def refresh_cards(spark: SparkSession, root: str, files: DataFrame, bat: DataFrame | None = None, bowl: DataFrame | None = None) -> DataFrame:
    """Merge delivered files into both card tables under ``root`` and republish the seasons they touch.

    Bad files and records go to ``root``/checks/quarantine with their reason.
    The tables are kept as by ``upsert_card_table`` in ``root``/batting_card
    and ``root``/bowling_card; before the first refresh they are ``bat`` and
    ``bowl``. Each result of ``REFRESHED`` is written to
    ``root``/<result>/season-<season> for touched seasons alone, so the
    others stay as they are. Returns how the result of every match in the batting files changed:
    ``new``, ``changed`` or ``same``, with the winner and both innings'
    runs before and after. A repeated run finds all of them the same.
    """
    validate_files(files, f"{root}/checks")
    before, after, touched = {}, {}, []
    for card, seed in (("batting", bat), ("bowling", bowl)):
        table = f"{root}/{card}_card"
        done = snapshots(spark, table)
        before[card] = read_card_table(spark, snapshot_data(spark, table, done[-1]), CARD_SCHEMAS[card]) if done else seed
        after[card] = read_card_table(spark, upsert_card_table(spark, table, files, card, seed), CARD_SCHEMAS[card])
        delivered = materialize(feeds.delivered_records(files, card).select("match_id").distinct())
        for rows in (before[card], after[card]):
            touched.append(rows.join(delivered, "match_id", "left_semi").select(to_int("season").alias("season")))
        if card == "batting":
            played = delivered
    seasons = reduce(DataFrame.union, touched).where("season IS NOT NULL").distinct().collect()
    for name, analysis in REFRESHED.items():
        result = analysis(after["batting"], after["bowling"])
        for (season,) in sorted(seasons):
            write_result(result.where(F.col("season") == season), f"{root}/{name}/season-{season}")

    report = played.join(before["batting"].select("match_id", F.lit(True).alias("known")).distinct(), "match_id", "left")
    total = F.coalesce("first_runs", F.lit(0)) + F.coalesce("second_runs", F.lit(0))
    for when, cards in (("old", before), ("new", after)):
        results = matches.match_results(cards["batting"].join(played, "match_id", "left_semi"))
        columns = [F.col("winner").alias(f"{when}_winner"), total.alias(f"{when}_total")]
        report = report.join(results.select("match_id", *columns, *(["season"] if when == "new" else [])), "match_id", "left")
    same = F.col("old_winner").eqNullSafe(F.col("new_winner")) & F.col("old_total").eqNullSafe(F.col("new_total"))
    status = F.when(F.col("known").isNull(), "new").when(same, "same").otherwise("changed")
    report = report.select("match_id", "season", "old_winner", "new_winner", "old_total", "new_total", status.alias("status"))
    return spark.read.parquet(write_result(report, f"{root}/changes"))


def write_reconciliation_review(bat: DataFrame, bowl: DataFrame, out: str) -> str:
    """Write every innings' reconciliation to ``out``/all and those that don't reconcile to ``out``/review.

    Returns the folder of the former, so both come from one pass over the cards.
    """
    every = write_result(quality.card_reconciliation(bat, bowl), f"{out}/all")
    write_result(bat.sparkSession.read.parquet(every).where(F.col("status") == "mismatch"), f"{out}/review")
    return every


SEASON_RESULTS = [
    "team_match_city_stats",
    "team_city_means",
    "innings_and_match_runs",
    "top_batter_per_match",
    "top_bowler_per_match",
    "match_leaders",
    "city_max_strike_rate",
    "city_top_batter_stats",
]


def run_season_analysis(bat: DataFrame, bowl: DataFrame, season: int, out: str, resume: bool = False) -> DataFrame:
    """Run the notebook's analyses for a season, one folder per result.

    Each result goes to ``out``/<result>/season-<season>; a new run
    publishes newer attempts there, which replace that season's earlier run
    for every reader. Results that build on others are computed from the
    folders already written (leaders from the top batters and bowlers, city
    views from the leaders, means from the match-city stats), so the cards
    are scanned four times, and each written folder cuts the lineage of the
    results after it. With ``resume`` a result whose folder is complete is
    kept and only missing results are computed. Returns one row per result
    with its row count, read from what was written.
    """
    from crease.sinks import is_complete

    spark = bat.sparkSession
    path = {name: f"{out.rstrip('/')}/{name}/season-{season}" for name in SEASON_RESULTS}

    def read(name: str) -> DataFrame:
        return read_result(spark, path[name])

    steps = [
        ("team_match_city_stats", lambda: notebook.team_match_city_stats(bat, season)),
        ("team_city_means", lambda: notebook.team_city_means_from(read("team_match_city_stats"))),
        ("innings_and_match_runs", lambda: notebook.innings_and_match_runs(bat)),
        ("top_batter_per_match", lambda: notebook.top_batter_per_match(bat)),
        ("top_bowler_per_match", lambda: notebook.top_bowler_per_match(bowl)),
        ("match_leaders", lambda: notebook.leaders_from(read("top_batter_per_match"), read("top_bowler_per_match"))),
        ("city_max_strike_rate", lambda: notebook.city_max_from(read("match_leaders"))),
        ("city_top_batter_stats", lambda: notebook.city_stats_from(read("top_batter_per_match"))),
    ]
    counts = []
    for name, build in steps:
        if not (resume and is_complete(spark, path[name])):
            write_result(build(), path[name])
        counts.append(read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_standings(standings_files: DataFrame, out: str) -> str:
    """Write the standings table: published rows with identical copies collapsed."""
    return write_result(standings.standings_load(standings_files), out)


def write_clean_batting(bat: DataFrame, out: str) -> str:
    """Write the cleaned batting table used by the season analyses."""
    from crease.plans.cleaning import batting_card_clean

    return write_card_table(batting_card_clean(bat), out)


def write_repaired_batting(bat: DataFrame, balls: DataFrame, out: str) -> str:
    """Write the repaired batting card, and rows that name no match to ``quarantine`` under ``out``."""
    from crease.plans.cleaning import repair_batting_card

    write_result(bat.where("match_id IS NULL").distinct(), f"{out}/quarantine")
    return write_card_table(repair_batting_card(bat, balls), f"{out}/repaired")


def import_csv(spark: SparkSession, batting, bowling, standings, out: str) -> str:
    """Turn batting, bowling and standings CSV files into the tables that the analyses read.

    Each path is a file, a folder or a list of them; standings may be in the
    published layout or the table's own. Returns the new folder under ``out`` that holds the tables.
    """
    root = new_attempt(out)
    for card, paths in (("batting", batting), ("bowling", bowling)):
        read_csv_records(spark, CARD_SCHEMAS[card], paths, AS_WRITTEN).write.parquet(f"{root}/{card}_card.parquet")
    scan_any_standings(spark, standings).write.parquet(f"{root}/standings.parquet")
    return root


def import_published_standings(spark: SparkSession, paths, out: str) -> DataFrame:
    """Import league tables from published files and check them against their own figures.

    Writes the standings table to ``out``/standings (files in the table's own
    layout are accepted and go there too), and rows that contradict
    themselves to ``out``/contradictions. Returns the published rows, each once.
    """
    write_result(scan_any_standings(spark, paths), f"{out}/standings")
    files, _ = standings_files_by_layout(spark, paths)
    published = published_standings(spark, files, **AS_WRITTEN) if files else spark.createDataFrame([], struct_of(PUBLISHED_STANDINGS_FIELDS))
    published = spark.read.parquet(write_result(published, f"{out}/published"))
    write_result(standings.contradictions(published), f"{out}/contradictions")
    return published


def write_scorecards(balls: DataFrame, out: str) -> str:
    """Write both scorecards of every match in a ball-by-ball record; returns the batting card's folder."""
    from crease.plans.balls import batting_scorecard, bowling_scorecard

    write_result(bowling_scorecard(balls), f"{out}/bowling")
    return write_result(batting_scorecard(balls), f"{out}/batting")


def build_league_tables(bat: DataFrame, bowl: DataFrame, out: str) -> DataFrame:
    """Write both cards as linked tables for dashboards; returns the facts, one row per player and match.

    ``out``/player_matches has the facts, ``out``/matches every match on
    either card with its result, ``out``/teams each team code with its names
    by season and ``out``/players the registry. Raises ValueError if a fact names a
    match, team or player without a row of its own.
    """
    spark = bat.sparkSession
    results = matches.match_results(bat).drop("season")
    once = [materialize(league.different_rows(card, path)) for card, path in ((bat, "link"), (bowl, "href"))]  # whole rows are compared once
    written = {
        "player_matches": league.player_matches(*once, copies=False),
        "matches": league.match_seasons(bat, bowl).join(results, "match_id", "left"),
        "teams": league.team_codes(*once, copies=False),
        "players": registry.player_registry(*once, copies=False),
    }
    written = {name: spark.read.parquet(write_result(rows, f"{out}/{name}")) for name, rows in written.items()}
    facts = written["player_matches"]
    for name, key in (("matches", "match_id"), ("teams", "team_code"), ("players", "player_no")):
        lost = facts.where(F.col(key).isNotNull()).join(written[name], key, "left_anti").select(key).limit(1).collect()
        if lost:
            raise ValueError(f"{key} {lost[0][0]} has facts but no row in {name}")
    return facts
