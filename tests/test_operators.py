"""Generic operators and the command-line entry on small hand-made frames."""

import tempfile

from crease.__main__ import analyses, main
from crease.operators.ordering import asc, best_row_per_key, desc_nan_high_null_low
from crease.operators.relational import partition_total, sql_over_tables
from crease.sinks import read_result
from tests.conftest import data_dir, rows_of


def test_sql_over_tables_and_partition_total(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (None, 4.0), (None, 5.0)], "k long, v double")
    totals = {(r.k, r.v): r.t for r in partition_total(df, ["k"], "v", "t").collect()}
    assert totals == {(1, 2.0): 5.0, (1, 3.0): 5.0, (None, 4.0): 9.0, (None, 5.0): 9.0}
    got = sql_over_tables(spark, "SELECT k, COUNT(*) AS n FROM vals GROUP BY k", vals=df)
    assert {(r.k, r.n) for r in got.collect()} == {(1, 2), (None, 2)}


def test_sql_leaves_the_sessions_views_alone(spark):
    spark.range(3).createOrReplaceTempView("vals")
    before = {t.name for t in spark.catalog.listTables()}
    sql = "WITH big AS (SELECT * FROM vals WHERE v > 1) SELECT v FROM big ORDER BY v DESC; "
    assert [r.v for r in sql_over_tables(spark, sql, vals=spark.createDataFrame([(1,), (2,), (3,)], "v int")).collect()] == [3, 2]
    assert {t.name for t in spark.catalog.listTables()} == before
    assert spark.table("vals").count() == 3
    spark.catalog.dropTempView("vals")


def test_best_row_per_key_orders_nan_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "z"), ("a", float("nan"), "y"), ("a", None, "x"), ("b", None, "w"), ("b", 2.0, "v"), ("b", 2.0, "u")],
        "k string, v double, name string",
    )
    got = {r.k: r.name for r in best_row_per_key(df, ["k"], desc_nan_high_null_low("v") + asc("name"), ["name"]).collect()}
    assert got == {"a": "y", "b": "u"}


def test_command_line_publishes_a_result(spark, capsys):
    assert "team_match_city_stats" in analyses()
    out = tempfile.mkdtemp(prefix="crease-cli-")
    main(["team_match_city_stats", data_dir("sf0.001"), out, "--param", "season=2023"])
    assert read_result(spark, f"{out}/team_match_city_stats").count() > 0


def test_command_line_starts_from_csv_files(spark):
    root, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="crease-cli-")
    files = [f"{folder}/{name}" for name in ("batting_card", "bowling_card", "standings")]
    for path in files:
        table = spark.read.parquet(f"{root}/{path.rsplit('/', 1)[-1]}.parquet")
        table.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    main(["team_match_city_stats", f"{folder}/tables", f"{folder}/out", "--csv", *files])
    got = read_result(spark, f"{folder}/out/team_match_city_stats")
    assert rows_of(got.collect()) == rows_of(analyses()["team_match_city_stats"](spark, root).collect())
