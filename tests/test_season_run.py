"""The season run writes every result and reports the row counts of the queries."""

import tempfile

from crease import runners, tables
from crease.jobs import run_season_analysis
from crease.sinks import is_complete, read_result
from tests.conftest import data_dir, rows_of


def test_season_run_counts_and_contents(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="crease-season-")
    bat, bowl = tables.batting(spark, root), tables.bowling(spark, root)
    got = {r.result: r.row_count for r in run_season_analysis(bat, bowl, 2023, out).collect()}
    for name, n in got.items():
        q = getattr(runners, name)(spark, root)
        assert n == q.count(), name
        written = read_result(spark, f"{out}/{name}/season-2023")
        assert rows_of(written.collect()) == rows_of(q.collect()), name
    assert len(got) == 8


def test_season_run_resumes(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="crease-season-")
    bat, bowl = tables.batting(spark, root), tables.bowling(spark, root)
    first = sorted(map(tuple, run_season_analysis(bat, bowl, 2023, out).collect()))
    again = sorted(map(tuple, run_season_analysis(bat, bowl, 2023, out, resume=True).collect()))
    assert first == again
    assert all(is_complete(spark, f"{out}/{r[0]}/season-2023") for r in first)


def test_jobs_never_remove_existing_files(spark):
    import os

    from crease.sinks import publish

    out = tempfile.mkdtemp(prefix="crease-keep-")
    keep = os.path.join(out, "notes.txt")
    with open(keep, "w") as f:
        f.write("kept")
    df = spark.range(3)
    first = publish(df, out)
    second = publish(df, out)
    assert first != second and os.path.exists(keep)
    assert read_result(spark, out).count() == 3


def test_validated_load_and_review_table(spark):
    from pyspark.sql import functions as F

    from crease.jobs import load_cards, validate_files, write_reconciliation_review
    from crease.plans.quality import card_reconciliation

    root = data_dir("sf0.01")
    files = tables.card_files(spark, root)
    out = tempfile.mkdtemp(prefix="crease-load-")
    valid = validate_files(files, f"{out}/checks")
    quarantine = read_result(spark, f"{out}/checks/quarantine")
    assert quarantine.count() == valid.where("status = 'bad'").count() > 0
    loaded = spark.read.parquet(load_cards(files, "batting", f"{out}/batting", valid))
    ok = valid.where("card = 'batting' AND status = 'ok'")
    assert sorted(map(tuple, loaded.select("file_id", "record_no").collect())) == sorted(map(tuple, ok.select("file_id", "record_no").collect()))
    bat, bowl = tables.batting(spark, root), tables.bowling(spark, root)
    every = spark.read.parquet(write_reconciliation_review(bat, bowl, f"{out}/reconciled"))
    assert rows_of(every.collect()) == rows_of(card_reconciliation(bat, bowl).collect())
    review = read_result(spark, f"{out}/reconciled/review")
    want = card_reconciliation(bat, bowl).where(F.col("status") == "mismatch")
    assert rows_of(review.collect()) == rows_of(want.collect())


def test_card_tables_partition_by_season_round_trip(spark):
    from crease.jobs import read_card_table, write_card_table
    from crease.schemas import BATTING_COLUMNS, BATTING_SCHEMA
    from tests.conftest import card_frame

    # made-up rows with NaN, NULL and ordinary seasons
    rows = [dict(season=float("nan"), match_id=1), dict(season=None, match_id=2), dict(season=2023.0, match_id=3, commentary='a, "b"')]
    df = card_frame(spark, BATTING_SCHEMA, rows)
    out = write_card_table(df, tempfile.mkdtemp(prefix="crease-part-") + "/t")
    back = read_card_table(spark, out, BATTING_SCHEMA)
    assert back.columns == BATTING_COLUMNS
    assert rows_of(back.collect()) == rows_of(df.collect())
    assert any(name.startswith("season=") for name in __import__("os").listdir(out.replace("file:", "")))
