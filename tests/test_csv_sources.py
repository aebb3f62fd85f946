"""CSV scans: exact round trips through files and the reader's permissive rules."""

import os
import tempfile

import pytest

from crease import __main__, jobs, tables
from crease.plans import standings
from crease.sinks import read_result
from crease.sources.csv_cards import scan_any_standings, scan_batting_card, scan_bowling_card, scan_standings
from tests.conftest import data_dir, rows_of


def test_card_csv_round_trip(spark):
    root = data_dir("sf0.001")
    for name, scan in (("batting_card", scan_batting_card), ("bowling_card", scan_bowling_card)):
        t = tables.read_table(spark, root, name)
        out = tempfile.mkdtemp(prefix="crease-csv-") + f"/{name}"
        (
            t.write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(out)
        )
        back = scan(spark, out, multiLine=True, escape='"')
        assert back.columns == t.columns
        assert rows_of(back.collect()) == rows_of(t.collect())


def test_permissive_scan_keeps_bad_rows(spark):
    d = tempfile.mkdtemp(prefix="crease-csv-")
    # made-up file: renamed header, '-' in a double, '12.0' in an integer, a short row
    rows = [
        "S,Id,Match,H,A,Team,V,C,K,Inn,N,Full,O,M,R,W,E,D,F4,S6,WD,NB,Cap,U",
        "2023,5,AA v BB,Aa,Bb,Bb,G,T,L,1,X,Xi Yo,3.4,0,30,2,-,12.0,1,0,0,0,True,/p/x-1",
        "2023,6,AA v BB",
    ]
    with open(f"{d}/b.csv", "w") as f:
        f.write("\n".join(rows) + "\n")
    got = scan_bowling_card(spark, d).collect()
    assert len(got) == 2
    assert got[0].overs == 3.4 and got[0].economyRate is None and got[0].dots is None and got[0].captain is True
    assert got[1].match_id == 6 and got[1].fullName is None


def test_published_standings_scan_collapses_overlap(spark):
    d = tempfile.mkdtemp(prefix="crease-csv-")
    head = "season,rank,name,short_name,matchesplayed,matcheswon,matcheslost,noresult,matchpoints,nrr,for,against"
    # invented teams in two overlapping files; both rows are worked out by hand
    foxes = "2031,1,Harbour Foxes,HFX,10,7,2,1,15,0.667,1200/150.0,1100/150.0"  # 8 runs an over against 7 1/3
    rooks = "2031,2,Inland Rooks,IRK,10,4,6,0,8,-0.5,900/120.0,960/120.0"  # 7.5 runs an over against 8
    a, b = [head, foxes, rooks], [head, rooks]
    for name, lines in (("all.csv", a), ("one.csv", b)):
        with open(f"{d}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    st = scan_standings(spark, [f"{d}/all.csv", f"{d}/one.csv"])
    assert st.count() == 2
    ranked = {r.short_name: (r.points, r.nrr, r.rank) for r in standings.standings_ranked(st).collect()}
    assert ranked == {"HFX": (15, 0.667, 1), "IRK": (8, -0.5, 2)}


PUBLISHED = "season,rank,name,short_name,matchesplayed,matcheswon,matcheslost,noresult,matchpoints,nrr,for,against"
OWN = "season,name,short_name,matcheswon,matcheslost,noresult,for,against"


def written(name: str, *lines: str) -> str:
    path = f"{tempfile.mkdtemp(prefix='crease-csv-')}/{name}"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_standings_in_either_layout(spark):
    # invented teams
    published = written("league table.csv", PUBLISHED, '2031,1,"Foxes, Harbour",HFX,10,7,2,1,15,0.667,1200/150.0,1100/150.0')
    own = written("own.csv", OWN, "2031,Inland Rooks ,IRK,4,6,0,900/120.0,960/120.0", "2030,Inland Rooks,IRK,1,0,0,-,")
    got = sorted(tuple(r) for r in scan_any_standings(spark, [published, own, published]).collect())
    assert got == [
        (2030, "Inland Rooks", "IRK", 1, 0, 0, "-", None),
        (2031, "Foxes, Harbour", "HFX", 7, 2, 1, "1200/150.0", "1100/150.0"),
        (2031, "Inland Rooks ", "IRK", 4, 6, 0, "900/120.0", "960/120.0"),
    ]
    with pytest.raises(ValueError, match="3 columns"):
        scan_any_standings(spark, [own, written("other.csv", "season,team,points", "2031,IRK,8")])


def test_published_figures_are_checked(spark):
    # invented teams: one right row, one with wrong points and rate, one whose runs are missing
    path = written(
        "table.csv",
        PUBLISHED,
        "2031,1,Harbour Foxes,HFX,10,7,2,1,15,0.667,1200/150.0,1100/150.0",
        "2031,2,Inland Rooks,IRK,10,4,6,0,9,0.5,900/120.0,960/120.0",
        "2031,3,Hill Herons,HHN,9,2,8,0,4,0.1,-,960/120.0",
    )
    out = tempfile.mkdtemp(prefix="crease-import-")
    assert jobs.import_published_standings(spark, path, out).count() == 3
    assert read_result(spark, f"{out}/standings").count() == 3
    wrong = {r.short_name: r for r in read_result(spark, f"{out}/contradictions").collect()}
    assert {k: r.reasons for k, r in wrong.items()} == {"IRK": ["matchpoints", "nrr"], "HHN": ["matchesplayed"]}
    assert (wrong["IRK"].right_matchpoints, wrong["IRK"].right_nrr, wrong["HHN"].right_matchesplayed) == (8, -0.5, 10)


def test_command_imports_published_files_and_finds_match_leaders(spark, capsys):
    root, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="crease-command-")
    cards = []
    for name in ("batting_card", "bowling_card"):
        cards.append(f"{out}/{name}")
        tables.read_table(spark, root, name).write.options(header=True, escape='"').csv(cards[-1])
    table = written("table.csv", PUBLISHED, "2031,1,Harbour Foxes,HFX,10,7,2,1,15,0.667,1200/150.0,1100/150.0")  # invented
    __main__.main([f"{out}/tables", f"{out}/results", "--csv", *cards, table])
    imported, result = capsys.readouterr().out.split()
    assert [r.name for r in tables.standings(spark, imported).collect()] == ["Harbour Foxes"]
    assert os.path.basename(os.path.dirname(result)) == "match_leaders" and spark.read.parquet(result).count() > 0
