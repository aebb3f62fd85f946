"""Parsing and validating delivered card files, against Python's csv module."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease import tables
from crease.schemas import BATTING_COLUMNS, BOWLING_COLUMNS, CARD_FILES_SCHEMA
from crease.sources.card_files import parse_card_files, validate_card_files
from tests.conftest import data_dir

HEADER_BAT = ",".join(BATTING_COLUMNS)
HEADER_BOWL = "Season,Match ID,Match,Home,Away,Bowling Team,Venue,City,Country,Innings,Bowler,Name,O,M,R,W,Econ,0s,4s,6s,WD,NB,Capt,URL"


def bat_record(match="7", name="Ann Lee", runs="12.0", minutes="20", sr="120.0", note="fine", captain="False"):
    fields = ["2023.0", match, "AA v BB", "Aa", "Bb", "Ground", "Town", "Land", "Aa", "1.0", "A Lee", name, runs,
              "10.0", minutes, "1.0", "0.0", sr, captain, "false", "12/1", "3.2", "b X", note, "/players/ann-lee-1"]
    return ",".join(fields)


# Made-up delivered files for the test: quoting, line ends, bad values, cut-off and junk bodies.
BODIES = {
    1: ("batting", HEADER_BAT + "\n" + bat_record() + "\n" + bat_record(note='"said ""hi"", then\nleft"') + "\n"),
    2: ("batting", "\ufeff" + HEADER_BAT + "\r\n" + bat_record(match="8", minutes="12.0") + "\r\n" + bat_record(match="8", runs="-", sr="NaN", captain="TRUE") + "\r\n"),
    3: ("batting", HEADER_BAT + "\n" + bat_record(match="9") + "\n" + ",".join(bat_record(match="9").split(",")[:10])),
    4: ("batting", ""),
    5: ("bowling", "<html><body>502 Bad Gateway</body></html>\n<p>try again</p>"),
    6: ("bowling", HEADER_BOWL + "\n2023.0,7,AA v BB,Aa,Bb,Bb,Ground,Town,Land,1,C Roe,Cy Roe,3.4,0,30,2,8.18,7,3,1,1,0,false,/players/cy-roe-2\n"
        "2023.0,,AA v BB,Aa,Bb,Bb,Ground,Town,Land,1,D Roe,  ,4.0,0,30,2,7.5,7,3,1,1,0,false,/p/d\n"
        "2023.0,7,AA v BB,Aa,Bb,Bb,Ground,Town,Land,1,E Roe,Ed Roe,4.0,0,30,2,7.5,7,3,1,1,0,false,/p/e,extra\n"),
    7: ("batting", HEADER_BAT + "\n" + bat_record(match="10", note='"cut off mid quote')),
}


@pytest.fixture(scope="module")
def files(spark):
    t0 = dt.datetime(2023, 4, 1, 10, 0)
    rows = [(fid, f"{card}/f{fid}.csv", card, t0, t0 + dt.timedelta(hours=fid), body) for fid, (card, body) in BODIES.items()]
    return spark.createDataFrame(rows, CARD_FILES_SCHEMA)


def python_records(body: str):
    body = body[1:] if body.startswith("\ufeff") else body
    recs = list(csv.reader(io.StringIO(body, newline="")))
    return [r for r in recs[1:] if r]


def test_records_and_text_match_python_csv(files):
    got = {}
    for r in parse_card_files(files, "batting").collect():
        got.setdefault(r.file_id, []).append(r)
    for fid, (card, body) in BODIES.items():
        if card != "batting":
            continue
        want = python_records(body)
        rows = sorted(got.get(fid, []), key=lambda r: r.record_no)
        assert len(rows) == len(want), fid
        for r, w in zip(rows, want):
            assert r.fullName == (w[11] or None if len(w) > 11 else None)
            assert r.commentary == (w[23] or None if len(w) > 23 else None)


def test_permissive_values(files):
    rows = {(r.file_id, r.record_no): r for r in parse_card_files(files, "batting").collect()}
    assert rows[(1, 2)].commentary == 'said "hi", then\nleft'
    assert rows[(2, 1)].minutes is None and rows[(2, 1)].runs == 12.0
    r = rows[(2, 2)]
    assert r.runs is None and r.strikeRate != r.strikeRate and r.captain is True
    assert rows[(3, 2)].innings_id == 1.0 and rows[(3, 2)].fullName is None
    # an unterminated quote runs to the end of the body, as in Python's csv module
    assert rows[(7, 1)].commentary == "cut off mid quote,/players/ann-lee-1" and rows[(7, 1)].link is None
    assert 4 not in {k[0] for k in rows}
    assert float(rows[(1, 1)].runningOver) == 3.2


def test_bowling_parse_binds_by_position(files):
    rows = {r.record_no: r for r in parse_card_files(files.where("file_id = 6"), "bowling").collect()}
    assert rows[1].overs == 3.4 and rows[1].fullName == "Cy Roe" and rows[1].href == "/players/cy-roe-2"
    assert rows[2].match_id is None
    assert rows[3].href == "/p/e"


def test_validation_reasons(files):
    got = {(r.file_id, r.record_no): (r.status, r.reason) for r in validate_card_files(files).collect()}
    assert got[(1, 1)] == ("ok", None) and got[(1, 2)] == ("ok", None)
    assert got[(2, 1)] == ("bad", "bad_value")
    assert got[(2, 2)] == ("ok", None)
    assert got[(3, 2)] == ("bad", "field_count")
    assert got[(4, 0)] == ("bad", "bad_file")
    assert got[(5, 0)] == ("bad", "bad_file")
    assert got[(6, 1)] == ("ok", None)
    assert got[(6, 2)] == ("bad", "missing_key")
    assert got[(6, 3)] == ("bad", "field_count")
    assert got[(7, 1)] == ("bad", "field_count")


def test_generated_files_match_python_csv(spark):
    f = tables.card_files(spark, data_dir("sf0.01"))
    for card in ("batting", "bowling"):
        got = sorted((r.file_id, r.record_no, r.fullName) for r in parse_card_files(f, card).collect())
        want = []
        for r in f.where(F.col("card") == card).collect():
            for i, rec in enumerate(python_records(r.body or ""), start=1):
                want.append((r.file_id, i, (rec[11] or None) if len(rec) > 11 else None))
        assert got == sorted(want)


def _py_value(raw, dtype):
    """Independent typing rules for one CSV field ('' is missing)."""
    import math
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from pyspark.sql import types as T

    if raw is None or raw == "":
        return None
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DoubleType):
        if raw == "NaN":
            return math.nan
        if re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", raw):
            return float(raw)
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        if re.fullmatch(r"[+-]?[0-9]+", raw):
            v = int(raw)
            limit = 2**31 if isinstance(dtype, T.IntegerType) else 2**63
            return v if -limit <= v < limit else None
        return None
    if isinstance(dtype, T.BooleanType):
        return {"true": True, "false": False}.get(raw.lower())
    if isinstance(dtype, T.DecimalType):
        try:
            return Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
    raise TypeError(dtype)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_and_validation_match_brute_force(spark, scale):
    from crease.schemas import CARD_FIELDS

    f = tables.card_files(spark, data_dir(scale))
    loaded = {}
    for card in ("batting", "bowling"):
        for r in parse_card_files(f, card).collect():
            loaded[(r.file_id, r.record_no)] = r
    status = {(r.file_id, r.record_no): (r.status, r.reason) for r in validate_card_files(f).collect()}
    for fr in f.collect():
        fields = CARD_FIELDS.get(fr.card)
        body = fr.body or ""
        text = body[1:] if body.startswith("\ufeff") else body
        recs = list(csv.reader(io.StringIO(text, newline="")))
        header_ok = bool(body) and fields is not None and bool(recs) and len(recs[0]) == len(fields)
        if not header_ok:
            assert status[(fr.file_id, 0)] == ("bad", "bad_file")
        for i, rec in enumerate(recs[1:], start=1):
            if rec == []:
                continue
            typed = [_py_value(rec[j] if j < len(rec) else None, dt) for j, (_, dt) in enumerate(fields)]
            row = loaded[(fr.file_id, i)]
            assert all(_same(a, b) for a, b in zip(typed, list(row)[2:])), (fr.file_id, i)
            if not header_ok:
                continue
            names = [n for n, _ in fields]
            key_blank = any((rec[names.index(k)] if names.index(k) < len(rec) else "").strip() == "" for k in ("match_id", "fullName"))
            bad_value = any(
                j < len(rec) and rec[j] not in ("", "-") and typed[j] is None
                for j, (_, dt) in enumerate(fields)
            )
            want = (
                ("bad", "field_count") if len(rec) != len(fields)
                else ("bad", "missing_key") if key_blank
                else ("bad", "bad_value") if bad_value
                else ("ok", None)
            )
            assert status[(fr.file_id, i)] == want, (fr.file_id, i)


TEXT = st.one_of(st.text(alphabet=list('ab ,"\r\n;é-'), max_size=12), st.sampled_from(["NaN", "12.0", " a", "b "]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, st.sampled_from(["\n", "\r\n"])), min_size=1, max_size=6))
def test_random_quoted_text_round_trips(spark, records):
    # made-up records: random text in the name and commentary fields, written by Python's csv module
    out = io.StringIO()
    w = csv.writer(out, lineterminator=records[0][2])
    w.writerow(BATTING_COLUMNS)
    for name, note, _ in records:
        fields = ["2023.0", "7", "AA v BB", "Aa", "Bb", "G", "T", "L", "Aa", "1.0", "A", name, "1.0", "2.0", "3",
                  "0.0", "0.0", "50.0", "false", "true", "1/1", "0.1", "b X", note, "/p/a-1"]
        w.writerow(fields)
    body = out.getvalue()
    t0 = dt.datetime(2023, 4, 1)
    files = spark.createDataFrame([(1, "f.csv", "batting", t0, t0, body)], CARD_FILES_SCHEMA)
    got = sorted((r.record_no, r.fullName, r.commentary) for r in parse_card_files(files, "batting").collect())
    want = [(i, rec[11] or None, rec[23] or None) for i, rec in enumerate(python_records(body), start=1)]
    assert got == want
