"""Damage found by the hash trees, against a comparison of all records."""

from pyspark.sql import functions as F

from crease.llm import archive

RECORDS = "file bigint, offset bigint, record string, at int"


def test_finds_every_difference_and_nothing_else(spark):
    # Invented records; the second replica is deliberately damaged.
    whole = {(f, 40_000 * i): f"record {f} {i}" for f in range(3) for i in range(60)}
    other = dict(whole)
    other[0, 80_000] = "damaged"
    del other[0, 40_000 * 59], other[1, 0]
    other[1, 7], other[5, 900_000_000] = "new", "a new file"
    frame = lambda rows: spark.createDataFrame([(*k, v, 0) for k, v in rows.items()] * 2 + [(None, 1, "x", 0), (1, None, "x", 0)], RECORDS)
    got = {(r["file"], r["offset"]): r["status"] for r in archive.differing_records(frame(whole), frame(other)).collect()}
    assert got == {(0, 80_000): "changed", (0, 2_360_000): "missing", (1, 0): "missing", (1, 7): "added", (5, 900_000_000): "added"}
    assert archive.differing_records(frame(whole), frame(whole)).count() == 0
    assert archive.differing_records(frame({}).limit(0), frame({}).limit(0)).count() == 0


def test_layout_gives_consecutive_offsets(spark):
    pages = spark.createDataFrame([(1, "u", "é"), (2, None, None), (None, "u", "x")], "page_id bigint, url string, html string")
    rows = archive.laid_out(pages).select("offset", F.octet_length("record").alias("n")).orderBy("offset").collect()
    assert [r["offset"] for r in rows] == [0, rows[0]["n"], rows[0]["n"] + rows[1]["n"]]
    assert "Content-Length: 2\r\n\r\né\r\n\r\n" in "".join(r["record"] for r in archive.laid_out(pages).collect())
