"""CSV files cut into many blocks come back whole, wherever a cut falls."""

import tempfile

import pytest

from crease.schemas import STANDINGS_SCHEMA
from crease.sources.csv_cards import AS_WRITTEN
from crease.sources.csv_records import csv_records, read_csv_records


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for name in names:
        spark.conf.set(name, 50)
    yield spark
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_across_blocks(small_blocks, line_end):
    # made up: names with line breaks, quotes and commas; one is longer than two blocks
    names = ["Foxes", 'The "Old"\nFoxes, ', "Hill\r\n\nHerons", "Inland\n" + "Rooks \n" * 20, " Rooks\r"] * 4
    rows = [(2000 + i, name, "X", i, None, 0, None, "1/2") for i, name in enumerate(names)]
    path = tempfile.mkdtemp(prefix="crease-csv-") + "/made up.csv"
    with open(path, "w", newline="") as f:
        f.write('season,"na\nme",c,w,l,n,f,a' + line_end)
        for season, name, code, won, *_ in rows:
            f.write(f'{season},"{name.replace(chr(34), chr(34) * 2)}",{code},{won},?,0,,1/2{line_end}')
    assert csv_records(small_blocks, path).rdd.getNumPartitions() > 10
    got = read_csv_records(small_blocks, STANDINGS_SCHEMA, path, AS_WRITTEN)
    assert sorted(tuple(r) for r in got.collect()) == rows
