"""Scanning card and standings CSV files with Spark's CSV reader.

Columns bind by position under the fixed schema (header names are ignored),
and a value that does not parse becomes NULL while its row is kept. Reader
options pass through: ``multiLine=True, escape='"'`` keeps quoted line
breaks and doubled quotes inside one record, at the cost of reading each
file in one task.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.schemas import BATTING_SCHEMA, BOWLING_SCHEMA, STANDINGS_FIELDS, STANDINGS_SCHEMA, struct_of

# The published standings files: the league table's twelve columns in order.
PUBLISHED_STANDINGS_FIELDS = [
    ("season", T.IntegerType()),
    ("rank", T.IntegerType()),
    ("name", T.StringType()),
    ("short_name", T.StringType()),
    ("matchesplayed", T.IntegerType()),
    ("matcheswon", T.IntegerType()),
    ("matcheslost", T.IntegerType()),
    ("noresult", T.IntegerType()),
    ("matchpoints", T.IntegerType()),
    ("nrr", T.DoubleType()),
    ("for", T.StringType()),
    ("against", T.StringType()),
]

#: Reader options for quoted text with line breaks and doubled quotes, and white space kept.
AS_WRITTEN = {"multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _scan(spark: SparkSession, schema, paths, options) -> DataFrame:
    return spark.read.schema(schema).option("header", True).options(**options).csv(paths)


def scan_batting_card(spark: SparkSession, paths, **options) -> DataFrame:
    """Typed, permissive scan of batting card CSV files (25 columns by position)."""
    return _scan(spark, BATTING_SCHEMA, paths, options)


def scan_bowling_card(spark: SparkSession, paths, **options) -> DataFrame:
    """Typed, permissive scan of bowling card CSV files (24 columns by position)."""
    return _scan(spark, BOWLING_SCHEMA, paths, options)


def published_standings(spark: SparkSession, paths, **options) -> DataFrame:
    """Published standings files with all their twelve columns, identical rows collapsed and empty text as NULL."""
    raw = _scan(spark, struct_of(PUBLISHED_STANDINGS_FIELDS), paths, options)
    text = [n for n, t in PUBLISHED_STANDINGS_FIELDS if t == T.StringType()]
    return raw.withColumns({n: F.nullif(F.col(n), F.lit("")) for n in text}).distinct()


def scan_standings(spark: SparkSession, paths, **options) -> DataFrame:
    """Published standings files as one standings table, identical rows collapsed.

    The published rank, points, matches played and net run rate are dropped:
    they are recomputed from the results and figures.
    """
    return published_standings(spark, paths, **options).select(*[n for n, _ in STANDINGS_FIELDS]).distinct()


def scan_standings_table(spark: SparkSession, paths, **options) -> DataFrame:
    """Standings files with the standings table's own eight columns, identical rows collapsed."""
    return _scan(spark, STANDINGS_SCHEMA, paths, options).distinct()


def standings_files_by_layout(spark: SparkSession, paths) -> tuple[list[str], list[str]]:
    """The files under ``paths`` in the published layout and those in the table's own, told by their header's length.

    Files without any line are left out; any other layout raises ValueError.
    """
    files = [unquote(f) for f in spark.read.text(paths).inputFiles()]
    found = {len(PUBLISHED_STANDINGS_FIELDS): [], len(STANDINGS_FIELDS): [], 0: []}
    for file in files:  # one for each season or download, so a few at most
        width = len(spark.read.options(header=True, **AS_WRITTEN).csv(file).columns)
        if width not in found:
            raise ValueError(f"{file} has {width} columns; standings have {len(STANDINGS_FIELDS)}, or {len(PUBLISHED_STANDINGS_FIELDS)} as published")
        found[width].append(file)
    return found[len(PUBLISHED_STANDINGS_FIELDS)], found[len(STANDINGS_FIELDS)]


def scan_any_standings(spark: SparkSession, paths) -> DataFrame:
    """Standings files in either layout as one standings table, identical rows collapsed."""
    published, own = standings_files_by_layout(spark, paths)
    rows = spark.createDataFrame([], STANDINGS_SCHEMA)
    if published:
        rows = rows.unionByName(scan_standings(spark, published, **AS_WRITTEN))
    if own:
        rows = rows.unionByName(scan_standings_table(spark, own, **AS_WRITTEN))
    return rows.distinct()
