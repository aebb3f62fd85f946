"""Fixed schemas of the league's cards and standings.

Column order matters: delivered CSV files bind fields to these columns by
position, never by header name.
"""

from pyspark.sql import types as T

# The batting card: one row per batter in an innings of a match.
BATTING_FIELDS = [
    ("season", T.DoubleType()),
    ("match_id", T.LongType()),
    ("match_name", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("venue", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("current_innings", T.StringType()),
    ("innings_id", T.DoubleType()),
    ("name", T.StringType()),
    ("fullName", T.StringType()),
    ("runs", T.DoubleType()),
    ("ballsFaced", T.DoubleType()),
    ("minutes", T.IntegerType()),
    ("fours", T.DoubleType()),
    ("sixes", T.DoubleType()),
    ("strikeRate", T.DoubleType()),
    ("captain", T.BooleanType()),
    ("isNotOut", T.BooleanType()),
    ("runningScore", T.StringType()),
    ("runningOver", T.DecimalType(10, 2)),
    ("shortText", T.StringType()),
    ("commentary", T.StringType()),
    ("link", T.StringType()),
]

# The bowling card: one row per bowler in an innings of a match.
BOWLING_FIELDS = [
    ("season", T.DoubleType()),
    ("match_id", T.LongType()),
    ("match_name", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("bowling_team", T.StringType()),
    ("venue", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("innings_id", T.IntegerType()),
    ("name", T.StringType()),
    ("fullName", T.StringType()),
    ("overs", T.DoubleType()),
    ("maidens", T.IntegerType()),
    ("conceded", T.IntegerType()),
    ("wickets", T.IntegerType()),
    ("economyRate", T.DoubleType()),
    ("dots", T.IntegerType()),
    ("foursConceded", T.IntegerType()),
    ("sixesConceded", T.IntegerType()),
    ("wides", T.IntegerType()),
    ("noballs", T.IntegerType()),
    ("captain", T.BooleanType()),
    ("href", T.StringType()),
]

# A season's league table as published.
STANDINGS_FIELDS = [
    ("season", T.IntegerType()),
    ("name", T.StringType()),
    ("short_name", T.StringType()),
    ("matcheswon", T.IntegerType()),
    ("matcheslost", T.IntegerType()),
    ("noresult", T.IntegerType()),
    ("for", T.StringType()),
    ("against", T.StringType()),
]

# Raw card files as delivered by the feed.
CARD_FILES_FIELDS = [
    ("file_id", T.LongType()),
    ("file_name", T.StringType()),
    ("card", T.StringType()),
    ("sent_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("body", T.StringType()),
]

# One row per ball bowled.
BALL_BY_BALL_FIELDS = [
    ("match_id", T.LongType()),
    ("innings_id", T.IntegerType()),
    ("over_no", T.IntegerType()),
    ("ball_no", T.IntegerType()),
    ("batter", T.StringType()),
    ("bowler", T.StringType()),
    ("runs", T.IntegerType()),
    ("extras", T.IntegerType()),
    ("extra_kind", T.StringType()),
    ("wicket", T.StringType()),
]


def struct_of(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATTING_SCHEMA = struct_of(BATTING_FIELDS)
BOWLING_SCHEMA = struct_of(BOWLING_FIELDS)
STANDINGS_SCHEMA = struct_of(STANDINGS_FIELDS)
CARD_FILES_SCHEMA = struct_of(CARD_FILES_FIELDS)
BALL_BY_BALL_SCHEMA = struct_of(BALL_BY_BALL_FIELDS)

BATTING_COLUMNS = [n for n, _ in BATTING_FIELDS]
BOWLING_COLUMNS = [n for n, _ in BOWLING_FIELDS]

CARD_FIELDS = {"batting": BATTING_FIELDS, "bowling": BOWLING_FIELDS}
CARD_SCHEMAS = {"batting": BATTING_SCHEMA, "bowling": BOWLING_SCHEMA}
