"""Cricket-specific parsing of published text: scores, dismissals, player paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# "R/O" or "R/O.B": runs, whole overs and balls 0 to 5 of an overs figure.
RUNS_OVERS_PATTERN = r"^([0-9]+)/([0-9]+)(\.([0-5]))?$"


def parse_runs_balls(c):
    """Split a standings figure such as '2450/268.1' into (runs, balls).

    White space anywhere is removed first; the digit after the point counts
    balls, so 268.1 overs is 268 x 6 + 1 = 1,609 balls. Anything else gives NULLs.
    """
    s = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\s", "")
    ok = s.rlike(RUNS_OVERS_PATTERN)
    runs = F.when(ok, F.regexp_extract(s, RUNS_OVERS_PATTERN, 1).try_cast("long"))
    overs = F.regexp_extract(s, RUNS_OVERS_PATTERN, 2).try_cast("long")
    ball = F.coalesce(F.regexp_extract(s, RUNS_OVERS_PATTERN, 4).try_cast("long"), F.lit(0))
    balls = F.when(ok, overs * 6 + ball)
    return runs, balls


def dismissal_kind(c) -> Column:
    """Kind of dismissal read from a scorecard's dismissal text.

    The first matching rule wins; the text is trimmed and lower-cased first.
    """
    t = F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\r\f\v")))
    return (
        F.when(t.isNull() | (t == ""), "unknown")
        .when((t == "not out") | t.startswith("retired"), "not_out")
        .when(t.startswith("c & b ") | t.startswith("c "), "caught")
        .when(t.startswith("st "), "stumped")
        .when(t.startswith("lbw"), "lbw")
        .when(t.startswith("run out"), "run_out")
        .when(t.startswith("hit wicket"), "hit_wicket")
        .when(t.startswith("b "), "bowled")
        .otherwise("other")
    )


def player_number(c) -> Column:
    """The player number of a profile path: the digits after its last '-'; else NULL."""
    s = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(F.substring_index(s, "-", -1), r"^([0-9]+)", 1)
    return F.when(s.contains("-") & (digits != ""), digits.try_cast("decimal(38,0)"))
