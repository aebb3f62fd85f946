"""Which registered player a bare name means, also where it is shared or misspelt.

Balls name players only by text, and some card rows have no player path. Most
names are spelt as on a card and found by an equi-join. For the rest, a known
name is cut into ``EDITS + 1`` parts: ``EDITS`` changes leave one of them whole,
at most ``EDITS`` characters from its place. So names that share a part there
are joined and then compared, never all with all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import one_spaced
from crease.plans.registry import player_no
from crease.storage import materialize

#: Most characters inserted, deleted or replaced between a name and the known one that it means.
EDITS = 2


def _cut(length: Column, part: Column) -> Column:
    """Where a part of a name of this length begins."""
    return F.floor(length * part / (EDITS + 1)).cast("int")


def _parts(known: DataFrame) -> DataFrame:
    """``length``, ``part`` and ``piece`` of the parts of every known name."""
    rows = known.select("known", F.length("known").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("part"))
    start, end = _cut(F.col("length"), F.col("part")), _cut(F.col("length"), F.col("part") + 1)
    return rows.withColumn("piece", F.substr("known", start + 1, end - start))


def _places(names: DataFrame) -> DataFrame:
    """The pieces of each name where a part of a known one would stand, for every length that this could have."""
    n, shifts = F.length("key"), F.sequence(F.lit(-EDITS), F.lit(EDITS))
    rows = names.select("key", F.explode(F.sequence(F.greatest(n - EDITS, F.lit(0)), n + EDITS)).alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("part"))
    rows = rows.select("*", F.explode(shifts).alias("shift"))
    start, end = (_cut(F.col("length"), F.col("part") + i) + F.col("shift") for i in (0, 1))
    rows = rows.where((start >= 0) & (end <= n))
    return rows.select("key", "length", "part", F.substr("key", start + 1, end - start).alias("piece")).distinct()


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``key`` of ``names``, the ``known`` names at the smallest ``distance``, if that is ``EDITS`` or less.

    Both are different names in lower case.
    """
    exact = names.join(known, F.col("key") == F.col("known")).withColumn("distance", F.lit(0))
    others = names.join(known, F.col("key") == F.col("known"), "left_anti")
    pairs = _places(others).join(_parts(known), ["length", "part", "piece"]).select("key", "known").distinct()
    pairs = materialize(pairs.withColumn("distance", F.levenshtein("key", "known", EDITS)).where("distance >= 0"))
    least = pairs.groupBy("key").agg(F.min("distance").alias("distance"))
    return exact.unionByName(pairs.join(least, ["key", "distance"]).select("key", "known", "distance"))


def _players(rows: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """How many players ``rows`` have for each key, and one of them."""
    rows = rows.select(*by, "player_no").distinct()
    return rows.groupBy(*by).agg(F.count("*").alias(f"{prefix}_players"), F.min("player_no").alias(f"{prefix}_player"))


def player_name_links(bat: DataFrame, bowl: DataFrame, balls: DataFrame) -> DataFrame:
    """The player that each name without a player path means in its match.

    Names come from balls and from card rows without a path. ``distance`` is
    the fewest changes to any name known from a path, ignoring case, and NULL
    above ``EDITS``. Of several players with such a name, those on a card of the
    same match come first. ``candidates`` counts who is left, and ``player_no`` is
    given only if that is one. Rows without a match or a name are left out.
    """
    cards = bat.select("match_id", "fullName", player_no("link").alias("player_no")).unionByName(
        bowl.select("match_id", "fullName", player_no("href").alias("player_no"))
    )
    cards = cards.withColumn("name", one_spaced("fullName")).where("name != ''")
    known = cards.where("player_no != ''").select("match_id", "player_no", F.lower("name").alias("known")).distinct()
    without = cards.where("coalesce(player_no, '') = ''").select("match_id", "name")
    on_balls = balls.select("match_id", F.explode(F.array("batter", "bowler")).alias("name")).distinct()
    names = without.unionByName(on_balls.withColumn("name", one_spaced("name"))).where("match_id IS NOT NULL AND name != ''").distinct()
    known, names = materialize(known), materialize(names.withColumn("key", F.lower("name")))
    near = materialize(nearest_names(names.select("key").distinct(), known.select("known").distinct()))

    league = _players(near.join(known.select("known", "player_no").distinct(), "known"), ["key"], "league")
    in_match = names.select("match_id", "key").distinct().join(near, "key").join(known, ["match_id", "known"])
    found = names.join(near.select("key", "distance").distinct(), "key", "left").join(league, "key", "left")
    found = found.join(_players(in_match, ["match_id", "key"], "match"), ["match_id", "key"], "left")
    candidates = F.coalesce("match_players", "league_players", F.lit(0))
    player = F.when(candidates == 1, F.coalesce("match_player", "league_player"))
    return found.select("match_id", "name", player.alias("player_no"), "distance", candidates.cast("bigint").alias("candidates"))
