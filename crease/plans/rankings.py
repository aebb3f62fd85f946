"""Players ranked by whom they succeeded against, over the graph of batters and bowlers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.balls import bowled
from crease.storage import materialize

#: The share of a score that comes from opponents.
PASSED_ON = 0.85
#: Scores have settled when all of them together change by less than this.
SETTLED = 1e-7


def duels(balls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The players by role, and the links that pass scores on.

    A batter passes on to the bowlers who dismissed them, by wickets other
    than run outs, and a bowler to the batters who scored off them, by runs off the bat.
    ``share`` is a link's part of all that its player passes on.
    """
    rows = bowled(balls, "batter", "bowler", "runs", "wicket").where("batter IS NOT NULL AND bowler IS NOT NULL")
    pairs = materialize(
        rows.groupBy("batter", "bowler").agg(F.count_if(F.col("wicket") != "run out").alias("wickets"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"))
    )
    links = pairs.select(F.lit("batter").alias("role"), F.col("batter").alias("player"), F.col("bowler").alias("to"), F.col("wickets").alias("weight"))
    links = links.unionByName(pairs.select(F.lit("bowler").alias("role"), F.col("bowler").alias("player"), F.col("batter").alias("to"), F.col("runs").alias("weight")))
    players = links.groupBy("role", "player").agg(F.sum("weight").alias("passes"))
    links = links.where("weight > 0").join(players, ["role", "player"])
    return players, links.select("role", "player", "to", (F.col("weight") / F.col("passes")).alias("share"))


def balance(batters, bowlers) -> dict[str, float]:
    """What to multiply each role's scores by, so that what the roles pass to each other evens out.

    Each side has its number of players ``n``, their scores' sum ``total`` and the part
    ``kept`` of it that is passed on to nobody.
    """
    share = batters.n / (batters.n + bowlers.n)
    a, b = batters.kept / batters.total, bowlers.kept / bowlers.total
    given = (1 - PASSED_ON) * share + PASSED_ON * (1 - b + b * share)
    right = given / (1 + PASSED_ON * (1 - b - (a - b) * share))
    return {"batter": right / batters.total, "bowler": (1 - right) / bowlers.total}


def dismissal_rank(balls: DataFrame) -> DataFrame:
    """A score for every batter and bowler; all scores add up to 1.

    Wickets of strong batters and runs off strong bowlers count for more. A
    score is 15 % the same for all and 85 % what opponents pass on; those who
    pass on to nobody share theirs out evenly. Scores are worked out again
    until they settle, each time by one join and one sum over the links.
    As every link leads from one role to the other, the scores of a whole
    role would swing to and fro for long; ``balance`` evens that out beforehand.
    """
    players, links = (materialize(df) for df in duels(balls))
    scores = players.select("role", "player", (F.col("passes") == 0).alias("keeps"), F.lit(1.0).alias("score"), F.lit(1.0).alias("change"))
    other = F.when(F.col("role") == "batter", "bowler").otherwise("batter")
    kept = F.sum(F.when(F.col("keeps"), F.col("score")).otherwise(0.0)).alias("kept")
    while True:
        sums = [F.count("*").alias("n"), F.sum("score").alias("total"), kept, F.sum("change").alias("change")]
        sides = {r.role: r for r in scores.groupBy("role").agg(*sums).collect()}  # two rows
        if sum(r.change for r in sides.values()) < SETTLED:
            return scores.select("role", "player", "score")
        n, scale = sum(r.n for r in sides.values()), balance(sides["batter"], sides["bowler"])
        even = sum(r.kept * scale[role] for role, r in sides.items()) / n
        by_role = F.when(F.col("role") == "batter", scale["batter"]).otherwise(scale["bowler"])
        scores = scores.select("role", "player", "keeps", (F.col("score") * by_role).alias("score"))
        passed = links.join(scores, ["role", "player"]).groupBy(other.alias("role"), F.col("to").alias("player"))
        passed = passed.agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
        new = (1 - PASSED_ON) / n + PASSED_ON * (F.coalesce("passed", F.lit(0.0)) + even)
        scores = scores.join(passed, ["role", "player"], "left")
        scores = materialize(scores.select("role", "player", "keeps", new.alias("score"), F.abs(new - F.col("score")).alias("change")))
