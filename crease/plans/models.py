"""Learned models over match results.

``chase_win_model`` estimates the chasing side's chance of winning from the
first-innings total and the venue with Spark ML's logistic regression: the
gradient is a distributed aggregate over the training matches, and only the
coefficients (one per venue, plus the total) live on the driver.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.balls import chase_progress
from crease.plans.matches import match_results, match_summary
from crease.storage import materialize


def chase_examples(bat: DataFrame) -> DataFrame:
    """Decided matches with both innings and a season: label 1 when the chasing side won."""
    m = match_summary(bat).where(
        F.col("winner").isNotNull() & F.col("second_runs").isNotNull() & F.col("season").isNotNull()
    )
    return m.select(
        "match_id",
        "season",
        F.col("first_runs").cast("double").alias("first_runs"),
        F.coalesce(F.col("venue"), F.lit("")).alias("venue"),
        (F.col("winner") == F.col("second_team")).cast("int").alias("label"),
    )


def chase_win_model(bat: DataFrame, test_season: int = 2023, reg: float = 0.01) -> DataFrame:
    """Train on seasons before ``test_season`` and score its matches: match_id, label, p_chase.

    Venues unseen in training share one extra category; the first-innings
    total is standardised. The examples (one row per match) are checkpointed
    first: fitting the indexer, the scaler and the regression reads them many
    times, and none of those passes should rescan the cards. The fit is
    deterministic for the same input.
    """
    ex = materialize(chase_examples(bat))
    train = ex.where(F.col("season") < test_season)
    test = ex.where(F.col("season") == test_season)
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="venue", outputCol="venue_ix", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["venue_ix"], outputCols=["venue_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["first_runs"], outputCol="runs_vec"),
            StandardScaler(inputCol="runs_vec", outputCol="runs_std", withMean=True, withStd=True),
            VectorAssembler(inputCols=["runs_std", "venue_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100),
        ]
    )
    model = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select(
        "match_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("p_chase")
    )


#: What a chase's state says about its end, from the columns of ``chase_progress``.
IN_PLAY_FEATURES = {
    "rate": "required_rate",
    "goal": "DOUBLE(target)",
    "left": "DOUBLE(GREATEST(10 - wickets, 0))",
    "log_balls": "LN(balls_left)",
    "log_needed": "LN(needed)",
    "rate_left": "rate * left",
    "left_balls": "left * log_balls",
    "rate_balls": "rate * SQRT(balls_left)",
    "log_rate_balls": "LN(rate) * SQRT(balls_left)",
}


def chase_states(balls: DataFrame) -> DataFrame:
    """Every over's end at which a chase was still open: its state, and ``label``, 1 if the target was reached later."""
    states = chase_progress(balls)
    end = F.max_by("needed", "over_no").over(Window.partitionBy("match_id"))
    return states.withColumn("label", (end == 0).cast("int")).where("needed > 0 AND balls_left > 0")


def fit_in_play(states: DataFrame, path: str, reg: float = 1e-4) -> None:
    """Fit the chance of ``label`` 1 to ``chase_states`` rows and save the model as the new folder ``path``.

    A chance follows from the state at the end of its own over alone, so later overs can't change it.
    """
    stages = [SQLTransformer(statement=f"SELECT *, {sql} AS {name} FROM __THIS__") for name, sql in IN_PLAY_FEATURES.items()]
    stages += [
        VectorAssembler(inputCols=list(IN_PLAY_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200),
    ]
    Pipeline(stages=stages).fit(states).write().save(path)


def score_in_play(states: DataFrame, path: str) -> DataFrame:
    """``states`` with ``p_win``, the chasing side's chance of winning by the model saved in ``path``."""
    scored = PipelineModel.load(path).transform(states)
    return scored.select(*states.columns, vector_to_array("probability")[1].alias("p_win"))


def in_play_win_model(balls: DataFrame, bat: DataFrame, path: str, test_season: int = 2023) -> DataFrame:
    """The chasing side's chance after every over of the test season's chases, learnt from the seasons before.

    The fitted model stays in the new folder ``path`` for ``score_in_play``.
    """
    seasons = match_results(bat).where("season IS NOT NULL").select("match_id", "season")
    states = materialize(chase_states(balls).join(seasons, "match_id"))
    fit_in_play(states.where(F.col("season") < test_season), path)
    return score_in_play(states.where(F.col("season") == test_season), path).select("match_id", "over_no", "label", "p_win")


def team_strength_ratings(bat: DataFrame, reg: float = 0.01, scale: float = 400.0, base: float = 1500.0) -> DataFrame:
    """A strength rating per team fitted jointly over all decided matches.

    Bradley-Terry model: P(A beats B) = 1 / (1 + 10^((r_B - r_A) / scale)).
    Each decided match enters twice, once from each side (team, opponent,
    won); a logistic regression on one-hot team and opponent indicators
    learns a coefficient for each, and the rating combines both halves.
    Unlike a match-by-match Elo update this needs no ordering of matches:
    every fitting step is one distributed aggregate over the matches, and
    only one coefficient per team reaches the driver. Columns: team, rating,
    matches, wins.
    """
    import math

    m = match_summary(bat).where(F.col("winner").isNotNull() & F.col("first_team").isNotNull() & F.col("second_team").isNotNull())
    sides = m.select(
        F.explode(
            F.array(
                F.struct(F.col("first_team").alias("team"), F.col("second_team").alias("opponent"), (F.col("winner") == F.col("first_team")).cast("double").alias("label")),
                F.struct(F.col("second_team").alias("team"), F.col("first_team").alias("opponent"), (F.col("winner") == F.col("second_team")).cast("double").alias("label")),
            )
        ).alias("s")
    ).select("s.*")
    sides = materialize(sides)
    teams = StringIndexer(inputCol="team", outputCol="team_ix", stringOrderType="alphabetAsc").fit(sides)
    opp = teams.copy().setInputCol("opponent").setOutputCol("opp_ix")
    pipe = Pipeline(
        stages=[
            teams,
            opp,
            OneHotEncoder(inputCols=["team_ix", "opp_ix"], outputCols=["team_vec", "opp_vec"], dropLast=False),
            VectorAssembler(inputCols=["team_vec", "opp_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, fitIntercept=False, maxIter=200),
        ]
    )
    model = pipe.fit(sides)
    coef = model.stages[-1].coefficients.toArray()
    labels = teams.labels
    k = len(labels)
    per_point = scale / math.log(10.0)
    spark = bat.sparkSession
    ratings = spark.createDataFrame(
        [(labels[i], float(base + per_point * (coef[i] - coef[k + i]) / 2.0)) for i in range(k)],
        "team string, rating double",
    )
    record = sides.groupBy("team").agg(F.count(F.lit(1)).alias("matches"), F.sum("label").cast("long").alias("wins"))
    return ratings.join(record, "team", "inner").select("team", "rating", "matches", "wins")
