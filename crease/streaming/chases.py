"""A live board of every chase, kept from the stream of balls.

The state of a match is the set of its balls. A set doesn't mind order or
repeats, so late balls, balls of the first innings that come during the
chase, and replayed ones all lead to the same board. A match has a few
hundred balls at most, which bounds its state; it is kept for good, as a
missing ball may arrive at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.balls import is_legal, scored
from crease.schemas import BALL_BY_BALL_SCHEMA
from crease.sinks import children, resolve, write_result

BOARD = (
    "match_id bigint, over_no int, ball_no int, target bigint, score bigint, wickets bigint, "
    "needed bigint, balls_left bigint, required_rate double, status string"
)


def read_balls(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ball-by-ball record under ``folder`` as a stream: Parquet files, or folders of them, named ``ball_by_ball*``."""
    reader = spark.readStream.schema(BALL_BY_BALL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/ball_by_ball*")


def chase_board(balls: DataFrame) -> DataFrame:
    """Where each chase stands, for matches with balls in both innings; works on a stream and on a table."""
    ball = F.struct(
        "innings_id", "over_no", "ball_no", scored().alias("runs"), is_legal().alias("legal"),
        F.col("wicket").isNotNull().alias("out"), F.xxhash64(*BALL_BY_BALL_SCHEMA.names).alias("row"),
    )
    seen = balls.where("match_id IS NOT NULL AND innings_id IN (1, 2)").groupBy("match_id").agg(F.collect_set(ball).alias("balls"))
    of = lambda innings: F.filter("balls", lambda b: b["innings_id"] == innings)
    seen = seen.select("match_id", of(1).alias("first"), of(2).alias("second")).where("SIZE(first) > 0 AND SIZE(second) > 0")
    total = lambda balls, value: F.aggregate(F.transform(balls, value), F.lit(0).cast("bigint"), lambda a, b: a + b)
    last = F.array_max(F.transform("second", lambda b: F.struct(b["over_no"], b["ball_no"])))
    seen = seen.select(
        "match_id",
        last["over_no"].alias("over_no"),
        last["ball_no"].alias("ball_no"),
        (total("first", lambda b: b["runs"]) + 1).alias("target"),
        total("second", lambda b: b["runs"]).alias("score"),
        total("second", lambda b: b["out"].cast("int")).alias("wickets"),
        F.greatest(120 - total("second", lambda b: b["legal"].cast("int")), F.lit(0)).alias("balls_left"),
    )
    seen = seen.withColumn("needed", F.greatest(F.col("target") - F.col("score"), F.lit(0)))
    rate = F.when(F.col("balls_left") > 0, 6 * F.col("needed") / F.col("balls_left"))
    status = F.when(F.col("needed") == 0, "won").when(F.expr("balls_left = 0 OR wickets >= 10"), "over").otherwise("live")
    seen = seen.withColumns({"required_rate": rate, "status": status})
    return seen.select(*[c.split()[0] for c in BOARD.split(", ")])


def stream_chase_board(spark: SparkSession, balls: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Update the board under ``out`` until the stream ``balls`` is drained; returns all chases as they then stand.

    A micro-batch writes the rows of the matches it has balls of. After a
    stop, Spark takes up its checkpoint and repeats at most the last
    micro-batch, whose rows replace those it wrote before.
    """

    def write(changed: DataFrame, batch: int) -> None:
        write_result(changed.withColumn("batch", F.lit(batch).cast("bigint")), f"{out}/batch={batch}")

    query = chase_board(balls).writeStream.outputMode("update").foreachBatch(write)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return current_board(spark, out)


def current_board(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of every match on the board under ``out``."""
    batches = [resolve(spark, path) for name, path in children(spark, out) if name.startswith("batch=")]
    batches = [b for b in batches if b is not None]
    if not batches:
        return spark.createDataFrame([], BOARD)
    rows = spark.read.schema(f"{BOARD}, batch bigint").parquet(*batches)
    newest = rows.groupBy("match_id").agg(F.max_by(F.struct(*rows.columns[1:-1]), "batch").alias("row"))
    return newest.select("match_id", "row.*")
