"""The live board of chases and the chances of winning, on overs worked out by hand and against the whole table."""

import math
import tempfile

from pyspark.sql import functions as F

from crease import tables
from crease.plans.balls import chase_progress
from crease.plans.models import chase_states, in_play_win_model, score_in_play
from crease.schemas import BALL_BY_BALL_SCHEMA
from crease.streaming.chases import chase_board, current_board, read_balls, stream_chase_board
from tests.conftest import card_frame, data_dir, rows_of


def ball(match, innings, over, no, runs=0, extras=0, **more):
    return dict(match_id=match, innings_id=innings, over_no=over, ball_no=no, runs=runs, extras=extras, batter="B", bowler="O", **more)


# Invented: 5 to win after 4; a six wins match 1; match 2 has 1 wicket and a wide; match 3 has no chase.
BALLS = [
    ball(1, 1, 0, 1, 4), ball(1, 2, 0, 1, 3), ball(1, 2, 0, 2, 6),
    ball(2, 1, 0, 1, 6), ball(2, 1, 0, 2, 6), ball(2, 2, 0, 1, 0, 1, extra_kind="wide"), ball(2, 2, 0, 2, None, 0, wicket="bowled"),
    ball(3, 1, 0, 1, 6),
]


def test_board_by_hand(spark):
    got = sorted(tuple(r) for r in chase_board(card_frame(spark, BALL_BY_BALL_SCHEMA, BALLS + BALLS[:4])).collect())
    assert got == [
        (1, 0, 2, 5, 9, 0, 0, 118, 0.0, "won"),
        (2, 0, 2, 13, 1, 1, 12, 119, 6 * 12 / 119, "live"),
    ]


def test_board_of_a_stream_with_late_and_repeated_balls(spark):
    """Balls come in any order over several files, with a stop in between."""
    balls = tables.balls(spark, data_dir("sf0.001"))
    feed, out = tempfile.mkdtemp(prefix="crease-balls-"), tempfile.mkdtemp(prefix="crease-board-")
    parts = balls.unionByName(balls.where("ball_no = 2")).withColumn("part", F.pmod(F.xxhash64("over_no", "ball_no", F.rand(1)), F.lit(4)))
    parts.write.partitionBy("part").parquet(f"{out}/parts")

    def deliver(part):
        spark.read.schema(BALL_BY_BALL_SCHEMA).parquet(f"{out}/parts/part={part}").coalesce(1).write.parquet(f"{feed}/ball_by_ball_{part}")

    run = lambda: stream_chase_board(spark, read_balls(spark, feed, 1), f"{out}/board", f"{out}/checkpoint")
    deliver(2), deliver(0)
    first = run()
    seen = spark.read.schema(BALL_BY_BALL_SCHEMA).parquet(f"{feed}/ball_by_ball_*")
    assert rows_of(first.collect()) == rows_of(chase_board(seen).collect())
    deliver(3), deliver(1)
    got = run()
    assert rows_of(got.collect()) == rows_of(chase_board(balls).collect())
    last = chase_progress(balls).groupBy("match_id").agg(F.max_by(F.struct("over_no", "target", "score", "wickets", "needed", "balls_left"), "over_no").alias("s"))
    same = got.select("match_id", "over_no", "target", "score", "wickets", "needed", "balls_left")
    assert rows_of(same.collect()) == rows_of(last.select("match_id", "s.*").collect())
    assert current_board(spark, tempfile.mkdtemp()).count() == 0


def test_chances_beat_the_usual_share_and_know_no_later_over(spark):
    root = data_dir("sf0.1")
    balls, bat = tables.balls(spark, root), tables.batting(spark, root)
    path = tempfile.mkdtemp(prefix="crease-model-") + "/model"
    scored = in_play_win_model(balls, bat, path).collect()
    losses = [-math.log(r.p_win if r.label else 1 - r.p_win) for r in scored]
    won = sum(r.label for r in scored) / len(scored)
    least = -(won * math.log(won) + (1 - won) * math.log(1 - won))
    # no constant chance has a smaller loss than this one, which knows the held-out labels
    assert len({r.match_id for r in scored}) >= 50 and sum(losses) / len(losses) <= 0.75 * least

    match = scored[0].match_id
    whole = {(r.match_id, r.over_no): r.p_win for r in scored if r.match_id == match}
    cut = chase_states(balls.where((F.col("match_id") == match) & ((F.col("innings_id") == 1) | (F.col("over_no") <= 5))))
    early = {(r.match_id, r.over_no): r.p_win for r in score_in_play(cut, path).collect()}
    assert early and all(abs(p - whole[k]) < 1e-12 for k, p in early.items())
