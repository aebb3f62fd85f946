"""Reading the league's tables.

Each table is read with its fixed schema, so a query never depends on what a
file happens to declare and Spark prunes columns and pushes filters into the
Parquet scan. ``root`` is any folder Spark can read that holds
``<name>.parquet`` for each table.
"""

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import BALL_BY_BALL_SCHEMA, BATTING_SCHEMA, BOWLING_SCHEMA, CARD_FILES_SCHEMA, STANDINGS_SCHEMA

SCHEMAS = {
    "batting_card": BATTING_SCHEMA,
    "bowling_card": BOWLING_SCHEMA,
    "standings": STANDINGS_SCHEMA,
    "card_files": CARD_FILES_SCHEMA,
    "ball_by_ball": BALL_BY_BALL_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def batting(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batting_card")


def bowling(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bowling_card")


def standings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "standings")


def card_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_files")


def balls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ball_by_ball")
