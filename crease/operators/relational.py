"""Relational helpers: named SQL over frames, partition totals, exact dedup."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def sql_over_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run any query text over ``tables``, which it names by their keywords.

    The names hold inside the query alone, also where the session has views
    of the same name, and the session's own views stay as they were.
    """
    views = {name: f"_{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createTempView(view)
    try:
        named = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {named} (\n{sql.strip().rstrip(';')}\n)" if views else sql)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def gathered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition, for several steps that group or join by it.

    Rows travel before any of them is grouped, in the order they were read
    in, where neighbours are alike and compress well. The number of partitions
    is given, as Spark would otherwise merge them by their compressed size
    and run short of memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def partition_total(df: DataFrame, keys, col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``col`` over all rows with the same ``keys``.

    The window has no order, so its frame is the whole partition.
    """
    return df.withColumn(out, F.sum(col).over(Window.partitionBy(*keys)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    Spark's grouping normalises NaN and -0.0, so ``distinct`` already treats
    all NaNs as one value; the aggregate is partial before the shuffle.
    """
    return df.distinct()
