"""Column profiles computed in one aggregate pass.

Each profile is a single global aggregate (partial on every mapper, one tiny
final merge), turned into one row per column with ``explode``: the data is
read once however many columns are profiled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import missing

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
FLOATING = (T.DoubleType, T.FloatType)


def null_counts(df: DataFrame, label: str) -> DataFrame:
    """Per column: NULLs (and NaNs in floating columns), beside the total row count.

    Columns: card, column, nulls, rows.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [
        F.count(F.when(missing(F.col(f"`{f.name}`"), isinstance(f.dataType, FLOATING)), 1)).alias(f"_n{i}")
        for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(fields)
    ]
    return one.select(F.lit(label).alias("card"), F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "card", "e.column", F.col("e.nulls").cast("long").alias("nulls"), F.col("_rows").cast("long").alias("rows")
    )


def describe_columns(df: DataFrame, label: str, exclude=()) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every numeric column.

    Statistics are over non-NULL, non-NaN values and typed as doubles (unlike
    ``DataFrame.describe``, which returns strings). Columns: card, column,
    count, mean, stddev, min, max.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        v = F.when(~missing(c, isinstance(f.dataType, FLOATING)), c.cast("double"))
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"_c{i}").cast("long").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.lit(label).alias("card"), F.explode(F.array(*entries)).alias("e")).select("card", "e.*")
