"""Top-1 per key as a two-phase aggregate.

``best_row_per_key`` keeps, for each key, the row that sorts first under an
ordering. It is written as ``min(struct(order..., row))`` grouped by the key,
which Spark evaluates with a partial aggregate before the shuffle: a key that
holds a third of all rows is reduced on every mapper and never lands whole in
one task, unlike a window sorted by the key.

An ordering is a list of "sort parts": columns whose ascending order, with
NULL first (the order of struct comparison), is the wanted order. The helpers
below build parts for the usual directions and for NaN placement.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc(c) -> list:
    """Ascending, NULL first; text compares by code point."""
    return [_col(c)]


def asc_nulls_last(c) -> list:
    """Ascending, NULL last."""
    c = _col(c)
    return [c.isNull(), c]


def desc_nulls_last(c) -> list:
    """Descending for numbers, NULL last."""
    c = _col(c)
    return [c.isNull(), -c]


def desc_nan_high_null_low(c) -> list:
    """Greatest first, NaN above every number and NULL below all."""
    c = _col(c)
    rank = F.when(F.isnan(c), 0).when(c.isNull(), 2).otherwise(1)
    return [rank, F.when(~F.isnan(c), -c)]


def smallest_rate(c, nulls_first: bool) -> list:
    """Smallest first, NaN after every number; NULL before all or after all."""
    c = _col(c)
    rank = F.when(c.isNull(), 0 if nulls_first else 3).when(F.isnan(c), 2).otherwise(1)
    return [rank, F.when(~F.isnan(c), c)]


def best_row_per_key(df: DataFrame, keys, order: list, cols) -> DataFrame:
    """One row per distinct key: the row whose ``order`` parts sort first.

    ``keys`` are column names (a NULL key is one group); ``cols`` are the
    output columns taken from the chosen row, as names or aliased columns.
    Rows equal on every part and output column are interchangeable.
    """
    parts = [p.alias(f"_o{i}") for i, p in enumerate(order)]
    out = [(_col(c).alias(c) if isinstance(c, str) else c) for c in cols]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts, F.struct(*out).alias("_row"))).alias("_best"))
    return best.select(*keys, "_best._row.*")
