"""Bootstrap intervals of group means, by one method for groups of every size.

A resample of n values is fully described by how often it draws each distinct
value, and those numbers are one multinomial draw. So a group is first reduced
to its distinct values and their counts, a partial aggregate, and each
replicate then costs as much as there are distinct values, however many rows
the group has. Draws are seeded from the group's key, so a rerun, or a task
repeated after an executor is lost, draws the same.
"""

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-group resampling runs in Python workers; shipping this module's
# functions by value lets workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Numbers drawn at once, which bounds memory for groups with many distinct values.
DRAWS = 2_000_000


def resampled_means(values: np.ndarray, counts: np.ndarray, replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Means of ``replicates`` resamples of a group with these distinct values and counts."""
    n = int(counts.sum())
    step = max(1, DRAWS // len(values))
    sizes = [min(step, replicates - i) for i in range(0, replicates, step)]
    return np.concatenate([rng.multinomial(n, counts / n, size=k) @ values / n for k in sizes])


def bootstrap_mean_interval(
    df: DataFrame, keys, value: str, replicates: int = 10_000, seed: int = 0, level: float = 0.95
) -> DataFrame:
    """Per group of ``keys``: n, the exact mean, and a bootstrap interval of the mean.

    The bounds are the (1 - level) / 2 and (1 + level) / 2 quantiles of the
    resampled means. They lie on either side of the mean, and a group of equal
    values gets lower = upper = mean. NULL values are left out.
    """
    tails = [50 * (1 - level), 50 * (1 + level)]
    rows = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_x")).agg(F.count("*").alias("_n"))

    def interval(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_x")
        x, counts = group["_x"].to_numpy(), group["_n"].to_numpy()
        key = {k: group[k].iloc[0] for k in keys}
        rng = np.random.default_rng([seed, zlib.crc32(repr(tuple(map(str, key.values()))).encode())])
        mean = float(x @ counts / counts.sum())
        lower, upper = (mean, mean) if len(x) == 1 else np.percentile(
            resampled_means(x, counts, replicates, rng), tails, method="inverted_cdf"
        )
        return pd.DataFrame({k: [v] for k, v in key.items()} | {"n": [counts.sum()], "mean": [mean], "lower": [min(lower, mean)], "upper": [max(upper, mean)]})

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    return rows.groupBy(*keys).applyInPandas(interval, f"{own}, n long, mean double, lower double, upper double")
